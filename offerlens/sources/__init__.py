"""Readers and writers: stored crawl tables, CSV offer exports, the search grid."""
