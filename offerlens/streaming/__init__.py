"""Structured Streaming jobs over the offer feed and newly stored pages."""
