"""offerlens: job-offer extraction, cleaning and market analytics on Spark.

Subpackages:

* ``functions`` - column expressions that type offer texts, and the small
  HTML helper used by the page extraction pass.
* ``sources`` - readers and writers: stored crawl tables, CSV exports and the
  search grid.
* ``operators`` - DataFrame -> DataFrame operators: page extraction,
  cleaning, per-category analysis, reports and feed analytics.
* ``plans`` - runnable jobs over a folder of tables, one per named query.
* ``streaming`` - Structured Streaming jobs over the offer feed and pages.
"""

__version__ = "0.1.0"
