"""storelens: retail business-intelligence jobs on Spark.

The package turns the raw feeds of a retail chain (till receipts and their
lines, products, stores, loyalty members and their change feed, exchange
rates, web-shop page views, stock counts and survey answers) into clean
tables, a sales fact in local currency and EUR, and the reports built on it.

Layout:

- ``sources``   explicit schemas, raw readers, cleaned loaders and writers
- ``functions`` column expressions (calendar, money, text normalisation)
- ``operators`` reusable DataFrame building blocks (dedup, as-of lookup,
  subtotals, gap filling, sessionization, graph components, itemsets ...)
- ``plans``     the named reports and jobs, one function per report
- ``streaming`` Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
