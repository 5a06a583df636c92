"""Marketplace analytics on Spark DataFrames.

The package turns raw marketplace extracts (orders, buyer accounts, order lines,
payments, reviews, products, sellers, category names) into analyses.  Every
analysis is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans it and the same code runs on a laptop or a
cluster.  Layout:

- ``sources``: table schemas, loading and curated ingest.
- ``functions``: column expressions (text dates, exact rounding, text keys).
- ``operators``: reusable table steps (latest order version, shares, graphs,
  sampling, pair counting).
- ``plans``: the analyses, grouped by subject, each with a job taking
  ``(spark, root)`` where ``root`` is the folder holding the extracts.
- ``streaming``: Structured Streaming jobs over arriving extract files.
"""
