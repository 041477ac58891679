"""Fraud analytics on Spark: card-payment staging, a star-schema warehouse and the reports built on it.

Layout:

- ``sources``: reading and writing the staging feed and the star tables.
- ``functions``: column expressions shared by every job (text comparison, calendar parsing,
  exact money and rate arithmetic, distances).
- ``operators``: reusable DataFrame building blocks (aggregation through a dimension,
  sequential keys, latest-version selection, graph iterations).
- ``plans``: the jobs themselves, one function per report or warehouse step, each taking
  ``(spark, root)`` where ``root`` is the folder holding the tables.
- ``streaming``: Structured Streaming versions of the ingest and monitoring jobs.
"""
