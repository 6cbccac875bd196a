"""Spark-native analytics for municipal open-data feeds.

The library turns raw fetch records of paged JSON feeds (311 service requests,
property parcels, public-safety facilities) into validated raw documents,
flattened bronze records, typed silver tables, gold marts and the small
queries behind an operations dashboard. Every step is a DataFrame
transformation, so Catalyst plans it and Spark runs it on a cluster.

Layout:

* ``functions``  - column expressions: attribute text, tolerant casts, keys.
* ``sources``    - page tables, response validation, snapshot files, tables.
* ``operators``  - reusable DataFrame operators (flatten, top-k, latest
  version, ordered sequences, chained components, sketches).
* ``plans``      - the silver models, gold marts, dashboard, quality checks,
  current-state tables, analyses, refresh jobs and learned models.
* ``streaming``  - Structured Streaming versions of the page-driven jobs.
* ``jobs``       - one function per published query, taking
  ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
