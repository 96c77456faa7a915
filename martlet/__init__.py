"""martlet: a retail order mart on Apache Spark.

The library loads delivered batches of shop data into typed landing tables,
grows a star schema (four dimensions, a calendar and an order-line fact) by
insert-only merges with stable surrogate keys, and reports on the result.
Everything is expressed with Spark DataFrames so that the same code runs on a
laptop and on a large cluster.

Packages:

* ``sources``   reading stored tables, lenient CSV records, landing loads, CSV export
* ``functions`` column expressions: date keys, seeded draws, money, text keys
* ``operators`` reusable table operators: dense numbering, first row per key,
                seeded sampling, fault injection, connected components
* ``plans``     the mart itself (dimensions, fact, stored incremental loads),
                reports, audits and models
* ``streaming`` Structured Streaming jobs: ingest on arrival, payment dedup
* ``jobs``      one function per named job, taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
