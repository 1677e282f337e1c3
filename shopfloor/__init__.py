"""shopfloor: a Spark-native work-order warehouse.

The package builds and incrementally maintains a manufacturing star schema
(calendar, type-2 product dimension, accumulating work-order fact) from raw
plant sources, and runs the reports, data-quality checks, models and streams
that a plant's data team runs against the same sources.

Layout:

* ``functions``  - column expressions (date keys, business keys, durations).
* ``sources``    - declared source schemas, schema-checked reads, the
  warehouse store (atomic run folders, watermarks).
* ``operators``  - generic ``DataFrame -> DataFrame`` building blocks.
* ``plans``      - the jobs: each takes ``(spark, source_dir)`` and returns a
  DataFrame.
* ``streaming``  - Structured Streaming versions of the feeds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
