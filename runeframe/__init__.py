"""runeframe: Spark-native analytics over one online game's catalog, web pages, search log and client logs.

Subpackages:

- ``sources``   -- table readers, the typed catalog loader, snapshots and sinks.
- ``functions`` -- reusable Column expressions (text cleanup, HTML, query normalization).
- ``operators`` -- DataFrame-in, DataFrame-out operators (filters, joins, aggregates, windows,
  rankings, set operations, search, page extraction).
- ``streaming`` -- the client-log pipeline, in batch and Structured Streaming form.
- ``plans``     -- ready-made jobs ``job(spark, data_dir) -> DataFrame`` that read the stored tables
  and run one operator chain with its default parameters.
"""

__version__ = "0.1.0"
