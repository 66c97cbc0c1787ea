"""gridtide: turn irregular charging telemetry into regular 15-minute time series on Spark.

The package is organised by kind of work:

- ``sources``: declared input schemas, table and gzip-log readers, JDBC reader, CSV sink.
- ``functions``: column expressions (time blocks, "last" and "most frequent" aggregates).
- ``operators``: reusable DataFrame operators (resampling, fills, as-of join, neighbours,
  heartbeat runs, interval clipping, log parsing).
- ``plans``: the charging-dataset pipeline and the reports built on the same tables.
- ``streaming``: incremental versions of the heartbeat, status, vehicle and log jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
