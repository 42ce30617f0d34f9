"""encore: listening-log analytics on Apache Spark.

The library turns raw play logs (tab-separated lines), a partitioned play
message feed and client-typed play tables into distinct-song counts, song
charts, listening sessions, audits and text reports.  Everything is written
as DataFrame transformations so that Catalyst plans the work and the cluster
shares it; no row-at-a-time Python runs in the hot path.

Sub-packages:

* ``functions``  column expressions: line splitting, strict time parsing,
  report formatting.
* ``sources``    readers and writers: Parquet tables, plain-text export files,
  text reports.
* ``operators``  DataFrame -> DataFrame building blocks: ingest, song counts,
  ordered scans, sessions, audits, sketches.
* ``plans``      whole jobs and the named queries that run them.
* ``streaming``  Structured Streaming jobs over the play message feed.
"""

__version__ = "0.1.0"
