"""DataFrame -> DataFrame building blocks.

* ``ingest``    raw lines and typed listens to plays; validation and audits of lines.
* ``ordered``   per-key ordered scans split into buckets, so a hot key spans many tasks.
* ``songs``     distinct songs, play counts, charts.
* ``sessions``  gap-based listening sessions and what is built on them.
* ``audits``    duplicates, out-of-order arrivals, per-file quality.
* ``approx``    sketch-based estimates.
* ``sequences`` recurring runs of songs, and the songs that listening leads to.
* ``trends``    level shifts of songs, returning listeners, totals by period.
* ``tastes``    recommendations from listeners with similar taste.
"""
