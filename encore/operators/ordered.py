"""Ordered scans per key that never put a whole key in one task.

Per-listener questions ("the previous play", "the n-th play", "the session so
far") are naturally a window partitioned by listener.  One listener, however,
may own a large share of all rows (an automated account replaying round the
clock), and a window partition is processed by a single task.  These helpers
split each key's rows into *buckets* -- ranges of the sort order such as an hour
of play time or one export file -- and run in three steps:

1. rows are shuffled by (key, bucket) and one window pass per bucket computes
   local positions, the local previous value and local segment breaks;
2. a per-(key, bucket) summary of that pass (row count, first and last value,
   breaks) is aggregated from the *same* shuffle output, and a window over the
   summary -- one row per bucket, tiny even for a hot key -- gives each bucket
   what precedes it;
3. the summary is joined back on (key, bucket), where the rows already are.

So the rows cross the network once.  The bucket must never decrease along the
sort order, so that "earlier bucket" implies "earlier row".  Bucket width
bounds the work of one task: a finer bucket bounds a hot key's task more
tightly at the cost of a larger summary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

Breaks = Callable[[Column, Column], Column]


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    carry: str,
    *,
    position: str = "position",
    previous: str = "previous",
    breaks: Breaks | None = None,
    segment: str = "segment",
    segments_total: str | None = None,
) -> DataFrame:
    """Number rows per key in ``order`` and fetch the previous row's ``carry``.

    Adds ``position`` (1-based, across all of the key's buckets), ``previous``
    (``carry`` of the preceding row, null for the first row) and the bucket
    column ``_bucket``.  With ``breaks(current, previous)`` -- true where a row
    opens a new segment -- also adds ``segment``, the 1-based segment number
    (the key's first row always opens segment 1), and optionally
    ``segments_total``, the key's number of segments.  Rows tied on the whole
    of ``order`` are interchangeable and may be numbered either way.  Rows
    with a null key or bucket are left out.
    """
    keys = list(keys)
    order = list(order)
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Rows whose key or bucket is null cannot be placed in an order; saying so
    # explicitly also gives both branches below the same filter, so the
    # summary branch reuses the rows' shuffle instead of scanning again.
    placed = F.col(BUCKET).isNotNull()
    for key in keys:
        placed = placed & F.col(key).isNotNull()
    rows = (
        df.withColumn(BUCKET, bucket)
        .where(placed)
        .withColumn("_local_no", F.row_number().over(in_bucket))
        .withColumn("_local_prev", F.lag(carry).over(in_bucket))
    )
    if breaks is not None:
        local_break = (F.col("_local_no") > 1) & F.coalesce(breaks(F.col(carry), F.col("_local_prev")), F.lit(False))
        rows = rows.withColumn("_local_break", local_break.cast("long")).withColumn(
            "_local_breaks", F.sum("_local_break").over(running)
        )

    aggs = [
        F.count(F.lit(1)).alias("_rows"),
        F.max_by(F.col(carry), F.col("_local_no")).alias("_last"),
        F.min_by(F.col(carry), F.col("_local_no")).alias("_first"),
    ]
    if breaks is not None:
        aggs.append(F.sum("_local_break").alias("_inner_breaks"))
    summary = rows.groupBy(*keys, BUCKET).agg(*aggs)
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_last_before", F.lag("_last").over(by_bucket)).withColumn(
        "_rows_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))
    )
    offsets = [*keys, BUCKET, "_last_before", "_rows_before"]
    if breaks is not None:
        first_break = F.col("_last_before").isNull() | F.coalesce(
            breaks(F.col("_first"), F.col("_last_before")), F.lit(False)
        )
        summary = summary.withColumn("_first_break", first_break.cast("long")).withColumn(
            "_bucket_breaks", F.col("_first_break") + F.col("_inner_breaks")
        )
        summary = summary.withColumn(
            "_breaks_before", F.coalesce(F.sum("_bucket_breaks").over(before), F.lit(0))
        )
        offsets += ["_first_break", "_breaks_before"]
        if segments_total:
            summary = summary.withColumn(
                segments_total, F.sum("_bucket_breaks").over(Window.partitionBy(*keys))
            )
            offsets.append(segments_total)

    out = rows.join(summary.select(*offsets), [*keys, BUCKET])
    out = out.withColumn(position, (F.col("_rows_before") + F.col("_local_no")).cast("long")).withColumn(
        previous, F.when(F.col("_local_no") == 1, F.col("_last_before")).otherwise(F.col("_local_prev"))
    )
    drop = ["_local_no", "_local_prev", "_last_before", "_rows_before"]
    if breaks is not None:
        out = out.withColumn(
            segment,
            (F.col("_breaks_before") + F.col("_first_break") + F.col("_local_breaks")).cast("long"),
        )
        drop += ["_local_break", "_local_breaks", "_first_break", "_breaks_before"]
    return out.drop(*drop)


def sorted_chunks(
    df: DataFrame, keys: Sequence[str], item: Column, sort_key: str = BUCKET
) -> DataFrame:
    """Per (keys, bucket), the sorted list of ``item`` structs, named ``_items``.

    Sorting happens inside each bucket, so no task sorts a whole hot key.
    """
    return df.groupBy(*keys, sort_key).agg(F.sort_array(F.collect_list(item)).alias("_items"))


def concat_chunks(chunks: DataFrame, keys: Sequence[str], out: str, sort_key: str = BUCKET) -> DataFrame:
    """Concatenate per-bucket sorted lists in bucket order into one list per key."""
    ordered = F.sort_array(F.collect_list(F.struct(F.col(sort_key).alias("k"), F.col("_items").alias("v"))))
    return chunks.groupBy(*keys).agg(F.flatten(F.transform(ordered, lambda c: c["v"])).alias(out))
