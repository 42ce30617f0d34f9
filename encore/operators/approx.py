"""Approximate answers with mergeable sketches, for logs too large to count exactly.

Each sketch is built on every task and merged, so the state per group is
bounded whatever the data size:

* distinct counts use HyperLogLog sketches that stay small and nearly exact for
  small groups; adding a value twice never changes a sketch, so repeated lines
  do not move an estimate;
* the song chart uses a frequent-items sketch (``approx_top_k``);
* session-length quantiles use Greenwald-Khanna (``percentile_approx``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.lines import TAB

# Logarithm of the number of registers of a full distinct-count sketch (about
# 1% relative standard deviation).
DISTINCT_LOG_SIZE = 14

# Songs are dealt by hash to this many frequent-items sketches, so no task merges
# those of all songs; each tracks far more songs than a chart has, so that counts
# near the cut stay within a small fraction of the total.
TOP_K_PARTS = 64
TOP_K_TRACKED = 10_000

# Accuracy of the quantile sketch: rank error about 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def estimated_distinct(column: str) -> Column:
    """Estimated number of distinct non-null texts, the empty text included."""
    # The sketch leaves out empty texts, so every text gets a character in front.
    marked = F.concat(F.lit("="), F.col(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(marked, DISTINCT_LOG_SIZE)).cast("double")


def approx_distinct(plays: DataFrame, keys: Sequence[str], counted: str, out: str) -> DataFrame:
    """Estimated number of distinct ``counted`` values per ``keys``."""
    return plays.groupBy(*keys).agg(estimated_distinct(counted).alias(out))


def approx_top_songs(plays: DataFrame, n: int = 100) -> DataFrame:
    """Approximate top ``n`` (artist, title) pairs with estimated play counts.

    Artist and title never contain a tab (lines are split on tabs), so the pair
    travels through the sketch as one tab-joined string.
    """
    key = F.concat_ws(TAB, "artist_name", "track_name")
    top = (
        plays.select(key.alias("_song"))
        .groupBy(F.pmod(F.xxhash64("_song"), F.lit(TOP_K_PARTS)).alias("_part"))
        .agg(F.expr(f"approx_top_k(_song, {int(n)}, {TOP_K_TRACKED})").alias("_top"))
    )
    return (
        top.select(F.explode("_top").alias("_e"))
        .select(
            F.split(F.col("_e.item"), TAB, 2).alias("_pair"),
            F.col("_e.count").cast("double").alias("est_count"),
        )
        .select(
            F.col("_pair")[0].alias("artist_name"),
            F.col("_pair")[1].alias("track_name"),
            "est_count",
        )
        .orderBy(F.col("est_count").desc(), "artist_name", "track_name")
        .limit(n)
    )


def approx_quantiles(rows: DataFrame, column: str, quantiles: Sequence[float]) -> DataFrame:
    """One row ``(q, column)`` per quantile, each value taken from the data."""
    qs = [float(q) for q in quantiles]
    est = rows.agg(
        F.percentile_approx(column, qs, QUANTILE_ACCURACY).alias("_values")
    )
    return est.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias(column))
        )
    ).select(F.col("q").cast("double"), F.col(column).cast("long"))
