"""The songs played most lately in the feed, older plays fading, kept current by the stream.

A play's weight halves with every half-life since it was received.  All weights
fade alike, so the plays of one half-life are added up as of its beginning, their
anchor, and faded to any later moment by one factor.

Each micro-batch appends the sums of the songs it brought plays of.  Every
``MERGED_EVERY`` batches the sums so far are merged to one row per song, so
neither reading nor writing grows with the length of the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.streaming import batch_outputs
from encore.streaming.feed import DEFAULT_MAX_DELAY_MS, land_feed

DEFAULT_HALF_LIFE_MS = 86_400_000
MERGED_EVERY = 20

SONG = ["artist_name", "track_name"]
#: Sum of weights as of ``anchor``, and when the last play was received, in microseconds since 1970.
WEIGHTS_SCHEMA = "artist_name string, track_name string, anchor bigint, weight double, last bigint"
TOP_SCHEMA = "artist_name string, track_name string, trend_score double"


def _faded(until: Column, half_life: int) -> Column:
    return F.sum(F.col("weight") * F.pow(F.lit(2.0), (F.col("anchor") - until) / half_life))


def song_weights(plays: DataFrame, half_life_ms: int, max_delay_ms: int) -> DataFrame:
    """Weights of the valid plays that were received in time, by song and half-life."""
    half_life, at = half_life_ms * 1000, F.unix_micros("received_at")
    in_time = at - F.unix_micros("played_at") <= max_delay_ms * 1000
    return (
        plays.where(F.col("is_valid") & in_time)
        .select(*SONG, at.alias("at"), (at - F.pmod(at, F.lit(half_life))).alias("anchor"))
        .groupBy(*SONG, "anchor")
        .agg(F.sum(F.pow(F.lit(2.0), (F.col("at") - F.col("anchor")) / half_life)).alias("weight"), F.max("at").alias("last"))
    )


def _merged(weights: DataFrame, half_life: int) -> DataFrame:
    """One row per song, all as of the latest anchor."""
    latest = weights.select(F.max("anchor")).scalar()
    merged = weights.groupBy(*SONG).agg(_faded(latest, half_life).alias("weight"), F.max("last").alias("last"))
    return merged.select(*SONG, latest.alias("anchor"), "weight", "last")


def _top(weights: DataFrame, n: int, half_life: int) -> DataFrame:
    """The ``n`` highest scores at the time of the last play; ties go to the smaller artist, then title."""
    now = weights.select(F.max("last")).scalar()
    scores = weights.groupBy(*SONG).agg(_faded(now, half_life).alias("trend_score"))
    return scores.orderBy(F.desc("trend_score"), *SONG).limit(n)


def trending_step(
    out_root: str, n: int, half_life_ms: int = DEFAULT_HALF_LIFE_MS, max_delay_ms: int = DEFAULT_MAX_DELAY_MS
) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: append its weights to ``out_root`` and publish the current top ``n`` songs there."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = batch_outputs.committed(spark, out_root, before=batch_id)
        merges = [i for i, attempt in enumerate(earlier) if attempt.batch_id % MERGED_EVERY == 0]
        recent = earlier[merges[-1] :] if merges else earlier
        attempt = batch_outputs.new_attempt(out_root, batch_id)
        batch_outputs.write(attempt, "weights", song_weights(batch, half_life_ms, max_delay_ms))
        paths = [a.table("merged" if a.batch_id % MERGED_EVERY == 0 else "weights") for a in recent]
        weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(*paths, attempt.table("weights"))
        if batch_id % MERGED_EVERY == 0:
            batch_outputs.write(attempt, "merged", _merged(weights, half_life_ms * 1000))
        batch_outputs.write(attempt, "top", _top(weights, n, half_life_ms * 1000))
        batch_outputs.commit(spark, attempt)

    return step


def run_trending_songs(
    spark: SparkSession,
    source: str,
    landed_path: str,
    out_root: str,
    checkpoint: str,
    n: int = 100,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Land the feed at ``source`` and keep the top ``n`` songs under ``out_root`` current; returns the streaming query."""
    return land_feed(
        spark,
        source,
        landed_path,
        checkpoint,
        max_files_per_trigger=max_files_per_trigger,
        on_landed=trending_step(out_root, n),
        available_now=available_now,
    )


def trending_songs(spark: SparkSession, out_root: str) -> DataFrame:
    """The songs as last published: ``artist_name, track_name, trend_score``, highest first."""
    top = batch_outputs.read_latest(spark, out_root, "top", TOP_SCHEMA)
    return top.orderBy(F.desc("trend_score"), *SONG)
