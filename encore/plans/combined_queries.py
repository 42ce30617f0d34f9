"""Named queries over all three play sources together.

Plays are every raw log line (line rules), each distinct feed message once
(its first copy, line rules) and every typed listens row (listens rules).
The three sources are unioned column by column before a single aggregation,
so the union adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.ingest import listens_plays, parse_play_lines
from encore.operators.reconcile import DEFAULT_MAX_SKEW_MS
from encore.operators.songs import song_play_counts
from encore.plans import jobs
from encore.plans.workspace import run_folder
from encore.sources.tables import read_listens, read_play_feed, read_play_log
from encore.streaming.feed import first_copies

PLAY = ["user_id", "played_at", "artist_name", "track_name", "is_valid"]


def all_source_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Every play from the log, the feed and the listens, with its ``source``."""
    log = parse_play_lines(read_play_log(spark, folder)).select(*PLAY, F.lit("log").alias("source"))
    feed = parse_play_lines(first_copies(read_play_feed(spark, folder))).select(*PLAY, F.lit("feed").alias("source"))
    typed = listens_plays(read_listens(spark, folder)).select(*PLAY, F.lit("listens").alias("source"))
    return log.unionByName(feed).unionByName(typed)


def all_sources_distinct_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles per listener across all sources."""
    return all_source_plays(spark, folder).groupBy("user_id").agg(
        F.count_distinct("track_name").alias("distinct_songs")
    )


def all_sources_song_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of every (artist, title) across all sources."""
    return song_play_counts(all_source_plays(spark, folder))


def reconciled_plays(spark: SparkSession, folder: str, max_skew_ms: int = DEFAULT_MAX_SKEW_MS) -> DataFrame:
    """Whole job: one play history in which a play that several sources report stands once."""
    path = f"{run_folder(spark, 'reconciled_plays')}/plays"
    return jobs.reconciled_plays_job(all_source_plays(spark, folder), path, max_skew_ms)
