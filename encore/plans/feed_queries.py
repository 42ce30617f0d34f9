"""Named queries over the play message feed (``play_feed``).

The feed is read as a stream.  Each query lands the feed once per message
(:func:`encore.streaming.feed.land_feed`), runs its own stream over the landed
plays until the available input is consumed, and returns the final result.
Streams keep their progress in checkpoints inside the run folder, so running a
job again with the same folder resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.audits import out_of_order_plays
from encore.operators.songs import top_songs
from encore.plans.workspace import run_folder
from encore.sources.tables import feed_source_pattern, read_play_feed
from encore.streaming import activity, batch_outputs, trending
from encore.streaming import feed as feed_streams
from encore.streaming import sessions as feed_sessions_stream
from encore.streaming.feed import INGEST_COLUMNS

# Arrival-time ranges (seconds) that split a listener's messages for ordered scans.
ARRIVAL_BUCKET_SECONDS = 3_600


def _land(spark: SparkSession, folder: str, job: str) -> tuple[str, str]:
    root = run_folder(spark, job)
    landed = f"{root}/plays"
    feed_streams.land_feed(spark, feed_source_pattern(folder), landed, f"{root}/_checkpoints/plays")
    return root, landed


def feed_plays_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The feed landed as a typed plays table, one row per message."""
    _, landed = _land(spark, folder, "feed_plays_ingest")
    return feed_streams.read_landed(spark, landed).select(*INGEST_COLUMNS)


def _snapshot_schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def feed_song_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Play counts of every song over the feed, one play per message."""
    root, landed = _land(spark, folder, "feed_song_play_counts")
    feed_streams.run_song_counts(spark, landed, f"{root}/counts", f"{root}/_checkpoints/counts")
    schema = _snapshot_schema(("artist_name", T.StringType()), ("track_name", T.StringType()), ("play_count", T.LongType()))
    return batch_outputs.read_latest(spark, f"{root}/counts", "result", schema)


def feed_popular_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The current top 100 songs of the feed."""
    root, landed = _land(spark, folder, "feed_popular_songs")
    feed_streams.run_popular_songs(spark, landed, f"{root}/top", f"{root}/_checkpoints/top")
    schema = _snapshot_schema(("artist_name", T.StringType()), ("track_name", T.StringType()), ("play_count", T.LongType()))
    return top_songs(batch_outputs.read_latest(spark, f"{root}/top", "result", schema), 100)


def feed_distinct_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles per listener over the feed, each message counted once."""
    root, landed = _land(spark, folder, "feed_distinct_songs")
    feed_streams.run_distinct_songs(spark, landed, f"{root}/distinct", f"{root}/_checkpoints/distinct")
    schema = _snapshot_schema(("user_id", T.StringType()), ("distinct_songs", T.LongType()))
    return batch_outputs.read_latest(spark, f"{root}/distinct", "result", schema)


def feed_approx_distinct_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct titles per listener over the feed, with bounded state."""
    root, landed = _land(spark, folder, "feed_approx_distinct_songs")
    feed_streams.run_approx_distinct_songs(spark, landed, f"{root}/approx", f"{root}/_checkpoints/approx")
    schema = _snapshot_schema(("user_id", T.StringType()), ("est_distinct_songs", T.DoubleType()))
    return batch_outputs.read_latest(spark, f"{root}/approx", "result", schema)


def feed_late_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of plays that arrived more than six hours after they were played."""
    root, landed = _land(spark, folder, "feed_late_plays")
    table = f"{root}/late"
    feed_streams.run_quarantine(spark, landed, table, f"{root}/_checkpoints/late", feed_streams.late_plays)
    return spark.read.parquet(table)


def feed_malformed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of messages whose line is malformed or whose time is unusable."""
    root, landed = _land(spark, folder, "feed_malformed_quarantine")
    table = f"{root}/malformed"
    feed_streams.run_quarantine(
        spark, landed, table, f"{root}/_checkpoints/malformed", feed_streams.malformed_messages
    )
    return spark.read.parquet(table)


def feed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of the feed's on-time plays (20-minute gap), final ones included."""
    root = run_folder(spark, "feed_sessions")
    out = f"{root}/sessions"
    feed_sessions_stream.run_feed_sessions(
        spark, feed_source_pattern(folder), f"{root}/plays", out, f"{root}/_checkpoints/sessions"
    )
    return feed_sessions_stream.final_sessions(spark, f"{root}/plays", out)


def feed_longest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 longest sessions of the feed, as last published."""
    root = run_folder(spark, "feed_longest_sessions")
    out = f"{root}/sessions"
    feed_sessions_stream.run_feed_sessions(
        spark, feed_source_pattern(folder), f"{root}/plays", out, f"{root}/_checkpoints/sessions"
    )
    return feed_sessions_stream.current_board(spark, f"{root}/plays", out).select(
        "user_id", "session_start", "session_end", "duration_ms", "playlist"
    )


def feed_listener_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener of the feed: messages, on-time plays, late plays and sessions so far."""
    root = run_folder(spark, "feed_listener_activity")
    out, sessions = f"{root}/activity", f"{root}/sessions"
    activity.run_listener_activity(
        spark, feed_source_pattern(folder), f"{root}/plays", out, sessions, f"{root}/_checkpoints/activity"
    )
    return activity.listener_activity(spark, out, sessions)


def feed_trending_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 songs most played lately in the feed, older plays fading with a half-life of one day."""
    root = run_folder(spark, "feed_trending_songs")
    out = f"{root}/trending"
    trending.run_trending_songs(spark, feed_source_pattern(folder), f"{root}/plays", out, f"{root}/_checkpoints/trending")
    return trending.trending_songs(spark, out)


def feed_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the feed delivered more than once, with their copies and positions."""
    feed = read_play_feed(spark, folder)
    return (
        feed.groupBy("message_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("feed_partition", "feed_offset").alias("positions"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
    )


def feed_out_of_order_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that arrived after a later play of the same listener."""
    _, landed = _land(spark, folder, "feed_out_of_order_plays")
    plays = feed_streams.read_landed(spark, landed)
    bucket = F.floor(F.unix_seconds("received_at") / F.lit(ARRIVAL_BUCKET_SECONDS)).cast("long")
    return out_of_order_plays(plays, ["message_id"], bucket, ["received_at", "feed_partition", "feed_offset"])
