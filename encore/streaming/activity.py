"""What every listener of the feed did so far, kept current by the stream.

Each micro-batch appends one small row of changes per listener that it brought
something for: messages, on-time and late plays, and sessions that can no longer
grow.  The current table is the sum of all changes plus the sessions still open.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.sessions import DEFAULT_MAX_GAP_MS
from encore.streaming import batch_outputs
from encore.streaming.feed import DEFAULT_MAX_DELAY_MS, land_feed
from encore.streaming.sessions import SESSION_SCHEMA, open_bounds, session_step

COUNTS = ["messages", "on_time_plays", "late_plays", "sessions"]
CHANGES_SCHEMA = "user_id string, messages bigint, on_time_plays bigint, late_plays bigint, sessions bigint"


def _total(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(*[F.sum(name).alias(name) for name in COUNTS])


def _only_sessions(sessions: DataFrame) -> DataFrame:
    """Changes that count one session for each row of ``sessions``."""
    none = F.lit(0).cast("long")
    return sessions.select("user_id", *[none.alias(name) for name in COUNTS[:-1]], F.lit(1).cast("long").alias("sessions"))


def activity_step(
    landed_path: str,
    out_root: str,
    sessions_root: str,
    *,
    max_gap_ms: int = DEFAULT_MAX_GAP_MS,
    max_delay_ms: int = DEFAULT_MAX_DELAY_MS,
) -> Callable[[DataFrame, int], None]:
    """Per micro-batch: build sessions into ``sessions_root``, then append the changes to ``out_root``."""
    sessionise = session_step(landed_path, sessions_root, max_gap_ms=max_gap_ms, max_delay_ms=max_delay_ms)

    def step(batch: DataFrame, batch_id: int) -> None:
        sessionise(batch, batch_id)
        spark = batch.sparkSession
        built = batch_outputs.latest(spark, sessions_root, before=batch_id + 1)
        closed = spark.read.schema(SESSION_SCHEMA).parquet(built.table("closed"))
        late = F.unix_micros("received_at") - F.unix_micros("played_at") > F.lit(max_delay_ms * 1000)
        messages = batch.select(
            "user_id",
            F.lit(1).cast("long").alias("messages"),
            F.coalesce((~late).cast("long"), F.lit(0)).alias("on_time_plays"),
            F.coalesce(late.cast("long"), F.lit(0)).alias("late_plays"),
            F.lit(0).cast("long").alias("sessions"),
        )
        attempt = batch_outputs.new_attempt(out_root, batch_id)
        batch_outputs.write(attempt, "changes", _total(messages.unionByName(_only_sessions(closed))))
        batch_outputs.commit(spark, attempt)

    return step


def run_listener_activity(
    spark: SparkSession,
    source: str,
    landed_path: str,
    out_root: str,
    sessions_root: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Land the feed at ``source`` and keep the activity under ``out_root`` current; returns the streaming query."""
    return land_feed(
        spark,
        source,
        landed_path,
        checkpoint,
        max_files_per_trigger=max_files_per_trigger,
        on_landed=activity_step(landed_path, out_root, sessions_root),
        available_now=available_now,
    )


def listener_activity(spark: SparkSession, out_root: str, sessions_root: str) -> DataFrame:
    """One row per listener so far: ``user_id, messages, on_time_plays, late_plays, sessions``."""
    changes = batch_outputs.read_all(spark, out_root, "changes", CHANGES_SCHEMA)
    return _total(changes.unionByName(_only_sessions(open_bounds(spark, sessions_root))))
