"""Streaming sessions of the feed, emitted once they can no longer grow.

Only on-time plays build sessions: a play whose message arrived more than
``max_delay_ms`` after it was played is late and is routed to a late-play
table instead.  That rule gives an exact closing test.  The sender decides the
feed partition, so a listener's plays come through one partition, whose *arrival
clock* is the latest arrival time seen in it (every partition delivers in arrival
order, which for a file source means that a partition's files become visible in
the order its messages arrived: the source takes files by modification time).
Plays without a listener can come from any sender and wait for the slowest
partition.  Any on-time play not seen yet arrives after the clock, so it was
played after ``clock - max_delay_ms``.  A session whose last play is before
``clock - max_delay_ms - max_gap_ms`` can therefore gain no play: it is
closed and emitted.

The state of an open session is a row with its bounds for each feed partition it
was heard through.  Its plays stay where they landed and are read once, when the
session closes; the time of the closing sessions limits what is read, and plays of
the closing batch itself are taken from the batch.  A listener who never pauses
costs a batch one row, however long the session is.

The clock is only safe over whole landing micro-batches: the files one batch
lands become visible one by one, so a second stream reading them could see a
later day's file before an earlier one.  Sessionisation therefore runs in the
landing stream itself, on the messages each micro-batch lands.

Per micro-batch, with batch-id-keyed outputs so a replay is harmless:

* ``late``   late plays of this batch;
* ``parts``  bounds of the sessions that this batch closed or left open (the state);
* ``closed`` sessions closed in this batch;
* ``clocks`` latest arrival per feed partition (the state);
* ``top_closed`` the ``n`` longest closed sessions so far (the state).

:func:`current_board` ranks those and the open sessions as they stand.
When the stream ends, the open sessions are final too:
:func:`final_sessions` adds them to the closed ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.lines import millis_between, utc_date
from encore.operators.sessions import (
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_MAX_GAP_MS,
    assign_sessions,
    longest_sessions,
    number_pieces,
    sessions_within,
)
from encore.streaming import batch_outputs
from encore.streaming.feed import DEFAULT_MAX_DELAY_MS, land_feed, late_plays, read_landed

FEED_SESSION_COLUMNS = ["user_id", "session_start", "session_end", "duration_ms", "n_plays", "playlist"]

PART_COLUMNS = ["user_id", "feed_partition", "session_start", "session_end"]

PARTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("session_no", T.LongType()),
        T.StructField("is_final", T.BooleanType()),
        T.StructField("is_open", T.BooleanType()),
    ]
)

CLOCK_SCHEMA = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("last_received_at", T.TimestampType()),
    ]
)

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("n_plays", T.LongType()),
        T.StructField("playlist", T.ArrayType(T.StringType())),
    ]
)

LATE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("delay_ms", T.LongType()),
    ]
)


def _state(spark: SparkSession, root: str, batch_id: int):
    """Open sessions, partition clocks and closed top sessions left by the previous batch."""
    prev = batch_outputs.latest(spark, root, before=batch_id)
    tables = (("parts", PARTS_SCHEMA), ("clocks", CLOCK_SCHEMA), ("top_closed", SESSION_SCHEMA))
    if prev is None:
        return tuple(spark.createDataFrame([], schema) for _, schema in tables)
    return tuple(spark.read.schema(schema).parquet(prev.table(name)) for name, schema in tables)


def _on_time(plays: DataFrame, max_delay_ms: int) -> DataFrame:
    delay_us = F.unix_micros("received_at") - F.unix_micros("played_at")
    return plays.where(F.col("played_at").isNotNull() & (delay_us <= F.lit(max_delay_ms * 1000)))


def _whole(parts: DataFrame) -> DataFrame:
    """One row of bounds per session from its rows per feed partition."""
    return parts.groupBy("user_id", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.max("is_final").alias("is_final"),
    )


def _with_playlists(
    bounds: DataFrame, parts: DataFrame, plays: DataFrame, max_delay_ms: int, bucket_seconds: int
) -> DataFrame:
    """Sessions of ``bounds`` with their playlists from ``plays``.

    ``parts`` are the rows that ``bounds`` were grouped from, or ``bounds`` again; their time limits the plays read.
    """
    first, last = parts.agg(F.min(F.unix_micros("session_start")), F.max(F.unix_micros("session_end"))).first()
    if first is None:
        return bounds.sparkSession.createDataFrame([], SESSION_SCHEMA)
    plays = plays.where(
        F.col("played_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))
        & (F.col("received_date") <= utc_date(F.timestamp_micros(F.lit(last + max_delay_ms * 1000))))
    )
    return sessions_within(bounds, _on_time(plays, max_delay_ms), bucket_seconds).select(*FEED_SESSION_COLUMNS)


def session_step(
    landed_path: str,
    out_root: str,
    *,
    max_gap_ms: int = DEFAULT_MAX_GAP_MS,
    max_delay_ms: int = DEFAULT_MAX_DELAY_MS,
    n: int = 10,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch sessionisation of the plays landed in ``landed_path``, into ``out_root``."""

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parts, clocks, top_closed = _state(session, out_root, batch_id)
        clocks = (
            clocks.unionByName(
                batch.groupBy("feed_partition").agg(F.max("received_at").alias("last_received_at"))
            )
            .groupBy("feed_partition")
            .agg(F.max("last_received_at").alias("last_received_at"))
        )
        attempt = batch_outputs.new_attempt(out_root, batch_id)
        batch_outputs.write(attempt, "late", late_plays(batch, max_delay_ms))
        batch_outputs.write(attempt, "clocks", clocks)
        clocks = session.read.schema(CLOCK_SCHEMA).parquet(attempt.table("clocks"))
        slowest_ms = clocks.agg(F.min(F.unix_millis("last_received_at"))).first()[0]

        new = (
            assign_sessions(_on_time(batch, max_delay_ms), max_gap_ms, bucket_seconds)
            .groupBy("user_id", "session_no", "feed_partition")
            .agg(F.min("played_at").alias("session_start"), F.max("played_at").alias("session_end"))
        )
        numbered = number_pieces(parts.where("is_open").select(*PART_COLUMNS).unionByName(new.select(*PART_COLUMNS)), max_gap_ms)
        clock_ms = F.when(F.col("user_id") == "", F.lit(slowest_ms)).otherwise(F.unix_millis("last_received_at"))
        can_grow = clock_ms - F.unix_millis("session_end") <= F.lit(max_gap_ms + max_delay_ms)
        first_open = F.min(F.when(can_grow, F.col("session_no"))).over(Window.partitionBy("user_id"))
        settled = (
            numbered.join(F.broadcast(clocks), "feed_partition")  # one row per feed partition
            .withColumn("is_open", F.coalesce(F.col("session_no") >= first_open, F.lit(False)))
            .groupBy("user_id", "feed_partition", "session_no", "is_final", "is_open")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"))
        )
        batch_outputs.write(attempt, "parts", settled.select(*PARTS_SCHEMA.fieldNames()))
        settled = session.read.schema(PARTS_SCHEMA).parquet(attempt.table("parts"))
        ended = settled.where(~F.col("is_open"))
        plays = batch
        if batch_id > 0:  # earlier batches landed plays of these sessions too
            plays = read_landed(session, landed_path).where(F.col("landing_batch") < F.lit(batch_id)).unionByName(batch)
        batch_outputs.write(attempt, "closed", _with_playlists(_whole(ended), ended, plays, max_delay_ms, bucket_seconds))
        closed = session.read.schema(SESSION_SCHEMA).parquet(attempt.table("closed"))
        batch_outputs.write(attempt, "top_closed", longest_sessions(top_closed.unionByName(closed), n))
        batch_outputs.commit(session, attempt)

    return step


def run_feed_sessions(
    spark: SparkSession,
    source: str,
    landed_path: str,
    out_root: str,
    checkpoint: str,
    *,
    max_gap_ms: int = DEFAULT_MAX_GAP_MS,
    max_delay_ms: int = DEFAULT_MAX_DELAY_MS,
    n: int = 10,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Land the feed at ``source`` and sessionise it into ``out_root``; returns the streaming query."""
    step = session_step(
        landed_path, out_root, max_gap_ms=max_gap_ms, max_delay_ms=max_delay_ms, n=n, bucket_seconds=bucket_seconds
    )
    return land_feed(
        spark,
        source,
        landed_path,
        checkpoint,
        max_files_per_trigger=max_files_per_trigger,
        on_landed=step,
        available_now=available_now,
    )


def open_bounds(spark: SparkSession, out_root: str) -> DataFrame:
    """Bounds of the sessions that later plays could still change, one row each."""
    return _whole(batch_outputs.read_latest(spark, out_root, "parts", PARTS_SCHEMA).where("is_open"))


def _open_sessions(
    spark: SparkSession, landed_path: str, out_root: str, bounds: DataFrame, max_delay_ms: int, bucket_seconds: int
) -> DataFrame:
    last = batch_outputs.latest(spark, out_root)
    if last is None:
        return spark.createDataFrame([], SESSION_SCHEMA)
    plays = read_landed(spark, landed_path).where(F.col("landing_batch") <= F.lit(last.batch_id))
    return _with_playlists(bounds, bounds, plays, max_delay_ms, bucket_seconds)


def final_sessions(
    spark: SparkSession,
    landed_path: str,
    out_root: str,
    *,
    max_delay_ms: int = DEFAULT_MAX_DELAY_MS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Every session once the stream has ended: all closed ones plus those still open."""
    closed = batch_outputs.read_all(spark, out_root, "closed", SESSION_SCHEMA)
    bounds = open_bounds(spark, out_root)
    return closed.unionByName(_open_sessions(spark, landed_path, out_root, bounds, max_delay_ms, bucket_seconds))


def current_board(
    spark: SparkSession,
    landed_path: str,
    out_root: str,
    n: int = 10,
    *,
    max_delay_ms: int = DEFAULT_MAX_DELAY_MS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The ``n`` longest sessions so far, open ones as they stand; ``n`` is at most that of the stream.

    Playlists of open sessions are built only for those long enough to matter.
    """
    closed = batch_outputs.read_latest(spark, out_root, "top_closed", SESSION_SCHEMA)
    bounds = open_bounds(spark, out_root).withColumn("duration_ms", millis_between("session_end", "session_start"))
    longest = longest_sessions(bounds, n).drop("duration_ms")
    standing = _open_sessions(spark, landed_path, out_root, longest, max_delay_ms, bucket_seconds)
    return longest_sessions(closed.unionByName(standing), n)


def routed_late_plays(spark: SparkSession, out_root: str) -> DataFrame:
    """Late plays routed away from sessionisation, over all committed batches."""
    return batch_outputs.read_all(spark, out_root, "late", LATE_SCHEMA)
