"""Streaming ingest of the play message feed, and the streams built on it.

Feed rules: delivery is at least once.  A sender retry repeats a message id
(and its line) at a later offset and time; a consumer replay repeats a whole
row.  A message is one ``message_id``; its *first copy* is the one with the
smallest offset, which is also the earliest received.  The line is parsed by
the log's line rules.

:func:`land_feed` lands every message exactly once in a plays table:

* within a micro-batch, copies of a message collapse to the first copy (a
  grouped ``min_by``, so the choice does not depend on row order);
* across micro-batches, messages already in the table are left out with an
  anti-join on ``message_id``.  Only landed ids inside the batch's own id
  range can match, and landed files are sorted by id, so Parquet row-group
  statistics skip the rest of the history (fully so when ids grow with
  arrival, as sender-assigned ids usually do; the check stays exact either
  way).  The table is partitioned by the day a message was received;
* every landed row carries the id of the micro-batch that landed it, so a
  replayed micro-batch tells its own earlier rows from older ones: it writes
  only what its first attempt did not, and still knows which messages are
  its own;
* the stream's checkpoint records which source files were consumed, so stops
  and restarts neither lose nor repeat a message.

Work that must see whole micro-batches (sessions close by an arrival clock)
runs inside the landing step through ``on_landed``.  The other streams read
the landed table as a stream, so they see each message once by construction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.lines import utc_date
from encore.operators.approx import estimated_distinct
from encore.operators.ingest import parse_play_lines
from encore.operators.songs import top_songs
from encore.sources.files import path_exists
from encore.sources.tables import PLAY_FEED_SCHEMA
from encore.streaming import batch_outputs

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("n_fields", T.IntegerType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("received_date", T.DateType()),
        T.StructField("landing_batch", T.LongType()),
    ]
)

INGEST_COLUMNS = [
    "message_id",
    "feed_partition",
    "feed_offset",
    "received_at",
    "user_id",
    "played_at",
    "artist_name",
    "track_name",
    "is_valid",
]

# A play counts as late when it arrives more than six hours after it was played.
DEFAULT_MAX_DELAY_MS = 21_600_000


def first_copies(feed: DataFrame) -> DataFrame:
    """One row per ``message_id``: its first copy (smallest offset, earliest arrival)."""
    first = F.min_by(
        F.struct("feed_partition", "feed_offset", "received_at", "value"),
        F.struct("feed_offset", "received_at", "feed_partition"),
    )
    return feed.groupBy("message_id").agg(first.alias("_first")).select("message_id", "_first.*")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message's line; the line and its field count are kept."""
    return parse_play_lines(messages, keep_value=True).withColumn(
        "received_date", utc_date("received_at")
    )


# A file source ignores files that are older than its newest one by more than this.
# Backfills and copies that keep their file times bring such files, and all of them count.
OLDEST_FILE = "36500d"


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a stream over Parquet files at ``source`` (folder or glob)."""
    reader = spark.readStream.schema(PLAY_FEED_SCHEMA).option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_landed_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed plays table as a stream: each message exactly once."""
    reader = spark.readStream.schema(LANDED_SCHEMA).option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path)


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path)


STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _keep_state_off_heap(spark: SparkSession) -> None:
    """Use the RocksDB state store unless the session already chose a provider.

    Exact distinct counts keep every (listener, title) pair as state; RocksDB
    holds it on local disk with a small cache instead of in executor memory.
    A stream keeps the provider it started with, so this only matters for new
    checkpoints.
    """
    if spark.conf.get(STATE_STORE_PROVIDER, None) is None:
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def land_feed(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    on_landed: Callable[[DataFrame, int], None] | None = None,
    available_now: bool = True,
):
    """Land the feed at ``source`` as a typed plays table, one row per message.

    ``on_landed(plays, batch_id)``, when given, receives the messages each
    micro-batch lands (the same rows again if the batch is replayed) after
    they are written.  Runs until the files present are consumed
    (``available_now``) or keeps running.  Returns the streaming query.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        firsts = first_copies(batch)
        own = lowest = None
        if path_exists(session, table_path):
            lowest, highest = batch.agg(F.min("message_id"), F.max("message_id")).first()
        if lowest is not None:
            landed = (
                read_landed(session, table_path)
                .select("message_id", "landing_batch")
                .where(F.col("message_id").between(lowest, highest))
            )
            earlier = landed.where(F.col("landing_batch") < F.lit(batch_id)).select("message_id")
            firsts = firsts.join(earlier, "message_id", "left_anti")
            own = landed.where(F.col("landing_batch") == F.lit(batch_id)).select("message_id")
        mine = parse_messages(firsts).select("*", F.lit(batch_id).cast("long").alias("landing_batch"))
        if on_landed is not None:
            # The follow-up step runs several actions over this batch's messages;
            # keep them once instead of re-reading the batch for each action.
            mine = mine.persist()
        new = mine if own is None else mine.join(own, "message_id", "left_anti")
        (
            new.sortWithinPartitions("received_date", "message_id")
            .write.mode("append")
            .partitionBy("received_date")
            .parquet(table_path)
        )
        if on_landed is not None:
            on_landed(mine, batch_id)
            mine.unpersist()

    stream = read_feed_stream(spark, source, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(land), checkpoint, available_now)


def _snapshot_sink(root: str, shape=None):
    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = batch_outputs.new_attempt(root, batch_id)
        batch_outputs.write(attempt, "result", shape(batch) if shape else batch)
        batch_outputs.commit(batch.sparkSession, attempt)

    return publish


def run_song_counts(spark: SparkSession, landed_path: str, out_root: str, checkpoint: str, *, available_now: bool = True):
    """Play counts per (artist, title), updated as messages arrive."""
    _keep_state_off_heap(spark)
    counts = read_landed_stream(spark, landed_path).groupBy("artist_name", "track_name").agg(
        F.count(F.lit(1)).alias("play_count")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(out_root))
    return _run(writer, checkpoint, available_now)


def run_popular_songs(
    spark: SparkSession, landed_path: str, out_root: str, checkpoint: str, n: int = 100, *, available_now: bool = True
):
    """The current top ``n`` songs, republished after every micro-batch."""
    _keep_state_off_heap(spark)
    counts = read_landed_stream(spark, landed_path).groupBy("artist_name", "track_name").agg(
        F.count(F.lit(1)).alias("play_count")
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _snapshot_sink(out_root, lambda df: top_songs(df, n))
    )
    return _run(writer, checkpoint, available_now)


def run_distinct_songs(spark: SparkSession, landed_path: str, out_root: str, checkpoint: str, *, available_now: bool = True):
    """Exact distinct titles per listener: (listener, title) pairs are de-duplicated in state."""
    _keep_state_off_heap(spark)
    pairs = read_landed_stream(spark, landed_path).select("user_id", "track_name").dropDuplicates(
        ["user_id", "track_name"]
    )
    counts = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_songs"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(out_root))
    return _run(writer, checkpoint, available_now)


def run_approx_distinct_songs(
    spark: SparkSession, landed_path: str, out_root: str, checkpoint: str, *, available_now: bool = True
):
    """Estimated distinct titles per listener; the state is one small sketch per listener."""
    _keep_state_off_heap(spark)
    est = read_landed_stream(spark, landed_path).groupBy("user_id").agg(
        estimated_distinct("track_name").alias("est_distinct_songs")
    )
    writer = est.writeStream.outputMode("complete").foreachBatch(_snapshot_sink(out_root))
    return _run(writer, checkpoint, available_now)


def late_plays(landed: DataFrame, max_delay_ms: int = DEFAULT_MAX_DELAY_MS) -> DataFrame:
    """Messages received more than ``max_delay_ms`` after they were played."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("played_at")
    return landed.where(F.col("played_at").isNotNull() & (delay_us > F.lit(max_delay_ms * 1000))).select(
        "message_id",
        "user_id",
        "played_at",
        "received_at",
        F.floor(delay_us / F.lit(1000)).cast("long").alias("delay_ms"),
    )


def malformed_messages(landed: DataFrame) -> DataFrame:
    """Messages whose line is malformed (``fields``) or whose time is unusable (``time``)."""
    return landed.where((F.col("n_fields") != 6) | F.col("played_at").isNull()).select(
        "message_id",
        "feed_partition",
        "feed_offset",
        "value",
        "n_fields",
        F.when(F.col("n_fields") != 6, F.lit("fields")).otherwise(F.lit("time")).alias("reason"),
    )


def run_quarantine(
    spark: SparkSession, landed_path: str, table_path: str, checkpoint: str, select, *, available_now: bool = True
):
    """Append the rows ``select`` picks from the landed stream to a quarantine table.

    The file sink records each committed micro-batch in its own log, so the
    table holds every row exactly once across restarts.
    """
    rows = select(read_landed_stream(spark, landed_path))
    writer = rows.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _run(writer, checkpoint, available_now)
