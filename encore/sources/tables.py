"""Readers for the three play tables, with fixed schemas.

* ``play_log``  raw lines of exported log files: ``log_file, line_no, value``.
* ``play_feed`` the same lines delivered through a partitioned message feed:
  ``message_id, feed_partition, feed_offset, received_at, value``.
* ``listens``   plays already typed by a client application.

Schemas are declared, never inferred, so a scan reads only the columns a plan
needs and a missing column fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PLAY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

PLAY_FEED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

LISTENS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
    ]
)

SCHEMAS = {"play_log": PLAY_LOG_SCHEMA, "play_feed": PLAY_FEED_SCHEMA, "listens": LISTENS_SCHEMA}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the play tables from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_play_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "play_log")


def read_play_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "play_feed")


def read_listens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listens")


def feed_source_pattern(folder: str) -> str:
    """A path pattern that a file stream source can watch for feed files.

    A file stream source needs a directory or a glob; the glob also picks up
    further ``play_feed*.parquet`` files dropped next to the first one.
    """
    return f"{folder.rstrip('/')}/play_feed*.parquet"
