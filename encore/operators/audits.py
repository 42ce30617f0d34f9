"""Data-quality audits over raw lines and parsed plays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.lines import millis_between
from encore.operators.ordered import ordered_scan


def duplicate_lines(lines: DataFrame, value: str = "value", source: str = "log_file") -> DataFrame:
    """Line texts that occur in two or more rows, with copies and distinct files.

    Compared byte for byte, nothing trimmed; empty and tabs-only lines are
    lines like any other.  Both counts aggregate partially, so the very common
    empty line costs one partial row per task.
    """
    return (
        lines.groupBy(value)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(source).alias("files"))
        .where(F.col("copies") >= 2)
    )


def out_of_order_plays(
    plays: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    arrival_order: Sequence[str],
) -> DataFrame:
    """Plays whose time is earlier than the same listener's previous play in arrival order.

    ``bucket`` must not decrease along ``arrival_order`` (an export file, an
    hour of arrival).  Adds ``prev_played_at`` and ``gap_ms`` (negative).
    Equal times are not out of order.
    """
    scanned = ordered_scan(
        plays.where(F.col("played_at").isNotNull()),
        ["user_id"],
        bucket,
        arrival_order,
        "played_at",
        position="_arrival_no",
        previous="prev_played_at",
    )
    return (
        scanned.where(F.col("played_at") < F.col("prev_played_at"))
        .withColumn("gap_ms", millis_between("played_at", "prev_played_at"))
        .select(*keys, "user_id", "played_at", "prev_played_at", "gap_ms")
    )


def per_file_summary(plays: DataFrame, source: str = "log_file") -> DataFrame:
    """Per export file: lines, invalid lines, lines with unusable times, listeners."""
    return plays.groupBy(source).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((~F.col("is_valid")).cast("long")).alias("n_invalid"),
        F.sum(F.col("played_at").isNull().cast("long")).alias("n_bad_time"),
        F.count_distinct("user_id").alias("n_users"),
    )


def bad_time_lines(lines_with_time: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Lines whose time is missing or unparseable (the lines a strict session job rejects)."""
    return lines_with_time.where(F.col("played_at").isNull()).select(*keys, "user_id", "time_text")
