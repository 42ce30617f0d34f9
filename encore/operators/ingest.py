"""Ingest: raw play lines and client-typed listens to one typed ``plays`` shape.

Line rules (raw log and feed): trailing tabs are dropped, the rest is split on
tab; ``n_fields`` counts the pieces and a line is valid when it has exactly six.
The first piece is always the user, even on malformed lines.  Valid lines keep
artist and title as they are; malformed lines are kept, titled and attributed
``Unknown``, because they are still plays.  The second piece is read strictly
as a UTC time; anything else gives a null ``played_at``.

Listens rules (typed table): every row is a play; a row with an empty title is
invalid and becomes (``Unknown``, ``Unknown``).

Every function keeps the caller's other columns, so keys such as
``log_file, line_no`` or ``message_id`` flow through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.lines import (
    FIELD_COUNT,
    UNKNOWN,
    parse_play_time,
    split_fields,
)

PLAY_COLUMNS = [
    "user_id",
    "played_at",
    "artist_id",
    "artist_name",
    "track_id",
    "track_name",
    "n_fields",
    "is_valid",
]


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``fields``: the line split on tabs after dropping trailing tabs."""
    return lines.withColumn("fields", split_fields(value))


def validate_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``n_fields`` and ``is_valid`` (exactly six fields); the time is not checked."""
    fields = split_fields(value)
    n_fields = F.size(fields).cast("int")
    return lines.withColumn("n_fields", n_fields).withColumn(
        "is_valid", F.col("n_fields") == FIELD_COUNT
    )


def with_time_text(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``time_text`` (the second piece, null when absent) and its strict ``played_at``."""
    return lines.withColumn("time_text", F.get(split_fields(value), 1)).withColumn(
        "played_at", parse_play_time("time_text")
    )


def parse_play_lines(lines: DataFrame, value: str = "value", *, keep_value: bool = False) -> DataFrame:
    """Parse every raw line into a typed play with its validity.

    Adds ``user_id, played_at, artist_id, artist_name, track_id, track_name,
    n_fields, is_valid`` and drops the line text unless ``keep_value``.
    """
    fields = "_fields"
    parsed = lines.withColumn(fields, split_fields(value))
    valid = F.size(fields) == FIELD_COUNT

    def piece(i: int):
        return F.get(F.col(fields), i)

    parsed = parsed.select(
        *[c for c in lines.columns if keep_value or c != value],
        piece(0).alias("user_id"),
        parse_play_time(piece(1)).alias("played_at"),
        F.when(valid, piece(2)).alias("artist_id"),
        F.when(valid, piece(3)).otherwise(F.lit(UNKNOWN)).alias("artist_name"),
        F.when(valid, piece(4)).alias("track_id"),
        F.when(valid, piece(5)).otherwise(F.lit(UNKNOWN)).alias("track_name"),
        F.size(fields).cast("int").alias("n_fields"),
        valid.alias("is_valid"),
    )
    return parsed


def malformed_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines without exactly six fields, with their pieces joined by ``", "``.

    Adds ``n_fields`` and ``record`` and keeps one row per input row, so a
    repeated bad line is reported each time it occurs.
    """
    fields = split_fields(value)
    return (
        lines.withColumn("_fields", fields)
        .where(F.size("_fields") != FIELD_COUNT)
        .select(
            *[c for c in lines.columns if c != value],
            F.size("_fields").cast("int").alias("n_fields"),
            F.array_join("_fields", ", ").alias("record"),
        )
    )


def user_tracks(plays: DataFrame, keys: list[str]) -> DataFrame:
    """Listener and title per play: the view distinct-song counting uses."""
    return plays.select(*keys, "user_id", "track_name")


def artist_tracks(plays: DataFrame, keys: list[str]) -> DataFrame:
    """(artist, title) per play: the view popularity counting uses."""
    return plays.select(*keys, "artist_name", "track_name")


def timed_plays(plays: DataFrame, on_bad_time: str = "drop") -> DataFrame:
    """Plays that carry a usable time, for session building.

    ``on_bad_time="drop"`` leaves out plays whose time is missing or
    unparseable; ``"error"`` makes the query fail with a clear message on the
    first such play instead, as a strict session job must.
    """
    if on_bad_time == "drop":
        return plays.where(F.col("played_at").isNotNull())
    if on_bad_time == "error":
        # The check is part of the value, so no later filter on the time can run before it.
        failure = F.raise_error(F.lit("a play has a missing or unparseable time; see the time check table"))
        return plays.withColumn("played_at", F.coalesce("played_at", failure.cast("timestamp")))
    raise ValueError(f"on_bad_time must be 'drop' or 'error', not {on_bad_time!r}")


def listens_plays(listens: DataFrame) -> DataFrame:
    """Apply the listens rules: an empty title makes the row (``Unknown``, ``Unknown``)."""
    valid = F.col("track_name") != F.lit("")
    return listens.withColumn("is_valid", valid).select(
        "user_id",
        "played_at",
        "artist_id",
        "track_id",
        F.when(valid, F.col("artist_name")).otherwise(F.lit(UNKNOWN)).alias("artist_name"),
        F.when(valid, F.col("track_name")).otherwise(F.lit(UNKNOWN)).alias("track_name"),
        "is_valid",
    )
