"""Accounts that replay a short list of songs round the clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def screen_accounts(
    plays: DataFrame, min_plays: int = 100, hours: int = 24, favourites: int = 50, min_share: float = 0.9
) -> DataFrame:
    """How machine-like every account listens: ``user_id, n_plays, hours_of_day, top_share, is_automated``.

    ``hours_of_day`` counts the UTC hours of the day in which the account ever
    started a song, and ``top_share`` is the share of its plays that fall on its
    ``favourites`` most played songs.  An account is automated if it has at least
    ``min_plays`` plays, listens at ``hours`` hours of the day and ``top_share`` is at least
    ``min_share``: a fan repeats few songs but sleeps, and a shared account plays
    at all hours but many songs.  Valid plays with a time and a listener count.

    Plays are first counted by account and song; of an account with very many
    songs each task passes on its favourites and one row of sums.
    """
    hour = F.pmod(F.floor(F.unix_seconds("played_at") / 3600), F.lit(24)).cast("int")
    songs = (
        plays.where("is_valid AND played_at IS NOT NULL AND user_id <> ''")
        .groupBy("user_id", "artist_name", "track_name")
        .agg(F.count("*").alias("plays"), F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("hours"))
    )
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("plays")))
    most = songs.select("user_id", "plays", place.alias("place")).where(F.col("place") <= favourites)
    return (
        songs.groupBy("user_id")
        .agg(F.sum("plays").alias("n_plays"), F.bit_count(F.bit_or("hours")).cast("int").alias("hours_of_day"))
        .join(most.groupBy("user_id").agg(F.sum("plays").alias("most")), "user_id")
        .select("user_id", "n_plays", "hours_of_day", (F.col("most") / F.col("n_plays")).alias("top_share"))
        .withColumn(
            "is_automated",
            (F.col("n_plays") >= min_plays) & (F.col("hours_of_day") >= hours) & (F.col("top_share") >= min_share),
        )
    )


def without_accounts(plays: DataFrame, accounts: DataFrame) -> DataFrame:
    """The plays of all listeners but those of ``accounts`` (``user_id``)."""
    return plays.join(accounts.select("user_id"), "user_id", "left_anti").select(*plays.columns)
