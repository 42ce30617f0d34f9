"""Song counting: distinct songs per listener, play counts and charts.

Two notions of "song" are in use, exactly as the original jobs had them:

* for distinct-song counting a song is its **title alone**, so one title by
  two artists counts once;
* for popularity a song is the exact **(artist, title)** pair.

Comparison is exact (case, spaces and accents matter) and malformed plays
count as the song ``Unknown``.  All counts are plain aggregations: Spark
combines them on every task before shuffling, so a hot song or listener only
ever contributes one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.lines import utc_date

# Default size of the song chart.
DEFAULT_TOP_SONGS = 100


def distinct_user_tracks(plays: DataFrame) -> DataFrame:
    """The distinct (listener, title) pairs."""
    return plays.select("user_id", "track_name").distinct()


def distinct_songs_per_user(plays: DataFrame) -> DataFrame:
    """Number of distinct titles per listener, in listener (code-point) order."""
    return (
        plays.groupBy("user_id")
        .agg(F.count_distinct("track_name").alias("distinct_songs"))
        .orderBy("user_id")
    )


def distinct_song_pairs_per_user(plays: DataFrame) -> DataFrame:
    """Number of distinct (artist, title) pairs per listener."""
    return plays.groupBy("user_id").agg(
        F.count_distinct("artist_name", "track_name").alias("distinct_songs")
    )


def song_play_counts(plays: DataFrame) -> DataFrame:
    """Plays (not listeners) per (artist, title)."""
    return plays.groupBy("artist_name", "track_name").agg(F.count(F.lit(1)).alias("play_count"))


def top_songs(counts: DataFrame, n: int = DEFAULT_TOP_SONGS) -> DataFrame:
    """The ``n`` most played songs; ties broken by artist, then title, in code-point order.

    Exactly ``min(n, songs)`` rows: a tie at place ``n`` is cut by that order.
    """
    return counts.orderBy(
        F.col("play_count").desc(), F.col("artist_name").asc(), F.col("track_name").asc()
    ).limit(n)


def song_listener_counts(plays: DataFrame) -> DataFrame:
    """Per (artist, title): distinct listeners and plays."""
    return plays.groupBy("artist_name", "track_name").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count(F.lit(1)).alias("play_count"),
    )


def listener_top_song(plays: DataFrame) -> DataFrame:
    """Each listener's most played title; ties go to the smallest title.

    Counts per (listener, title) first, then picks per listener with a
    ``min_by`` that aggregates partially, so a listener with a huge catalogue
    is never gathered in one task.
    """
    per_title = plays.groupBy("user_id", "track_name").agg(F.count(F.lit(1)).alias("play_count"))
    best = F.min_by(
        F.struct("track_name", "play_count"),
        F.struct(-F.col("play_count"), F.col("track_name")),
    )
    return per_title.groupBy("user_id").agg(
        best.alias("_best"), F.sum("play_count").alias("plays")
    ).select("user_id", "_best.track_name", "_best.play_count", "plays")


def daily_song_play_counts(plays: DataFrame) -> DataFrame:
    """Plays of every song on every UTC day of play (not the day the line arrived)."""
    return (
        plays.where(F.col("played_at").isNotNull())
        .groupBy(utc_date("played_at").alias("play_date"), "artist_name", "track_name")
        .agg(F.count(F.lit(1)).alias("play_count"))
    )


def daily_active_listeners(plays: DataFrame) -> DataFrame:
    """Distinct listeners and plays per UTC day of play."""
    return (
        plays.where(F.col("played_at").isNotNull())
        .groupBy(utc_date("played_at").alias("play_date"))
        .agg(F.count_distinct("user_id").alias("listeners"), F.count(F.lit(1)).alias("plays"))
    )


def artist_play_counts(plays: DataFrame) -> DataFrame:
    """Per artist: plays, distinct titles and distinct listeners.

    Both distinct counts aggregate partially on (artist, value) before the
    shuffle, so a hugely popular artist is spread over many tasks.
    """
    return plays.groupBy("artist_name").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.count_distinct("track_name").alias("titles"),
        F.count_distinct("user_id").alias("listeners"),
    )


def hourly_listening_profile(plays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per UTC hour of the day (0-23), over plays with a time."""
    hour = F.pmod(F.floor(F.unix_seconds("played_at") / F.lit(3600)), F.lit(24)).cast("int")
    return (
        plays.where(F.col("played_at").isNotNull())
        .groupBy(hour.alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )


def weekly_song_chart(plays: DataFrame, n: int = DEFAULT_TOP_SONGS) -> DataFrame:
    """The ``n`` most played songs of every UTC calendar week, with their places in the week before.

    ``week_start`` is a Monday.  Ties are broken as in :func:`top_songs`.
    ``previous_position`` is null for a song that was not in the chart of the
    week directly before.  Every task keeps its best ``n`` songs of a week, so
    only those meet in the ranking.
    """
    counts = (
        plays.where(F.col("played_at").isNotNull())
        .groupBy(F.trunc(utc_date("played_at"), "week").alias("week_start"), "artist_name", "track_name")
        .agg(F.count(F.lit(1)).alias("play_count"))
    )
    place = Window.partitionBy("week_start").orderBy(F.col("play_count").desc(), "artist_name", "track_name")
    chart = counts.withColumn("position", F.row_number().over(place)).where(F.col("position") <= n)
    of_song = Window.partitionBy("artist_name", "track_name").orderBy("week_start")
    week_before = F.lag("week_start").over(of_song) == F.date_sub("week_start", 7)
    return chart.withColumn("previous_position", F.when(week_before, F.lag("position").over(of_song))).select(
        "week_start", "position", "artist_name", "track_name", "play_count", "previous_position"
    )
