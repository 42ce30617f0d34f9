"""How listening changes over time: level shifts of songs, returning listeners, totals by period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.lines import utc_date
from encore.operators.songs import daily_song_play_counts

#: Gains of two cuts that differ by less are equal.
EQUAL_GAINS = 1e-6


def level_shifts(daily: np.ndarray, min_gain: float) -> list[tuple[int, float, float]]:
    """Where a series of daily counts moves to a new level: first day of the new level, means before and after.

    The series is cut in two where two constant rates explain it best compared
    with one (twice the gain in Poisson log-likelihood), if that gains at least
    ``min_gain``; both parts are then treated likewise.  Of equal cuts the earliest counts.
    """
    sums = np.concatenate([[0], np.cumsum(daily)])

    def fit(start, end):
        plays = sums[end] - sums[start]
        return plays * np.log(np.maximum(plays, 1) / (end - start))

    cuts, stretches = [0, len(daily)], [(0, len(daily))]
    while stretches:
        start, end = stretches.pop()
        if end - start < 2:
            continue
        days = np.arange(start + 1, end)
        gains = 2 * (fit(start, days) + fit(days, end) - fit(start, end))
        if gains.max() >= min_gain:
            cut = int(days[np.argmax(gains >= gains.max() - EQUAL_GAINS)])
            cuts.append(cut)
            stretches += [(start, cut), (cut, end)]
    cuts.sort()
    means = [(sums[b] - sums[a]) / (b - a) for a, b in zip(cuts, cuts[1:]) if b > a]
    return list(zip(cuts[1:-1], means, means[1:]))


def popularity_shifts(plays: DataFrame, min_gain: float = 20.0) -> DataFrame:
    """Days on which the daily plays of a song move to a new level, up or down.

    Returns ``artist_name, track_name, shift_date, plays_per_day_before,
    plays_per_day_after``.  Valid plays with a time count; every song's series runs
    from the first to the last UTC day with a play of any song, with 0 where it has none.

    Plays are counted by day before a song's days meet, so a task holds one number
    per day of a song.  A song with too few plays for any cut never gets there.
    """
    counts = daily_song_play_counts(plays.where("is_valid"))
    first, last = (counts.select(edge("play_date")).scalar() for edge in (F.min, F.max))
    series = (
        counts.groupBy("artist_name", "track_name")
        .agg(F.collect_list(F.struct("play_date", "play_count")).alias("days"), F.sum("play_count").alias("plays"))
        .withColumns({"first": first, "n_days": F.datediff(last, first) + 1})
        # No cut of n days with k plays can gain more than 2 k ln(n).
        .where(2 * F.col("plays") * F.log("n_days") >= min_gain - EQUAL_GAINS)
        .select(
            "artist_name",
            "track_name",
            "first",
            "n_days",
            F.transform("days", lambda d: F.datediff(d["play_date"], F.col("first"))).alias("at"),
            F.transform("days", lambda d: d["play_count"]).alias("counts"),
        )
    )

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for song in batch.itertuples(index=False):
                daily = np.zeros(song.n_days, dtype=np.int64)
                daily[song.at] = song.counts
                rows += [(song.artist_name, song.track_name, song.first, *shift) for shift in level_shifts(daily, min_gain)]
            yield pd.DataFrame(rows, columns=["artist_name", "track_name", "first", "day", "before", "after"])

    found = series.mapInPandas(shifts, "artist_name string, track_name string, first date, day int, before double, after double")
    return found.select(
        "artist_name",
        "track_name",
        F.date_add("first", F.col("day")).alias("shift_date"),
        F.col("before").alias("plays_per_day_before"),
        F.col("after").alias("plays_per_day_after"),
    )


def listener_retention(plays: DataFrame) -> DataFrame:
    """Of the listeners who first appear in a week, how many listen in each week from then on.

    Returns ``cohort_week, weeks_later, cohort_size, listeners``, with a row for every
    UTC calendar week up to the last one with a play, also when nobody returns.
    Plays without a time don't count.  A listener is one row per week before any listener's weeks meet.
    """
    week = F.trunc(utc_date("played_at"), "week").alias("week")
    weeks = plays.where(F.col("played_at").isNotNull()).select("user_id", week).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id")).alias("cohort_week")
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    active = weeks.select("week", cohort).groupBy("cohort_week", later).agg(F.count("*").alias("listeners"))
    last = weeks.select(F.max("week")).scalar()
    every = F.explode(F.sequence(F.lit(0), (F.datediff(last, "cohort_week") / 7).cast("int"))).alias("weeks_later")
    sizes = active.where("weeks_later = 0").select("cohort_week", F.col("listeners").alias("cohort_size"))
    return (
        sizes.select("cohort_week", "cohort_size", every)
        .join(active, ["cohort_week", "weeks_later"], "left")
        .select("cohort_week", "weeks_later", "cohort_size", F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"))
    )


def totals_by_period(plays: DataFrame) -> DataFrame:
    """Plays, listeners and songs per artist and over all artists, by UTC day, by month and in total.

    Returns ``period, period_start, artist_name, plays, listeners, songs``; ``artist_name`` is
    null in rows over all artists.  Valid plays with a time count.

    Equal plays of a day are first counted together; all levels then come from these in one pass.
    """
    day = utc_date("played_at").alias("day")
    counted = (
        plays.where("is_valid AND played_at IS NOT NULL")
        .groupBy(day, "artist_name", "track_name", "user_id")
        .agg(F.count("*").alias("n"))
        .withColumns({"month": F.trunc("day", "month"), "song": F.struct("artist_name", "track_name")})
    )
    day, month, artist = F.col("day"), F.col("month"), F.col("artist_name")
    levels = [[day, artist], [day], [month, artist], [month], [artist], []]
    totals = counted.groupingSets(levels, day, month, artist).agg(
        F.sum("n").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song").alias("songs"),
    )
    period = F.when(day.isNotNull(), "day").when(month.isNotNull(), "month").otherwise("total")
    start = F.coalesce(day, month, counted.select(F.min("day")).scalar())
    return totals.select(period.alias("period"), start.alias("period_start"), "artist_name", "plays", "listeners", "songs")
