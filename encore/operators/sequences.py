"""What listeners play after what: recurring runs of songs, and the songs that listening leads to."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.lines import UNKNOWN, millis_between
from encore.operators.ordered import ordered_scan
from encore.operators.sessions import DEFAULT_BUCKET_SECONDS, DEFAULT_MAX_GAP_MS

#: Writes a table and returns the written one, so that later steps never repeat the work before.
Keep = Callable[[DataFrame], DataFrame]

#: Passes over all steps between two writes of the ranks.
PASSES = 4

_PLACE = ["user_id", "session_no", "at"]


def _run_support(runs: DataFrame, min_sessions: int) -> DataFrame:
    """``songs, sessions, listeners`` of the runs that enough sessions hold, counted listener by listener first."""
    return (
        runs.groupBy("songs", "user_id")
        .agg(F.count_distinct("session_no").alias("sessions"))
        .groupBy("songs")
        .agg(F.sum("sessions").alias("sessions"), F.count("*").alias("listeners"))
        .where(F.col("sessions") >= min_sessions)
    )


def frequent_runs(
    plays: DataFrame,
    keep: Keep,
    min_songs: int = 3,
    min_sessions: int = 2,
    max_gap_ms: int = DEFAULT_MAX_GAP_MS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Runs of songs that recur in several sessions: ``songs, n_songs, sessions, listeners``.

    A run is a list of at least ``min_songs`` songs, (artist, title) pairs, played
    directly one after another in one session; plays at the same instant are ordered
    by title, then artist.  A malformed play (``Unknown``, ``Unknown``) ends a run.  Runs
    in fewer than ``min_sessions`` sessions are left out, and so is a run within a
    longer one that as many sessions hold.

    Runs grow by one song per round, from two runs that overlap in all but their
    ends.  A run can't be in more sessions than its parts, so each round only
    looks at places where frequent runs begin, and there are as many rounds as
    the longest frequent run has songs.
    """
    song = F.struct("artist_name", "track_name")
    scanned = ordered_scan(
        plays.select("user_id", "played_at", "track_name", "artist_name"),
        ["user_id"],
        F.floor(F.unix_seconds("played_at") / F.lit(bucket_seconds)).cast("long"),
        ["played_at", "track_name", "artist_name"],
        "played_at",
        position="at",
        breaks=lambda current, previous: millis_between(current, previous) > F.lit(max_gap_ms),
        segment="session_no",
    )
    known = (F.col("artist_name") != UNKNOWN) | (F.col("track_name") != UNKNOWN)
    runs = keep(scanned.where(known).select(*_PLACE, F.array(song).alias("songs")))
    frequent, found, length = keep(_run_support(runs, min_sessions)), [], 1
    while not frequent.isEmpty():
        begun = keep(runs.join(frequent.select("songs"), "songs", "left_semi"))
        after = begun.select("user_id", "session_no", (F.col("at") - 1).alias("at"), F.element_at("songs", -1).alias("last"))
        runs = keep(begun.join(after, _PLACE).select(*_PLACE, F.concat("songs", F.array("last")).alias("songs")))
        longer = keep(_run_support(runs, min_sessions))
        if length >= min_songs:
            # Whatever holds a longer run holds all of its parts, so looking one song ahead is enough.
            parts = F.explode(F.array(F.slice("songs", 1, length), F.slice("songs", 2, length))).alias("songs")
            found.append(frequent.join(longer.select(parts, "sessions"), ["songs", "sessions"], "left_anti"))
        frequent, length = longer, length + 1
    rows = frequent
    for part in found:
        rows = rows.unionByName(part)
    return rows.select("songs", F.size("songs").alias("n_songs"), "sessions", "listeners")


def transition_rank(steps: DataFrame, keep: Keep, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """How strongly listening leads to each song: ``artist_name, track_name, rank_score``, in sum 1.

    ``steps`` counts how often one song follows another (``sessions.song_steps``).  The
    score is the chance of being at a song when one follows a random step with
    probability ``damping``, and else, or where no step leads on, starts at any song.

    Such restarts add the same amount to every song, so scores are summed up from
    1 for each song and only brought to a sum of 1 at the end; no pass needs a total.
    Passes go on until the last ``PASSES`` changed no score by more than ``tolerance`` of it.
    """
    song, following = ["artist_name", "track_name"], ["next_artist_name", "next_track_name"]
    ends = steps.select(*song).union(steps.select(*following)).distinct()
    songs = keep(ends.withColumn("id", F.monotonically_increasing_id()))
    named = songs.select(*(F.col(a).alias(b) for a, b in zip(song, following, strict=True)), F.col("id").alias("target"))
    sums = steps.groupBy(*song).agg(F.sum("times_next").alias("all_steps"))
    share = (damping * F.col("times_next") / F.col("all_steps")).alias("share")
    edges = keep(steps.join(sums, song).join(songs, song).join(named, following).select(F.col("id").alias("source"), "target", share))
    ranks = songs.select("id", F.lit(1.0).alias("score"))
    while True:
        before = ranks.select("id", F.col("score").alias("before"))
        for _ in range(PASSES):
            gained = edges.join(ranks.select(F.col("id").alias("source"), "score"), "source")
            gained = gained.groupBy(F.col("target").alias("id")).agg(F.sum(F.col("share") * F.col("score")).alias("gained"))
            ranks = before.join(gained, "id", "left").select("id", "before", (1 + F.coalesce("gained", F.lit(0.0))).alias("score"))
        ranks = keep(ranks)
        change, total = ranks.agg(F.max(F.col("score") / F.col("before") - 1), F.sum("score")).first()
        if change is None or change <= tolerance:
            return songs.join(ranks, "id").select(*song, (F.col("score") / F.lit(total)).alias("rank_score"))
