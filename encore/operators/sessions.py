"""Listening sessions.

Session rules: each listener's plays are ordered by ``played_at`` and then
``track_name`` (code-point order).  A session starts at the listener's first
play and at every play that comes *more than* ``max_gap_ms`` after the previous
one; a gap of exactly ``max_gap_ms`` continues the session, and plays at the
same instant always share one.  A session's length is the time from its first
to its last play start (the last song's running time is unknown), so a single
play is a session of length 0.  Every session counts, each listener's last one
included; :func:`closed_sessions` gives the variant that leaves the last one
out.

All of it runs on :mod:`encore.operators.ordered`: plays are bucketed by
``bucket_seconds`` of play time, so a listener who plays around the clock is
spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.lines import UNKNOWN, millis_between
from encore.operators.ordered import BUCKET, concat_chunks, ordered_scan, sorted_chunks

# Default session gap: 20 minutes.
DEFAULT_MAX_GAP_MS = 1_200_000

# Default width of the play-time ranges a listener's plays are split into.
DEFAULT_BUCKET_SECONDS = 3_600

_ORDER = ["played_at", "track_name"]

SESSION_COLUMNS = [
    "user_id",
    "session_no",
    "session_start",
    "session_end",
    "duration_ms",
    "n_plays",
    "playlist",
    "is_final",
]


def _time_bucket(bucket_seconds: int):
    return F.floor(F.unix_seconds(F.col("played_at")) / F.lit(bucket_seconds)).cast("long")


def _gap_ms() -> F.Column:
    return F.coalesce(millis_between("played_at", "_prev_played_at"), F.lit(0)).cast("long")


def order_plays(plays: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Number each listener's timed plays 1, 2, ... in time order (``play_no``).

    Also adds ``gap_ms``: milliseconds since the listener's previous play, 0
    for the first play and for plays at the same instant.
    """
    scanned = ordered_scan(
        plays,
        ["user_id"],
        _time_bucket(bucket_seconds),
        _ORDER,
        "played_at",
        position="play_no",
        previous="_prev_played_at",
    )
    return scanned.withColumn("gap_ms", _gap_ms()).drop("_prev_played_at")


def assign_sessions(
    plays: DataFrame,
    max_gap_ms: int = DEFAULT_MAX_GAP_MS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Tag every timed play with ``play_no``, ``gap_ms``, ``session_no`` and ``is_final``.

    ``session_no`` is 1 at a listener's first play and rises by one at each
    play whose gap exceeds ``max_gap_ms``.  ``is_final`` marks the plays of the
    listener's last session.  Numbering, gaps and sessions come out of one
    ordered scan; the bucket column ``_bucket`` is kept for the session
    aggregations that follow, which can then run where the plays already are.
    """
    scanned = ordered_scan(
        plays,
        ["user_id"],
        _time_bucket(bucket_seconds),
        _ORDER,
        "played_at",
        position="play_no",
        previous="_prev_played_at",
        breaks=lambda current, previous: millis_between(current, previous) > F.lit(max_gap_ms),
        segment="session_no",
        segments_total="_user_sessions",
    )
    return (
        scanned.withColumn("gap_ms", _gap_ms())
        .withColumn("is_final", F.col("session_no") == F.col("_user_sessions"))
        .drop("_prev_played_at", "_user_sessions")
    )


def session_bounds(tagged: DataFrame) -> DataFrame:
    """Bounds, length and size of every session, without playlists.

    Partial aggregation per (listener, session, bucket) runs where the tagged
    plays already are, so only one small row per bucket crosses the network.
    """
    parts = tagged.groupBy("user_id", "session_no", BUCKET).agg(
        F.min("played_at").alias("_start"),
        F.max("played_at").alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.max("is_final").alias("_final"),
    )
    return (
        parts.groupBy("user_id", "session_no")
        .agg(
            F.min("_start").alias("session_start"),
            F.max("_end").alias("session_end"),
            F.sum("_n").alias("n_plays"),
            F.max("_final").alias("is_final"),
        )
        .withColumn("duration_ms", millis_between("session_end", "session_start"))
    )


def sessions(tagged: DataFrame) -> DataFrame:
    """Every session with bounds, length, size, ordered playlist and ``is_final``.

    Playlists are assembled in two steps: each bucket sorts its own part of a
    session, then the parts are concatenated in bucket order.  No task sorts a
    whole long session.
    """
    parts = tagged.groupBy("user_id", "session_no", BUCKET).agg(
        F.min("played_at").alias("_start"),
        F.max("played_at").alias("_end"),
        F.count(F.lit(1)).alias("_n"),
        F.max("is_final").alias("_final"),
        F.sort_array(F.collect_list(F.struct(*_ORDER))).alias("_items"),
    )
    ordered_parts = F.sort_array(
        F.collect_list(F.struct(F.col(BUCKET).alias("k"), F.col("_items.track_name").alias("v")))
    )
    return (
        parts.groupBy("user_id", "session_no")
        .agg(
            F.min("_start").alias("session_start"),
            F.max("_end").alias("session_end"),
            F.sum("_n").alias("n_plays"),
            F.max("_final").alias("is_final"),
            F.flatten(F.transform(ordered_parts, lambda c: c["v"])).alias("playlist"),
        )
        .withColumn("duration_ms", millis_between("session_end", "session_start"))
        .select(*SESSION_COLUMNS)
    )


def all_sessions(
    plays: DataFrame,
    max_gap_ms: int = DEFAULT_MAX_GAP_MS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Sessions of timed plays (``user_id, played_at, track_name``)."""
    return sessions(assign_sessions(plays, max_gap_ms, bucket_seconds))


def closed_sessions(all_rows: DataFrame) -> DataFrame:
    """Sessions that a later session of the same listener follows."""
    return all_rows.where(~F.col("is_final")).drop("is_final")


def longest_sessions(all_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` longest sessions: length descending, then listener, then start.

    A global top-n: each task keeps its best ``n`` and only those meet.
    """
    return all_rows.orderBy(
        F.col("duration_ms").desc(), F.col("user_id").asc(), F.col("session_start").asc()
    ).limit(n)


def longest_sessions_with_playlists(tagged: DataFrame, n: int = 10, *, include_final: bool = True) -> DataFrame:
    """The ``n`` longest sessions of tagged plays, building playlists only for them.

    Sessions are ranked on their bounds alone (a partial aggregation, one
    small row per bucket), so titles are gathered for the ``n`` winners only
    instead of for every session.  The winners -- at most ``n`` rows, a bound
    that does not grow with the data -- are broadcast and semi-joined to the
    tagged plays.  With ``include_final=False`` each listener's last session
    is left out before ranking.
    """
    bounds = session_bounds(tagged)
    if not include_final:
        bounds = bounds.where(~F.col("is_final"))
    winners = longest_sessions(bounds, n).select("user_id", "session_no")
    chosen = tagged.join(F.broadcast(winners), ["user_id", "session_no"], "left_semi")
    return longest_sessions(sessions(chosen), n)


def user_histories(plays: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each listener's whole play history as one time-ordered list of (played_at, track_name)."""
    bucketed = plays.withColumn(BUCKET, _time_bucket(bucket_seconds))
    chunks = sorted_chunks(bucketed, ["user_id"], F.struct(*_ORDER))
    return concat_chunks(chunks, ["user_id"], "history")


# Sessions of one listener that are sorted together when building nested lists.
SESSIONS_PER_CHUNK = 1_024


def user_session_lists(all_rows: DataFrame) -> DataFrame:
    """Each listener's sessions as one list ordered by ``session_no``.

    Blocks of consecutive session numbers are sorted separately and then
    concatenated in block order, so no task sorts a very active listener's
    whole history.
    """
    item = F.struct("session_no", "session_start", "session_end", "duration_ms", "playlist")
    blocks = all_rows.withColumn(BUCKET, F.floor(F.col("session_no") / F.lit(SESSIONS_PER_CHUNK)))
    return concat_chunks(sorted_chunks(blocks, ["user_id"], item), ["user_id"], "sessions")


def flatten_sessions(nested: DataFrame) -> DataFrame:
    """One row per element of each listener's ``sessions`` list; empty lists give none."""
    return nested.select("user_id", F.inline("sessions"))


def longest_session_per_user(bounds: DataFrame) -> DataFrame:
    """Each listener's longest session; among equal lengths the earliest.

    A per-listener ``max_by`` aggregates partially on every task, so a listener
    with very many sessions is not gathered in one place.
    """
    best = F.max_by(
        F.struct("session_no", "session_start", "session_end", "duration_ms", "n_plays"),
        F.struct(F.col("duration_ms"), -F.unix_micros("session_start")),
    )
    return bounds.groupBy("user_id").agg(best.alias("_best")).select("user_id", "_best.*")


def session_length_histogram(bounds: DataFrame, bucket_minutes: int = 10, cap_minutes: int = 240) -> DataFrame:
    """Sessions and plays per length bucket of ``bucket_minutes``, capped at ``cap_minutes``."""
    bucket_ms = bucket_minutes * 60_000
    bucket_min = F.least(
        (F.floor(F.col("duration_ms") / F.lit(bucket_ms)) * F.lit(bucket_minutes)),
        F.lit(cap_minutes),
    ).cast("int")
    return bounds.groupBy(bucket_min.alias("bucket_min")).agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum("n_plays").cast("long").alias("n_plays")
    )


def exact_gap_plays(tagged: DataFrame, max_gap_ms: int = DEFAULT_MAX_GAP_MS) -> DataFrame:
    """Plays that follow the previous play by exactly the session gap."""
    return tagged.where(F.col("gap_ms") == F.lit(max_gap_ms))


def session_song_counts(tagged: DataFrame) -> DataFrame:
    """Per title: in how many sessions it was played, and how often overall."""
    return tagged.groupBy("track_name").agg(
        F.count_distinct("user_id", "session_no").alias("sessions"),
        F.count(F.lit(1)).alias("plays"),
    )


def simultaneous_plays(plays: DataFrame) -> DataFrame:
    """Moments at which one listener started two or more plays at once."""
    return (
        plays.groupBy("user_id", "played_at")
        .agg(
            F.count(F.lit(1)).alias("n_plays"),
            F.sort_array(F.collect_list("track_name")).alias("titles"),
        )
        .where(F.col("n_plays") >= 2)
    )


def sessions_per_user(tagged: DataFrame) -> DataFrame:
    """Per listener: number of sessions and the longest session length."""
    return (
        session_bounds(tagged)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_sessions"),
            F.max("duration_ms").alias("longest_session_ms"),
        )
    )


def song_steps(
    plays: DataFrame, max_gap_ms: int = DEFAULT_MAX_GAP_MS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """How often one song is played directly after another in a session.

    Returns ``artist_name, track_name, next_artist_name, next_track_name, times_next``.
    A song is an (artist, title) pair; plays at the same instant are ordered by
    title, then artist.  A song after itself and steps from or to a malformed
    play (``Unknown``, ``Unknown``) are not counted, but such plays still stand
    between their neighbours.
    """
    song = F.struct("artist_name", "track_name")
    scanned = ordered_scan(
        plays.select("user_id", "played_at", "track_name", "artist_name").withColumn(
            "_play", F.struct("played_at", song.alias("song"))
        ),
        ["user_id"],
        _time_bucket(bucket_seconds),
        [*_ORDER, "artist_name"],
        "_play",
        previous="_before",
    )
    malformed = F.struct(F.lit(UNKNOWN).alias("artist_name"), F.lit(UNKNOWN).alias("track_name"))
    before, after = F.col("_before.song"), F.col("_play.song")
    return (
        scanned.where(millis_between("played_at", "_before.played_at") <= F.lit(max_gap_ms))
        .where((before != after) & (before != malformed) & (after != malformed))
        .groupBy(
            F.col("_before.song.artist_name").alias("artist_name"),
            F.col("_before.song.track_name").alias("track_name"),
            F.col("artist_name").alias("next_artist_name"),
            F.col("track_name").alias("next_track_name"),
        )
        .agg(F.count(F.lit(1)).alias("times_next"))
    )


def next_songs(
    plays: DataFrame, n: int = 10, max_gap_ms: int = DEFAULT_MAX_GAP_MS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """For every song, the ``n`` songs most often played directly after it in a session, as in :func:`song_steps`.

    Ties go to the smaller artist, then title.
    """
    steps = song_steps(plays, max_gap_ms, bucket_seconds)
    place = Window.partitionBy("artist_name", "track_name").orderBy(
        F.col("times_next").desc(), "next_artist_name", "next_track_name"
    )
    return (
        steps.withColumn("position", F.row_number().over(place))
        .where(F.col("position") <= n)
        .select("artist_name", "track_name", "position", "next_artist_name", "next_track_name", "times_next")
    )


def session_pieces(tagged: DataFrame) -> DataFrame:
    """Tagged plays as pieces of sessions: ``user_id, session_start, session_end, plays`` (in order).

    A long session gives one piece for each of its time ranges.
    """
    return (
        tagged.groupBy("user_id", "session_no", BUCKET)
        .agg(
            F.min("played_at").alias("session_start"),
            F.max("played_at").alias("session_end"),
            F.sort_array(F.collect_list(F.struct(*_ORDER))).alias("plays"),
        )
        .drop("session_no", BUCKET)
    )


def number_pieces(pieces: DataFrame, max_gap_ms: int = DEFAULT_MAX_GAP_MS) -> DataFrame:
    """Adds ``session_no`` and ``is_final`` to pieces of sessions (``user_id, session_start, session_end``).

    Two pieces belong together when no gap above ``max_gap_ms`` lies between
    them.  That needs only their bounds, so the plays of a listener are never
    gathered in one task; a listener has at most one session for each
    ``max_gap_ms`` of time, which bounds the bounds.
    """
    in_time = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = reached.isNull() | (millis_between("session_start", reached) > F.lit(max_gap_ms))
    return (
        pieces.withColumn("_opens", opens.cast("long"))
        .withColumn("session_no", F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("is_final", F.col("session_no") == F.sum("_opens").over(Window.partitionBy("user_id")))
        .drop("_opens")
    )


def join_pieces(pieces: DataFrame, max_gap_ms: int = DEFAULT_MAX_GAP_MS) -> DataFrame:
    """Whole, numbered sessions from pieces that may touch or overlap, such as old sessions and late plays."""
    bounds = ["user_id", "session_start", "session_end"]
    numbered = number_pieces(pieces.select(*bounds).distinct(), max_gap_ms)
    return (
        pieces.join(numbered, bounds)
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.max("is_final").alias("is_final"),
            F.sort_array(F.flatten(F.collect_list("plays"))).alias("plays"),
        )
    )


def sessions_within(
    bounds: DataFrame, plays: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Sessions with playlists for known ``bounds`` (``user_id, session_no, session_start, session_end, is_final``).

    Plays meet the bounds by listener and time range, so a very long session is
    put together from many tasks.
    """
    first, last = (F.floor(F.unix_seconds(c) / F.lit(bucket_seconds)).cast("long") for c in ("session_start", "session_end"))
    ranges = bounds.withColumn(BUCKET, F.explode(F.sequence(first, last)))
    placed = plays.select("user_id", *_ORDER).withColumn(BUCKET, _time_bucket(bucket_seconds))
    inside = F.col("played_at").between(F.col("session_start"), F.col("session_end"))
    tagged = placed.join(ranges, ["user_id", BUCKET]).where(inside)
    return sessions(tagged.drop("session_start", "session_end"))


__all__ = [
    "DEFAULT_BUCKET_SECONDS",
    "DEFAULT_MAX_GAP_MS",
    "SESSION_COLUMNS",
    "all_sessions",
    "assign_sessions",
    "closed_sessions",
    "exact_gap_plays",
    "flatten_sessions",
    "join_pieces",
    "longest_session_per_user",
    "longest_sessions",
    "longest_sessions_with_playlists",
    "next_songs",
    "number_pieces",
    "order_plays",
    "session_bounds",
    "session_length_histogram",
    "session_pieces",
    "session_song_counts",
    "sessions",
    "sessions_per_user",
    "sessions_within",
    "simultaneous_plays",
    "user_histories",
    "user_session_lists",
]
