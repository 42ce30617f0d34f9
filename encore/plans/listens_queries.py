"""Named queries over the client-typed plays table (``listens``).

Listens rules: every row is one play, repeated rows included; a row with an
empty title is invalid and becomes (``Unknown``, ``Unknown``).  Session
queries use only rows with a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import approx, ingest, sessions, songs, tastes
from encore.sources.tables import read_listens

PLAY_ROW = ["user_id", "play_no", "played_at", "track_name", "gap_ms"]


def _plays(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.listens_plays(read_listens(spark, folder))


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.timed_plays(_plays(spark, folder)).select("user_id", "played_at", "track_name")


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.assign_sessions(_timed(spark, folder))


def _all_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.sessions(_tagged(spark, folder))


def distinct_user_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (listener, title) pairs."""
    return songs.distinct_user_tracks(_plays(spark, folder))


def distinct_songs_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct titles per listener, in listener order."""
    return songs.distinct_songs_per_user(_plays(spark, folder))


def distinct_song_pairs_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (artist, title) pairs per listener."""
    return songs.distinct_song_pairs_per_user(_plays(spark, folder))


def song_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per (artist, title)."""
    return songs.song_play_counts(_plays(spark, folder))


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most played songs."""
    return songs.top_songs(songs.song_play_counts(_plays(spark, folder)), songs.DEFAULT_TOP_SONGS)


def song_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """For every listener, 10 songs they have not played: those that listeners with similar taste play come first."""
    return tastes.recommend_songs(_plays(spark, folder), 10, fill=True)


def song_listener_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listeners and plays per song."""
    return songs.song_listener_counts(_plays(spark, folder))


def listener_top_song(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's most played title."""
    return songs.listener_top_song(_plays(spark, folder))


def hourly_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct listeners per UTC hour of the day."""
    return songs.hourly_listening_profile(_plays(spark, folder))


def approx_song_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per song (HyperLogLog++)."""
    return approx.approx_distinct(_plays(spark, folder), ["artist_name", "track_name"], "user_id", "est_listeners")


def user_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's whole time-ordered play history as one list."""
    return sessions.user_histories(_timed(spark, folder))


def order_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's plays numbered in time order."""
    return sessions.order_plays(_timed(spark, folder)).select("user_id", "play_no", "played_at", "track_name")


def play_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Milliseconds since the listener's previous play, for every play."""
    return sessions.order_plays(_timed(spark, folder)).select(*PLAY_ROW)


def assign_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every play tagged with its session number (20-minute gap)."""
    return _tagged(spark, folder).select(*PLAY_ROW, "session_no")


def exact_gap_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays exactly one session gap after the previous play."""
    return sessions.exact_gap_plays(_tagged(spark, folder)).select(*PLAY_ROW, "session_no")


def all_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every session with bounds, length, size, playlist and final flag."""
    return _all_sessions(spark, folder)


def closed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions followed by a later session of the same listener."""
    return sessions.closed_sessions(_all_sessions(spark, folder))


def top_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 longest sessions, final sessions included."""
    return sessions.longest_sessions_with_playlists(_tagged(spark, folder), 10).select(
        "user_id", "session_start", "session_end", "duration_ms", "playlist"
    )


def user_session_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's sessions as one nested list."""
    return sessions.user_session_lists(_all_sessions(spark, folder))


def flatten_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The nested session lists turned back into one row per session."""
    return sessions.flatten_sessions(sessions.user_session_lists(_all_sessions(spark, folder)))


def longest_session_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's longest session (earliest on ties)."""
    return sessions.longest_session_per_user(sessions.session_bounds(_tagged(spark, folder)))


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and plays per 10-minute length bucket, capped at 4 hours."""
    return sessions.session_length_histogram(sessions.session_bounds(_tagged(spark, folder)))


def session_song_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per title: sessions that played it and total plays."""
    return sessions.session_song_counts(_tagged(spark, folder))


def simultaneous_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Moments at which one listener started several plays at once."""
    return sessions.simultaneous_plays(_timed(spark, folder))


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length."""
    bounds = sessions.session_bounds(_tagged(spark, folder))
    return approx.approx_quantiles(bounds, "duration_ms", [0.5, 0.9, 0.99])

