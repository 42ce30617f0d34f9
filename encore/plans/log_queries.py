"""Named queries over the raw play log table (``play_log``).

Each function takes a session and the folder holding the tables and returns a
DataFrame.  Jobs that write tables or reports put them in a fresh run folder
under the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import approx, audience, audits, ingest, sequences, sessions, songs, spelling, trends
from encore.plans import incremental, jobs
from encore.plans.workspace import run_folder, table_keeper
from encore.sources.tables import read_play_log
from encore.sources.text_log import read_log_lines, write_log_files

KEYS = ["log_file", "line_no"]


def _plays(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    return ingest.parse_play_lines(read_play_log(spark, folder), **kwargs)


def parse_play_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line as a typed play with its validity: the ingest all log jobs share."""
    return _plays(spark, folder).select(*KEYS, *ingest.PLAY_COLUMNS)


def split_log_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's tab-separated fields, trailing empty fields dropped."""
    return ingest.with_fields(read_play_log(spark, folder)).select(*KEYS, "fields")


def validate_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's field count and whether it has exactly six fields."""
    return ingest.validate_records(read_play_log(spark, folder)).select(*KEYS, "n_fields", "is_valid")


def malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of lines without exactly six fields, pieces joined by ', '."""
    return ingest.malformed_records(read_play_log(spark, folder))


def user_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Listener and title of every line, as distinct-song counting sees them."""
    return ingest.user_tracks(_plays(spark, folder), KEYS)


def artist_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """(artist, title) of every line, as popularity counting sees them."""
    return ingest.artist_tracks(_plays(spark, folder), KEYS)


def timed_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with a usable time, for session building."""
    return ingest.timed_plays(_plays(spark, folder)).select(*KEYS, "user_id", "track_name", "played_at")


def parse_play_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's time text and its strict UTC reading."""
    return ingest.with_time_text(read_play_log(spark, folder)).select(*KEYS, "time_text", "played_at")


def check_play_times(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose time is missing or unparseable."""
    lines = ingest.with_time_text(read_play_log(spark, folder))
    lines = lines.withColumn("user_id", F.get(F.split(F.rtrim("value", F.lit("\t")), "\t", -1), 0))
    return audits.bad_time_lines(lines, KEYS)


def malformed_summary_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, invalid lines, unusable times and listeners."""
    return audits.per_file_summary(_plays(spark, folder))


def duplicate_play_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line texts that occur more than once, within or across files."""
    return audits.duplicate_lines(read_play_log(spark, folder))


# Lines of one export file that one ordered-scan bucket holds; a file with very
# many lines of one listener is split into blocks of this many lines.
LINES_PER_BUCKET = 100_000


def out_of_order_log_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that arrive after a later play of the same listener, in file order."""
    bucket = F.struct(F.col("log_file"), F.floor(F.col("line_no") / F.lit(LINES_PER_BUCKET)).alias("block"))
    return audits.out_of_order_plays(_plays(spark, folder), KEYS, bucket, ["log_file", "line_no"])


def daily_song_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of every song on every UTC day of play."""
    return songs.daily_song_play_counts(_plays(spark, folder))


def daily_active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners and plays per UTC day of play."""
    return songs.daily_active_listeners(_plays(spark, folder))


def popular_valid_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Top 100 songs counting only well-formed lines."""
    valid = _plays(spark, folder).where(F.col("is_valid"))
    return songs.top_songs(songs.song_play_counts(valid), songs.DEFAULT_TOP_SONGS)


def artist_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist of the raw log: plays, distinct titles and distinct listeners."""
    return songs.artist_play_counts(_plays(spark, folder))


def weekly_song_chart(spark: SparkSession, folder: str) -> DataFrame:
    """The top 100 songs of every week, with their places in the week before."""
    return songs.weekly_song_chart(_plays(spark, folder))


def next_song_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For every song, the 10 songs most often played right after it in a session."""
    return sessions.next_songs(ingest.timed_plays(_plays(spark, folder)), 10)


def automated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: screen all accounts for round-the-clock replay of a short song list."""
    return jobs.screen_accounts_job(read_play_log(spark, folder), run_folder(spark, "automated_accounts"))


def song_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Songs that look like misspellings of a more played song, with that song."""
    valid = _plays(spark, folder).where(F.col("is_valid"))
    return spelling.spelling_variants(songs.song_play_counts(valid))


def concurrent_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """For every day, the most listeners with a session open at the same moment."""
    plays = ingest.timed_plays(_plays(spark, folder))
    return audience.peak_listeners(sessions.session_bounds(sessions.assign_sessions(plays)))


def listeners_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated listeners of the last 1, 7 and 28 days before every date, from stored daily summaries."""
    path = f"{run_folder(spark, 'listeners_in_period')}/summaries"
    return audience.rolling_listeners(jobs.listener_summaries_job(read_play_log(spark, folder), path))


def frequent_song_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of three or more songs that recur in the same order in several sessions."""
    keep = table_keeper(run_folder(spark, "frequent_song_sequences"))
    return sequences.frequent_runs(ingest.timed_plays(_plays(spark, folder)), keep)


def song_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly listening leads to each song from other songs."""
    keep = table_keeper(run_folder(spark, "song_transition_rank"))
    steps = keep(sessions.song_steps(ingest.timed_plays(_plays(spark, folder))))
    return sequences.transition_rank(steps, keep)


def song_popularity_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a song's daily plays move to a new level."""
    return trends.popularity_shifts(_plays(spark, folder))


def plays_by_period_and_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listeners and songs per artist and over all artists, by day, by month and in total."""
    return trends.totals_by_period(_plays(spark, folder))


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the listeners who first appear in a week, how many listen in each later week."""
    return trends.listener_retention(_plays(spark, folder))


def approx_distinct_songs_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct titles per listener (HyperLogLog++)."""
    return approx.approx_distinct(_plays(spark, folder), ["user_id"], "track_name", "est_distinct_songs")


def approx_popular_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top 100 songs with estimated play counts (frequent-items sketch)."""
    return approx.approx_top_songs(_plays(spark, folder), songs.DEFAULT_TOP_SONGS)


def user_listening_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per listener: plays, bad lines, distinct songs, sessions, active period."""
    plays = _plays(spark, folder)
    profile = plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.sum((~F.col("is_valid")).cast("long")).alias("n_invalid"),
        F.count_distinct("track_name").alias("distinct_songs"),
        F.count("played_at").alias("n_timed"),
        F.min("played_at").alias("first_played_at"),
        F.max("played_at").alias("last_played_at"),
    )
    per_user = sessions.sessions_per_user(sessions.assign_sessions(ingest.timed_plays(plays)))
    return profile.join(per_user, "user_id", "left").select(
        "user_id",
        "n_plays",
        "n_invalid",
        "distinct_songs",
        "n_timed",
        F.coalesce("n_sessions", F.lit(0)).cast("long").alias("n_sessions"),
        "longest_session_ms",
        "first_played_at",
        "last_played_at",
    )


def distinct_songs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: distinct titles per listener, written as a text report."""
    return jobs.distinct_songs_job(
        read_play_log(spark, folder), jobs.JobPaths.under(run_folder(spark, "distinct_songs_report"))
    )


def popular_songs_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: the 100 most played songs, written as a text report."""
    return jobs.popular_songs_job(
        read_play_log(spark, folder), jobs.JobPaths.under(run_folder(spark, "popular_songs_report"))
    )


def longest_sessions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: the 10 longest sessions (20-minute gap), written as a text report."""
    return jobs.longest_sessions_job(
        read_play_log(spark, folder), jobs.JobPaths.under(run_folder(spark, "longest_sessions_report"))
    )


def longest_closed_sessions_report(spark: SparkSession, folder: str) -> DataFrame:
    """The session report without each listener's last session, as the original job ran."""
    return jobs.longest_sessions_job(
        read_play_log(spark, folder),
        jobs.JobPaths.under(run_folder(spark, "longest_closed_sessions_report")),
        include_final=False,
    )


def longest_sessions_12h_report(spark: SparkSession, folder: str) -> DataFrame:
    """The session report with a 12-hour gap."""
    return jobs.longest_sessions_job(
        read_play_log(spark, folder),
        jobs.JobPaths.under(run_folder(spark, "longest_sessions_12h_report")),
        max_gap_ms=43_200_000,
    )


def build_session_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full session table of the raw log and return it."""
    path = f"{run_folder(spark, 'build_session_table')}/sessions"
    return jobs.session_table_job(read_play_log(spark, folder), path)


def session_playlist_export(spark: SparkSession, folder: str) -> DataFrame:
    """Every session of the raw log as a report line, also written as text files."""
    out = run_folder(spark, "session_playlist_export")
    table = jobs.session_table_job(read_play_log(spark, folder), f"{out}/sessions")
    return jobs.session_export_job(table, f"{out}/export")


def load_parsed_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest: the typed plays table partitioned by play date, with a time quarantine."""
    out = run_folder(spark, "load_parsed_plays")
    return jobs.load_plays_job(read_play_log(spark, folder), f"{out}/plays", f"{out}/quarantine")


def log_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log as text export files and read them back as raw lines."""
    out = f"{run_folder(spark, 'log_text_roundtrip')}/export"
    write_log_files(read_play_log(spark, folder), out)
    return read_log_lines(spark, out)


def incremental_plays_load(spark: SparkSession, folder: str, files_per_run: int | None = None) -> DataFrame:
    """Restartable load that adds only files not loaded yet, all at once or ``files_per_run`` at a time."""
    root = run_folder(spark, "incremental_plays_load")
    lines = read_play_log(spark, folder)
    incremental.load_all_new_files(lines, root, max_files_per_run=files_per_run)
    return incremental.loaded_plays(spark, root)


def upsert_song_play_counts(spark: SparkSession, folder: str, files_per_run: int | None = None) -> DataFrame:
    """Song play counts kept current by merging the export files run by run."""
    root = run_folder(spark, "upsert_song_play_counts")
    lines = read_play_log(spark, folder)
    while incremental.merge_song_play_counts(lines, root, max_files_per_run=files_per_run):
        pass
    return incremental.merged_table(spark, root, "counts", incremental.COUNTS_SCHEMA)


def upsert_distinct_songs(spark: SparkSession, folder: str, files_per_run: int | None = None) -> DataFrame:
    """Distinct songs per listener kept current by merging the export files run by run."""
    root = run_folder(spark, "upsert_distinct_songs")
    lines = read_play_log(spark, folder)
    while incremental.merge_distinct_songs(lines, root, max_files_per_run=files_per_run):
        pass
    return incremental.merged_table(spark, root, "distinct", incremental.DISTINCT_SCHEMA)


def incremental_session_table(spark: SparkSession, folder: str, files_per_run: int | None = None) -> DataFrame:
    """The session table kept current by merging the export files run by run, late plays included."""
    root = run_folder(spark, "incremental_session_table")
    lines = read_play_log(spark, folder)
    while incremental.merge_sessions(lines, root, max_files_per_run=files_per_run):
        pass
    return incremental.merged_sessions(spark, root)
