"""Whole jobs: raw log lines in, tables and UTF-8 text reports out.

Each job takes a DataFrame of lines (``log_file, line_no, value``) so that it
runs the same over plain-text export files (:func:`encore.sources.read_log_lines`)
or a table of lines.  Each writes its result table to ``table_path`` first and
builds the report from that table, so the report and the returned DataFrame
never recompute the plan.  All paths are parameters; writing replaces what was
there before.

The ``*_from_text`` entry points read the log as plain text files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.lines import format_play_time, render_playlist, tab_joined, utc_date
from encore.operators.accounts import screen_accounts
from encore.operators.audience import daily_listener_summaries
from encore.operators.ingest import malformed_records, parse_play_lines, timed_plays
from encore.operators.reconcile import DEFAULT_MAX_SKEW_MS, reconcile_plays
from encore.operators.sessions import (
    DEFAULT_BUCKET_SECONDS,
    DEFAULT_MAX_GAP_MS,
    all_sessions,
    assign_sessions,
    longest_sessions,
    longest_sessions_with_playlists,
)
from encore.operators.songs import DEFAULT_TOP_SONGS, distinct_songs_per_user, song_play_counts, top_songs
from encore.sources.reports import write_text_report
from encore.sources.text_log import read_log_lines

LINE_KEYS = ["log_file", "line_no"]

REPORT_SESSION_COLUMNS = ["user_id", "session_start", "session_end", "duration_ms", "playlist"]


@dataclass(frozen=True)
class JobPaths:
    """Output locations of one job run."""

    table: str
    report: str
    audit: str | None = None

    @classmethod
    def under(cls, folder: str) -> "JobPaths":
        return cls(table=f"{folder}/table", report=f"{folder}/report", audit=f"{folder}/audit")


def _save(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _write_malformed(lines: DataFrame, path: str | None) -> None:
    if path:
        malformed_records(lines).write.mode("overwrite").parquet(path)


def distinct_songs_job(lines: DataFrame, paths: JobPaths) -> DataFrame:
    """Distinct titles per listener, as a table and a ``user<TAB>count`` report.

    Malformed lines are reported to ``paths.audit``.  Rows are in listener
    (code-point) order.
    """
    _write_malformed(lines, paths.audit)
    table = _save(distinct_songs_per_user(parse_play_lines(lines)), paths.table)
    ordered = table.orderBy("user_id")
    write_text_report(ordered, tab_joined("user_id", F.col("distinct_songs").cast("string")), paths.report)
    return ordered


def popular_songs_job(lines: DataFrame, paths: JobPaths, n: int = DEFAULT_TOP_SONGS) -> DataFrame:
    """The ``n`` most played (artist, title) pairs as a table and an ``artist<TAB>title<TAB>count`` report."""
    _write_malformed(lines, paths.audit)
    table = _save(top_songs(song_play_counts(parse_play_lines(lines)), n), paths.table)
    ordered = top_songs(table, n)
    line = tab_joined("artist_name", "track_name", F.col("play_count").cast("string"))
    write_text_report(ordered, line, paths.report, single_file=True)
    return ordered


def session_report_line() -> "F.Column":
    """``user<TAB>start<TAB>end<TAB>List(t1, t2, ...)`` with UTC times."""
    return tab_joined(
        "user_id",
        format_play_time("session_start"),
        format_play_time("session_end"),
        render_playlist("playlist"),
    )


def _session_plays(lines: DataFrame, unnumbered: DataFrame, dropped_path: str | None, on_bad_time: str) -> DataFrame:
    if dropped_path and on_bad_time == "drop":
        untimed = parse_play_lines(lines, keep_value=True).where(F.col("played_at").isNull())
        dropped = _save(untimed.select(*LINE_KEYS, "value"), f"{dropped_path}/lines")
        dropped.agg(F.count("*").alias("dropped_lines")).write.mode("overwrite").parquet(f"{dropped_path}/count")
    return timed_plays(parse_play_lines(unnumbered), on_bad_time)


def longest_sessions_job(
    lines: DataFrame,
    paths: JobPaths,
    n: int = 10,
    max_gap_ms: int = DEFAULT_MAX_GAP_MS,
    *,
    include_final: bool = True,
    on_bad_time: str = "drop",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    unnumbered: DataFrame | None = None,
) -> DataFrame:
    """The ``n`` longest sessions with ordered playlists, as a table and a text report.

    Lines with unusable times are written to ``lines`` under ``paths.audit``, their
    number to ``count``, and left out (``on_bad_time="drop"``), or make the job fail (``"error"``).  With
    ``include_final=False`` each listener's last session is left out before
    ranking, as the original job did.

    Only the lines left out are reported with their numbers.  Where numbering costs
    extra, ``unnumbered`` gives the same lines without it, to build sessions from.
    """
    plays = _session_plays(lines, lines if unnumbered is None else unnumbered, paths.audit, on_bad_time)
    tagged = assign_sessions(plays, max_gap_ms, bucket_seconds)
    top = longest_sessions_with_playlists(tagged, n, include_final=include_final)
    table = _save(top.select(*REPORT_SESSION_COLUMNS), paths.table)
    ordered = longest_sessions(table, n)
    write_text_report(ordered, session_report_line(), paths.report, single_file=True)
    return ordered


def session_table_job(
    lines: DataFrame,
    table_path: str,
    max_gap_ms: int = DEFAULT_MAX_GAP_MS,
    *,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Write every session of every listener (the full session table) to ``table_path``."""
    plays = timed_plays(parse_play_lines(lines))
    return _save(all_sessions(plays, max_gap_ms, bucket_seconds), table_path)


def session_export_job(sessions_table: DataFrame, export_path: str) -> DataFrame:
    """Export sessions as report lines (``user_id, session_no, line``) and as text files."""
    rows = sessions_table.select("user_id", "session_no", session_report_line().alias("line"))
    rows.orderBy("user_id", "session_no").select("line").write.mode("overwrite").option(
        "lineSep", "\n"
    ).text(export_path)
    return rows


def reconciled_plays_job(plays: DataFrame, path: str, max_skew_ms: int = DEFAULT_MAX_SKEW_MS) -> DataFrame:
    """Write the history of ``plays`` from all sources, each play once, to ``path``."""
    return _save(reconcile_plays(plays, max_skew_ms), path)


def screen_accounts_job(lines: DataFrame, folder: str) -> DataFrame:
    """Screen all accounts of a log, and write those that are automated to ``flagged`` under ``folder``.

    Other jobs can leave the flagged ones out with ``encore.operators.accounts.without_accounts``.
    """
    screened = _save(screen_accounts(parse_play_lines(lines)), f"{folder}/screened")
    screened.where("is_automated").write.mode("overwrite").parquet(f"{folder}/flagged")
    return screened


def listener_summaries_job(lines: DataFrame, path: str) -> DataFrame:
    """Write one small summary of the listeners per day of play, from which any period can be answered."""
    return _save(daily_listener_summaries(parse_play_lines(lines)), path)


def load_plays_job(lines: DataFrame, plays_path: str, quarantine_path: str) -> DataFrame:
    """Parse lines into a typed plays table partitioned by UTC play date.

    Lines with an unusable time go only to the quarantine table (with their
    text and field count); every line lands in exactly one of the two.  Both
    tables are replaced, so running again over the same lines never
    duplicates rows.
    """
    parsed = parse_play_lines(lines, keep_value=True)
    good = parsed.where(F.col("played_at").isNotNull()).select(
        *LINE_KEYS,
        "user_id",
        "played_at",
        "artist_name",
        "track_name",
        "is_valid",
        utc_date("played_at").alias("play_date"),
    )
    bad = parsed.where(F.col("played_at").isNull()).select(*LINE_KEYS, "value", "n_fields")
    # A day's plays are gathered before they are written, in parts of a good file size.
    good.hint("rebalance", "play_date").write.mode("overwrite").partitionBy("play_date").parquet(plays_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(plays_path)


def distinct_songs_from_text(spark: SparkSession, input_path: str, output_folder: str) -> DataFrame:
    """Run :func:`distinct_songs_job` over plain-text export files; malformed lines are reported without their numbers."""
    return distinct_songs_job(read_log_lines(spark, input_path, numbered=False), JobPaths.under(output_folder))


def popular_songs_from_text(spark: SparkSession, input_path: str, output_folder: str, n: int = DEFAULT_TOP_SONGS) -> DataFrame:
    """Run :func:`popular_songs_job` over plain-text export files; malformed lines are reported without their numbers."""
    return popular_songs_job(read_log_lines(spark, input_path, numbered=False), JobPaths.under(output_folder), n)


def longest_sessions_from_text(
    spark: SparkSession, input_path: str, output_folder: str, n: int = 10, max_gap_ms: int = DEFAULT_MAX_GAP_MS, **kwargs
) -> DataFrame:
    """Run :func:`longest_sessions_job` over plain-text export files."""
    unnumbered = read_log_lines(spark, input_path, numbered=False)
    return longest_sessions_job(
        read_log_lines(spark, input_path), JobPaths.under(output_folder), n, max_gap_ms, unnumbered=unnumbered, **kwargs
    )
