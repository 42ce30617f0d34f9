"""Inputs that arrive in unusual ways: old files, odd folder names, silent partitions, clock changes."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from encore.functions.lines import format_play_time
from encore.operators.approx import approx_distinct
from encore.operators.ingest import timed_plays
from encore.operators.sessions import all_sessions, assign_sessions
from encore.plans import jobs, log_queries
from encore.sources.tables import PLAY_FEED_SCHEMA, read_listens, read_play_log
from encore.sources.text_log import read_log_lines, write_log_files
from encore.streaming import batch_outputs, feed, sessions

DAY = dt.datetime(2024, 1, 1)


def _message(number: int, partition: int, user: str, minutes: float) -> tuple:
    """An invented play that arrives as it is played, ``minutes`` after midnight."""
    at = DAY + dt.timedelta(minutes=minutes)
    return number, partition, number, at, f"{user}\t{at:%Y-%m-%dT%H:%M:%SZ}\ta\tArtist\tt\tTitle"


def _deliver(spark, folder: str, name: str, rows: list[tuple], days_old: float = 0) -> None:
    """Put one feed file into ``folder``, last changed ``days_old`` days ago."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{name}.parquet"
    spark.createDataFrame(rows, PLAY_FEED_SCHEMA).toPandas().to_parquet(path, coerce_timestamps="us")
    changed = time.time() - days_old * 86_400
    os.utime(path, (changed, changed))


def test_files_with_old_dates_are_landed(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/plays", f"{scratch}/checkpoint"
    _deliver(spark, source, "new", [_message(1, 0, "a", 1)])
    feed.land_feed(spark, source, table, checkpoint)
    _deliver(spark, source, "old", [_message(2, 0, "a", 2)], days_old=30)
    feed.land_feed(spark, source, table, checkpoint)
    assert {r.message_id for r in feed.read_landed(spark, table).collect()} == {1, 2}


def test_a_first_batch_is_read_once(spark, scratch):
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/plays", f"{scratch}/checkpoint"
    # Invented messages: the second is delivered twice.
    _deliver(spark, source, "1", [_message(1, 0, "a", 1), _message(2, 0, "a", 2), _message(2, 0, "a", 2)])
    first = feed.land_feed(spark, source, table, checkpoint)
    assert [p["numInputRows"] for p in first.recentProgress] == [3]
    _deliver(spark, source, "2", [_message(2, 0, "a", 2), _message(3, 0, "a", 3)])
    feed.land_feed(spark, source, table, checkpoint)
    assert sorted(r.message_id for r in feed.read_landed(spark, table).collect()) == [1, 2, 3]


def test_a_silent_partition_holds_up_only_its_own_listeners(spark, scratch):
    source, out = f"{scratch}/in", f"{scratch}/out"
    run = lambda: sessions.run_feed_sessions(spark, source, f"{scratch}/plays", out, f"{scratch}/checkpoint")
    _deliver(spark, source, "1", [_message(1, 0, "quiet", 0), _message(2, 1, "busy", 0), _message(3, 1, "", 0)], 0.02)
    run()
    _deliver(spark, source, "2", [_message(4, 1, "busy", 2000)])
    run()
    closed = batch_outputs.read_all(spark, out, "closed", sessions.SESSION_SCHEMA).collect()
    assert [(r.user_id, r.session_start) for r in closed] == [("busy", DAY)]
    assert sessions.final_sessions(spark, f"{scratch}/plays", out).count() == 4


def test_a_session_without_a_pause_costs_one_row_of_state(spark, scratch):
    source, landed, out = (f"{scratch}/{name}" for name in ("in", "plays", "out"))
    for i in range(3):
        rows = [_message(100 * i + j, 0, "tireless", 1000 * i + 10 * j) for j in range(100)]
        _deliver(spark, source, str(i), [*rows, _message(1000 + i, 0, f"guest {i}", 1000 * i)], 1 - 0.1 * i)
        sessions.run_feed_sessions(spark, source, landed, out, f"{scratch}/checkpoint")
        state = spark.read.parquet(batch_outputs.latest(spark, out).table("parts")).where("is_open")
        assert state.where("user_id = 'tireless'").count() == 1
    longest = sessions.current_board(spark, landed, out, 1).first()
    assert (longest.user_id, longest.n_plays, len(longest.playlist)) == ("tireless", 300, 300)
    assert longest.session_end - longest.session_start == dt.timedelta(minutes=2990)
    assert sessions.final_sessions(spark, landed, out).count() == 4


def test_closing_sessions_reads_only_plays_of_earlier_batches(spark, scratch):
    """Plays that the batch itself brought are at hand, so nothing needs to be landed where they are not."""
    landed, out = f"{scratch}/plays", f"{scratch}/out"
    # Invented messages: a repeated play, one without a title, one without a listener, and lines without a time.
    first = [_message(i, 0, user, m) for i, (user, m) in enumerate([("a", 0), ("a", 5), ("a", 5), ("", 3), ("b", 1999), ("a", 2000)])]
    first += [(7, 0, 7, DAY, "a\t2024-01-01T00:00:00Z"), (8, 0, 8, DAY, "a"), (9, 0, 9, DAY, None)]
    second = [_message(10, 0, "b", 2005), _message(11, 0, "c", 4000)]
    batches = [
        feed.parse_messages(spark.createDataFrame(rows, PLAY_FEED_SCHEMA)).withColumn("landing_batch", F.lit(i).cast("long"))
        for i, rows in enumerate((first, second))
    ]
    step = sessions.session_step(landed, out)
    step(batches[0], 0)
    batches[0].write.partitionBy("received_date").parquet(landed)
    step(batches[1], 1)
    closed = batch_outputs.read_all(spark, out, "closed", sessions.SESSION_SCHEMA)
    found = {(r.user_id, (r.session_start - DAY).total_seconds() / 60, r.duration_ms // 60_000, *r.playlist) for r in closed.collect()}
    assert found == {
        ("", 3, 0, "Title"),
        ("a", 0, 5, "Title", "Unknown", "Title", "Title"),
        ("a", 2000, 0, "Title"),
        ("b", 1999, 6, "Title", "Title"),
    }


@pytest.mark.parametrize("name", ["in put", "100% + more", "plain"])
def test_text_files_are_read_from_any_folder(spark, scratch, name):
    rows = [("p q/a+b.tsv", i, f"line {i}\r") for i in range(1, 200)] + [("c.tsv", 1, "")]
    lines = spark.createDataFrame(rows, "log_file string, line_no bigint, value string")
    write_log_files(lines, f"{scratch}/{name}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")  # several splits a file
    try:
        assert sorted(map(tuple, read_log_lines(spark, f"{scratch}/{name}").collect())) == sorted(rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_without_numbers_are_read_once(spark, scratch):
    lines = spark.createDataFrame([("a.tsv", 1, "x"), ("a.tsv", 2, "y\r"), ("b.tsv", 1, "x")], "log_file string, line_no bigint, value string")
    write_log_files(lines, f"{scratch}/in")
    read = read_log_lines(spark, f"{scratch}/in", numbered=False)
    assert sorted(map(tuple, read.collect())) == [("a.tsv", "x"), ("a.tsv", "y\r"), ("b.tsv", "x")]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and "Exchange" not in plan and "Join" not in plan


def test_text_job_equals_table_job_and_counts_dropped_lines(spark, scratch, tiny_dir):
    write_log_files(read_play_log(spark, tiny_dir), f"{scratch}/in put")
    found = jobs.longest_sessions_from_text(spark, f"{scratch}/in put", f"{scratch}/out").collect()
    assert found == log_queries.longest_sessions_report(spark, tiny_dir).collect()
    dropped = spark.read.parquet(f"{scratch}/out/audit/lines")
    expected = log_queries.check_play_times(spark, tiny_dir)
    assert {(r.log_file, r.line_no) for r in dropped.collect()} == {(r.log_file, r.line_no) for r in expected.collect()}
    assert spark.read.parquet(f"{scratch}/out/audit/count").first().dropped_lines == expected.count()


def test_sessions_from_text_need_no_line_numbers(spark, scratch, monkeypatch):
    used = []
    monkeypatch.setattr(jobs, "assign_sessions", lambda plays, *rest: used.append(plays) or assign_sessions(plays, *rest))
    play = "u\t2024-01-01T00:00:00Z\ta\tArtist\tt\tTitle"
    # Invented lines: one comes twice, one has no title; the others have no listener, no time, or a carriage return after it.
    values = [play, "", play, "u\t2024-01-01T00:05:00Z", "u\tlast week\ta\tArtist\tt\tTitle", "\t2024-01-01T00:00:00Z", "u\t2024-01-01T00:06:00Z\r"]
    lines = spark.createDataFrame([("x.tsv", i, v) for i, v in enumerate(values, 1)], "log_file string, line_no bigint, value string")
    write_log_files(lines, f"{scratch}/in")
    found = jobs.longest_sessions_from_text(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [(r.user_id, r.duration_ms, r.playlist) for r in found] == [("u", 300_000, ["Title", "Title", "Unknown"]), ("", 0, ["Unknown"])]
    dropped = spark.read.parquet(f"{scratch}/out/audit/lines").collect()
    assert sorted(map(tuple, dropped)) == [("x.tsv", i, values[i - 1]) for i in (2, 5, 7)]
    plan = used[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and "Join" not in plan


def test_report_times_do_not_follow_the_session_zone(spark):
    times = ["2024-03-10T02:30:00Z", "2024-03-10T07:30:00Z", "2024-11-03T05:30:00Z", "2024-11-03T06:30:00Z"]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in times], "t string")
        assert [r[0] for r in rows.select(format_play_time(F.col("t").cast("timestamp"))).collect()] == times
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_strict_sessions_fail_on_a_missing_time(spark, tiny_dir):
    listens = read_listens(spark, tiny_dir)
    assert listens.where("played_at IS NULL").count()
    with pytest.raises(Exception, match="missing or unparseable time"):
        all_sessions(timed_plays(listens, "error")).count()


@pytest.mark.parametrize("size", [9, 10])
def test_estimates_of_small_groups_are_within_their_bound(spark, size):
    values = spark.range(60_000 * size).select(F.expr(f"id div {size}").alias("g"), F.xxhash64("id").cast("string").alias("v"))
    found = approx_distinct(values, ["g"], "v", "n")
    assert found.where(F.abs(F.col("n") - size) > 0.05 * size).count() == 0


def test_estimates_count_the_empty_text(spark):
    rows = spark.createDataFrame([("a", ""), ("a", "x"), ("a", None)], "g string, v string")
    assert round(approx_distinct(rows, ["g"], "v", "n").first().n) == 2


def test_quarantine_holds_exactly_the_lines_without_a_time(spark, scratch, tiny_dir):
    lines = read_play_log(spark, tiny_dir)
    jobs.load_plays_job(lines, f"{scratch}/plays", f"{scratch}/quarantine")
    kept = spark.read.parquet(f"{scratch}/quarantine")
    keys = ["log_file", "line_no"]
    expected = log_queries.check_play_times(spark, tiny_dir).select(keys)
    assert kept.select(keys).exceptAll(expected).count() == expected.exceptAll(kept.select(keys)).count() == 0
    assert kept.join(lines, [*keys, "value"]).count() == expected.count()
