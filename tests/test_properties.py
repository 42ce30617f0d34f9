"""Properties that must hold whatever the data: sums, gap rules, plan shapes.

Run over the typed plays at the small scale and over the odd copy.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.functions.lines import millis_between
from encore.operators import ingest, sessions, songs
from encore.plans import listens_queries, log_queries
from encore.sources.tables import read_listens
from tests.compare import spark_rows

GAP_MS = sessions.DEFAULT_MAX_GAP_MS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _timed(spark, folder):
    plays = ingest.listens_plays(read_listens(spark, folder))
    return ingest.timed_plays(plays).select("user_id", "played_at", "track_name")


def test_play_counts_and_playlists_account_for_every_play(spark, folder):
    plays = ingest.listens_plays(read_listens(spark, folder))
    total = plays.count()
    assert songs.song_play_counts(plays).agg(F.sum("play_count")).first()[0] == total
    timed = _timed(spark, folder)
    rows = sessions.all_sessions(timed)
    sums = rows.agg(F.sum("n_plays"), F.sum(F.size("playlist"))).first()
    assert sums[0] == sums[1] == timed.count()


def test_gaps_inside_sessions_never_exceed_the_threshold(spark, folder):
    tagged = sessions.assign_sessions(_timed(spark, folder))
    first_of_session = tagged.groupBy("user_id", "session_no").agg(F.min("play_no").alias("play_no"))
    opening = tagged.join(first_of_session, ["user_id", "session_no", "play_no"], "left_semi")
    inside = tagged.join(first_of_session, ["user_id", "session_no", "play_no"], "left_anti")
    assert inside.where(F.col("gap_ms") > GAP_MS).count() == 0
    assert opening.where((F.col("session_no") > 1) & (F.col("gap_ms") <= GAP_MS)).count() == 0
    assert opening.where((F.col("session_no") == 1) & (F.col("gap_ms") != 0)).count() == 0


def test_all_minus_closed_sessions_is_one_per_listener(spark, folder):
    timed = _timed(spark, folder)
    rows = sessions.all_sessions(timed)
    closed = sessions.closed_sessions(rows)
    listeners = timed.select("user_id").distinct().count()
    assert rows.count() - closed.count() == listeners


def test_sessions_do_not_depend_on_partitions_or_bucket_width(spark, folder):
    timed = _timed(spark, folder)
    reference = sorted(spark_rows(sessions.all_sessions(timed)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        narrow = sorted(spark_rows(sessions.all_sessions(timed.repartition(11), bucket_seconds=300)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        wide = sorted(spark_rows(sessions.all_sessions(timed, bucket_seconds=86_400 * 30)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert narrow == reference
    assert wide == reference


def test_sessions_agree_with_spark_session_windows(spark, folder):
    timed = _timed(spark, folder)
    ours = sessions.all_sessions(timed).select("user_id", "session_start", "session_end", "n_plays")
    # session_window ends a window at the last event plus the gap, so bounds come from min/max.
    windows = (
        timed.groupBy("user_id", F.session_window("played_at", f"{GAP_MS // 1000} seconds").alias("w"))
        .agg(
            F.min("played_at").alias("session_start"),
            F.max("played_at").alias("session_end"),
            F.count(F.lit(1)).alias("n_plays"),
        )
        .select("user_id", "session_start", "session_end", "n_plays")
    )
    assert sorted(spark_rows(ours)) == sorted(spark_rows(windows))


def test_durations_are_end_minus_start(spark, folder):
    rows = sessions.all_sessions(_timed(spark, folder))
    wrong = rows.where(F.col("duration_ms") != millis_between("session_end", "session_start"))
    assert wrong.count() == 0


PLAN_QUERIES = [
    (listens_queries, "distinct_songs_per_user"),
    (listens_queries, "top_songs"),
    (listens_queries, "all_sessions"),
    (listens_queries, "top_sessions"),
    (listens_queries, "user_histories"),
    (listens_queries, "longest_session_per_user"),
    (listens_queries, "listener_top_song"),
    (log_queries, "parse_play_log"),
    (log_queries, "user_listening_summary"),
    (log_queries, "out_of_order_log_plays"),
]


@pytest.mark.parametrize("module,name", PLAN_QUERIES, ids=[n for _, n in PLAN_QUERIES])
def test_plans_stay_in_the_jvm(spark, folder, module, name):
    plan = getattr(module, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in PYTHON_NODES if node in plan]


def _exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(1 for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line)


def test_song_chart_shuffles_once(spark, folder):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _exchanges(listens_queries.top_songs(spark, folder)) == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def test_session_scan_reads_only_needed_columns(spark, folder):
    plan = listens_queries.all_sessions(spark, folder)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert schemas
    for line in schemas:
        assert "artist_id" not in line and "track_id" not in line


def test_out_of_order_audit_does_not_depend_on_block_size(spark, folder):
    from encore.operators import audits

    plays = ingest.parse_play_lines(spark.read.parquet(f"{folder}/play_log.parquet"))
    keys = ["log_file", "line_no"]
    whole_files = audits.out_of_order_plays(plays, keys, F.col("log_file"), keys)
    tiny_blocks = audits.out_of_order_plays(plays, keys, F.struct("log_file", F.floor(F.col("line_no") / 3)), keys)
    expected = sorted(spark_rows(whole_files))
    assert sorted(spark_rows(tiny_blocks)) == expected
    assert sorted(spark_rows(log_queries.out_of_order_log_plays(spark, folder))) == expected


@pytest.mark.parametrize("name", ["all_sessions", "top_sessions", "play_gaps"])
def test_session_queries_scan_and_shuffle_the_plays_once(spark, folder, name):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = getattr(listens_queries, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert sum(1 for line in plan.splitlines() if "FileScan" in line) == 1
    assert "ReusedExchange" in plan


def test_nested_session_lists_do_not_depend_on_block_size(spark, folder, monkeypatch):
    rows = sessions.all_sessions(_timed(spark, folder))
    expected = sorted(spark_rows(sessions.user_session_lists(rows)))
    monkeypatch.setattr(sessions, "SESSIONS_PER_CHUNK", 2)
    assert sorted(spark_rows(sessions.user_session_lists(rows))) == expected
    flat = sessions.flatten_sessions(sessions.user_session_lists(rows))
    assert flat.count() == rows.count()
