"""Estimate queries against exact answers computed independently in DuckDB.

Each estimate must stay within its stated error of the exact value for every
row, cover exactly the rows of the exact query, and ignore repeated input.
"""

from __future__ import annotations

import pytest

from encore.operators import approx, ingest
from encore.plans import feed_queries, listens_queries
from encore.plans.reference import reference_sql
from encore.sources.tables import read_play_log
from tests.compare import duckdb_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _exact(name: str, folder: str, key: int, value: int) -> dict:
    cols, rows = duckdb_rows(reference_sql(name), folder)
    return {tuple(r[:key]): r[value] for r in rows}


def _within(estimates: dict, exact: dict, rel: float) -> None:
    assert set(estimates) == set(exact)
    bad = [(k, estimates[k], exact[k]) for k in exact if abs(estimates[k] - exact[k]) > rel * exact[k]]
    assert not bad, f"{len(bad)} estimates off by more than {rel:.0%}, e.g. {bad[:3]}"


def test_repeated_lines_leave_distinct_estimates_unchanged(spark, folder):
    lines = read_play_log(spark, folder)
    once = approx.approx_distinct(ingest.parse_play_lines(lines), ["user_id"], "track_name", "est")
    twice = approx.approx_distinct(
        ingest.parse_play_lines(lines.unionByName(lines).unionByName(lines)), ["user_id"], "track_name", "est"
    )
    assert sorted(spark_rows(once)) == sorted(spark_rows(twice))


def test_session_duration_quantiles_by_rank(spark, folder):
    df = listens_queries.approx_session_duration_quantiles(spark, folder)
    assert df.columns == ["q", "duration_ms"]
    got = spark_rows(df.orderBy("q"))
    assert [r[0] for r in got] == [0.5, 0.9, 0.99]
    cols, rows = duckdb_rows(reference_sql("all_sessions"), folder)
    durations = sorted(r[cols.index("duration_ms")] for r in rows)
    size = len(durations)
    for q, value in got:
        ranks = [i + 1 for i, d in enumerate(durations) if d == value]
        assert ranks, f"{value} is not the length of any session"
        assert min(abs(r - q * size) for r in ranks) <= 0.01 * size + 1
    values = [r[1] for r in got]
    assert values == sorted(values)


def test_feed_distinct_estimates_within_ten_percent(spark, folder):
    df = feed_queries.feed_approx_distinct_songs(spark, folder)
    assert df.columns == ["user_id", "est_distinct_songs"]
    got = {(r[0],): r[1] for r in spark_rows(df)}
    _within(got, _exact("feed_distinct_songs", folder, 1, 1), 0.10)

