"""Every query with reference SQL returns exactly what the SQL states.

Runs over the smallest scale and over the odd copy of the tables (nulls,
repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from encore.plans import combined_queries, feed_queries, listens_queries, log_queries
from encore.plans.reference import reference_names, reference_sql
from tests.compare import assert_same_rows

MODULES = (log_queries, listens_queries, feed_queries, combined_queries)


def query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


ORDERED = {"distinct_songs_report", "distinct_songs_per_user", "popular_songs_report", "top_songs",
           "popular_valid_songs", "longest_sessions_report", "longest_closed_sessions_report",
           "longest_sessions_12h_report", "top_sessions", "feed_popular_songs", "feed_longest_sessions"}


@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference_sql(spark, tiny_dir, name):
    assert_same_rows(query(name)(spark, tiny_dir), reference_sql(name), tiny_dir, ordered=name in ORDERED)


@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(query(name)(spark, odd_dir), reference_sql(name), odd_dir, ordered=name in ORDERED)
