"""Golden tests on small invented logs: songs, charts, sessions, reports, bad lines and times."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from encore.functions.lines import parse_play_time
from encore.operators.ingest import parse_play_lines, timed_plays
from encore.operators.sessions import all_sessions, closed_sessions, longest_sessions
from encore.operators.songs import distinct_songs_per_user, song_play_counts, top_songs
from encore.plans import jobs

T = "\t"

# A clean log, made up for the test: a gap of exactly 20:00 and one of 20:01,
# a listener with one session, unsorted input, simultaneous plays, one title
# by two artists, case variants, a comma, an unbalanced quote, non-ASCII text.
CLEAN = [
    "u1\t2024-03-01T10:00:00Z\t\tAster\t\tIntro",
    "u1\t2024-03-01T10:05:00Z\t\tBirch\t\tIntro",
    "u1\t2024-03-01T10:25:00Z\t\tAster\t\tRain, Again",
    "u1\t2024-03-01T10:45:01Z\t\tAster\t\tIntro",
    "u1\t2024-03-01T12:00:00Z\t\tBirch\t\tDusk",
    "u1\t2024-03-01T12:10:00Z\t\tBirch\t\tDusk",
    "u2\t2024-03-01T09:40:00Z\t\tAster\t\tIntro",
    'u2\t2024-03-01T09:20:00Z\t\t"Cedar\t\tTwelve',
    "u2\t2024-03-01T09:00:00Z\t\tAster\t\tintro",
    "u10\t2024-03-01T08:00:00Z\t\tCedar\t\tZéphyr",
    "u10\t2024-03-01T08:00:00Z\t\tBirch\t\tDusk",
    "u10\t2024-03-01T08:10:00Z\t\tBirch\t\tDusk",
    "u10\t2024-03-01T23:00:00Z\t\tBirch\t\tDusk",
]

_T = "2024-03-01T10:00:00Z"
# Malformed lines, made up for the test, with the field count each must get.
MALFORMED = [
    (f"u1\t{_T}\t\tAster\t\tIntro", 6, "Aster", "Intro"),
    (f"u1\t{_T}\t\tAster\t\tIntro\t\t", 6, "Aster", "Intro"),
    (f"u1\t{_T}\ta1\tAster\tt1\t", 5, "Unknown", "Unknown"),
    (f"u1\t{_T}\ta1\tAster\tt1\tIntro\textra", 7, "Unknown", "Unknown"),
    (f"u2\t{_T}", 2, "Unknown", "Unknown"),
    (f"u2\t{_T}\ta1\t\tt1\tIntro", 6, "", "Intro"),
    ("u3", 1, "Unknown", "Unknown"),
    ("", 1, "Unknown", "Unknown"),
    ("\t\t", 1, "Unknown", "Unknown"),
]


def lines_df(spark, values, log_file="playlogs/dt=2024-03-01/export-0.tsv"):
    rows = [(log_file, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, value string")


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")


def read_report(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_distinct_songs_count_titles_alone(spark):
    plays = parse_play_lines(lines_df(spark, CLEAN))
    got = [tuple(r) for r in distinct_songs_per_user(plays).collect()]
    assert got == [("u1", 3), ("u10", 2), ("u2", 3)]


def test_song_chart_orders_ties_by_artist_then_title(spark):
    counts = song_play_counts(parse_play_lines(lines_df(spark, CLEAN)))
    got = [tuple(r) for r in top_songs(counts, 100).collect()]
    assert got == [
        ("Birch", "Dusk", 5),
        ("Aster", "Intro", 3),
        ('"Cedar', "Twelve", 1),
        ("Aster", "Rain, Again", 1),
        ("Aster", "intro", 1),
        ("Birch", "Intro", 1),
        ("Cedar", "Zéphyr", 1),
    ]
    assert [tuple(r) for r in top_songs(counts, 3).collect()] == got[:3]


def _top(rows):
    return [(r.user_id, r.session_start, r.session_end, list(r.playlist)) for r in rows]


def test_sessions_keep_final_and_continue_on_exact_gap(spark):
    plays = timed_plays(parse_play_lines(lines_df(spark, CLEAN)))
    got = _top(longest_sessions(all_sessions(plays), 10).collect())
    assert got == [
        ("u2", ts("2024-03-01T09:00:00Z"), ts("2024-03-01T09:40:00Z"), ["intro", "Twelve", "Intro"]),
        ("u1", ts("2024-03-01T10:00:00Z"), ts("2024-03-01T10:25:00Z"), ["Intro", "Intro", "Rain, Again"]),
        ("u1", ts("2024-03-01T12:00:00Z"), ts("2024-03-01T12:10:00Z"), ["Dusk", "Dusk"]),
        ("u10", ts("2024-03-01T08:00:00Z"), ts("2024-03-01T08:10:00Z"), ["Dusk", "Zéphyr", "Dusk"]),
        ("u1", ts("2024-03-01T10:45:01Z"), ts("2024-03-01T10:45:01Z"), ["Intro"]),
        ("u10", ts("2024-03-01T23:00:00Z"), ts("2024-03-01T23:00:00Z"), ["Dusk"]),
    ]


def test_closed_sessions_drop_each_listeners_last(spark):
    plays = timed_plays(parse_play_lines(lines_df(spark, CLEAN)))
    got = _top(longest_sessions(closed_sessions(all_sessions(plays)), 10).collect())
    assert got == [
        ("u1", ts("2024-03-01T10:00:00Z"), ts("2024-03-01T10:25:00Z"), ["Intro", "Intro", "Rain, Again"]),
        ("u10", ts("2024-03-01T08:00:00Z"), ts("2024-03-01T08:10:00Z"), ["Dusk", "Zéphyr", "Dusk"]),
        ("u1", ts("2024-03-01T10:45:01Z"), ts("2024-03-01T10:45:01Z"), ["Intro"]),
    ]


def test_small_buckets_give_the_same_sessions(spark):
    # One-minute buckets split every listener into many pieces; the answer must not move.
    plays = timed_plays(parse_play_lines(lines_df(spark, CLEAN)))
    wide = sorted(map(tuple, all_sessions(plays).collect()))
    narrow = sorted(map(tuple, all_sessions(plays, bucket_seconds=60).collect()))
    assert wide == narrow


def test_reports_are_written_in_rank_order(spark, scratch):
    lines = lines_df(spark, CLEAN)
    jobs.longest_sessions_job(lines, jobs.JobPaths.under(f"{scratch}/sessions"))
    assert read_report(f"{scratch}/sessions/report") == [
        "u2\t2024-03-01T09:00:00Z\t2024-03-01T09:40:00Z\tList(intro, Twelve, Intro)",
        "u1\t2024-03-01T10:00:00Z\t2024-03-01T10:25:00Z\tList(Intro, Intro, Rain, Again)",
        "u1\t2024-03-01T12:00:00Z\t2024-03-01T12:10:00Z\tList(Dusk, Dusk)",
        "u10\t2024-03-01T08:00:00Z\t2024-03-01T08:10:00Z\tList(Dusk, Zéphyr, Dusk)",
        "u1\t2024-03-01T10:45:01Z\t2024-03-01T10:45:01Z\tList(Intro)",
        "u10\t2024-03-01T23:00:00Z\t2024-03-01T23:00:00Z\tList(Dusk)",
    ]
    jobs.distinct_songs_job(lines, jobs.JobPaths.under(f"{scratch}/distinct"))
    assert read_report(f"{scratch}/distinct/report") == ["u1\t3", "u10\t2", "u2\t3"]
    jobs.popular_songs_job(lines, jobs.JobPaths.under(f"{scratch}/popular"), n=3)
    assert read_report(f"{scratch}/popular/report") == ["Birch\tDusk\t5", "Aster\tIntro\t3", '"Cedar\tTwelve\t1']
    # Writing again replaces the report instead of adding to it.
    jobs.popular_songs_job(lines, jobs.JobPaths.under(f"{scratch}/popular"), n=2)
    assert read_report(f"{scratch}/popular/report") == ["Birch\tDusk\t5", "Aster\tIntro\t3"]


def test_reports_from_text_files(spark, scratch):
    folder = f"{scratch}/in/playlogs/dt=2024-03-01"
    os.makedirs(folder)
    with open(f"{folder}/export-0.tsv", "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(CLEAN) + "\n")
    result = jobs.distinct_songs_from_text(spark, f"{scratch}/in", f"{scratch}/out")
    assert [tuple(r) for r in result.collect()] == [("u1", 3), ("u10", 2), ("u2", 3)]


def test_malformed_lines_are_kept_as_unknown(spark):
    plays = parse_play_lines(lines_df(spark, [m[0] for m in MALFORMED]))
    got = [(r.n_fields, r.artist_name, r.track_name) for r in plays.orderBy("line_no").collect()]
    assert got == [(n, a, t) for _, n, a, t in MALFORMED]
    assert [tuple(r) for r in distinct_songs_per_user(plays).collect()] == [("", 1), ("u1", 2), ("u2", 2), ("u3", 1)]
    counts = sorted(tuple(r) for r in song_play_counts(plays).collect())
    assert counts == [("", "Intro", 1), ("Aster", "Intro", 2), ("Unknown", "Unknown", 6)]


def test_bad_times_drop_or_fail(spark):
    plays = parse_play_lines(lines_df(spark, [m[0] for m in MALFORMED]))
    rows = all_sessions(timed_plays(plays, "drop")).orderBy("user_id").collect()
    assert [(r.user_id, r.duration_ms, list(r.playlist)) for r in rows] == [
        ("u1", 0, ["Intro", "Intro", "Unknown", "Unknown"]),
        ("u2", 0, ["Intro", "Unknown"]),
    ]
    # Several failing stages arrive wrapped in one Java error; the message is what matters.
    with pytest.raises((PySparkException, Py4JJavaError), match="unparseable time"):
        all_sessions(timed_plays(plays, "error")).collect()


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-01T10:00:00Z", ts("2024-03-01T10:00:00Z")),
        ("", None),
        ("junk", None),
        ("2024-03-01 10:00:00", None),
        ("2024-03-01T10:00:00.5Z", None),
        ("2024-03-01T10:00:00+01:00", None),
        ("2024-02-30T10:00:00Z", None),
        ("2024-03-01T10:00:00Zx", None),
        ("2024-3-1T10:0:0Z", None),
        ("2024-03-01T24:00:00Z", None),
        ("2024-03-01T10:00:00Z\r", None),
        ("2024-02-29T23:59:59Z", ts("2024-02-29T23:59:59Z")),
    ],
)
def test_strict_time_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_play_time("t").alias("p")).first().p
    assert got == expected


def test_times_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        plays = parse_play_lines(lines_df(spark, CLEAN[:1]))
        row = plays.select(F.unix_seconds("played_at").alias("s")).first()
        assert row.s == int(ts("2024-03-01T10:00:00Z").replace(tzinfo=dt.timezone.utc).timestamp())
        report = plays.select(jobs.format_play_time("played_at").alias("t")).first().t
        assert report == "2024-03-01T10:00:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
