"""Reconciled plays, spelling variants and audience figures against plain calculations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from encore.operators import accounts, reconcile, spelling
from encore.operators.ingest import parse_play_lines
from encore.operators.songs import song_play_counts
from encore.plans import combined_queries, log_queries
from encore.sources.tables import read_play_log


def _groups(plays: list[tuple], max_skew: int) -> Counter:
    """Repeats the matching rule literally: the earliest open play takes the earliest one of each other source."""
    series, groups = defaultdict(list), Counter()
    for user, at, artist, title, valid, source in plays:
        if at is not None and valid:
            series[user, artist, title].append((at, source))
        elif at is not None:
            groups[user, at, artist, title, frozenset([source])] += 1
    for (user, artist, title), rest in series.items():
        rest.sort()
        while rest:
            first, source = rest.pop(0)
            sources = {source}
            for other in set(reconcile.SOURCES) - sources:
                near = next((play for play in rest if play[1] == other), None)
                if near and near[0] - first <= dt.timedelta(milliseconds=max_skew):
                    rest.remove(near)
                    sources.add(other)
            groups[user, first, artist, title, frozenset(sources)] += 1
    return groups


def _found(frame) -> Counter:
    return Counter(
        (r.user_id, r.played_at, r.artist_name, r.track_name, frozenset(s for s in reconcile.SOURCES if r[f"in_{s}"]))
        for r in frame.collect()
    )


def test_reconciled_plays_of_crowded_moments(spark):
    draw, start = random.Random(1), dt.datetime(2024, 1, 1, 23, 50)
    plays = [
        (f"u{draw.randrange(3)}", start + dt.timedelta(seconds=draw.randrange(0, 4000, draw.choice([1, 40]))), "a", f"t{draw.randrange(4)}", True, draw.choice(reconcile.SOURCES))
        for _ in range(1500)
    ]
    plays += [("u0", start, "Unknown", "Unknown", False, "log")] * 2 + [("u0", None, "a", "t0", True, "log")]
    frame = spark.createDataFrame(plays, "user_id string, played_at timestamp, artist_name string, track_name string, is_valid boolean, source string")
    for skew in (0, 7000, 120_000):
        assert _found(reconcile.reconcile_plays(frame, skew)) == _groups(plays, skew)


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_reconciled_plays_of_all_sources(spark, request, folder):
    folder = request.getfixturevalue(folder)
    plays = [tuple(r) for r in combined_queries.all_source_plays(spark, folder).collect()]
    assert _found(combined_queries.reconciled_plays(spark, folder)) == _groups(plays, 120_000)


def _one_edit(a: str, b: str) -> bool:
    """Whether two texts are equal but for one character inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or (len(b) - len(a) < 2 and a[at + (len(a) == len(b)) :] == b[at + 1 :])


def _variants(songs: dict) -> dict:
    ranked = sorted(songs, key=lambda song: (-songs[song], song))
    lowered = [(artist.lower(), title.lower(), [c for c in artist + title if c in "0123456789"]) for artist, title in ranked]
    found = {}
    for i, (artist, title, digits) in enumerate(lowered):
        for j in range(i):
            other = lowered[j]
            near = (artist == other[0] and _one_edit(title, other[1])) or (title == other[1] and _one_edit(artist, other[0]))
            if near and digits == other[2]:
                found[ranked[i]] = ranked[j]
                break
    return found


def test_spelling_variants_equal_all_comparisons(spark):
    draw = random.Random(2)
    songs = {("".join(draw.choices("aB1é", k=draw.randint(0, 3))), "".join(draw.choices("abA2", k=draw.randint(1, 4)))): draw.randint(1, 9) for _ in range(400)}
    songs |= {("Ab", "x" * 3000): 5, ("Ab", "x" * 2999 + "y"): 4, ("ba", "x" * 3000): 9, ("Part", "1"): 9, ("Part", "2"): 8}
    frame = spark.createDataFrame([(*song, plays) for song, plays in songs.items()], "artist_name string, track_name string, play_count long")
    found = {(r.artist_name, r.track_name): r for r in spelling.spelling_variants(frame).collect()}
    assert {song: (r.main_artist_name, r.main_track_name) for song, r in found.items()} == _variants(songs)
    assert all((r.play_count, r.main_play_count) == (songs[s], songs[r.main_artist_name, r.main_track_name]) for s, r in found.items())


def test_spelling_variants_of_the_log(spark, tiny_dir):
    counts = song_play_counts(parse_play_lines(read_play_log(spark, tiny_dir)).where("is_valid")).collect()
    found = log_queries.song_spelling_variants(spark, tiny_dir).collect()
    expected = _variants({(r.artist_name, r.track_name): r.play_count for r in counts})
    assert {(r.artist_name, r.track_name): (r.main_artist_name, r.main_track_name) for r in found} == expected


def test_only_round_the_clock_replay_of_few_songs_is_flagged(spark):
    start = dt.datetime(2024, 1, 1)
    machine = [("machine", start + dt.timedelta(minutes=11 * i), "a", f"t{i % 20}") for i in range(400)]
    fan = [("fan", start + dt.timedelta(days=i // 9, hours=18, minutes=5 * (i % 9)), "a", f"t{i % 5}") for i in range(400)]
    family = [("family", start + dt.timedelta(minutes=11 * i), "a", f"t{i}") for i in range(400)]
    rows = [(*row, True) for row in machine + fan + family]
    plays = spark.createDataFrame(rows, "user_id string, played_at timestamp, artist_name string, track_name string, is_valid boolean")
    screened = accounts.screen_accounts(plays)
    assert {r.user_id: r.is_automated for r in screened.collect()} == {"machine": True, "fan": False, "family": False}
    left = accounts.without_accounts(plays, screened.where("is_automated"))
    assert {r.user_id for r in left.select("user_id").distinct().collect()} == {"fan", "family"}
