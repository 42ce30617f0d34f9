"""Recurring runs, song ranks and level shifts on small tables made here, against plain calculations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from encore.operators import sequences, sessions, trends
from encore.plans.workspace import run_folder, table_keeper

START = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
PLAYS = "user_id string, played_at timestamp, artist_name string, track_name string, is_valid boolean"


def _sessions(spark, played: list[tuple[str, str]]):
    """Plays of made-up sessions, each a listener and one letter per song; ``?`` is a malformed play."""
    rows = []
    for day, (user, titles) in enumerate(played):
        for minute, title in enumerate(titles):
            song = ("Unknown", "Unknown") if title == "?" else ("a", title)
            rows.append((user, START + dt.timedelta(days=day, minutes=minute), *song, title != "?"))
    return spark.createDataFrame(rows, PLAYS)


def test_frequent_runs_equal_brute_force(spark):
    random = np.random.default_rng(5)
    played = [(f"u{i % 4}", "".join(random.choice(list("abc?"), random.integers(0, 14), p=[0.4, 0.3, 0.25, 0.05]))) for i in range(25)]
    played += [("u1", "xyzxyzxyzxyz"), ("u1", "xyzxyzxyzxyz"), ("u2", "zxyzx")]
    holders = {}
    for number, (user, titles) in enumerate(played):
        for a in range(len(titles)):
            for b in range(a + 3, len(titles) + 1):
                if "?" not in titles[a:b]:
                    holders.setdefault(titles[a:b], set()).add((user, number))
    often = {run: held for run, held in holders.items() if len(held) >= 2}
    closed = {
        run: (len(held), len({user for user, _ in held}))
        for run, held in often.items()
        if not any(run != other and run in other and len(held) == len(more) for other, more in often.items())
    }
    found = sequences.frequent_runs(_sessions(spark, played), table_keeper(run_folder(spark, "test"))).collect()
    assert {"".join(s.track_name for s in r.songs): (r.sessions, r.listeners) for r in found} == closed
    assert len(found) == len(closed) and all(r.n_songs == len(r.songs) for r in found)


def test_frequent_runs_of_no_plays(spark):
    assert sequences.frequent_runs(_sessions(spark, []), table_keeper(run_folder(spark, "test"))).count() == 0


def test_transition_rank_equals_dense_calculation(spark):
    played = [("u", "abcabd"), ("u", "cbe"), ("v", "abababf"), ("w", "gh"), ("w", "hg"), ("w", "ijkb")]
    keep = table_keeper(run_folder(spark, "test"))
    ranks = sequences.transition_rank(keep(sessions.song_steps(_sessions(spark, played))), keep)
    times = np.zeros((11, 11))
    for _, titles in played:
        for a, b in zip(titles, titles[1:]):
            times[ord(a) - 97, ord(b) - 97] += 1
    out = times.sum(axis=1, keepdims=True)
    moves = np.where(out > 0, times / np.maximum(out, 1), 1 / 11)
    exact = np.linalg.solve(np.eye(11) - 0.85 * moves.T, np.full(11, 0.15 / 11))
    found = {r.track_name: r.rank_score for r in ranks.collect()}
    assert sorted(found) == list("abcdefghijk") and math.isclose(sum(found.values()), 1)
    assert all(math.isclose(found[chr(97 + i)], score, rel_tol=0.01) for i, score in enumerate(exact))


def test_transition_rank_of_no_steps(spark):
    keep = table_keeper(run_folder(spark, "test"))
    assert sequences.transition_rank(sessions.song_steps(_sessions(spark, [])), keep).count() == 0


def _plain_shifts(daily: list[int], start: int = 0) -> list[int]:
    fit = lambda part: sum(part) * math.log(sum(part) / len(part)) if sum(part) else 0
    gains = [2 * (fit(daily[:i]) + fit(daily[i:]) - fit(daily)) for i in range(1, len(daily))]
    if not gains or max(gains) < 20:
        return []
    cut = next(i for i, gain in enumerate(gains, 1) if gain >= max(gains) - 1e-6)
    return [*_plain_shifts(daily[:cut], start), start + cut, *_plain_shifts(daily[cut:], start + cut)]


def test_level_shifts_equal_plain_recursion():
    random = np.random.default_rng(2)
    for _ in range(60):
        daily = np.concatenate([random.poisson(rate, random.integers(1, 40)) for rate in random.choice([0, 0.2, 1, 4, 9], 4)])
        cuts = _plain_shifts(daily.tolist())
        edges = [0, *cuts, len(daily)]
        means = [daily[a:b].mean() for a, b in zip(edges, edges[1:])]
        found = trends.level_shifts(daily, 20)
        assert [day for day, _, _ in found] == cuts
        assert np.allclose([pair[1:] for pair in found], list(zip(means, means[1:]))) or not cuts


def test_planted_shift_is_found_and_flat_songs_are_not(spark):
    rows = []
    for day in range(60):
        at = START + dt.timedelta(days=day)
        rows += [("u", at, "a", "flat", True)] * 3 + [("u", at, "a", "rising", True)] * (1 if day < 40 else 8)
    rows += [("u", START, "a", "once", True), ("u", None, "a", "flat", True), ("u", START, "Unknown", "Unknown", False)]
    found = trends.popularity_shifts(spark.createDataFrame(rows, PLAYS)).collect()
    assert [tuple(r) for r in found] == [("a", "rising", (START + dt.timedelta(days=40)).date(), 1.0, 8.0)]
    assert trends.popularity_shifts(spark.createDataFrame([], PLAYS)).count() == 0
