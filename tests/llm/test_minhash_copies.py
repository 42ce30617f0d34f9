"""HyperMinHash groups against brute force, and what registers estimate."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import components, linking, minhash_copies


def _shingles(text: str | None) -> set:
    words = [word.lower() for word in re.findall(r"[^ \t-\r]+", text or "")]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _brute_groups(rows: list[tuple], percent: int) -> dict:
    sets, group = {i: _shingles(text) for i, text in rows}, {i: i for i, _ in rows}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def _texts() -> list[tuple]:
    """Edited copies of a few texts, around the limit of similarity, and odd ones."""
    draw, rows = random.Random(7), []
    for source in range(12):
        words = [f"s{source}w{draw.randrange(2000)}" for _ in range(draw.choice([8, 40, 200, 700]))]
        for copy in range(12):
            edited = list(words)
            for _ in range(draw.randint(0, 1 + len(words) // 40)):
                edited[draw.randrange(len(words))] = f"new{draw.random()}"
            rows.append((100 * source + copy, " ".join(edited)))
    rows += [(5000 + i, " ".join(f"c{n}" for n in range(3 * i, 3 * i + 120))) for i in range(40)]  # a chain
    return rows + [(9000, "One two"), (9001, "one\tTWO"), (9002, "two one"), (9003, None), (9004, " \n"), (9005, "")]


@pytest.mark.parametrize("block_rows", [10, 1000])
def test_groups_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(linking, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(linking, "PIVOTS", 2)
    rows = _texts()
    frame = spark.createDataFrame([(i, text, 1, b"x") for i, text in rows], "doc_id long, text string, n int, registers binary")
    found = minhash_copies.minhash_copy_groups(frame.repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == _brute_groups(rows, 85)


def test_repeated_and_null_ids_and_empty_tables(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "another text"), (None, "a b c d e f"), (None, None), (None, "x y"), (None, "x y")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = minhash_copies.minhash_copy_groups(frame).collect()
    assert sorted((r.n_shingles, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (1, 0, True), (1, 0, True), (1, 1, True), (2, 1, False), (2, 1, True), (2, 1, True)
    ]
    assert minhash_copies.minhash_copy_groups(frame.limit(0)).count() == 0


def test_estimates_are_close_for_small_and_large_sets():
    draw = np.random.default_rng(8)
    for size in (1, 20, 300, 20_000):
        shared, own = draw.integers(0, 1 << 63, size * 17, dtype=np.uint64) * np.uint64(2), draw.integers(0, 1 << 63, size * 2, dtype=np.uint64)
        sets = [np.unique(np.append(shared, part)) for part in (own[:size], own[size:])]
        similarity = len(np.intersect1d(*sets)) / len(np.union1d(*sets))
        sizes = np.array([len(s) for s in sets], dtype=float)
        assert abs(minhash_copies.estimated_similarity(minhash_copies.registers(sets), sizes)[0, 1] - similarity) < 0.15
    unlike = [np.unique(draw.integers(0, 1 << 64, 1000, dtype=np.uint64)) for _ in range(100)]
    estimates = minhash_copies.estimated_similarity(minhash_copies.registers(unlike), np.full(100, 1000.0))
    assert abs(estimates[~np.eye(100, dtype=bool)].mean()) < 1e-4


def test_components_with_a_node_of_very_many_edges(spark):
    star = spark.range(1, 3000).select(F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    other = spark.range(3001, 6000).select(F.col("id").alias("a"), F.lit(9000).cast("long").alias("b"))
    roots = {r.id: r.root for r in components.connected_components(star.union(other), "test").collect()}
    assert roots == {**dict.fromkeys(range(3000), 0), **dict.fromkeys([*range(3001, 6000), 9000], 3001)}
