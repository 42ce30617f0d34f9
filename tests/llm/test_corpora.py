"""Duplicates, mixing, archives and neighbours on small tables made here, against brute force."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import archives, components, exact_copies, mixing, near_copies, neighbours
from encore.llm.components import connected_components
from encore.llm.tables import keep_table

DOCS = "doc_id long, text string, source string, rank int, digest string, root long"


def _docs(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, text, source, 1, "clash", 2) for i, text, source in rows], DOCS)


def _text(start: int, words: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + words))


@pytest.mark.parametrize("counters", [1, 2000])
def test_exact_copies(spark, counters):
    rows = [(i, "many  copies" if i % 2 else "many copies", None) for i in range(9, 60)]
    rows += [(3, "a\tb", None), (2, "a b", None), (2, "a b", None), (5, None, None), (4, "", None), (None, "a b", None), (6, "a b", None)]
    docs = _docs(spark, rows)
    found = exact_copies.exact_copies(docs, counters).collect()
    plain = lambda text: re.sub("[ \t-\r]+", " ", text or "")
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(hashlib.sha256(plain(text).encode()).digest(), []).append(i)
    assert len(found) == len(rows)
    for r in found:
        same = groups[bytes(r.digest)]
        assert (r.group_size, r.keep_id) == (len(same), min(i for i in same if i is not None))
    assert sum(r.kept for r in found) == len(groups)
    left = exact_copies.drop_exact_copies(docs, counters)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 4, 6, 9]


def test_frequency_counters_find_every_frequent_value():
    values = np.array([b"a"] * 40 + [b"b"] * 30 + [b"%d" % i for i in range(60)], dtype=object)
    np.random.default_rng(1).shuffle(values)
    kept, counts = exact_copies.frequency_counters(iter(np.split(values, 13)), 5)
    assert {b"a", b"b"} <= set(kept) and len(kept) <= 5
    assert all(count <= (values == value).sum() for value, count in zip(kept, counts, strict=True))


def _brute_groups(rows: list[tuple]) -> dict:
    sets = {}
    for i, text, _ in rows:
        words = [w.lower() for w in re.findall(r"[^ \t-\r]+", text or "")]
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block_rows", [12, 1000])
def test_near_copies_equal_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(near_copies, "PIVOTS", 2)
    rows = [(i, _text(4 * i, 120), None) for i in range(60)]  # a chain: each is like the next ones
    rows += [(100 + i, _text(5000, 200) + f" own{i} " + _text(6000, 40 * (i % 3)), None) for i in range(30)]
    rows += [(200, "One two", None), (201, "one  TWO", None), (202, "two one", None), (203, None, None), (204, " \n", None)]
    rows += [(300, _text(9000, 49), None), (301, _text(9005, 45), None), (302, _text(9006, 49), None), (400, _text(0, 30_000), None)]
    expected = _brute_groups(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(_docs(spark, rows)).collect()}
    assert found == expected
    left = near_copies.drop_near_copies(_docs(spark, rows))
    assert sorted(r.doc_id for r in left.collect()) == sorted({group for _, group in expected.values()})


def test_near_copies_of_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c d e f", None), (1, "a b c d e f", None), (None, "a b c d e f", None), (None, None, None)]
    found = near_copies.near_copy_groups(_docs(spark, rows)).collect()
    assert sorted((r.n_shingles, r.component_id or 0) for r in found) == [(0, 0), (2, 1), (2, 1), (2, 1)]
    assert near_copies.near_copy_groups(_docs(spark, [])).count() == 0
    assert exact_copies.exact_copies(_docs(spark, [])).count() == 0


def test_a_unique_text_stays_beside_a_near_copy_with_its_id(spark):
    rows = [(1, _text(0, 100), None), (2, _text(1, 100), None), (2, _text(500, 100), None), (2, _text(1, 100), None)]
    left = near_copies.drop_near_copies(_docs(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(1, rows[0][1]), (2, rows[2][1])]


def test_unlike_texts_of_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 20)
    random = np.random.default_rng(3)
    passages = [[_text(1000 * p, 30) for p in random.choice(80, 4, replace=False)] for _ in range(150)]
    rows = [(i, " ".join(chosen), None) for i, chosen in enumerate(passages)]
    rows += [(200 + i, f"{text} end", None) for i, text, _ in rows[::10]]
    expected = _brute_groups(rows)
    found = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(_docs(spark, rows)).collect()}
    assert found == {i: group for i, (_, group) in expected.items()}


def test_open_rows_meet_only_those_with_a_shared_column(spark):
    rows = spark.range(400).selectExpr("id", "0L AS root", "8 AS size", "true AS open")
    columns = spark.range(400).selectExpr("id", "explode(array(id div 4, 1000 + id div 4, 5000 + id div 8)) AS gram")
    met = near_copies._meetings(rows, columns).groupBy("group").count()
    assert {r["count"]: r.n for r in met.groupBy("count").agg(F.count("*").alias("n")).collect()} == {4: 100, 8: 50}
    common = near_copies._meetings(rows, columns.selectExpr("id", "explode(array(1L, 2L, id + 9)) AS gram"))
    assert common.select("group").distinct().count() == 1


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.sql("SELECT 100L, 101L"))
    found = {r.id: r.root for r in connected_components(edges, "test").collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("last_edges", [0, 60, 10_000])
def test_few_remaining_edges_take_no_more_rounds(spark, monkeypatch, last_edges):
    written = []
    monkeypatch.setattr(components, "keep_table", lambda df, job: written.append(job) or keep_table(df, job))
    monkeypatch.setattr(components, "LAST_EDGES", last_edges)
    path = [(i, i + 1) for i in range(100)]
    pairs = [(i, i + 1) for i in range(200, 400, 2)]
    crossed = [(500, 509), (501, 509), (501, 508), (502, 508), (502, 502), (509, 500)]
    edges = spark.createDataFrame(path + pairs + crossed, "a long, b long")
    found = [(r.id, r.root) for r in components.connected_components(edges, "test").collect()]
    expected = [(i, 0) for i in range(101)] + [(i, i - i % 2) for i in range(200, 400)] + [(i, 500) for i in (500, 501, 502, 508, 509)]
    assert sorted(found) == expected
    assert (len(written) == 1) == (last_edges == 10_000)


def _plain_targets(sizes: list[int], weights: list[int], share: float, limit: float) -> list[float]:
    """Shares what is left among the sources below their limit until none exceeds it."""
    left, below, targets = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while below:
        unit = left / sum(weights[i] for i in below)
        full = {i for i in below if limit * sizes[i] <= unit * weights[i]}
        for i in full or below:
            targets[i] = limit * sizes[i] if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        below = below - full if full else set()
    return targets


def test_every_source_gets_its_target(spark):
    draw = np.random.default_rng(9)
    cases = [[100, 40, 20, 100], [0, 0], [7]] + [draw.choice([0, 10, 20, 40, 50, 100, 100], size=1 + i % 6).tolist() for i in range(12)]
    for sizes in cases:
        frame = spark.createDataFrame([(f"s{i}", size, 1) for i, size in enumerate(sizes)], "source string, words long, rows long")
        found = {r.source: r.target for r in mixing.source_targets(frame, (5, 2, 1), 1.5, 2.0).collect()}
        expected = _plain_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))], 1.5, 2.0)
        assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(expected)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, _text(0, 1 + i * 37 % 50), "abcd"[i % 4] if i % 9 else None) for i in range(700)]
    rows += [(1000, _text(0, 3), "tiny"), (1001, None, "empty"), (7, rows[7][1], rows[7][2])]
    docs = _docs(spark, rows)
    mix = mixing.mix_sources(docs)
    found = mix.collect()
    assert sum(r.rows for r in found) == len(rows)
    sources = {r.source: r for r in found}
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * sum(r.size * r.rows for r in found))
    for name, source in sources.items():
        taken = sum(r.size * r.copies * r.rows for r in found if r.source == name)
        assert source.target <= 2 * source.source_size and abs(taken - source.target) <= 25
    assert {r.copies for r in found} <= {0, 1, 2}
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in found}
    applied = mixing.apply_mix(docs, mix)
    assert applied.columns == docs.columns and applied.count() == sum(r.copies * r.rows for r in found)
    assert mixing.mix_sources(_docs(spark, [])).count() == 0


def test_archives_give_back_every_page(spark, scratch, monkeypatch):
    monkeypatch.setattr(archives, "FRAME_BYTES", 2000)
    pages = [(i, f"http://example.com/{i} é\n", "<p>same</p>" * 20 if i % 3 else f"page {i}\r\n\r\n" * 9) for i in range(3, 60)]
    pages += [(90, None, None), (91, "", "short"), (92, "", "short"), (None, "x", "no id")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = archives.write_archives(frame, scratch)
    found = {r.page_id: r for r in archives.read_records(index, scratch).collect()}
    for i, _, html in pages:
        body, row = (html or "").encode(), found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 4) if html and "same" in html and i != 4 else ("response", None))
        assert row.payload is None if row.refers_to else bytes(row.payload) == body
    assert index.agg(F.max("frame")).first()[0] > 1
    assert archives.read_records(index.where("page_id = 30"), scratch).first().page_id == 30


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=64).tolist()) for i in range(300)]
    rows += [(500 + i, rows[3][1]) for i in range(300)] + [(3, rows[3][1])]  # many ties
    odd = [(900, None), (901, [0.0] * 64), (902, [None] * 64), (903, [float("nan")] * 64), (904, [float("inf")] * 64)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = frame.where("vec_id % 20 = 0")
    found = neighbours.nearest_neighbours(frame, asked, k=5, block_rows=100, candidates=1).collect()
    vectors = dict(rows)
    for query in (i for i in vectors if i % 20 == 0):
        scores = {i: float(np.einsum("ij,j->i", np.array([v]), vectors[query])[0]) for i, v in vectors.items() if i != query}
        nearest = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [i for _, i, _ in mine] == nearest
        assert np.allclose([scores[i] for i in nearest], [score for _, _, score in mine])
    assert {r.query_id for r in found} == {i for i in vectors if i % 20 == 0}
    some = {(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(frame, asked, k=5, block_rows=300).collect()}
    assert len(some & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(found)
    assert neighbours.nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0


def test_forest_finds_most_neighbours_of_vectors_without_structure():
    draw = np.random.default_rng(3)
    points, queries = draw.normal(size=(4000, 64)), draw.normal(size=(40, 64))
    forest, found = neighbours.PrefixForest(points), 0
    for query, near in zip(queries, forest.candidates(queries, 2000), strict=True):
        found += len(set(np.argsort(-(points @ query))[:20]) & set(near))
    assert found / 800 >= 0.9
