"""Repeated passages against a search of every period, word by word."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

from encore.llm import repetition


def _plain_runs(words: list) -> list[tuple]:
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                runs.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


def _texts(number: int) -> list[list[bytes]]:
    draw, texts = random.Random(6), []
    for _ in range(number):
        words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randint(0, 80))]
        if words and draw.random() < 0.6:
            start = draw.randrange(len(words))
            tail = words[start : start + draw.randint(1, 9)]
            words[start:] = [tail[i % len(tail)] for i in range(len(words) - start)]
        texts.append(words)
    return texts


def test_runs_equal_a_search_of_every_period(monkeypatch):
    texts = _texts(2000)
    for size, points in ((1, 10), (50, 2_000_000)):
        monkeypatch.setattr(repetition, "CHUNK_POINTS", points)
        for at in range(0, len(texts), size):
            found = repetition.find_runs(texts[at : at + size])
            assert [list(map(tuple, runs.tolist())) for runs in found] == [_plain_runs(words) for words in texts[at : at + size]]


def test_long_texts_of_one_word_and_of_one_long_period():
    assert repetition.find_runs([[b"a"] * 100_000])[0].tolist() == [[0, 100_000, 1]]
    assert repetition.find_runs([[b"%d" % (i % 7777) for i in range(100_000)]])[0].tolist() == [[0, 100_000, 7777]]


def test_figures_and_collapsed_texts(spark):
    texts = [b" ".join(words).decode() for words in _texts(300)]
    texts += ["x " * 6, "A a A a A a A a", "   \t \n \r \x0b ", "", "  ", None, "one two"]
    rows = [(i, text, 1, [2]) for i, text in enumerate(texts)] + [(None, "b b b b b b", 1, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start int, runs array<int>").repartition(3)
    found = repetition.repeated_runs(frame)
    collapsed = {r.doc_id: r.collapsed for r in found.collect()}
    figures = {r.doc_id: r for r in repetition.summarize_runs(found).collect()}
    assert len(figures) == len(rows)
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs, row = _plain_runs(words), figures[i]
        repeated = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = " ".join(word for at, word in enumerate(words) if at not in repeated)
        assert collapsed[i] == kept and row.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert (row.n_runs, row.runs_sha256) == (len(runs), hashlib.sha256(lines.encode()).hexdigest())
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)
    assert repetition.repeated_runs(frame.limit(0)).count() == 0
