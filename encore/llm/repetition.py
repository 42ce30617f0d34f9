"""Passages that repeat themselves: runs of words with a short period, found by recompression.

In a run of period p every word equals the word p places on.  Its equal places
span at least three periods, so one of them lies on the grid 0, 3p, 6p, ...: all
periods together have about n log n grid points to look at.  How far the words
around such a point stay equal is answered by a grammar of the texts:

* *block compression* turns every stretch of one symbol into a new symbol;
* *pair compression* deals the symbols to two sides and turns every neighbouring
  pair of a left and a right one into a new symbol.

Both depend on neighbouring symbols only, so equal passages become equal symbols
except at their borders.  Two places are compared by rising through the levels
while they agree and descending to the first word that differs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.shingles import mix

#: A run repeats its period so often, and has so many words, at least.
REPEATS, LEAST_WORDS = 4, 6
#: Words that are handled together (a longer text alone), and grid points that are looked at together.
CHUNK_WORDS, CHUNK_POINTS = 200_000, 2_000_000

RUNS = "array<struct<start: long, length: long, period: long>>"


class Level:
    """One string of the grammar, and how the next one groups it.

    ``parent`` tells the symbol of the next string that each symbol went into and
    ``child`` where each of those begins, with the length of this string as its end.
    """

    def __init__(self, symbols: np.ndarray, begins: np.ndarray, blocks: bool):
        self.symbols, self.blocks = symbols, blocks
        self.parent = np.cumsum(begins) - 1
        self.child = np.append(np.flatnonzero(begins), len(symbols))

    def mirrored(self) -> Level:
        """The same level read from right to left."""
        other = object.__new__(Level)
        other.symbols, other.blocks = self.symbols[::-1], self.blocks
        other.parent = self.parent[-1] - self.parent[::-1]
        other.child = len(self.symbols) - self.child[::-1]
        return other

    def steps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray | int:
        """How far to move from places with equal symbols: over the rest of the shorter block, or by one."""
        if not self.blocks:
            return 1
        return np.minimum(self.child[self.parent[a] + 1] - a, self.child[self.parent[b] + 1] - b)


def _renamed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers, the same for equal pairs."""
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def compressed(symbols: np.ndarray) -> tuple[list[Level], np.ndarray]:
    """The levels of the grammar and its last string, in which no symbol occurs twice."""
    levels: list[Level] = []
    for turn in count():  # each turn deals the sides anew
        if np.bincount(symbols).max() == 1:
            return levels, symbols
        begins = np.append(True, symbols[1:] != symbols[:-1])
        if not begins.all():
            levels.append(level := Level(symbols, begins, blocks=True))
            symbols = _renamed(symbols[begins], np.diff(level.child))
        right = (mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1)).astype(bool)
        begins = np.append(True, right[:-1] | ~right[1:])
        if not begins.all():
            levels.append(level := Level(symbols, begins, blocks=False))
            paired = np.diff(level.child) == 2
            second = np.where(paired, symbols[np.minimum(level.child[:-1] + 1, len(symbols) - 1)] + 1, 0)
            symbols = _renamed(symbols[begins], second)


def common_lengths(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from each place ``a`` and the later place ``b`` on are equal, one after another.

    The last symbol of the string must occur once.
    """
    start, a, b = a, a.copy(), b.copy()
    reached = np.full(len(a), len(levels))
    rising = np.arange(len(a))
    for height, level in enumerate(levels):
        moving = rising
        while len(moving):
            at, to = a[moving], b[moving]
            moving = moving[(level.child[level.parent[at]] != at) | (level.child[level.parent[to]] != to)]
            differ = level.symbols[a[moving]] != level.symbols[b[moving]]
            reached[moving[differ]] = height
            moving = moving[~differ]
            step = level.steps(a[moving], b[moving])
            a[moving] += step
            b[moving] += step
        rising = rising[reached[rising] > height]
        a[rising], b[rising] = level.parent[a[rising]], level.parent[b[rising]]
    for height in range(len(levels) - 1, -1, -1):
        level = levels[height]
        falling = np.flatnonzero(reached > height)
        a[falling], b[falling] = level.child[a[falling]], level.child[b[falling]]
        moving = np.flatnonzero(reached >= height)
        while len(moving):
            moving = moving[level.symbols[a[moving]] == level.symbols[b[moving]]]
            step = level.steps(a[moving], b[moving])
            a[moving] += step
            b[moving] += step
    return a - start


def _grid(first: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at, for texts that begin at ``first`` and have ``sizes`` words."""
    periods = sizes // REPEATS
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (REPEATS - 1) * period
    points = -((period - sizes[text]) // step)
    ends = np.cumsum(points)
    at = 0
    while at < len(text):
        before = ends[at] - points[at]
        end = max(at + 1, int(np.searchsorted(ends, before + CHUNK_POINTS, side="right")))
        of = np.repeat(np.arange(at, end), points[at:end])
        number = np.arange(len(of)) - (ends[of] - points[of] - before)
        yield first[text[of]] + number * step[of], period[of]
        at = end


def _candidates(words: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid points that may lie in a run, and their periods."""

    def equal(place: np.ndarray, period: np.ndarray) -> np.ndarray:
        return words[np.maximum(place, 0)] == words[np.minimum(place + period, len(words) - 1)]

    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for place, period in _grid(first, sizes):
        kept = equal(place, period)
        place, period = place[kept], period[kept]
        # Three periods of equal places hold a neighbour of this one, and a place one period away.
        kept = equal(place - 1, period) | equal(place + 1, period)
        place, period = place[kept], period[kept]
        kept = equal(place - period, period) | equal(place + period, period)
        found.append((place[kept], period[kept]))
    places, periods = zip(*found, strict=True)
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[list]) -> list[np.ndarray]:
    """The runs of each text (a list of words): rows of start, length and period, by start and period."""
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    numbers = defaultdict(count().__next__)
    # Before each text, and after the last, stands a symbol of its own that no run can cross.
    words = [n for i, text in enumerate(texts) for n in (numbers[i], *map(numbers.__getitem__, text))]
    words = np.array([*words, len(numbers)], dtype=np.int64)
    first = np.cumsum(sizes + 1) - sizes
    place, period = _candidates(words, first, sizes)
    if not len(place):
        return [np.empty((0, 3), dtype=np.int64)] * len(texts)

    # Only texts with candidates go into the grammar.
    owner = np.searchsorted(first, place, side="right") - 1
    used = np.append(np.repeat(np.isin(np.arange(len(texts)), owner), sizes + 1), True)
    levels, _ = compressed(words[used])
    at, length = (np.cumsum(used) - 1)[place], int(used.sum())
    after = common_lengths(levels, at, at + period)
    before = common_lengths([level.mirrored() for level in levels], length - at - period, length - at)
    start, size = place - before - first[owner], before + after + period

    runs = np.column_stack([owner, start, size, period])[size >= np.maximum(LEAST_WORDS, REPEATS * period)]
    # Multiples of a run's period give the same stretch: the smallest one counts.
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    return np.split(runs[:, 1:], np.searchsorted(runs[:, 0], np.arange(1, len(texts))))


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, of each run only its first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(words, np.cumsum(edges) == 0))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The runs of every row's text and the text without their repeats: ``doc_id, runs, collapsed``.

    Words are runs of characters other than ASCII white space.  A run is a stretch
    of at least six words that repeats its smallest period at least four times and
    can't be extended on either side.  ``runs`` lists each one's ``start`` (a word
    number from 0), ``length`` and ``period`` in words, by start and period;
    ``collapsed`` keeps the first period of each.  A word goes if any run repeats it.

    A null or empty text has no runs and an empty ``collapsed``.  Rows with the same
    or a null ``doc_id`` each have their own result; other columns are not read.
    Every text is handled whole where it is read, without a shuffle.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"], batch["text"].fill_null("").cast(pa.binary())
            at = 0
            while at < len(texts):
                start, words, total = at, [], 0
                while at < len(texts) and (not words or total < CHUNK_WORDS):
                    words.append(texts[at].as_py().split())
                    total += len(words[-1])
                    at += 1
                runs = find_runs(words)
                rows = np.concatenate(runs)
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                fields = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=["start", "length", "period"])
                collapsed = pa.array(map(without_repeats, words, runs), pa.binary()).cast(pa.string())
                yield pa.record_batch(
                    [ids.slice(start, at - start), pa.ListArray.from_arrays(ends, fields), collapsed],
                    names=["doc_id", "runs", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        found, f"doc_id long, runs {RUNS}, collapsed string"
    )


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row of figures for each row of ``repeated_runs``.

    Returns ``doc_id, n_runs``; of the run that repeats its period most often (the
    exact fraction counts; ties go to the smallest start, then period) ``start,
    length, period, exponent_milli``, nulls without a run; and ``runs_sha256`` (of
    a line ``start,length,period`` for each run) and ``collapsed_sha256``.
    """
    most = F.reduce(
        "runs",
        F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda best, run: F.when(
            best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run
        ).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        most.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
