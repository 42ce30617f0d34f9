"""Nearest neighbours by inner product with a forest of hash prefixes.

Every tree gives a vector a long string of bits, each telling on which side of a
random plane it lies, and keeps the vectors sorted by their strings.  Vectors
that share a long prefix with a query stand next to it.  A search starts at the
longest prefix that any tree can match and shortens the prefix in all trees
together until enough candidates are found; those are compared exactly.

Vectors are dealt out evenly to blocks, each with a forest of its own, so many
equal or similar vectors don't meet in one task.  Queries visit every block, are
compared with the same share of each, and the best of all blocks are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import keep_table

#: Vectors of a block, trees of its forest and bits of a string.
BLOCK_ROWS, TREES, BITS = 16_384, 64, 32
#: Share of a block's vectors that a search compares at least.
CANDIDATES = 0.6


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 0):
        self.vectors = vectors
        size = vectors.shape[1]
        self.planes = np.random.default_rng(seed).standard_normal((trees, size + 1, BITS)).astype(np.float32)
        # With one more number all vectors have the same length, and angles order them as inner products do.
        squares = (vectors**2).sum(axis=1)
        self.longest = float(squares.max(initial=0))
        extra = np.sqrt(np.maximum(self.longest - squares, 0))
        strings = self._strings(np.column_stack([vectors, extra]))
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        places = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        rows = vectors.astype(np.float32)
        return np.stack([((rows @ planes) > 0) @ places for planes in self.planes])

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query the vectors that share the longest prefix with it that yields ``least`` of them."""
        strings = self._strings(np.column_stack([queries, np.zeros(len(queries))]))
        least = min(least, len(self.vectors))
        # First and last place of each prefix, from all bits to none, by tree, length and query.
        cuts = np.arange(BITS + 1, dtype=np.uint64)
        low = strings[:, None, :] >> cuts[None, :, None] << cuts[None, :, None]
        high = low + (np.uint64(1) << cuts)[None, :, None]
        first = np.stack([np.searchsorted(s, x) for s, x in zip(self.strings, low, strict=True)])
        last = np.stack([np.searchsorted(s, x) for s, x in zip(self.strings, high, strict=True)])
        enough = (last - first).sum(axis=0) >= least
        for q in range(len(queries)):
            for level in range(int(enough[:, q].argmax()), BITS + 1):
                found = np.zeros(len(self.vectors), dtype=bool)
                for tree, start, end in zip(self.order, first[:, level, q], last[:, level, q], strict=True):
                    found[tree[start:end]] = True
                if np.count_nonzero(found) >= least:
                    break
            yield np.flatnonzero(found)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) without vectors that are null, zero, or hold nulls or non-finite numbers.

    Of rows that repeat a ``vec_id`` the smallest vector counts.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
        .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .where(usable & F.exists("embedding", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    block_rows: int = BLOCK_ROWS,
    trees: int = TREES,
    candidates: float = CANDIDATES,
) -> DataFrame:
    """The ``k`` nearest vectors found for every query, by largest inner product.

    ``vectors`` and ``queries`` have ``vec_id, embedding``; a query never finds its
    own ``vec_id``.  Returns ``query_id, rank, vec_id, score`` with exact scores
    in double precision, ties to the smaller ``vec_id``, and all candidates if there
    are fewer than ``k``.  Vectors must have one length; those that
    ``usable_vectors`` drops take no part.  Empty tables give an empty result.

    ``candidates`` is the share of all vectors that each query is compared with at
    least.  Vectors without any structure need more than half of them to find nine
    tenths of their neighbours; where vectors form clusters, it can be much
    smaller.  With 1 every vector is compared and the result is exact.
    """
    points = keep_table(usable_vectors(vectors), "neighbours")
    blocks = max(1, ceil(points.count() / block_rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = usable_vectors(queries).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "vec_id", "embedding"
    )
    met = points.select(block.alias("block"), F.lit(False).alias("asks"), "vec_id", "embedding").unionByName(asked)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, forest, held_ids, held = None, None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch["block"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                part = batch.slice(start, end - start)
                ids = part["vec_id"].to_numpy()
                rows = part["embedding"].flatten().to_numpy().reshape(len(ids), -1)
                if keys[0, start] != current:
                    current, forest, held_ids, held = keys[0, start], None, [], []
                if not keys[1, start]:
                    held_ids.append(ids)
                    held.append(rows)
                elif held:
                    if forest is None:
                        known, forest = np.concatenate(held_ids), PrefixForest(np.concatenate(held), trees)
                    for at in range(0, len(ids), 64):
                        yield search(known, forest, ids[at : at + 64], rows[at : at + 64])

    def search(known: np.ndarray, forest: PrefixForest, ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        found, least = [], max(k + 1, ceil(candidates * len(known)))
        for query, row, near in zip(ids, rows, forest.candidates(rows, least), strict=True):
            near = near[known[near] != query]
            # A matrix product may score equal vectors differently in the last digit; this doesn't.
            scores = np.einsum("ij,j->i", forest.vectors[near], row)
            best = np.lexsort((known[near], -scores))[:k] if len(near) <= 4 * k else top(known[near], scores)
            found.append((np.full(len(best), query), known[near][best], scores[best]))
        return pa.record_batch([np.concatenate(c) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])

    def top(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))][:k]

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.repartition("block")
        .sortWithinPartitions("block", "asks")
        .mapInArrow(searched, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
