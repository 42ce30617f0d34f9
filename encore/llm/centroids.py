"""Clustering vectors around centroids, with Ptolemy's inequality to save distances.

For any four points x, c, p and q the distance of x and c is at least

    |xp * cq - xq * cp| / pq

The distances of every vector to a few fixed pivots are computed once and kept
with it; those of the centroids to the pivots are few.  So each round has lower
bounds for all centroids before it measures a single one.  A centroid whose bound
is above the distance to the most promising one is passed over; the others are
measured in whole numbers.  How many are passed over depends on the vectors: nearly
all where they form clusters, hardly any where all are about equally far apart.

Vectors are scaled to integers, so sums, means and ties don't depend on how the
vectors are spread over tasks: the same table always gives the same clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import keep_table

#: Bounds are lowered by this share before they rule a centroid out, far more than rounding can add to them.
MARGIN = 1e-9
#: Components at or above this can't be squared and summed in 64 bits.
LARGEST = 1 << 27

RESULT = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long"}


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the same row of ``others`` (or to a single one), in whole numbers."""
    apart = points - others
    return np.einsum("ij,ij->i", apart, apart)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of every point to every pivot."""
    return np.sqrt(np.column_stack([distances(points, pivot) for pivot in pivots]).astype(np.float64))


class Bounds:
    """Lower bounds for the distances to centroids, from pairs of fixed pivots."""

    def __init__(self, pivots: np.ndarray):
        self.pivots = pivots
        between = pivot_distances(pivots, pivots)
        self.pairs = [(p, q, between[p, q]) for p, q in combinations(range(len(pivots)), 2) if between[p, q] > 0]

    def lower(self, known: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Safe lower bounds by point and centroid; ``known`` has each point's distances to the pivots."""
        far = pivot_distances(centroids, self.pivots)
        bounds = np.zeros((len(known), len(centroids)))
        for p, q, apart in self.pairs:
            left, right = known[:, p, None] * far[:, q], known[:, q, None] * far[:, p]
            # Rounding errors grow with the products, so these set the margin, not their difference.
            np.maximum(bounds, (np.abs(left - right) - MARGIN * (left + right)) / apart, out=bounds)
        return bounds * (1 - MARGIN)


def nearest_centroids(
    points: np.ndarray, known: np.ndarray, centroids: np.ndarray, bounds: Bounds
) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of each point's nearest centroid, and how many distances were measured.

    Ties go to the smaller number.
    """
    lower = bounds.lower(known, centroids)
    nearest = lower.argmin(axis=1)
    best = distances(points, centroids[nearest])
    measured, promising = len(points), nearest.copy()
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((lower[:, number] ** 2 * (1 - MARGIN) <= best) & (promising != number))
        found = distances(points[rows], centroid)
        better = (found < best[rows]) | ((found == best[rows]) & (number < nearest[rows]))
        best[rows[better]], nearest[rows[better]] = found[better], number
        measured += len(rows)
    return nearest, best, measured


def whole_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """``vec_id, vector``: the usable vectors with each component x as the integer floor(scale * x)."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x * scale) < LARGEST))
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        .where((F.size("embedding") == length) & usable)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector"))
    )


def _rows(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024, seed: int = 3
) -> DataFrame:
    """Cluster ``vectors`` (``vec_id, embedding``) by ``rounds`` rounds of k-means on integers.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; they stay the pivots.  Each round assigns every vector to its
    nearest centroid (ties: the smaller number) and moves every centroid that has
    vectors to the floor of their mean.  Then vectors are assigned once more.

    Returns ``vec_id, cluster, distance`` (squared) ``, cluster_inertia, inertia``
    (distances summed over the cluster and over all; null beyond 64 bits) and ``centroid``, the final
    one's components.  Left out are vectors that are null, have another length, or
    hold a null, a non-finite number or one whose scaled size reaches 2^27.  Every
    row counts, also with a repeated ``vec_id``; a null one is never chosen as a
    first centroid while others are left.  With fewer vectors than ``clusters``
    there are as many centroids as vectors; an empty table gives an empty result.

    Each round reads the kept vectors once and sends one row of sums per cluster
    and task; the driver holds only the centroids.
    """
    whole = whole_vectors(vectors, length, scale)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(place.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, length)
    if not len(centroids):
        return whole.select(
            "vec_id", *(F.lit(0).cast(kind).alias(name) for name, kind in RESULT.items()), F.col("vector").alias("centroid")
        )
    bounds = Bounds(centroids)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = pivot_distances(_rows(batch["vector"], length), bounds.pivots)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(known.ravel()), len(bounds.pivots)).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch["vec_id"], batch["vector"], lists], names=["vec_id", "vector", "known"])

    points = keep_table(whole.mapInArrow(measured, "vec_id long, vector array<long>, known array<double>"), "centroids")
    for _ in range(rounds):
        centroids = _moved(points, centroids, bounds)
    assigned = keep_table(points.mapInArrow(_assignment(centroids, bounds), "vec_id long, cluster int, distance long"), "centroids")
    sums = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(_total(F.col("distance")).alias("total")).collect()}
    inertia = _long(sum(sums.values()))
    final = assigned.sparkSession.createDataFrame(
        [(number, _long(total), inertia, centroids[number].tolist()) for number, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    # One row per cluster.
    return assigned.join(F.broadcast(final), "cluster").select("vec_id", *RESULT, "centroid")


def _total(value: Column) -> Column:
    return F.sum(value.cast("decimal(38,0)"))


def _long(total: int) -> int | None:
    return total if total < 1 << 63 else None


def _assignment(centroids: np.ndarray, bounds: Bounds):
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, known = _rows(batch["vector"], centroids.shape[1]), _rows(batch["known"], len(bounds.pivots))
            nearest, best, _ = nearest_centroids(points, known, centroids, bounds)
            yield pa.record_batch([batch["vec_id"], pa.array(nearest, pa.int32()), best], names=["vec_id", "cluster", "distance"])

    return assigned


def _moved(points: DataFrame, centroids: np.ndarray, bounds: Bounds) -> np.ndarray:
    """The centroids after one round."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            rows, known = _rows(batch["vector"], centroids.shape[1]), _rows(batch["known"], len(bounds.pivots))
            nearest, _, _ = nearest_centroids(rows, known, centroids, bounds)
            counts += np.bincount(nearest, minlength=len(centroids))
            for number in np.unique(nearest):
                sums[number] += rows[nearest == number].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
            names=["cluster", "vectors", "sums"],
        )

    parts = points.select("vector", "known").mapInArrow(summed, "cluster int, vectors long, sums array<long>")
    sums = [_total(F.col("sums")[i]).alias(f"s{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(_total(F.col("vectors")).alias("vectors"), *sums).collect():
        moved[row["cluster"]] = [int(row[f"s{i}"]) // int(row["vectors"]) for i in range(centroids.shape[1])]
    return moved
