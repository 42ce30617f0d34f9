"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.tables import keep_table

#: Nodes that may have more than their share of all edges, at most.
BUSY_NODES = 1000
#: Edges between nodes that still lack a root may be followed at once when no more than these are left.
LAST_EDGES = 10_000


def _followed(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each node of a few edges is connected with."""
    roots: dict[int, int] = {}

    def root(node: int) -> int:
        while roots.setdefault(node, node) != node:
            roots[node] = roots[roots[node]]
            node = roots[node]
        return node

    for a, b in edges:
        a, b = root(a), root(b)
        roots[max(a, b)] = min(a, b)
    return {node: root(node) for node in roots}


def _with_lowest(edges: DataFrame, busy: list[int]) -> DataFrame:
    """``a, b, low`` for every edge, ``low`` being the smallest ``b`` of ``a``.

    ``busy`` nodes get theirs where the edges are read, so no task has all edges of such a node.
    """
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    if not busy:
        return edges.join(lowest, "a")
    few = F.col("a").isin(busy)
    usual = edges.where(~few).join(lowest.where(~few), "a")
    return usual.unionByName(edges.where(few).join(F.broadcast(lowest.where(few)), "a"))


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """``id, root`` for every node of ``edges`` (``a, b``, longs), the root being its smallest node.

    Alternates two steps: every node links its larger neighbours to its smallest one,
    then itself and its smaller neighbours.  Each step keeps components as they are
    and shortens paths; every round's edges are written, so its work is never repeated.

    A node whose only neighbour is smaller has the root of that neighbour.  Once the
    other nodes have at most ``LAST_EDGES`` edges to smaller ones, these few are
    followed to their roots at once.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges = keep_table(edges, job)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nodes = both.groupBy("a").agg(F.count("*").alias("met"), F.count_if(F.col("b") < F.col("a")).alias("smaller"))
        inner = (F.col("smaller") > 0) & (F.col("met") > 1)
        limit = F.greatest(F.lit(1000), F.lit(2 * edges.count()) / BUSY_NODES)
        left, busy = nodes.agg(F.sum(F.when(inner, F.col("smaller"))), F.collect_list(F.when(F.col("met") > limit, F.col("a")))).first()
        if (left or 0) <= LAST_EDGES:
            break
        larger = _with_lowest(both, busy).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        linked = F.explode(F.array("a", "b")).alias("a")
        edges = _with_lowest(larger, busy).select(linked, F.col("low").alias("b")).where("a <> b").distinct()
    if not left:
        roots = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        return roots.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
    last = edges.join(F.broadcast(nodes.where(inner).select("a")), "a", "left_semi").toArrow()
    found = _followed(zip(last["a"].to_pylist(), last["b"].to_pylist(), strict=True))
    known = edges.sparkSession.createDataFrame(pa.table({"b": list(found), "root": list(found.values())}))
    root = F.coalesce("root", "b")
    linked = edges.join(F.broadcast(known), "b", "left").select(F.explode(F.array(F.col("a"), root)).alias("id"), root.alias("root"))
    return linked.unionByName(known.select(F.col("b").alias("id"), "root")).distinct()
