"""Connecting rows that are alike within groups, without comparing all pairs of a large group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.tables import keep_table

#: Rows and bytes that are compared with one another at once, and rows that all parts of a large group share.
BLOCK_ROWS, BLOCK_BYTES, PIVOTS = 1000, 1 << 26, 8
#: Small blocks are compared together up to so many rows.
TOGETHER = 200

#: From the contents of rows and the number of each one's block, the smallest position that
#: links within its block connect each row with.
Linker = Callable[[list[memoryview], np.ndarray], np.ndarray]


def smallest_linked(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the smallest row that links lead to."""
    links = links | np.eye(len(links), dtype=bool)
    roots = np.arange(len(links))
    while True:
        lower = np.where(links, roots, len(links)).min(axis=1)
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _block_links(members: DataFrame, linker: Linker) -> DataFrame:
    """Edges ``a, b`` that connect the rows of every block, by their labels.

    ``members`` has ``block, id, label, content``.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, ids, labels, contents, size = [], [], [], [], 0

        def settled() -> pa.RecordBatch:
            roots, known = linker(contents, np.unique(blocks, return_inverse=True)[1]), np.array(labels)
            joined = known != known[roots]
            return pa.record_batch([known[joined], known[roots][joined]], names=["a", "b"])

        for batch in batches:
            keys = (batch[name].to_pylist() for name in ("block", "id", "label"))
            for block, row, label, content in zip(*keys, batch["content"], strict=True):
                if ids and (block, row) == (blocks[-1], ids[-1]):
                    continue
                if ids and block != blocks[-1] and (len(ids) >= TOGETHER or size >= BLOCK_BYTES):
                    yield settled()
                    blocks, ids, labels, contents, size = [], [], [], [], 0
                blocks.append(block)
                ids.append(row)
                labels.append(label)
                contents.append(memoryview(content.as_buffer()))
                size += len(contents[-1])
        if ids:
            yield settled()

    return (
        members.select("block", "id", "label", "content")
        .repartition("block")
        .sortWithinPartitions("block", "id")
        .mapInArrow(linked, "a long, b long")
    )


def _each(parts: str) -> Column:
    """Every number below the column ``parts``."""
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def _share(parts: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")


def _parts() -> Column:
    """Parts of a group that keep to the limits of a block."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.octet_length("content")) / BLOCK_BYTES)).cast("int")


def connect_groups(members: DataFrame, linker: Linker, job: str) -> DataFrame:
    """``id, root`` of every row that links connect with another one, the root being the smallest ``id``.

    ``members`` has ``group, id, content`` (two longs and bytes); rows can be in
    several groups, and two rows can link if they share one.

    A large group is split into parts that share a few pivots, through which most
    rows that belong together are connected.  Then the rows outside the group's
    largest component, and only these, are compared with all parts, so every link
    between two components is found while those inside one are not looked for.
    """
    large = keep_table(members.groupBy("group").agg(_parts().alias("parts")).where("parts > 1"), job)
    split = not large.isEmpty()
    met = members.select(F.col("group").alias("block"), "id", "content")
    if split:  # few groups are: each holds a thousand rows or many bytes
        chosen = Window.partitionBy("group").orderBy(F.xxhash64("id"), "id")
        pivots = members.select("group", "id").join(large, "group").withColumn("rank", F.row_number().over(chosen))
        pivots = pivots.where(F.col("rank") <= PIVOTS).select("group", "id", _each("parts").alias("part"))
        dealt = members.join(large, "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        met = dealt.select("group", "id", "content", _share("parts").alias("part")).unionByName(members.join(pivots, ["group", "id"]))
        met = met.withColumn("block", F.xxhash64("group", "part"))
    found = keep_table(connected_components(_block_links(met.withColumn("label", F.col("id")), linker), job), job)
    if not split:
        return found

    placed = members.join(large, "group").join(found.withColumnRenamed("root", "label"), "id", "left")
    placed = placed.withColumn("label", F.coalesce("label", "id"))
    sizes = placed.groupBy("group", "label").agg(F.count("*").alias("size"))
    main = sizes.groupBy("group").agg(F.max_by("label", F.struct("size", "label")).alias("main"))
    rest = placed.join(main, "group").where("label <> main").drop("main")
    pieces = rest.groupBy("group").agg(_parts().alias("pieces"))
    asked = rest.join(pieces, "group").withColumn("piece", _share("pieces")).withColumn("part", _each("parts"))
    asked = asked.unionByName(placed.join(pieces, "group").withColumn("piece", _each("pieces")).withColumn("part", _share("parts")))
    more = _block_links(asked.withColumn("block", F.xxhash64("group", "part", "piece")), linker)
    merged = keep_table(connected_components(more, job), job)
    rows = found.unionByName(merged.select("id", F.col("id").alias("root"))).distinct()
    return keep_table(
        rows.join(merged.select(F.col("id").alias("root"), F.col("root").alias("top")), "root", "left").select(
            "id", F.coalesce("top", "root").alias("root")
        ),
        job,
    )
