"""Exact duplicates: texts that are equal once runs of white space are one space.

A few texts may account for a large share of all rows.  Misra-Gries counters
find the digests that can be frequent, an exact count verifies them, and the
few winners are broadcast so that their copies are settled where they are read.
All other digests are shuffled, each a small group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import keep_table

#: Counters of the frequency summary.  After summaries are merged, every digest that makes up
#: more than two in ``COUNTERS + 1`` rows is still found; as many rows at most are ever broadcast.
COUNTERS = 2000


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with each run of ASCII white space as one space; null is empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain, 256))


def frequency_counters(values: Iterator[np.ndarray], counters: int) -> tuple[np.ndarray, np.ndarray]:
    """Misra-Gries summary of a stream given in blocks: values and lower bounds of their counts.

    Merges each block's counts into the counters; if more than ``counters``
    values are left, takes the next largest count from all and keeps the rest.
    """
    kept, counts = np.empty(0, dtype=object), np.empty(0, dtype=np.int64)
    for block in values:
        kept, place = np.unique(np.concatenate([kept, block]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, np.ones(len(block))])).astype(np.int64)
        if len(kept) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
            kept, counts = kept[counts > 0], counts[counts > 0]
    return kept, counts


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests that may be frequent, at most ``counters`` of them: column ``digest``."""

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (batch["digest"].to_numpy(zero_copy_only=False) for batch in batches)
        kept, counts = frequency_counters(blocks, counters)
        yield pa.record_batch([pa.array(kept, pa.binary()), pa.array(counts)], names=["digest", "seen"])

    return (
        digests.select("digest")
        .mapInArrow(summarised, "digest binary, seen long")
        .groupBy("digest")
        .agg(F.sum("seen").alias("seen"))
        .orderBy(F.desc("seen"), "digest")
        .limit(counters)
        .select("digest")
    )


def exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The group of equal texts that every document belongs to.

    Returns ``doc_id, keep_id, group_size, kept, digest`` with one row per row
    of ``docs``.  The row with the smallest ``doc_id`` of a group stays; a null
    ``doc_id`` comes last.  Rows that repeat a ``doc_id`` and its text count
    each, and one of them stays.  A null text is an empty text.
    """
    digests = keep_table(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")),
        "exact-copies",
    )
    # The smallest doc_id wins, then the first row that has it; a null is larger than any id.
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")
    candidates = F.broadcast(frequent_digests(digests, counters))
    winners = keep_table(
        digests.join(candidates, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min(order).alias("first"), F.count("*").alias("group_size"))
        .where("group_size > 1"),
        "exact-copies",
    )
    hot = F.broadcast(winners)
    settled = digests.join(hot, "digest")
    same = Window.partitionBy("digest")
    others = digests.join(hot, "digest", "left_anti").select(
        "*", F.min(order).over(same).alias("first"), F.count("*").over(same).alias("group_size")
    )
    return settled.unionByName(others).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "digest",
    )


def drop_exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The rows of ``docs`` that stay when every text is kept once, with all their columns.

    Copies of frequent texts are dropped where they are read; the rest is
    grouped by digest, and the row with the smallest ``doc_id`` stays.
    """
    added = {name: f"_{name}_{len(docs.columns)}" for name in ("digest", "first_id", "rank")}
    digest, first_id, rank = added.values()
    marked = docs.withColumn(digest, text_digest(F.col("text")))
    narrow = keep_table(marked.select("doc_id", F.col(digest).alias("digest")), "exact-copies")
    winners = keep_table(
        narrow.join(F.broadcast(frequent_digests(narrow, counters)), "digest", "left_semi")
        .groupBy(F.col("digest").alias(digest))
        .agg(F.min("doc_id").alias(first_id), F.count("*").alias(rank))
        .where(F.col(rank) > 1)
        .drop(rank),
        "exact-copies",
    )
    left = marked.join(F.broadcast(winners), digest, "left").where(
        F.col(first_id).isNull() | F.col("doc_id").eqNullSafe(F.col(first_id))
    )
    order = Window.partitionBy(digest).orderBy(F.col("doc_id").asc_nulls_last())
    return left.withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1).select(*docs.columns)
