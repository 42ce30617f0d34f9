"""Near duplicates by HyperMinHash: small sketches propose links, full shingle sets confirm them.

A set's shingle hashes are dealt to buckets by their first bits.  Of the smallest
hash in each bucket a register keeps its number of leading zeros and the next ten
bits, 16 bits instead of 64.  The share of equal registers of two sets estimates
their Jaccard similarity, after taking off what different hashes with equal
registers add by chance.

* Documents with equal sets are one row from here on.
* Registers are read in bands of four; rows that agree in a band meet.
* Rows that meet and whose estimate is high enough are candidates.
* Candidates that are connected are compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.linking import connect_groups, smallest_linked
from encore.llm.near_copies import linked_rows
from encore.llm.shingles import PowerTables, shingle_sets
from encore.llm.tables import keep_table

#: Two sets with a similarity of 0.85 agree in one of the 32 bands but for a chance of about 1e-8.
BUCKET_BITS, MANTISSA_BITS, BAND = 7, 10, 4
BUCKETS = 1 << BUCKET_BITS
#: An estimate may be so many standard errors too low.
ERRORS = 6.5
#: Width of a register's cell against the value in it, on average over a power of two: 1 / (2 ln 2).
CELL = 0.7213

_EDGES = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
#: For each bucket the order in which it looks for another one to copy from if it is empty.
_OTHERS = np.argsort(np.random.default_rng(0).random((BUCKETS, BUCKETS)), axis=0)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of every set of sorted 64-bit hashes, one row each; an empty set has zeros.

    An empty bucket takes the register of the first full one in an order of its own,
    so sets with few shingles have estimates as good as others.
    """
    lowest, full = np.zeros((len(sets), BUCKETS), dtype=np.uint64), np.zeros((len(sets), BUCKETS), dtype=bool)
    for row, grams in enumerate(sets):
        if len(grams):
            first = np.searchsorted(grams, _EDGES)
            full[row] = np.append(first[1:], len(grams)) > first
            lowest[row] = grams[np.minimum(first, len(grams) - 1)] << np.uint64(BUCKET_BITS)
    fraction, exponent = np.frexp(lowest.astype(np.float64))
    zeros = np.minimum(64 - exponent, (1 << 16 - MANTISSA_BITS) - 1)
    mantissa = np.maximum(2 * fraction - 1, 0) * (1 << MANTISSA_BITS)
    found = np.where(full, (zeros << MANTISSA_BITS) + mantissa.astype(np.int64), 0).astype(np.uint16)
    empty = np.nonzero(~full & full.any(axis=1, keepdims=True))
    for others in _OTHERS:
        if not len(empty[0]):
            break
        ready = full[empty[0], others[empty[1]]]
        found[empty[0][ready], empty[1][ready]] = found[empty[0][ready], others[empty[1][ready]]]
        empty = empty[0][~ready], empty[1][~ready]
    return found


def estimated_similarity(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of all pairs of a block, estimated from registers and corrected for collisions."""
    equal = np.empty((len(rows), len(rows)))
    for start in range(0, len(rows), 32):
        equal[start : start + 32] = (rows[start : start + 32, None] == rows).mean(axis=2)
    by_chance = CELL / (1 << MANTISSA_BITS) * sizes[:, None] * sizes / (sizes[:, None] + sizes) ** 2
    return (equal - by_chance) / (1 - by_chance)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_key, n, set_key, registers`` of every row; equal sets have equal keys."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = PowerTables()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = list(shingle_sets(part["text"], size, tables))
                keys = [hashlib.blake2b(grams.tobytes(), digest_size=16).digest() for grams in sets]
                rows = [row.tobytes() for row in registers(sets)]
                yield pa.record_batch(
                    [part["doc_id"], part["text_key"], pa.array(map(len, sets), pa.int64()), pa.array(keys), pa.array(rows)],
                    names=["doc_id", "text_key", "n", "set_key", "registers"],
                )

    return _texts(docs).mapInArrow(made, "doc_id long, text_key long, n long, set_key binary, registers binary")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))


def _meetings(rows: DataFrame) -> DataFrame:
    """``group, id``: rows that agree in a band, once for bands in which the same rows agree."""
    width = 2 * BAND
    bands = [F.xxhash64(F.lit(at), F.substring("registers", at + 1, width)) for at in range(0, 2 * BUCKETS, width)]
    read = rows.select("id", F.explode(F.array(*bands)).alias("group"))
    alike = read.groupBy("group").agg(F.count("*").alias("seen"), F.min("id").alias("low"), F.bit_xor(F.xxhash64("id")).alias("members"))
    groups = alike.where("seen > 1").groupBy("seen", "low", "members").agg(F.min("group").alias("group"))
    return read.join(groups.select("group"), "group")


def _candidate_linker(percent: int):
    """Links rows whose estimated similarity may belong to ``percent``; a row is its size and its registers."""
    share = percent / 100
    least = share - ERRORS * sqrt(share * (1 - share) / BUCKETS)

    def linked(contents: list[memoryview], blocks: np.ndarray) -> np.ndarray:
        rows = np.frombuffer(b"".join(contents), dtype=[("size", ">i8"), ("registers", "<u2", BUCKETS)])
        sizes = rows["size"].astype(np.float64)
        near = np.minimum(sizes[:, None], sizes) >= share * np.maximum(sizes[:, None], sizes) * (1 - 1e-9)
        return smallest_linked(near & (blocks[:, None] == blocks) & (estimated_similarity(rows["registers"], sizes) >= least))

    return linked


def _full_sets(docs: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """``group, id, content``: the whole shingle sets of ``rows``, read from one document each."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = PowerTables()
        for batch in batches:
            data = [grams.tobytes() for grams in shingle_sets(batch["text"], size, tables)]
            yield pa.record_batch([batch["group"], batch["id"], pa.array(data, pa.binary())], names=["group", "id", "content"])

    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return _texts(docs).join(rows, same).select("group", "id", "text").mapInArrow(made, "group long, id long, content binary")


def minhash_copy_groups(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """The group of near duplicates of every document.

    Two documents link if the intersection of their ``size``-word shingle sets is
    at least ``percent`` (80 or more) of the union; A-Z count as a-z, and a text with
    fewer words has one shingle.  Returns ``doc_id, n_shingles, component_id, kept``
    with one row per row of ``docs``: ``component_id`` is the smallest ``doc_id`` that
    links lead to, the document's own included, and ``kept`` tells whether it is its own.

    A document without words, or with a null text, is linked with nothing.  Rows that
    repeat a ``doc_id`` are documents of their own.  A null ``doc_id`` is larger than
    any other; in a group of such documents alone ``component_id`` is null, and all are kept.
    """
    if not 80 <= percent <= 100:
        raise ValueError("bands are chosen for similarities of 80 percent or more")
    job = "minhash-copies"
    sketches = keep_table(_sketches(docs, size), job)
    known_first = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    rows = keep_table(
        sketches.where("n > 0")
        .groupBy("set_key")
        .agg(F.min(known_first).alias("first"), F.any_value("n").alias("n"), F.any_value("registers").alias("registers"))
        .withColumn("id", F.monotonically_increasing_id()),
        job,
    )
    content = F.concat(F.unhex(F.lpad(F.hex("n"), 16, "0")), "registers").alias("content")
    met = keep_table(_meetings(rows).join(rows.select("id", content), "id").select("group", "id", "content"), job)
    candidates = connect_groups(met, _candidate_linker(percent), job)
    read = rows.select("id", "first").join(candidates.withColumnRenamed("root", "group"), "id")

    def confirmed(contents: list[memoryview], blocks: np.ndarray) -> np.ndarray:
        return linked_rows([np.frombuffer(content, dtype=np.uint64) for content in contents], blocks, percent)

    links = connect_groups(keep_table(_full_sets(docs, read, size), job), confirmed, job)
    members = rows.join(links, "id", "left").select("set_key", "first", F.coalesce("root", "id").alias("root"))
    named = members.groupBy("root").agg(F.min("first").alias("lowest"))
    groups = members.join(named, "root").select("set_key", F.col("lowest.doc_id").alias("group_id"))
    component = F.when(F.col("n") > 0, F.col("group_id")).otherwise(F.col("doc_id"))
    return (
        sketches.join(groups, "set_key", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
