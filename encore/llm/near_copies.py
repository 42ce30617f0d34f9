"""Near duplicates: an exact Jaccard join of documents on their word shingles.

Overlaps are counted by multiplying the incidence matrix of documents and
shingles with its transpose, in blocks.  The work before only settles which
documents have to meet in a block:

* documents with equal shingle sets are one row of the matrix;
* each row is first looked at in ``SKETCH`` columns, its smallest hashes.  Two
  similar rows share at least ``COMMON`` of these, so they share one among the
  rarest ``SKETCH - COMMON + 1`` of each.  Rows without a shared rare column are
  left out; the others are joined to blocks by the columns they share.

In a block, pairs whose sizes differ too much are discarded at once, and others
as soon as the columns that are left can't make up for what they lack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.shingles import PowerTables, mix, shingle_sets
from encore.llm.tables import keep_table

#: Of two sets with a similarity of 0.8, the 64 smallest hashes of the union hold 51 common
#: ones on average; fewer than 24 have a probability under 1e-11.  Sets of up to 64 shingles
#: are looked at in full, and a quarter of them may differ.
SKETCH, COMMON = 64, 24
#: Rows and bytes of a block, columns multiplied at a time, and rows that all parts of a large block share.
BLOCK_ROWS, BLOCK_BYTES, BLOCK_COLUMNS, PIVOTS = 1000, 1 << 26, 4096, 8


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_key, n, key_a, key_b, sketch`` of every row; equal sets have equal keys."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = PowerTables()
        for batch in batches:
            counts, keys, sketches = [], [], []
            for grams in shingle_sets(batch["text"], size, tables):
                counts.append(len(grams))
                keys.append((grams.sum(dtype=np.uint64), mix(grams ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)))
                sketches.append(grams[:SKETCH].view(np.int64))
            keys = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.cumsum([0, *map(len, sketches)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *sketches]))
            keys = pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy())
            columns = [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), *keys, lists]
            yield pa.record_batch(columns, names=["doc_id", "text_key", "n", "key_a", "key_b", "sketch"])

    return _texts(docs).mapInArrow(
        made, "doc_id long, text_key long, n long, key_a long, key_b long, sketch array<long>"
    )


def _shared_columns(rows: DataFrame) -> DataFrame:
    """``id, gram, hub``: the rare columns that a row has in common with others, and the first row of each.

    Two similar rows always share one of these columns.
    """
    entries = rows.select("id", "n", F.explode("sketch").alias("gram"))
    shared = entries.groupBy("gram").agg(F.count("*").alias("seen")).where("seen > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("seen", "gram")))
    # Columns that no other row has come first in the order; they are only counted.
    width = F.least(F.col("n"), F.lit(SKETCH))
    needed = F.when(F.col("n") <= SKETCH, F.ceil(F.col("n") * 0.75)).otherwise(COMMON)
    chosen = (
        entries.join(shared, "gram")
        .groupBy("id", "n")
        .agg(rarest_first.alias("grams"))
        .withColumn("take", (width - needed + 1 - (width - F.size("grams"))).cast("int"))
        .where("take > 0")
        .select("id", F.explode(F.slice("grams", F.lit(1), F.col("take"))).alias("entry"))
        .select("id", "entry.gram")
    )
    chosen = keep_table(chosen, "near-copies")
    hubs = chosen.groupBy("gram").agg(F.min("id").alias("hub"), F.count("*").alias("met")).where("met > 1")
    return chosen.join(hubs, "gram").select("id", "gram", "hub")


def linked_rows(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest position of a set it is connected with by links within its group.

    Two sets link if their intersection is at least ``percent`` of their union.
    """
    sizes = np.array([len(s) for s in sets])
    # overlap >= percent/100 * (a + b - overlap), in whole numbers
    needed = -(-percent * (sizes[:, None] + sizes) // (100 + percent))
    open_pairs = (groups[:, None] == groups) & (np.minimum(sizes[:, None], sizes) >= needed)
    np.fill_diagonal(open_pairs, False)
    owners = np.repeat(np.arange(len(sets)), sizes)
    grams, columns, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    alone = seen[columns] == 1
    left = sizes - np.bincount(owners[alone], minlength=len(sets))
    owners, columns = owners[~alone], (np.cumsum(seen > 1) - 1)[columns[~alone]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    last = int(columns[-1]) + 1 if len(columns) else 0
    for start in range(0, last, BLOCK_COLUMNS):
        open_pairs &= overlap + np.minimum(left[:, None], left) >= needed
        rows = np.flatnonzero(open_pairs.any(axis=1))
        if not len(rows):
            break
        a, b = np.searchsorted(columns, [start, start + BLOCK_COLUMNS])
        incidence = np.zeros((len(sets), BLOCK_COLUMNS), dtype=np.float32)
        incidence[owners[a:b], columns[a:b] - start] = 1
        left = left - np.bincount(owners[a:b], minlength=len(sets))
        overlap[np.ix_(rows, rows)] += incidence[rows] @ incidence[rows].T
    links = open_pairs & (overlap >= needed)
    np.fill_diagonal(links, True)
    roots = np.arange(len(sets))
    while True:
        lower = np.where(links, roots, len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _link(members: DataFrame, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect the similar rows of every block; ``members`` has ``block, id, grams``."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, ids, sets = [], [], []

        def settle() -> pa.RecordBatch:
            roots = linked_rows(sets, np.unique(blocks, return_inverse=True)[1], percent)
            known = np.array(ids)
            return pa.record_batch([known[roots != np.arange(len(ids))], known[roots][roots != np.arange(len(ids))]], names=["a", "b"])

        for batch in batches:
            for block, row, grams in zip(*(batch[c] for c in ("block", "id", "grams")), strict=True):
                block, row = block.as_py(), row.as_py()
                if ids and (block, row) == (blocks[-1], ids[-1]):
                    continue
                if len(ids) >= 200 and block != blocks[-1]:  # small blocks are multiplied together
                    yield settle()
                    blocks, ids, sets = [], [], []
                blocks.append(block)
                ids.append(row)
                sets.append(np.frombuffer(grams.as_buffer(), dtype=np.uint64))
        if ids:
            yield settle()

    return (
        members.select("block", "id", "grams")
        .repartition("block")
        .sortWithinPartitions("block", "id")
        .mapInArrow(linked, "a long, b long")
    )


def _candidate_sets(docs: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """``id, root, grams``: the whole shingle sets of ``rows``, read from one document each."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = PowerTables()
        for batch in batches:
            data = [grams.tobytes() for grams in shingle_sets(batch["text"], size, tables)]
            yield pa.record_batch([batch["id"], batch["root"], pa.array(data, pa.binary())], names=["id", "root", "grams"])

    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return _texts(docs).join(rows, same).select("id", "root", "text").mapInArrow(made, "id long, root long, grams binary")


def _spread(parts: str) -> Column:
    """Every number below the column ``parts``."""
    return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))


def _parts(rows: Column, size: Column) -> Column:
    """Parts of a block that keep to its limits."""
    return F.ceil(F.greatest(rows / BLOCK_ROWS, size / BLOCK_BYTES)).cast("int")


def _share(parts: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")


def _meetings(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """``id, open, root, group, parts, pieces``: where each open row meets all rows that it may be similar to.

    ``rows`` has ``id, root, size, open``.  The open rows of a block meet either
    all its rows or those that share a column with them, whichever takes fewer
    comparisons.  Columns that the same rows have count once.
    """

    def groups(members: DataFrame) -> DataFrame:
        met = members.groupBy("root", "group").agg(
            F.count("*").alias("rows"),
            F.count_if("open").alias("asked"),
            _parts(F.count("*"), F.sum("size")).alias("parts"),
            _parts(F.count_if("open"), F.sum(F.when(F.col("open"), F.col("size")))).alias("pieces"),
            F.bit_xor(F.xxhash64("id")).alias("same"),
        )
        return met.where("asked > 0").withColumn("pairs", F.col("asked") * F.col("rows"))

    whole = rows.withColumn("group", F.col("root"))
    split = rows.join(columns.select("id", F.col("gram").alias("group")), "id")
    blocks = groups(whole)
    shared = keep_table(groups(split).dropDuplicates(["root", "rows", "same"]), "near-copies")
    fewer = shared.groupBy("root").agg(F.sum("pairs").alias("split_pairs")).join(blocks, "root").where("split_pairs < pairs")
    fewer = keep_table(fewer.select("root"), "near-copies")
    kept = ["root", "group", "parts", "pieces"]
    found = [
        whole.join(blocks.join(fewer, "root", "left_anti").select(*kept), ["root", "group"]),
        split.join(shared.join(fewer, "root", "left_semi").select(*kept), ["root", "group"]),
    ]
    return found[0].unionByName(found[1]).select("id", "open", *kept)


def _links(sets: DataFrame, columns: DataFrame, percent: int) -> DataFrame:
    """``id, root`` of all rows with a similar one.

    ``sets`` has ``id, root, grams``, and ``columns`` (``id, gram``) the columns through which rows of a block may meet.

    A block beyond its limits is split into parts that share a few pivots.
    Similar rows of all parts are then mostly connected through these.  Rows
    outside the largest component of their block meet all others that they may be
    similar to in a second pass, so every link between two components is found.
    """
    size = F.octet_length("grams")
    large = sets.groupBy("root").agg(_parts(F.count("*"), F.sum(size)).alias("parts")).where("parts > 1")
    large = keep_table(large, "near-copies")
    dealt = sets.join(large, "root", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", _share("parts"))
    first = Window.partitionBy("root").orderBy(F.xxhash64("id"), "id")
    pivots = (
        sets.select("id", "root").join(large, "root").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= PIVOTS)
    )
    shared = sets.join(pivots.select("id", "parts"), "id").select("id", "root", "grams", _spread("parts").alias("part"))
    block = F.xxhash64("root", "part").alias("block")
    found = _link(dealt.select("id", block, "grams").unionByName(shared.select("id", block, "grams")), percent)
    linked = connected_components(found, "near-copies")
    if large.isEmpty():
        return linked

    placed = dealt.where("parts > 1").select("id", "root", size.alias("size"))
    placed = placed.join(linked.withColumnRenamed("root", "label"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    placed = keep_table(placed, "near-copies")
    main = placed.groupBy("root", "label").agg(F.count("*").alias("n")).groupBy("root").agg(F.max_by("label", "n").alias("main"))
    rows = placed.join(main, "root").select("id", "root", "size", (F.col("label") != F.col("main")).alias("open"))
    met = _meetings(keep_table(rows, "near-copies"), columns)
    asked = met.where("open").withColumn("piece", _share("pieces")).withColumn("part", _spread("parts"))
    others = met.withColumn("piece", _spread("pieces")).withColumn("part", _share("parts"))
    block = F.xxhash64("root", "group", "part", "piece").alias("block")
    more = _link(asked.unionByName(others).select("id", block).distinct().join(sets.select("id", "grams"), "id"), percent)
    edges = linked.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(more)
    return connected_components(edges, "near-copies")


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of every document.

    Two documents link if the intersection of their ``size``-word shingle sets is
    at least ``percent`` (80 or more) of the union.  Returns ``doc_id, n_shingles,
    component_id`` with one row per row of ``docs``; ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included.  A
    document without words, or with a null text, is linked with nothing.  A null
    ``doc_id`` is larger than any other.
    """
    return _grouped(docs, size, percent).drop("text_key")


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``near_copy_groups`` with the ``text_key`` of every row."""
    if percent < 80:
        raise ValueError("columns are chosen for similarities of 80 percent or more")
    sets = keep_table(_sets(docs, size), "near-copies")
    keys = ["n", "key_a", "key_b"]
    known_first = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")
    rows = keep_table(
        sets.where("n > 0")
        .groupBy(*keys)
        .agg(F.min(known_first).alias("first"), F.any_value("sketch").alias("sketch"))
        .withColumn("id", F.monotonically_increasing_id()),
        "near-copies",
    )
    columns = keep_table(_shared_columns(rows), "near-copies")
    blocks = connected_components(columns.select(F.col("id").alias("a"), F.col("hub").alias("b")), "near-copies")
    candidates = keep_table(_candidate_sets(docs, rows.select("id", "first").join(blocks, "id"), size), "near-copies")
    labels = _links(candidates, columns, percent)
    members = rows.join(labels, "id", "left").select(*keys, "first", F.coalesce("root", "id").alias("root"))
    named = members.groupBy("root").agg(F.min("first").alias("lowest"))
    groups = members.join(named, "root").select(*keys, F.col("lowest.doc_id").alias("component_id"))
    return sets.join(groups, keys, "left").select(
        "doc_id", "text_key", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near duplicates, the smallest ``doc_id``.

    Rows with a null ``doc_id`` stay.  Of rows that share a ``doc_id`` only those with the text of a near copy go.
    """
    copies = _grouped(docs, size, percent).where("doc_id <> component_id")
    dropped = copies.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = (docs["doc_id"].cast("long") == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    return docs.join(dropped, same, "left_anti")
