"""Mixing sources to target weights by dependent rounding of copy counts.

A source whose target is 1.3 times its size should repeat each document 1.3
times.  Every document gets the whole part; the fractions are settled in pairs:
words move at random from one document to the other until one of the two has a
whole number of copies.  The words taken stay the same in every step, so at the
end only one document of each source has to be rounded; the document whose size
comes nearest to the error of that makes up for it.

Pairs are settled in blocks of documents, what is left of each block in blocks
of blocks, and so on: a reduction tree whose levels are ordinary groupings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import keep_table

#: Documents, or blocks of the level below, that are settled together.
FAN_IN = 64

#: One step of the rounding, over ``acc.open`` (the document still fractional) and ``x``
#: (the next one): ``words`` is the size of a document, ``part`` its fraction of a copy.
#: ``up`` and ``down`` are the words that can move to and from the open document; which
#: of them move is drawn so that neither document's expected copies change.
SETTLE = """
CASE WHEN acc.open IS NULL THEN named_struct('open', x, 'done', acc.done) ELSE
transform(array(named_struct(
    'up', least((1 - acc.open.part) * acc.open.words, x.part * x.words),
    'down', least(acc.open.part * acc.open.words, (1 - x.part) * x.words),
    'draw', pmod(xxhash64(acc.open.key, x.key, {seed}), 1000003) / 1000003D)), v ->
CASE
WHEN v.draw * (v.up + v.down) < v.down THEN
    CASE WHEN v.up = (1 - acc.open.part) * acc.open.words
    THEN named_struct('open', named_struct('key', x.key, 'words', x.words, 'part', x.part - v.up / x.words),
        'done', concat(acc.done, array(named_struct('key', acc.open.key, 'extra', 1))))
    ELSE named_struct('open', named_struct('key', acc.open.key, 'words', acc.open.words,
            'part', acc.open.part + v.up / acc.open.words),
        'done', concat(acc.done, array(named_struct('key', x.key, 'extra', 0)))) END
WHEN v.down = acc.open.part * acc.open.words
THEN named_struct('open', named_struct('key', x.key, 'words', x.words, 'part', x.part + v.down / x.words),
    'done', concat(acc.done, array(named_struct('key', acc.open.key, 'extra', 0))))
ELSE named_struct('open', named_struct('key', acc.open.key, 'words', acc.open.words,
        'part', acc.open.part - v.down / acc.open.words),
    'done', concat(acc.done, array(named_struct('key', x.key, 'extra', 1)))) END)[0] END
"""

UNIT = "struct<key: struct<doc_id: bigint, text_key: bigint>, words: double, part: double>"
STATE = f"struct<open: {UNIT}, done: array<struct<key: struct<doc_id: bigint, text_key: bigint>, extra: int>>>"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space, as a long; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """How many words the mix should take of each source: ``source, source_size, units, target``.

    ``sizes`` has ``source, words, rows``.  Sources in code point order, null
    last, get the weights in turn and share ``share`` times all words by them.
    No target exceeds ``limit`` times its source's size; what is above goes to the
    other sources by weight.  With sources ordered by how early they reach their
    limit, those before a source are full when its turn comes, so running sums
    give the share of a unit of weight among the rest.  One task orders the sources,
    one row each.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sizes.groupBy("source")
        .agg(F.sum(F.col("words") * F.col("rows")).alias("source_size"), F.count("*").alias("units"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("most", F.col("source_size") * limit)
        .withColumn("total", F.sum("source_size").over(everything) * share)
        .withColumn("left", F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onwards))
        .withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
        # The first source that isn't full has the level of all that follow: no later one computes a larger one.
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            "units",
            F.when(F.col("full"), F.col("most")).otherwise(F.col("level") * F.col("weight")).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    limit: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns ``doc_id, source, text_key, rows, size, source_size, target, copies``
    with one row per different document: rows of one source that repeat a
    ``doc_id`` and its text are one document of ``rows`` rows, which all get the
    same number of copies.  Documents without words add nothing and get the
    nearest number of copies.  ``share`` must not exceed ``limit``.

    The words taken from a source differ from its target by less than half of
    one document.  The same input gives the same mix, however it is partitioned.
    """
    if not 0 <= share <= limit:
        raise ValueError("the mix can't be larger than the limit allows")
    units = keep_table(
        docs.select(
            F.col("doc_id").cast("long"),
            "source",
            F.xxhash64("text").alias("text_key"),
            word_count(F.col("text")).alias("words"),
        )
        .groupBy("doc_id", "source", "text_key", "words")
        .agg(F.count("*").alias("rows")),
        "source-mix",
    )
    targets = keep_table(source_targets(units, weights, share, limit), "source-mix")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (
        units.alias("u")
        .join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
        .select("u.*", "source_size", "target", "units", F.floor(each).alias("whole"), (each - F.floor(each)).alias("part"))
    )
    fractional = planned.where((F.col("part") > 0) & (F.col("words") > 0)).select(
        "source",
        F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.ceil(F.col("units") / FAN_IN)).alias("block"),
        F.struct(
            F.struct("doc_id", "text_key").alias("key"), (F.col("words") * F.col("rows")).cast("double").alias("words"), "part"
        ).alias("unit"),
    )
    blocks = -(-(targets.agg(F.max("units")).first()[0] or 1) // FAN_IN)
    settled = None
    while True:
        level = keep_table(
            fractional.groupBy("source", "block")
            .agg(F.sort_array(F.collect_list("unit")).alias("units"))
            .select(
                "source",
                "block",
                F.expr(
                    f"aggregate(units, CAST(named_struct('open', NULL, 'done', array()) AS {STATE}),"
                    f" (acc, x) -> CAST({SETTLE.format(seed=int(seed))} AS {STATE}))"
                ).alias("state"),
            ),
            "source-mix",
        )
        done = level.select("source", F.explode("state.done").alias("unit")).select("source", "unit.key.*", "unit.extra")
        settled = done if settled is None else settled.unionByName(done)
        if blocks <= 1:
            break
        blocks = -(-blocks // FAN_IN)
        fractional = level.select("source", F.floor(F.col("block") / FAN_IN).alias("block"), F.col("state.open").alias("unit"))
    last = level.select("source", "state.open.key.*", F.round("state.open.part").cast("int").alias("extra"))
    extra = settled.unionByName(last).withColumnRenamed("source", "of_source").alias("e")
    rounded = keep_table(
        planned.alias("p")
        .join(
            extra,
            F.col("p.doc_id").eqNullSafe(F.col("e.doc_id"))
            & F.col("p.source").eqNullSafe(F.col("e.of_source"))
            & (F.col("p.text_key") == F.col("e.text_key")),
            "left",
        )
        .select("p.*", "extra", (F.col("whole") + F.coalesce("extra", F.round("part").cast("int"))).alias("copies")),
        "source-mix",
    )
    return _offset_errors(rounded).select(
        "doc_id", "source", "text_key", "rows", F.col("words").alias("size"), "source_size", "target", "copies"
    )


def _offset_errors(rounded: DataFrame) -> DataFrame:
    """Changes one document of each source by one copy if that brings the source nearer to its target."""
    words = F.col("words") * F.col("rows")
    errors = rounded.groupBy("source").agg((F.sum(words * F.col("copies")) - F.first("target")).alias("error"))
    change = F.when(F.col("extra") == 1, -1).otherwise(1)
    best = (
        rounded.where("extra IS NOT NULL")
        .alias("r")
        .join(errors.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")))
        .select("r.*", "error", F.abs(F.col("error") + words * change).alias("left"))
        .where(F.col("left") < F.abs("error"))
        .groupBy(F.col("source").alias("of_source"))
        .agg(F.min(F.struct("left", "doc_id", "text_key")).alias("best"))
    )
    chosen = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_key") == F.col("best.text_key"))
    return rounded.join(best, F.col("source").eqNullSafe(F.col("of_source")), "left").withColumn(
        "copies", F.col("copies") + F.when(chosen, change).otherwise(0)
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mix`` takes it, with its columns."""
    copies = mix.where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_key").alias("_text_key"), "copies"
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_key"))
    same = (
        F.col("row.doc_id").cast("long").eqNullSafe(F.col("_id"))
        & F.col("row.source").eqNullSafe(F.col("_source"))
        & (F.col("text_key") == F.col("_text_key"))
    )
    return rows.join(copies, same).select(
        F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")
    ).select("row.*")
