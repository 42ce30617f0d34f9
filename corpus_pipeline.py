"""From raw documents to training sequences.

Documents without text in any language go, then exact and near copies; what is
left is mixed to the wanted weights of its sources and packed into sequences.
Every stage is a function of the session, the documents that the stage before
kept and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm import exact_copies, language, mixing, near_copies, packing
from encore.llm.queries import vocabulary
from encore.llm.tables import keep_table, read_corpus_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.keep_known_languages(docs, language.learn_languages(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_copies.drop_near_copies(docs, size=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.apply_mix(docs, mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, limit=2.0))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), end_id=1, longest=2048)


STAGES = [
    ("known languages", known_languages),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each one's result is written and read by the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep_table(stage(spark, docs, sf_dir), "corpus")
    return docs
