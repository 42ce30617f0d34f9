"""The corpus operations over whole tables: each function takes the session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import archives, centroids, exact_copies, language, minhash_copies, mixing, near_copies, neighbours, packing, tokens, toxicity
from encore.llm.tables import read_corpus_table


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return tokens.count_tokens(read_corpus_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def checksum_class(folds: int) -> Column:
    """The class of a document when its id's CRC-32 deals documents to ``folds`` classes."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents of four classes in five."""
    docs, labels = (read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.coalesce(checksum_class(5) == 0, F.lit(False))
    model = toxicity.learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents of three classes in four."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = F.coalesce(checksum_class(4) == 2, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    found = language.predicted_language(F.col("text"), model).alias("found")
    return docs.select("doc_id", held_out.alias("held_out"), found).select("doc_id", "held_out", "found.*")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read every record back and report its payload and what it repeats."""
    pages = read_corpus_table(spark, folder, "pages")
    store = archives.archive_folder(pages)
    records = archives.read_records(archives.write_archives(pages, store), store, payloads=False)
    return records.drop("payload", "url")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens; reports each piece and its checksum."""
    pieces = packing.pack_documents(
        read_corpus_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), end_id=1, longest=2048
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which document of it stays."""
    groups = exact_copies.exact_copies(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, weighted 5, 2 and 1 in turn."""
    mix = mixing.mix_sources(read_corpus_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, limit=2.0)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, F.col("rows")).select(
        "doc_id", "size", "source_size", "target", "taken", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")
    ).drop("row")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 80 percent or more."""
    return near_copies.near_copy_groups(read_corpus_table(spark, folder, "documents"), size=5, percent=80)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of all vectors, with each one's inertia and a digest of its centroid."""
    found = centroids.cluster_vectors(read_corpus_table(spark, folder, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")


def minhash_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 85 percent or more, proposed by small sketches."""
    return minhash_copies.minhash_copy_groups(read_corpus_table(spark, folder, "documents"), size=5, percent=85)
