"""Reading corpus tables and keeping intermediate ones.

Intermediate tables go to the shared folder named by ``spark.checkpoint.dir``,
so a lost executor costs the tasks it ran and never the steps before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.plans.workspace import run_folder


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, with the schema stored in its files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keep_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under a new run folder of ``job`` and return the written table."""
    path = f"{run_folder(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
