"""Where jobs keep intermediate tables, stream checkpoints and reports.

Lineage is cut by writing tables to the shared folder that the cluster names
in ``spark.checkpoint.dir``; nothing is kept on a machine-local temporary folder.
Each call hands out a fresh run folder, so concurrent or repeated runs never
collide and nothing has to be deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Taken from the context, else from ``spark.checkpoint.dir``.  A session with
    neither is an error, since tasks on other machines must see the tables.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder for their tables"
            )
        context.setCheckpointDir(root)
        root = context.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder name under the checkpoint root for one run of ``job``."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/encore/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_keeper(folder: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a table under a new name in ``folder`` and returns the written one."""

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return keep
