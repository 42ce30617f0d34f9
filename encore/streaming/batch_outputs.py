"""Idempotent per-micro-batch outputs for ``foreachBatch`` sinks.

A micro-batch may run more than once: after a failure Spark replays it with
the same batch id.  Each attempt therefore writes into its own folder
(``b=<batch id>/a=<attempt>``) and, only once all its tables are written,
drops a commit marker ``_commits/<batch id>.<attempt>``.  Readers look at
committed attempts only, so a half-written attempt is invisible and nothing
ever has to be deleted or overwritten.  Replays of a committed batch produce
the same rows, so any committed attempt of a batch id may be read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore.sources.files import child_names, touch


@dataclass(frozen=True)
class Attempt:
    root: str
    batch_id: int
    attempt: str

    @property
    def folder(self) -> str:
        return f"{self.root}/b={self.batch_id:012d}/a={self.attempt}"

    def table(self, name: str) -> str:
        return f"{self.folder}/{name}"


def new_attempt(root: str, batch_id: int) -> Attempt:
    return Attempt(root.rstrip("/"), batch_id, uuid.uuid4().hex[:12])


def write(attempt: Attempt, name: str, df: DataFrame) -> None:
    """Write one table of a batch attempt (never overwriting)."""
    df.write.mode("errorifexists").parquet(attempt.table(name))


def commit(spark: SparkSession, attempt: Attempt) -> None:
    """Make every table of ``attempt`` visible to readers."""
    touch(spark, f"{attempt.root}/_commits/{attempt.batch_id:012d}.{attempt.attempt}")


def committed(spark: SparkSession, root: str, before: int | None = None) -> list[Attempt]:
    """One committed attempt per batch id, in batch order (optionally only ids < ``before``)."""
    chosen: dict[int, str] = {}
    for name in child_names(spark, f"{root.rstrip('/')}/_commits"):
        if "." not in name or name.startswith("."):
            continue
        batch, attempt = name.split(".", 1)
        if not batch.isdigit():
            continue
        chosen[int(batch)] = attempt
    return [
        Attempt(root.rstrip("/"), b, chosen[b])
        for b in sorted(chosen)
        if before is None or b < before
    ]


def latest(spark: SparkSession, root: str, before: int | None = None) -> Attempt | None:
    """The last committed attempt (optionally among batch ids < ``before``)."""
    attempts = committed(spark, root, before)
    return attempts[-1] if attempts else None


def read_latest(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of the last committed batch; empty when nothing is committed."""
    last = latest(spark, root)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(last.table(name))


def read_all(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Union of table ``name`` over all committed batches."""
    paths = [a.table(name) for a in committed(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
