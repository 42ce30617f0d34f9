"""Small file-system helpers over the cluster's Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system that serves ``path``, and the JVM view to build paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jvm = hadoop_fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path)))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jvm = hadoop_fs(spark, path)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, jvm = hadoop_fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(path), True).close()
