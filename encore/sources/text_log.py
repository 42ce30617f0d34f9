"""Plain-text export files of the play log: read them as lines, write them back.

Each export file holds one play per line.  Reading keeps every byte of a line
(carriage returns, tabs, quotes, non-ASCII text); only a line feed ends a line.
Lines are numbered from 1 within their file without sending a file through a
single task: Spark reads a file in splits, each split inside one partition, and
the per-split line counts are summed in split order to offset each split's
local positions.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.files import hadoop_fs


def _root_marker(root: str) -> str:
    """The path of ``root`` without its file system, ended by a slash."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"


def read_log_lines(spark: SparkSession, root: str, numbered: bool = True) -> DataFrame:
    """Read every text file under ``root`` as ``log_file, line_no, value``.

    Numbering needs the lines of every split to be counted first, so the text is
    read twice.  Jobs that don't need ``line_no`` read it once with ``numbered=False``.

    ``log_file`` is the file's path relative to ``root``; ``line_no`` is the
    1-based position of the line in its file.  No header, quoting or escaping
    is applied, and folder names such as ``dt=2024-01-01`` are kept as part of
    the path rather than turned into partition columns.
    """
    marker = re.escape(_root_marker(root))
    # Spark gives the path percent-encoded; a plus sign stands for itself in it.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    text = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(root)
    log_file = F.element_at(F.split(path, marker, 2), 2).alias("log_file")
    if not numbered:
        return text.select(log_file, "value")
    raw = text.select(
        "value",
        log_file,
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    # One row per file split: how many lines it holds and where its ids start.
    splits = raw.groupBy("log_file", "_split_start").agg(
        F.count(F.lit(1)).alias("_split_lines"), F.min("_row_id").alias("_split_first_id")
    )
    in_file = Window.partitionBy("log_file").orderBy("_split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn(
        "_lines_before", F.coalesce(F.sum("_split_lines").over(in_file), F.lit(0))
    )
    return raw.join(splits, ["log_file", "_split_start"]).select(
        "log_file",
        (F.col("_lines_before") + F.col("_row_id") - F.col("_split_first_id") + 1).alias("line_no"),
        "value",
    )


def write_log_files(lines: DataFrame, root: str) -> int:
    """Write ``log_file, line_no, value`` rows as one text file per ``log_file``.

    Each file lands at its relative path under ``root`` with its values in
    ``line_no`` order, each ended by a line feed.  All lines of one file are
    written by one task (the file is the unit of the output), then moved from a
    staging folder to their final names.  ``root`` should be a new folder: an
    existing file is never overwritten.  Returns the number of files written.
    """
    spark = lines.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    (
        lines.repartition("log_file")
        .sortWithinPartitions("log_file", "line_no")
        .select("value", "log_file")
        .write.partitionBy("log_file")
        .option("lineSep", "\n")
        .text(staging)
    )
    fs, jvm = hadoop_fs(spark, staging)
    moved = 0
    for part_dir in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging)):
        name = part_dir.getPath().getName()
        if not part_dir.isDirectory() or not name.startswith("log_file="):
            continue
        relative = unquote(name[len("log_file="):])
        target = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{relative}")
        parts = [s for s in fs.listStatus(part_dir.getPath()) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {relative}, found {len(parts)}")
        fs.mkdirs(target.getParent())
        if fs.exists(target):
            raise FileExistsError(f"export file {relative} already exists under {root}")
        if not fs.rename(parts[0].getPath(), target):
            raise RuntimeError(f"could not move export file to {relative}")
        moved += 1
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return moved
