"""File-by-file loads and merges that survive stops and restarts.

The log arrives as export files.  Each *run* takes the files that no committed
run has taken yet (optionally at most ``max_files_per_run``, in name order),
processes them whole, and ends by writing a commit marker.  Everything a run
writes is tagged with its run id and attempt, and readers only look at
committed attempts, so

* a file is loaded whole or not at all;
* a run that stops half-way leaves nothing visible, and the next run picks
  its files up again;
* taking a file that is already merged is impossible, so re-merging is a no-op.

The ledger of runs lives under ``<root>/runs`` (see
:mod:`encore.streaming.batch_outputs` for the commit protocol).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.lines import millis_between, utc_date
from encore.operators.ingest import parse_play_lines, timed_plays
from encore.operators.sessions import (
    DEFAULT_MAX_GAP_MS,
    SESSION_COLUMNS,
    assign_sessions,
    join_pieces,
    session_pieces,
)
from encore.operators.songs import song_play_counts
from encore.sources.files import path_exists
from encore.streaming import batch_outputs

FILES_SCHEMA = T.StructType([T.StructField("log_file", T.StringType())])

PLAYS_COLUMNS = ["log_file", "line_no", "user_id", "played_at", "artist_name", "track_name", "is_valid", "play_date"]

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("play_count", T.LongType()),
    ]
)
PAIRS_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("track_name", T.StringType())])
DISTINCT_SCHEMA = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("distinct_songs", T.LongType())])
PIECES_SCHEMA = "user_id string, session_start timestamp, session_end timestamp, " \
                "plays array<struct<played_at: timestamp, track_name: string>>"
MERGED_SESSIONS_SCHEMA = f"{PIECES_SCHEMA}, session_no bigint, is_final boolean"


def _runs(root: str) -> str:
    return f"{root.rstrip('/')}/runs"


def _start_run(lines: DataFrame, root: str, max_files_per_run: int | None):
    """Record the files this run takes; returns (attempt, chosen files) or None when none are new."""
    spark = lines.sparkSession
    done = batch_outputs.committed(spark, _runs(root))
    run_id = done[-1].batch_id + 1 if done else 0
    taken = (
        spark.read.schema(FILES_SCHEMA).parquet(*[a.table("files") for a in done])
        if done
        else spark.createDataFrame([], FILES_SCHEMA)
    )
    new = lines.select("log_file").distinct().join(taken, "log_file", "left_anti")
    if max_files_per_run:
        new = new.orderBy("log_file").limit(max_files_per_run)
    attempt = batch_outputs.new_attempt(_runs(root), run_id)
    batch_outputs.write(attempt, "files", new)
    chosen = spark.read.schema(FILES_SCHEMA).parquet(attempt.table("files"))
    if chosen.limit(1).count() == 0:
        return None
    return attempt, chosen


def pending_file_count(lines: DataFrame, root: str) -> int:
    """Number of export files in ``lines`` that no committed run under ``root`` has taken."""
    spark = lines.sparkSession
    done = batch_outputs.committed(spark, _runs(root))
    new = lines.select("log_file").distinct()
    if done:
        taken = spark.read.schema(FILES_SCHEMA).parquet(*[a.table("files") for a in done])
        new = new.join(taken, "log_file", "left_anti")
    return new.count()


def _lines_of(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The lines of the chosen files; the range of their names is a filter that the scan can use."""
    first, last = chosen.agg(F.min("log_file"), F.max("log_file")).first()
    return lines.where(F.col("log_file").between(first, last)).join(chosen, "log_file", "left_semi")


def _run_tag(attempt: batch_outputs.Attempt) -> str:
    return f"{attempt.batch_id:012d}.{attempt.attempt}"


def load_new_files(
    lines: DataFrame, root: str, *, max_files_per_run: int | None = None
) -> bool:
    """Load the export files not loaded yet into ``<root>/plays`` and ``<root>/quarantine``.

    Parsing is that of the full load: plays with a usable time go to the plays
    table (partitioned by UTC play date), the others to the quarantine.
    Returns whether a run took any file.
    """
    started = _start_run(lines, root, max_files_per_run)
    if started is None:
        return False
    attempt, chosen = started
    tag = F.lit(_run_tag(attempt))
    parsed = parse_play_lines(_lines_of(lines, chosen), keep_value=True)
    good = parsed.where(F.col("played_at").isNotNull()).select(
        *PLAYS_COLUMNS[:-1], utc_date("played_at").alias("play_date"), tag.alias("run_tag")
    )
    bad = parsed.where(F.col("played_at").isNull()).select(
        "log_file", "line_no", "value", "n_fields", tag.alias("run_tag")
    )
    good.hint("rebalance", "play_date").write.mode("append").partitionBy("play_date").parquet(f"{root}/plays")
    bad.write.mode("append").parquet(f"{root}/quarantine")
    batch_outputs.commit(lines.sparkSession, attempt)
    return True


def load_all_new_files(lines: DataFrame, root: str, *, max_files_per_run: int | None = None) -> int:
    """Run :func:`load_new_files` until no new file is left; returns the number of runs."""
    runs = 0
    while load_new_files(lines, root, max_files_per_run=max_files_per_run):
        runs += 1
    return runs


def _committed_tags(spark: SparkSession, root: str) -> list[str]:
    return [_run_tag(a) for a in batch_outputs.committed(spark, _runs(root))]


def loaded_plays(spark: SparkSession, root: str) -> DataFrame:
    """The plays table as committed runs left it."""
    tags = _committed_tags(spark, root)
    if not tags or not path_exists(spark, f"{root}/plays"):
        return spark.createDataFrame([], "log_file string, line_no bigint, user_id string, played_at timestamp, "
                                     "artist_name string, track_name string, is_valid boolean, play_date date")
    plays = spark.read.parquet(f"{root}/plays")
    return plays.where(F.col("run_tag").isin(tags)).select(*PLAYS_COLUMNS)


def loaded_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines with unusable times, as committed runs left them."""
    tags = _committed_tags(spark, root)
    quarantine = spark.read.parquet(f"{root}/quarantine")
    return quarantine.where(F.col("run_tag").isin(tags)).drop("run_tag")


def merge_song_play_counts(lines: DataFrame, root: str, *, max_files_per_run: int | None = None) -> bool:
    """Merge the play counts of not-yet-merged files into the song count table.

    Each run writes the full new version of the table (old counts plus the new
    files' counts, joined on the song), then commits.  Returns whether a run
    took any file.
    """
    spark = lines.sparkSession
    previous = batch_outputs.latest(spark, _runs(root))
    started = _start_run(lines, root, max_files_per_run)
    if started is None:
        return False
    attempt, chosen = started
    fresh = song_play_counts(parse_play_lines(_lines_of(lines, chosen)))
    if previous is not None:
        old = spark.read.schema(COUNTS_SCHEMA).parquet(previous.table("counts"))
        fresh = (
            old.unionByName(fresh)
            .groupBy("artist_name", "track_name")
            .agg(F.sum("play_count").cast("long").alias("play_count"))
        )
    batch_outputs.write(attempt, "counts", fresh)
    batch_outputs.commit(spark, attempt)
    return True


def merge_distinct_songs(lines: DataFrame, root: str, *, max_files_per_run: int | None = None) -> bool:
    """Merge not-yet-merged files into the per-listener distinct-song table.

    The state is the set of (listener, title) pairs seen so far, kept as one
    small delta per run (only pairs that run added).  A run counts its new
    pairs per listener and adds them to the previous table version, so a title
    seen in an earlier file is never counted again and listeners only gain.
    """
    spark = lines.sparkSession
    done = batch_outputs.committed(spark, _runs(root))
    started = _start_run(lines, root, max_files_per_run)
    if started is None:
        return False
    attempt, chosen = started
    pairs = (
        parse_play_lines(_lines_of(lines, chosen))
        .select("user_id", "track_name")
        .distinct()
    )
    if done:
        seen = spark.read.schema(PAIRS_SCHEMA).parquet(*[a.table("pairs") for a in done])
        pairs = pairs.join(seen, ["user_id", "track_name"], "left_anti")
    batch_outputs.write(attempt, "pairs", pairs)
    added = (
        spark.read.schema(PAIRS_SCHEMA)
        .parquet(attempt.table("pairs"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("distinct_songs"))
    )
    if done:
        old = spark.read.schema(DISTINCT_SCHEMA).parquet(done[-1].table("distinct"))
        added = old.unionByName(added).groupBy("user_id").agg(
            F.sum("distinct_songs").cast("long").alias("distinct_songs")
        )
    batch_outputs.write(attempt, "distinct", added)
    batch_outputs.commit(spark, attempt)
    return True


def merged_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The table ``name`` of the last committed merge run."""
    return batch_outputs.read_latest(spark, _runs(root), name, schema)


def merge_sessions(
    lines: DataFrame, root: str, *, max_gap_ms: int = DEFAULT_MAX_GAP_MS, max_files_per_run: int | None = None
) -> bool:
    """Merge not-yet-merged files into the session table.

    The new plays become pieces of sessions first.  A piece then starts a
    session, extends one or joins several, whatever order the files come in, so
    the table always equals one built from all merged files at once.  Returns
    whether a run took any file.
    """
    spark = lines.sparkSession
    previous = batch_outputs.latest(spark, _runs(root))
    started = _start_run(lines, root, max_files_per_run)
    if started is None:
        return False
    attempt, chosen = started
    plays = timed_plays(parse_play_lines(_lines_of(lines, chosen)))
    batch_outputs.write(attempt, "pieces", session_pieces(assign_sessions(plays, max_gap_ms)))
    tables = [attempt.table("pieces")] + ([previous.table("sessions")] if previous else [])
    pieces = spark.read.schema(PIECES_SCHEMA).parquet(*tables)
    batch_outputs.write(attempt, "sessions", join_pieces(pieces, max_gap_ms))
    batch_outputs.commit(spark, attempt)
    return True


def merged_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The session table as the last committed merge run left it."""
    table = merged_table(spark, root, "sessions", MERGED_SESSIONS_SCHEMA)
    return (
        table.withColumn("duration_ms", millis_between("session_end", "session_start"))
        .withColumn("n_plays", F.size("plays").cast("long"))
        .withColumn("playlist", F.col("plays.track_name"))
        .select(*SESSION_COLUMNS)
    )
