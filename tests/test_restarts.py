"""Streams and file-by-file loads give the same result however often they stop.

The feed is cut into arrival-ordered files that reach the source folder in
several waves; each wave is one run of a stream that stops when it has
consumed what is there.  A replayed micro-batch (its commit removed from the
stream's checkpoint, as after a crash between writing and committing) and a
load attempt that never committed must change nothing.
"""

from __future__ import annotations

import glob
import os
import shutil
import time

import pytest

from encore.plans import incremental, jobs
from encore.plans.reference import reference_sql
from encore.sources.tables import read_play_feed, read_play_log
from encore.streaming import activity
from encore.streaming import sessions as feed_sessions
from tests.compare import assert_same_rows

WAVES = 4


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def _feed_files(spark, folder: str, scratch: str) -> list[str]:
    """The feed as arrival-ordered Parquet files, oldest first."""
    staged = f"{scratch}/staged"
    (
        read_play_feed(spark, folder)
        .repartitionByRange(WAVES * 2, "received_at", "feed_partition", "feed_offset")
        .sortWithinPartitions("received_at", "feed_partition", "feed_offset")
        .write.parquet(staged)
    )
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def _deliver(files: list[str], source: str) -> None:
    """Copy files into the source folder, each visibly newer than the one before.

    A file source takes files in modification-time order; the feed's files
    must reach it in arrival order.
    """
    os.makedirs(source, exist_ok=True)
    newest = max((os.stat(p).st_mtime for p in glob.glob(f"{source}/*")), default=time.time())
    for path in files:
        target = f"{source}/{os.path.basename(path)}"
        shutil.copy(path, target)
        newest += 2.0
        os.utime(target, (newest, newest))


def _forget_last_commit(checkpoint: str) -> None:
    """Remove the stream's last batch commit so that a restart replays that batch."""
    commits = sorted(
        (p for p in glob.glob(f"{checkpoint}/commits/*") if os.path.basename(p).isdigit()),
        key=lambda p: int(os.path.basename(p)),
    )
    last = commits[-1]
    os.remove(last)
    checksum = f"{os.path.dirname(last)}/.{os.path.basename(last)}.crc"
    if os.path.exists(checksum):
        os.remove(checksum)


def test_listener_activity_survives_stops_restarts_and_replays(spark, folder, scratch):
    files = _feed_files(spark, folder, scratch)
    source, out, built, checkpoint = (f"{scratch}/{name}" for name in ("source", "activity", "sessions", "ckpt"))
    half = len(files) // 2
    for wave in (files[:half], files[half:]):
        _deliver(wave, source)
        activity.run_listener_activity(
            spark, source, f"{scratch}/plays", out, built, checkpoint, max_files_per_trigger=2
        )
        _forget_last_commit(checkpoint)
    activity.run_listener_activity(spark, source, f"{scratch}/plays", out, built, checkpoint)
    assert_same_rows(activity.listener_activity(spark, out, built), reference_sql("feed_listener_activity"), folder)


def test_quarantines_of_both_loads_hold_every_line_without_a_time(spark, folder, scratch):
    lines = read_play_log(spark, folder)
    jobs.load_plays_job(lines, f"{scratch}/full/plays", f"{scratch}/full/quarantine")
    incremental.load_all_new_files(lines, f"{scratch}/runs", max_files_per_run=40)
    wanted = incremental.parse_play_lines(lines, keep_value=True).where("played_at IS NULL")
    wanted = sorted(map(tuple, wanted.select("log_file", "line_no", "value", "n_fields").collect()))
    for found in (spark.read.parquet(f"{scratch}/full/quarantine"), incremental.loaded_quarantine(spark, f"{scratch}/runs")):
        assert sorted(map(tuple, found.select("log_file", "line_no", "value", "n_fields").collect())) == wanted
