"""One play history from several sources that may each report the same play.

Sources disagree about a play's start by up to a minute or two, and a listener
may really play a song twice in a row, so plays are matched one to one: the
earliest play of a song that has no match yet takes the next such play of every
other source, if it started soon enough after it.

Plays further apart than that never meet.  So a listener's plays of a song fall
into short chains of plays that follow each other closely, and every chain is
settled by itself, play by play.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.lines import millis_between
from encore.operators.ordered import ordered_scan

DEFAULT_MAX_SKEW_MS = 120_000

SOURCES = ["log", "feed", "listens"]
SONG = ["user_id", "artist_name", "track_name"]
CHAIN = [*SONG, "chain"]
FLAGS = [f"in_{source}" for source in SOURCES]


class ChainMatcher:
    """Matches the plays of one chain, given in time order."""

    def __init__(self, max_skew: int):
        self.max_skew = max_skew
        self.groups: list[tuple[int, set[str]]] = []
        #: For each source the groups without a play of it, the earliest first.
        self.lacking = {source: deque() for source in SOURCES}

    def add(self, time: int, source: str) -> None:
        waiting = self.lacking[source]
        while waiting and time - waiting[0][0] > self.max_skew:
            waiting.popleft()
        if waiting:
            waiting.popleft()[1].add(source)
            return
        group = (time, {source})
        self.groups.append(group)
        for other in SOURCES:
            if other != source:
                self.lacking[other].append(group)


def _matched(chains: DataFrame, max_skew_ms: int) -> DataFrame:
    """One row per group of matching plays; a task reads its chains as a stream."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, matcher, names = None, None, [*SONG, "micros", *FLAGS]

        def settled(rows: list) -> None:
            for time, sources in matcher.groups:
                rows.append((*current[:3], time, *(source in sources for source in SOURCES)))

        for batch in batches:
            rows = []
            for *chain, time, source in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if chain != current:
                    if matcher:
                        settled(rows)
                    current, matcher = chain, ChainMatcher(1000 * max_skew_ms)
                matcher.add(time, source)
            if rows:
                yield pa.record_batch([pa.array(column) for column in zip(*rows, strict=True)], names=names)
        if matcher:
            settled(rows := [])
            yield pa.record_batch([pa.array(column) for column in zip(*rows, strict=True)], names=names)

    flags = ", ".join(f"{flag} boolean" for flag in FLAGS)
    return (
        chains.select(*CHAIN, F.unix_micros("played_at").alias("micros"), "source")
        .repartition(*CHAIN)
        .sortWithinPartitions(*CHAIN, "micros", "source")
        .mapInArrow(matched, f"user_id string, artist_name string, track_name string, micros long, {flags}")
        .withColumn("played_at", F.timestamp_micros("micros"))
    )


def reconcile_plays(plays: DataFrame, max_skew_ms: int = DEFAULT_MAX_SKEW_MS) -> DataFrame:
    """One row for every play that one or more sources report, with the sources that do.

    ``plays`` has ``user_id, played_at, artist_name, track_name, is_valid, source``
    (``log``, ``feed`` or ``listens``).  Valid plays of the same listener and song
    match as described above; ``played_at`` is the earliest time of the group.  No
    group has two plays of one source, so real repeats stay.  Invalid plays match
    nothing, and plays without a time are left out.
    """
    timed = plays.where(F.col("played_at").isNotNull())
    scanned = ordered_scan(
        timed.where("is_valid"),
        SONG,
        F.floor(F.unix_seconds("played_at") / 3600),
        ["played_at", "source"],
        "played_at",
        breaks=lambda current, previous: millis_between(current, previous) > max_skew_ms,
        segment="chain",
    )
    invalid = timed.where("NOT is_valid").withColumns(
        {flag: F.col("source") == source for source, flag in zip(SOURCES, FLAGS, strict=True)}
    )
    columns = ["user_id", "played_at", "artist_name", "track_name", *FLAGS]
    return _matched(scanned, max_skew_ms).select(*columns).unionByName(invalid.select(*columns))
