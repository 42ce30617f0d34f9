"""Songs that look like misspellings of a more played song.

Two names differ by one character exactly if

* they are equal after each loses the character at the *same* place, or
* one of them loses a character and then equals the other.

So every song is filed under its own name and under its name without each of its
characters, and looks up the most played song in the files where all others are
one edit away.  Nothing is compared in pairs, however many songs share a file.

Files are known by a hash.  Those of a name come from running sums over its
characters, so a title of thousands of characters takes no longer per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SONG = ["artist_name", "track_name"]

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def name_files(name: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Hashes of a name, of the name without each character, and of the latter with the character's place.

    A tab is never taken away: it separates artist and title.
    """
    letters = np.frombuffer(name.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(letters), _BASE, dtype=np.uint64)), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(_mixed(letters + np.uint64(1)) * powers[:-1], dtype=np.uint64))
    places = np.flatnonzero(letters != ord("\t")).astype(np.uint64)
    # What follows a missing character moves back by one power.
    shorter = _mixed(sums[places] + (sums[-1] - sums[places + np.uint64(1)]) * _INVERSE)
    return int(_mixed(sums[-1:]).view(np.int64)[0]), shorter.view(np.int64), _mixed(shorter + places + np.uint64(1)).view(np.int64)


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = [name_files(name) for name in batch["name"].to_pylist()]
        if files:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*files, strict=True), FILES.values(), strict=True)]
            yield pa.record_batch([batch["rank"], batch["digits"], *columns], names=["rank", "digits", *FILES])


FILES = {"whole": pa.int64(), "shortened": pa.list_(pa.int64()), "same_place": pa.list_(pa.int64())}


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Songs with a variant that ranks before them, each with its first-ranked variant.

    ``counts`` has ``artist_name, track_name, play_count``, one row per song.  Songs rank
    by plays, then artist, then title.  Variants differ in upper and lower case, or
    by one character inserted, deleted or replaced in artist and title together,
    and have the same digits in the same order.  Adds ``main_artist_name,
    main_track_name, main_play_count``.
    """
    # Numbers in the order of the ranking stand for songs, so a long title isn't copied to each of its files.
    ranked = counts.orderBy(F.desc("play_count"), *SONG).withColumn("rank", F.monotonically_increasing_id()).checkpoint()
    filed = ranked.select(
        "rank",
        F.concat(F.lower("artist_name"), F.lit("\t"), F.lower("track_name")).alias("name"),
        F.regexp_replace(F.concat(*SONG), "[^0-9]+", "").alias("digits"),
    ).mapInArrow(_filed, "rank long, digits string, whole long, shortened array<long>, same_place array<long>")

    def entries_of(files: Column, shortened: bool = False) -> Column:
        return F.transform(files, lambda file: F.struct(file.alias("file"), F.lit(shortened).alias("shortened")))

    whole, shorter, same_place = F.array("whole"), F.col("shortened"), F.col("same_place")
    every = F.concat(entries_of(whole), entries_of(shorter, shortened=True), entries_of(same_place))
    entries = filed.select("rank", "digits", F.explode(every).alias("entry")).select("rank", "digits", "entry.*")
    # Songs that were shortened to one name may be two edits apart: they only meet those that have that name.
    first = entries.groupBy("file", "digits").agg(
        F.count("*").alias("songs"), F.min("rank").alias("any"), F.min(F.when(~F.col("shortened"), F.col("rank"))).alias("near")
    )
    found = entries.join(first.where("songs > 1"), ["file", "digits"])
    found = found.withColumn("main", F.when(F.col("shortened"), F.col("near")).otherwise(F.col("any")))
    variants = found.where("main < rank").groupBy("rank").agg(F.min("main").alias("main"))
    names = [*SONG, "play_count"]
    mains = ranked.select(F.col("rank").alias("main"), *(F.col(name).alias(f"main_{name}") for name in names))
    return ranked.join(variants, "rank").join(mains, "main").select(*names, *(f"main_{name}" for name in names))
