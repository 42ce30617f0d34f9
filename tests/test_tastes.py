"""Recommendations for invented listeners whose tastes are known."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.operators.tastes import recommend_songs

PLAYS = "user_id string, artist_name string, track_name string"


def test_listeners_get_new_songs_of_their_own_taste(spark):
    draw = random.Random(0)
    rows = [
        (f"{taste} {i}", taste, f"song {song}")
        for taste in ("folk", "metal", "techno")
        for i in range(40)
        for song in draw.sample(range(60), 30)
    ]
    rows += rows[:200] + [("", "folk", "song 1"), ("folk 1", "folk", ""), ("folk 1", "metal", "song 3")]
    plays = spark.createDataFrame(rows, PLAYS)
    found = recommend_songs(plays, n=5, groups=3)
    assert found.count() == 120 * 5
    assert found.join(plays, ["user_id", "artist_name", "track_name"]).count() == 0
    assert found.where(~F.col("user_id").startswith(F.col("artist_name"))).count() == 0
    assert found.groupBy("user_id").agg(F.max("position").alias("last")).where("last <> 5").count() == 0
    assert found.where("known_by <= 0 OR known_by > 1").count() == 0


def test_a_listener_who_knows_every_song_gets_none(spark):
    rows = [(f"{taste} {n}", taste, f"{taste} {i}") for taste in ("folk", "metal") for n in (19, 20) for i in range(n)]
    found = recommend_songs(spark.createDataFrame(rows, PLAYS), groups=2)
    assert {(r.user_id, r.position, r.track_name) for r in found.collect()} == {("folk 19", 1, "folk 19"), ("metal 19", 1, "metal 19")}


def test_heavy_listeners_get_the_rest_of_their_groups_songs(spark):
    rows = [(f"{taste} {n}", taste, f"{taste} {i}") for taste in ("folk", "metal") for n in (600, 620) for i in range(n)]
    found = recommend_songs(spark.createDataFrame(rows, PLAYS), groups=2).collect()
    for taste in ("folk", "metal"):
        mine = sorted((r.position, r.track_name) for r in found if r.user_id == f"{taste} 600")
        assert mine == [(i + 1, f"{taste} {600 + i}") for i in range(10)]


def test_listeners_without_new_songs_in_their_group_get_those_of_others(spark):
    rows = [("folk 1", "folk", f"song {i}") for i in range(30)]
    rows += [(f"metal {n}", "metal", f"song {i}") for n in (25, 28) for i in range(n)]
    plays = spark.createDataFrame(rows, PLAYS)
    found = recommend_songs(plays, groups=2, fill=True)
    assert {(r.user_id, r["count"]) for r in found.groupBy("user_id").count().collect()} == {
        ("folk 1", 10), ("metal 25", 10), ("metal 28", 10)
    }
    assert found.join(plays, ["user_id", "artist_name", "track_name"]).count() == 0
    metal = sorted((r.position, r.artist_name, r.known_by) for r in found.where("user_id = 'metal 25'").collect())
    assert metal == [(i, "metal", 0.5) if i <= 3 else (i, "folk", 0.0) for i in range(1, 11)]


def test_no_plays_give_no_recommendations(spark):
    assert recommend_songs(spark.createDataFrame([], PLAYS)).count() == 0
