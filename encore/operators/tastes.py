"""Song recommendations from listeners with similar taste.

A listener's taste is a vector of fixed length: the songs they have played, dealt
to slots by hash.  Clustering the vectors gives groups of listeners; the songs
that most listeners of a group know are recommended to those who don't know them.
No two listeners are ever compared directly, so the work grows with the plays.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SONG = ["artist_name", "track_name"]

# Length of a taste vector, and number of taste groups.
TASTE_SLOTS = 256
TASTE_GROUPS = 16


def taste_vectors(known: DataFrame, slots: int = TASTE_SLOTS) -> DataFrame:
    """``user_id, taste`` from the distinct songs that each listener knows (``user_id, artist_name, track_name``)."""
    filled = known.groupBy("user_id", F.pmod(F.xxhash64(*SONG), F.lit(slots)).cast("int").alias("slot")).agg(
        F.sqrt(F.count(F.lit(1))).alias("weight")
    )
    by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "weight")))
    taste = F.transform(F.sequence(F.lit(0), F.lit(slots - 1)), lambda i: F.coalesce(F.col("by_slot")[i], F.lit(0.0)))
    return filled.groupBy("user_id").agg(by_slot.alias("by_slot")).select("user_id", array_to_vector(taste).alias("taste"))


def songs_from_elsewhere(fans: DataFrame, n: int, groups: int) -> DataFrame:
    """For every taste group, the ``n`` songs with most listeners that nobody in the group has played."""
    best = Window.partitionBy("taste_group").orderBy(F.col("elsewhere").desc(), "song")
    everyone = fans.groupBy("song").agg(F.sum("fans").alias("elsewhere"), F.collect_set("taste_group").alias("played_in"))
    others = F.array_except(F.sequence(F.lit(0), F.lit(groups - 1)), "played_in")
    return (
        everyone.select("song", "elsewhere", F.explode(others).alias("taste_group"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("taste_group", "song", F.lit(0).cast("long").alias("fans"), "elsewhere")
    )


def recommend_songs(
    plays: DataFrame, n: int = 10, groups: int = TASTE_GROUPS, seed: int = 0, fill: bool = False
) -> DataFrame:
    """For every listener, up to ``n`` songs they have not played, best first.

    Returns ``user_id, position, artist_name, track_name, known_by``, the last being
    the share of the listener's taste group that has played the song.  Repeated
    plays count once, so an account that replays a short list has no more say
    than others.  Plays without a listener or a title are left out.  ``groups`` is
    at least 2.

    A listener who has played nearly all songs of the group gets fewer than ``n``,
    unless ``fill`` is set: then the best-known songs of all other listeners
    follow, with 0 as ``known_by``.
    """
    known = plays.where("user_id <> '' AND track_name <> ''").select("user_id", *SONG).distinct()
    tastes = taste_vectors(known)
    if tastes.isEmpty():
        return known.select("user_id", F.lit(1).alias("position"), *SONG, F.lit(1.0).alias("known_by"))
    model = KMeans(k=groups, seed=seed, featuresCol="taste", predictionCol="taste_group", distanceMeasure="cosine").fit(tastes)
    members = model.transform(tastes).select("user_id", "taste_group")
    sizes = members.groupBy("taste_group").agg(F.count(F.lit(1)).alias("listeners"))
    mine = known.join(members, "user_id").select("user_id", "taste_group", F.struct(*SONG).alias("song"))
    fans = mine.groupBy("taste_group", "song").agg(F.count(F.lit(1)).alias("fans"))
    ranked = fans.withColumn("elsewhere", F.lit(0).cast("long"))
    if fill:
        ranked = ranked.unionByName(songs_from_elsewhere(fans, n, groups))
    order = Window.partitionBy("taste_group").orderBy(F.col("fans").desc(), F.col("elsewhere").desc(), "song")
    chart = ranked.withColumn("place", F.row_number().over(order))
    # Between the places of the songs that a listener knows lie those to recommend; place 0 stands before the first.
    places = (
        mine.join(chart, ["taste_group", "song"])
        .select("user_id", "taste_group", "place")
        .unionByName(members.withColumn("place", F.lit(0)))
    )
    by_place = Window.partitionBy("user_id").orderBy("place")
    new = (
        places.withColumn("above", F.col("place") - F.row_number().over(by_place) + 1)
        .withColumn("last", F.least(F.col("place") + n - F.col("above"), F.lead("place").over(by_place) - 1))
        .where((F.col("above") < n) & (F.col("last") > F.col("place")))
        .withColumn("first", F.col("place") + 1)
        .select("user_id", "taste_group", "above", "first", F.explode(F.sequence("first", "last")).alias("place"))
        .withColumn("position", F.col("above") + F.col("place") - F.col("first") + 1)
    )
    return (
        new.join(chart, ["taste_group", "place"])
        .join(sizes, "taste_group")
        .select("user_id", "position", "song.*", (F.col("fans") / F.col("listeners")).alias("known_by"))
    )
