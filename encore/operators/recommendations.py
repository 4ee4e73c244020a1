"""Titles that a listener has not played yet and is likely to play next.

Listeners and titles get factors by alternating least squares on how often who played what (Spark's ALS for
implicit feedback). Plays are counted per listener and title first, so a listener with very many plays has no
more rows than there are titles. Each listener then gets the titles of the highest predicted preference
that are new to them.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expressions import SHORT_PLAY_MS
from encore.operators.listeners import current_versions
from encore.operators.ranking import with_positions
from encore.session import checkpoint_root

RANK, ROUNDS, REGULARISATION, SEED = 16, 10, 0.1, 17
# Candidates that are asked for each listener at first, and how many times more for those who know nearly all of them.
FIRST_CANDIDATES, MORE = 100, 8


def plays_before(exports: DataFrame, until: str) -> DataFrame:
    """How often each listener played each title up to `until` (UTC): listener_id, track_name, plays."""
    plays = current_versions(exports.select("play_id", "revision", "listener_id", "ended_at", "track_name", "played_ms"))
    named = F.col("listener_id").isNotNull() & F.col("track_name").isNotNull() & (F.col("played_ms") > SHORT_PLAY_MS)
    ended = F.unix_micros("ended_at") < F.unix_micros(F.to_timestamp(F.lit(f"{until} UTC"), "yyyy-MM-dd z"))
    return plays.where(named & ended).groupBy("listener_id", "track_name").agg(F.count("*").alias("plays"))


def _unknown(model: ALSModel, listeners: DataFrame, known: DataFrame, candidates: int, count: int) -> DataFrame:
    """The best `count` titles that each listener does not know, among their best `candidates`."""
    best = model.recommendForUserSubset(listeners, candidates).select("listener", F.posexplode("recommendations").alias("place", "title"))
    new = best.select("listener", "place", "title.title").join(known, ["listener", "title"], "left_anti")
    order = Window.partitionBy("listener").orderBy("place")
    return new.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("listener", "rank", "title")


def recommend_titles(plays: DataFrame, count: int = 10) -> DataFrame:
    """Rank `count` new titles for every listener of `plays` (listener_id, track_name, plays).

    Returns listener_id, rank from 1, track_name. A listener to whom fewer titles are new gets all of those.
    """
    spark = plays.sparkSession
    checkpoint_root(spark)
    plays = plays.checkpoint()
    if plays.isEmpty():
        return spark.createDataFrame([], "listener_id long, rank int, track_name string")
    # ALS takes whole numbers for both.
    listeners = with_positions(plays.select("listener_id").distinct(), ["listener_id"], "listener").checkpoint()
    titles = with_positions(plays.select("track_name").distinct(), ["track_name"], "title").checkpoint()
    ratings = plays.join(listeners, "listener_id").join(titles, "track_name").select(
        F.col("listener").cast("int"), F.col("title").cast("int"), F.log1p("plays").cast("float").alias("rating")
    ).checkpoint()
    blocks = max(10, int(spark.conf.get("spark.sql.shuffle.partitions")))
    als = ALS(
        rank=RANK, maxIter=ROUNDS, regParam=REGULARISATION, implicitPrefs=True, alpha=1.0, seed=SEED,
        userCol="listener", itemCol="title", ratingCol="rating", numUserBlocks=blocks, numItemBlocks=blocks,
    )
    model = als.fit(ratings)
    known, left, found = ratings.select("listener", "title"), ratings.select("listener").distinct(), []
    total, candidates = titles.count(), FIRST_CANDIDATES
    while True:
        found.append(_unknown(model, left, known, min(candidates, total), count).checkpoint())
        served = found[-1].where(F.col("rank") == count).select("listener")
        left = left.join(served, "listener", "left_anti").checkpoint()
        if candidates >= total or left.isEmpty():
            break
        # The few who know most of their candidates are asked again for more.
        found[-1] = found[-1].join(served, "listener", "left_semi")
        candidates *= MORE
    every = found[0]
    for part in found[1:]:
        every = every.union(part)
    return every.join(listeners, "listener").join(titles, "title").select("listener_id", "rank", "track_name")
