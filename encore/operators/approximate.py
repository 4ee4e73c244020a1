"""Approximate reports: distinct titles, quantiles and heavy hitters.

These use mergeable summaries (HyperLogLog++ registers, quantile and frequency sketches) that
Spark builds per task and merges after the shuffle, so cost does not depend on
how many rows one month or format holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000
# Titles that the heavy-hitter sketch follows.
FOLLOWED_TITLES = 20_000


def approx_distinct_tracks_per_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct titles per year and month (HyperLogLog++)."""
    return (
        fact.groupBy("year", "month")
        .agg(F.approx_count_distinct("track_name", rsd).cast("double").alias("distinct_tracks"))
    )


def approx_top_tracks(fact: DataFrame, k: int = 15, followed: int = FOLLOWED_TITLES) -> DataFrame:
    """Most played titles with their play estimates, in one pass over the rows.

    Each task follows a fixed number of frequent titles, whose counts are then merged. However many titles there
    are, no count is more than 3.5 / ``followed`` of all plays too high, and none is too low.
    """
    top = fact.agg(F.expr(f"approx_top_k(track_name, {int(k)}, {int(followed)})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("track_name"), F.col("count").cast("double").alias("est_plays"))


def play_duration_quantiles(
    fact: DataFrame, accuracy: int = QUANTILE_ACCURACY, group: str = "album_type"
) -> DataFrame:
    """Exact play counts and approximate 50th, 90th and 99th percentile durations per group."""
    agg = fact.groupBy(group).agg(
        F.count(F.lit(1)).alias("plays"),
        F.percentile_approx("played_ms", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select(
        group,
        "plays",
        F.col("q")[0].cast("long").alias("p50_ms"),
        F.col("q")[1].cast("long").alias("p90_ms"),
        F.col("q")[2].cast("long").alias("p99_ms"),
    )
