"""Audiences and charts of any span of months, from one small summary for each month.

A month's summary holds sketches: one that estimates how many different values there were, and one of the most
frequent titles. Their size does not grow with the plays. Sketches of several months merge into that of the
span, so no span needs the plays again, and a changed month only needs its own summary anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import SHORT_PLAY_MS
from encore.operators.approximate import FOLLOWED_TITLES
from encore.operators.listeners import current_versions, utc_date

# A sketch keeps up to 2^14 hashes, for a standard error of 0.8 % of the distinct values in a union.
DISTINCT_BITS = 14


def plays_by_month(exports: DataFrame) -> DataFrame:
    """Current plays of more than 30 seconds with their month of end (its first day, UTC)."""
    plays = current_versions(exports.select("play_id", "revision", "listener_id", "ended_at", "track_name", "album_name", "played_ms"))
    dated = plays.where(F.col("ended_at").isNotNull() & (F.col("played_ms") > SHORT_PLAY_MS))
    return dated.withColumn("month", F.trunc(utc_date(F.unix_micros("ended_at")), "month"))


def reach_of_months(plays: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Sketches of the different listeners, titles and albums of each month, among plays with a listener."""

    def sketch(name: str) -> Column:
        # Hashed first, as sketches leave out empty texts.
        return F.theta_sketch_agg(F.when(F.col(name).isNotNull(), F.xxhash64(name)), bits)

    columns = {"listeners": "listener_id", "tracks": "track_name", "albums": "album_name"}
    found = plays.where(F.col("listener_id").isNotNull()).groupBy("month").agg(*[sketch(name).alias(to) for to, name in columns.items()])
    return found.select(*columns, "month")


def _spans(months: DataFrame, *values: Column) -> DataFrame:
    """Every pair of months, the first not after the last, with `values` of the two as a and b."""
    first, last = months.alias("a"), months.alias("b")
    pairs = first.join(last, F.col("a.month") <= F.col("b.month"))
    return pairs.select(F.col("a.month").alias("first_month"), F.col("b.month").alias("last_month"), *values)


def _months_within(spans: DataFrame, months: DataFrame) -> DataFrame:
    """Each span with every month that it covers."""
    return spans.join(months, F.col("month").between(F.col("first_month"), F.col("last_month")))


def reach_of_spans(months: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Estimates for every span of the stored months: listeners, tracks, albums, and listeners of both its ends."""
    both = F.theta_sketch_estimate(F.theta_intersection("a.listeners", "b.listeners"))
    spans = _spans(months, both.cast("double").alias("kept_listeners"))
    counts = [F.theta_sketch_estimate(F.theta_union_agg(name, bits)).cast("double").alias(name) for name in ("listeners", "tracks", "albums")]
    found = _months_within(spans, months).groupBy("first_month", "last_month", "kept_listeners").agg(*counts)
    return found.select("first_month", "last_month", "listeners", "tracks", "albums", "kept_listeners")


def titles_of_months(plays: DataFrame, followed: int = FOLLOWED_TITLES) -> DataFrame:
    """Plays of each month and a sketch of its most frequent titles."""
    titled = plays.where(F.col("track_name").isNotNull()).groupBy("month")
    found = titled.agg(F.count("*").alias("plays"), F.expr(f"approx_top_k_accumulate(track_name, {int(followed)})").alias("titles"))
    return found.select("plays", "titles", "month")


def charts_of_spans(months: DataFrame, count: int = 15, followed: int = FOLLOWED_TITLES) -> DataFrame:
    """The most played titles of every span of the stored months, with estimates of their plays."""
    merged = F.expr(f"approx_top_k_estimate(approx_top_k_combine(titles, {int(followed)}), {int(count)})")
    charts = _months_within(_spans(months), months).groupBy("first_month", "last_month").agg(merged.alias("chart"))
    title = charts.select("first_month", "last_month", F.inline("chart"))
    return title.select("first_month", "last_month", F.col("item").alias("track_name"), F.col("count").cast("double").alias("est_plays"))
