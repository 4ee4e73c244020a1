"""The two warehouse summaries and the monthly roll-up of the hourly one.

Each is one hash aggregation: Spark combines partial counts and sums inside
every scan task before the shuffle, so a hot title or hour costs no more
network traffic than a cold one. Means are formed from integer sums once, at
the end, and rounded exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import (
    FULL_PLAY_MS,
    MS_PER_HOUR,
    MS_PER_MINUTE,
    SONG_LENGTH_LABEL,
    capped_ms,
    day_number,
    day_text,
    round_ratio,
)

TIME_COUNT_KEYS = ["end_year", "end_month", "end_date", "end_day", "end_hour_utc", "end_hour_pst"]
ALBUM_KEYS = ["release_year", "album_type", "album_name", "track_name", "bpm"]


def hour_totals(fact: DataFrame) -> DataFrame:
    """Plays and their milliseconds per day and hour of play, before the day text becomes a number."""
    keys = ["year", "month", day_text("end_time").alias("day_text"), "end_day", "end_hour_utc", "end_hour_pst"]
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("played_ms").alias("s"))


def time_counts_from_totals(totals: DataFrame) -> DataFrame:
    """``dim_time_counts`` from the rows of :func:`hour_totals`, of which each hour has one."""
    return totals.select(
        F.col("year").alias("end_year"),
        F.col("month").alias("end_month"),
        day_number("day_text").alias("end_date"),
        "end_day",
        "end_hour_utc",
        "end_hour_pst",
        F.col("n").alias("number_of_streams"),
        F.col("s").alias("total_time_played_ms"),
        round_ratio("s", F.lit(MS_PER_HOUR)).alias("total_time_played_h"),
        round_ratio("s", "n").alias("average_ms_played"),
        round_ratio("s", F.col("n") * MS_PER_MINUTE).alias("average_min_played"),
    )


def time_counts(fact: DataFrame) -> DataFrame:
    """``dim_time_counts``: plays and played time per day and hour of play.

    Groups by year, month, the day text cut from ``end_time`` (positions 4-5),
    weekday and both hours; the day text becomes an integer only after grouping,
    so two texts that are not digits may show equal keys.
    """
    return time_counts_from_totals(hour_totals(fact))


def track_totals(fact: DataFrame, *more_keys: str, full_ms: int = FULL_PLAY_MS) -> DataFrame:
    """Plays, their milliseconds and the milliseconds capped at ``full_ms`` per track on an album."""
    return fact.groupBy(*ALBUM_KEYS, *more_keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("played_ms").alias("s"), F.sum(capped_ms("played_ms", full_ms)).alias("c")
    )


def album_metrics_from_totals(
    totals: DataFrame, full_ms: int = FULL_PLAY_MS, length_label: str = SONG_LENGTH_LABEL
) -> DataFrame:
    """``dim_albums`` from the rows of :func:`track_totals`, of which each track on an album has one."""
    return totals.select(
        *ALBUM_KEYS,
        F.col("n").alias("number_of_streams"),
        round_ratio("s", F.lit(MS_PER_MINUTE)).alias("total_time_played"),
        round_ratio("s", F.lit(MS_PER_HOUR)).alias("total_time_played_h"),
        (F.col("s") / F.col("n")).alias("average_ms_played"),
        round_ratio("s", F.col("n") * MS_PER_MINUTE).alias("average_ms_played_min"),
        F.lit(length_label).alias("song_length_min"),
        round_ratio("c", F.col("n") * full_ms, times=100).alias("avg_percent_song_played"),
    )


def album_track_metrics(
    fact: DataFrame, full_ms: int = FULL_PLAY_MS, length_label: str = SONG_LENGTH_LABEL
) -> DataFrame:
    """``dim_albums``: plays, played time and mean capped completion per track on an album.

    One row per (release_year, album_type, album_name, track_name, bpm); country
    and artist are not keys. Completion caps each play at ``full_ms``.
    """
    return album_metrics_from_totals(track_totals(fact, full_ms=full_ms), full_ms, length_label)


def monthly_snapshot(time_counts_df: DataFrame) -> DataFrame:
    """Hourly summary rolled up to ``end_year, end_month, snapshot_minutes`` (unrounded)."""
    return time_counts_df.groupBy("end_year", "end_month").agg(
        (F.sum("total_time_played_ms") / F.lit(float(MS_PER_MINUTE))).alias("snapshot_minutes")
    )
