"""Replaying a table of delivered lines as a stream into the fact table and the hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.sql_text import BPM, KEPT, LINE_FIELDS_CTE
from encore.session import work_area
from encore.sources.tables import read_play_lines
from encore.streaming import lines as line_jobs


def land_lines(spark: SparkSession, data_dir: str, landing_dir: str) -> None:
    """Land the lines month by month of arrival, so that files are as old as their order tells."""
    lines = read_play_lines(spark, data_dir).withColumn("_month", F.trunc("received_at", "month"))
    for (month,) in lines.select("_month").distinct().orderBy("_month").collect():
        arrived = lines.where(F.col("_month").eqNullSafe(F.lit(month))).drop("_month")
        arrived.write.mode("append").parquet(landing_dir)


def stream_lines_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_area(spark, "stream_lines_to_fact")
    land_lines(spark, data_dir, f"{root}/landing")
    stream = line_jobs.read_line_stream(spark, f"{root}/landing", files_per_trigger=16)
    query = line_jobs.start_lines_to_fact(stream, f"{root}/fact", f"{root}/checkpoint")
    query.awaitTermination()
    stored = spark.read.parquet(f"{root}/fact")
    return stored.select(
        "file_name", "line_no", "end_time", "end_day", "end_hour_utc", "end_hour_pst", "artist_name",
        "track_name", "album_name", "release_year", "release_country", "album_type", "played_ms",
        "played_min", "played_h", "bpm", "year", "month",
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_area(spark, "stream_hourly_counts")
    land_lines(spark, data_dir, f"{root}/landing")
    stream = line_jobs.read_line_stream(spark, f"{root}/landing", files_per_trigger=16)
    query = line_jobs.start_hourly_counts(stream, f"{root}/hourly", f"{root}/checkpoint")
    query.awaitTermination()
    return line_jobs.read_hourly_counts(spark, f"{root}/hourly")


# Plain-SQL statements of the streams' final results.

STREAM_LINES_TO_FACT_SQL = LINE_FIELDS_CTE + f"""SELECT file_name, line_no, end_time, end_day, end_hour_utc,
    end_hour_pst, artist_name, track_name, album_name, release_year, release_country, album_type, played_ms,
    played_min, played_h, {BPM} AS bpm, end_year AS year, end_month AS month
FROM parsed WHERE {KEPT} AND end_year IS NOT NULL"""

STREAM_HOURLY_COUNTS_SQL = LINE_FIELDS_CTE + f"""SELECT end_year, end_month, end_date, end_hour_utc,
    count(*) AS number_of_streams, sum(played_ms)::BIGINT AS total_time_played_ms
FROM parsed WHERE {KEPT} AND end_year IS NOT NULL GROUP BY end_year, end_month, end_date, end_hour_utc"""
