"""Cleaning steps, fact rows and summaries computed from the play log in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import cleaning, reconcile, summaries
from encore.plans.play_reports import fact_rows
from encore.plans.sql_text import BPM, FACT_COLUMNS, FACT_CTE, KEPT, ratio
from encore.sources.tables import read_plays


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_header_rows(read_plays(spark, data_dir))


def drop_short_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_short_plays(read_plays(spark, data_dir))


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_plays(read_plays(spark, data_dir))


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(spark, data_dir)


def time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.time_counts(fact_rows(spark, data_dir))


def album_track_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.album_track_metrics(fact_rows(spark, data_dir))


def monthly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_snapshot(summaries.time_counts(fact_rows(spark, data_dir)))


def reconcile_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = fact_rows(spark, data_dir)
    return reconcile.reconcile_minutes(fact, summaries.time_counts(fact))


def reconciliation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = fact_rows(spark, data_dir)
    return reconcile.reconciliation_status(fact, summaries.time_counts(fact))


# Plain-SQL statements of the results (see encore.plans.sql_text).

_PLAY_COLUMNS = (
    "end_time, end_year, end_month, end_date, end_day, end_hour_utc, end_hour_pst, artist_name, track_name, "
    "album_name, release_year, release_country, album_type, played_ms, played_min, played_h"
)

DROP_HEADER_ROWS_SQL = f"SELECT {_PLAY_COLUMNS} FROM plays WHERE end_time <> 'end_time'"

DROP_SHORT_PLAYS_SQL = f"SELECT {_PLAY_COLUMNS} FROM plays WHERE played_ms > 30000"

CLEAN_PLAYS_SQL = f"SELECT {_PLAY_COLUMNS}, {BPM} AS bpm FROM plays WHERE {KEPT}"

BUILD_FACT_SQL = FACT_CTE + f"SELECT {FACT_COLUMNS}, bpm, year, month FROM fact"

TIME_COUNTS_SQL = FACT_CTE + f"""SELECT year AS end_year, month AS end_month,
    CASE WHEN regexp_full_match(substr(end_time, 4, 2), '[0-9]{{2}}') THEN substr(end_time, 4, 2)::INTEGER END
        AS end_date,
    end_day, end_hour_utc, end_hour_pst, count(*) AS number_of_streams,
    sum(played_ms)::BIGINT AS total_time_played_ms,
    {ratio('sum(played_ms)', '3600000')} AS total_time_played_h,
    {ratio('sum(played_ms)', 'count(*)')} AS average_ms_played,
    {ratio('sum(played_ms)', 'count(*) * 60000')} AS average_min_played
FROM fact GROUP BY year, month, substr(end_time, 4, 2), end_day, end_hour_utc, end_hour_pst"""

ALBUM_TRACK_METRICS_SQL = FACT_CTE + f"""SELECT release_year, album_type, album_name, track_name, bpm,
    count(*) AS number_of_streams,
    {ratio('sum(played_ms)', '60000')} AS total_time_played,
    {ratio('sum(played_ms)', '3600000')} AS total_time_played_h,
    (sum(played_ms) / count(*))::DOUBLE AS average_ms_played,
    {ratio('sum(played_ms)', 'count(*) * 60000')} AS average_ms_played_min,
    '3:30' AS song_length_min,
    {ratio('sum(least(played_ms, 180000))', 'count(*) * 180000', times=100)} AS avg_percent_song_played
FROM fact GROUP BY release_year, album_type, album_name, track_name, bpm"""

MONTHLY_SNAPSHOT_SQL = FACT_CTE + """SELECT year AS end_year, month AS end_month,
    (sum(played_ms) / 60000.0)::DOUBLE AS snapshot_minutes
FROM fact GROUP BY year, month"""

RECONCILE_MINUTES_SQL = FACT_CTE + f"""SELECT year, month, {ratio('sum(played_ms)', '60000')} AS detail_calculated_minutes,
    {ratio('sum(played_ms)', '60000')} AS snapshot_recorded_minutes
FROM fact WHERE month IS NOT NULL GROUP BY year, month ORDER BY year, month"""

RECONCILIATION_STATUS_SQL = FACT_CTE + """SELECT year, month, sum(played_ms)::BIGINT AS detail_ms,
    sum(played_ms)::BIGINT AS snapshot_ms, 0::BIGINT AS diff_ms, 'match' AS status
FROM fact GROUP BY year, month"""
