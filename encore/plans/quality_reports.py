"""Data-quality jobs over the play log and the delivered lines in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import quality, reports
from encore.operators.cleaning import clean_plays, raw_rows
from encore.plans.sql_text import FACT_CTE, KEPT, LINE_FIELDS_CTE, ZONE, ratio
from encore.schemas import PLAY_COLUMNS, PLAY_FIELDS
from encore.sources.delimited import parse_play_lines
from encore.sources.tables import read_play_lines, read_plays


def scan_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_play_lines(read_play_lines(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_value_profile(read_plays(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_row_count(read_plays(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cleaning_summary(read_plays(spark, data_dir))


def raw_retention_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_rows(read_plays(spark, data_dir)).where(F.col("played_ms").isNotNull())
    return reports.retention_zones(raw)


def cleaning_loss_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cleaning_loss_by_month(read_plays(spark, data_dir))


def stage_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.stage_row_lineage(read_plays(spark, data_dir))


def calendar_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.calendar_field_check(read_plays(spark, data_dir))


def title_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.title_variant_report(clean_plays(read_plays(spark, data_dir)))


def skip_rate_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.skip_rate_by_track(read_plays(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_report(read_play_lines(spark, data_dir))


def late_share_by_play_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_share_by_play_month(read_play_lines(spark, data_dir))


# Plain-SQL statements of the results (see encore.plans.sql_text).

_TEXT = [name for name, dtype in PLAY_COLUMNS if dtype.typeName() == "string"]

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {name} IS NULL"
    + (f" OR {name} = ''" if name in _TEXT else "")
    + ") AS missing_count FROM plays"
    for name in PLAY_FIELDS
)

DUPLICATE_ROW_COUNT_SQL = """SELECT count(*) AS total_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM plays)) AS distinct_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plays)) AS duplicate_rows
FROM plays"""

_RAW = "end_time IS NULL OR end_time <> 'end_time'"

CLEANING_SUMMARY_SQL = f"""WITH c AS (
    SELECT count(*) AS raw_rows, count(*) FILTER (WHERE {KEPT}) AS kept_rows FROM plays WHERE {_RAW}
)
SELECT raw_rows, raw_rows - kept_rows AS removed_rows, kept_rows,
    {ratio('raw_rows - kept_rows', 'raw_rows', times=100)} AS removed_pct,
    {ratio('kept_rows', 'raw_rows', times=100)} AS kept_pct
FROM c"""

RAW_RETENTION_ZONES_SQL = f"""SELECT {ZONE} AS duration_zone, count(*) AS log_cnt FROM plays
WHERE ({_RAW}) AND played_ms IS NOT NULL GROUP BY duration_zone"""

CLEANING_LOSS_BY_MONTH_SQL = f"""SELECT end_year, end_month, count(*) AS raw_rows,
    count(*) FILTER (WHERE {KEPT}) AS kept_rows, count(*) - count(*) FILTER (WHERE {KEPT}) AS removed_rows
FROM plays WHERE {_RAW} GROUP BY end_year, end_month"""

STAGE_ROW_LINEAGE_SQL = FACT_CTE + f"""SELECT 'raw' AS stage, count(*) AS row_count FROM plays WHERE {_RAW}
UNION ALL SELECT 'cleaned', count(*) FROM plays WHERE {KEPT}
UNION ALL SELECT 'fact', count(*) FROM fact
UNION ALL SELECT 'dim_time_counts', count(*) FROM (
    SELECT DISTINCT year, month, substr(end_time, 4, 2), end_day, end_hour_utc, end_hour_pst FROM fact)
UNION ALL SELECT 'dim_albums', count(*) FROM (
    SELECT DISTINCT release_year, album_type, album_name, track_name, length(track_name) FROM fact)"""

CALENDAR_FIELD_CHECK_SQL = """WITH t AS (
    SELECT *, try_strptime(end_time, '%m/%d/%Y %H:%M') AS ts FROM plays
    WHERE regexp_full_match(end_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
), c AS (SELECT * FROM t WHERE ts IS NOT NULL)
SELECT 'end_year' AS field, count(*) AS checked_rows,
    count(*) FILTER (WHERE end_year IS DISTINCT FROM year(ts)) AS mismatched_rows FROM c
UNION ALL SELECT 'end_month', count(*), count(*) FILTER (WHERE end_month IS DISTINCT FROM month(ts)) FROM c
UNION ALL SELECT 'end_date', count(*), count(*) FILTER (WHERE end_date IS DISTINCT FROM day(ts)) FROM c
UNION ALL SELECT 'end_hour_utc', count(*), count(*) FILTER (WHERE end_hour_utc IS DISTINCT FROM hour(ts)) FROM c
UNION ALL SELECT 'end_day', count(*), count(*) FILTER (WHERE end_day IS DISTINCT FROM dayname(ts)) FROM c"""

TITLE_VARIANT_REPORT_SQL = f"""WITH k AS (
    SELECT track_name, lower(regexp_replace(track_name, '^\\s+|\\s+$', '', 'g')) AS folded_title
    FROM plays WHERE {KEPT}
)
SELECT folded_title, count(DISTINCT track_name) AS variant_count, count(*) AS play_count FROM k
GROUP BY folded_title HAVING count(DISTINCT track_name) >= 2"""

SKIP_RATE_BY_TRACK_SQL = f"""SELECT track_name, count(*) AS total_plays,
    count(*) FILTER (WHERE played_ms <= 30000) AS skipped_plays,
    {ratio('count(*) FILTER (WHERE played_ms <= 30000)', 'count(*)', times=100)} AS skip_pct
FROM plays WHERE end_time IS NOT NULL AND end_time <> 'end_time' AND played_ms IS NOT NULL
GROUP BY track_name"""

LATE_ARRIVAL_REPORT_SQL = """WITH l AS (
    SELECT file_name, received_at, regexp_replace(split_part(line, ',', 1), '^\\x{FEFF}', '') AS f
    FROM play_lines
), p AS (
    SELECT file_name, received_at,
        CASE WHEN regexp_full_match(f, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(f, '%m/%d/%Y %H:%M') END AS t
    FROM l
)
SELECT file_name, count(t) AS data_lines,
    count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(t) > 604800000000) AS late_lines
FROM p GROUP BY file_name"""

LATE_SHARE_BY_PLAY_MONTH_SQL = """WITH l AS (
    SELECT received_at, regexp_replace(split_part(line, ',', 1), '^\\x{FEFF}', '') AS f FROM play_lines
), p AS (
    SELECT received_at,
        CASE WHEN regexp_full_match(f, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
            THEN try_strptime(f, '%m/%d/%Y %H:%M') END AS t
    FROM l
), c AS (
    SELECT year(t)::INTEGER AS play_year, month(t)::INTEGER AS play_month, count(*) AS data_lines,
        count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(t) > 604800000000) AS late_lines
    FROM p WHERE t IS NOT NULL GROUP BY ALL
)
SELECT play_year, play_month, data_lines, late_lines, """ + ratio("late_lines", "data_lines", times=100) + """ AS late_pct
FROM c ORDER BY play_year, play_month"""

SCAN_PLAY_LOG_SQL = LINE_FIELDS_CTE + """SELECT file_name, line_no, end_time, end_year, end_month, end_date, end_day, end_hour_utc, end_hour_pst, artist_name, track_name, album_name, release_year, release_country, album_type, played_ms, played_min, played_h
FROM parsed"""
