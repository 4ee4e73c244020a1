"""The batch jobs: cleaning delivered files, building the warehouse, auditing it and
writing the reports, and the whole run from delivered lines to checked reports.

A run is safe to repeat: every output is replaced as a whole, the catalog is
reset, and months missing from the input disappear from every table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.expressions import pseudo_bpm
from encore.operators import quality, reconcile, reports, summaries
from encore.operators.cleaning import build_fact, clean_plays
from encore.plans.sql_text import BPM, FACT_CTE, KEPT, LINE_FIELDS_CTE, SPLIT_FIELDS, UNQUOTE, ratio
from encore.schemas import CLEANED_FIELDS, CLEANED_SCHEMA, PLAY_FIELDS
from encore.session import work_area
from encore.sources import warehouse
from encore.sources.delimited import parse_play_lines, read_lines, read_staging, write_cleaned
from encore.sources.tables import read_play_lines, read_plays

FACT_TABLE, TIME_COUNTS_TABLE, ALBUMS_TABLE = "fact_streams_detail", "dim_time_counts", "dim_albums"
DEFAULT_DB = "listening_warehouse"

# Lines as stored by the quarantine: outcome folder, origin, reason, the line
# and its typed values with the tempo stand-in.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
    ]
    + list(CLEANED_SCHEMA.fields)
    + [T.StructField("outcome", T.StringType(), True)]
)


class ReconciliationError(RuntimeError):
    """Raised when a month's detail and summary totals do not agree."""


@dataclass(frozen=True)
class Layout:
    """Where one warehouse keeps its files, under a root folder."""

    root: str
    db: str = DEFAULT_DB

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def processed(self) -> str:
        return self.path("processed")

    @property
    def cleaned(self) -> str:
        return self.path("processed", "cleaned_output")

    @property
    def catalog(self) -> str:
        return self.path("catalog", f"{self.db}.db")

    def table_path(self, name: str) -> str:
        return self.path("tables", name)

    def table(self, name: str) -> str:
        return f"{self.db}.{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return warehouse.read_warehouse_table(spark, self.db, name)

    @property
    def reports(self) -> str:
        return self.path("reports")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Cleaned rows (seventeen columns) from delivered lines."""
    return clean_plays(parse_play_lines(lines).drop("file_name", "line_no"))


def clean_play_log(spark: SparkSession, lines: DataFrame, layout: Layout) -> DataFrame:
    """Parse delivered lines, clean them and write the headerless cleaned log.

    Returns the cleaned log read back from the written files.
    """
    write_cleaned(clean_lines(lines), layout.cleaned)
    return read_staging(spark, layout.processed)


def build_warehouse(spark: SparkSession, cleaned: DataFrame, layout: Layout) -> DataFrame:
    """Reset the database, load the partitioned fact table and store both summaries.

    Returns the row counts of the two stored summaries.
    """
    warehouse.reset_warehouse(spark, layout.db, layout.catalog)
    warehouse.write_fact(build_fact(cleaned), layout.table_path(FACT_TABLE), layout.table(FACT_TABLE))
    fact = layout.read(spark, FACT_TABLE)
    warehouse.save_summary(
        summaries.time_counts(fact), layout.table(TIME_COUNTS_TABLE), layout.table_path(TIME_COUNTS_TABLE)
    )
    warehouse.save_summary(
        summaries.album_track_metrics(fact), layout.table(ALBUMS_TABLE), layout.table_path(ALBUMS_TABLE)
    )
    return reconcile.table_row_counts(
        {
            ALBUMS_TABLE: layout.read(spark, ALBUMS_TABLE),
            TIME_COUNTS_TABLE: layout.read(spark, TIME_COUNTS_TABLE),
        }
    )


def report_set(fact: DataFrame, albums: DataFrame, time_counts: DataFrame) -> dict[str, DataFrame]:
    """The eight standard reports, from the fact table only where neither summary has what they need."""
    months = time_counts.withColumnsRenamed({"end_year": "year", "end_month": "month"})
    return {
        "release_mix": reports.release_mix(albums),
        "weekday_tempo": reports.weekday_tempo(fact),
        "country_footprint": reports.country_footprint(fact),
        "top_tracks": reports.top_tracks(albums),
        "top_hits": reports.top_hits(albums),
        "album_type_volume": reports.album_type_volume(albums),
        "retention_zones": reports.retention_zones(fact),
        "monthly_volume": reports.monthly_volume(months),
    }


def audit_and_reports(spark: SparkSession, layout: Layout) -> DataFrame:
    """Audit fact minutes against the hourly summary, then write the eight reports.

    Returns the audit: played minutes per year and month on both sides.
    """
    fact = layout.read(spark, FACT_TABLE)
    time_counts = layout.read(spark, TIME_COUNTS_TABLE)
    albums = layout.read(spark, ALBUMS_TABLE)
    audit = layout.table_path("minutes_audit")
    reconcile.reconcile_minutes(fact, time_counts).coalesce(1).write.mode("overwrite").parquet(audit)
    warehouse.write_reports(report_set(fact, albums, time_counts), layout.reports)
    return spark.read.parquet(audit)


def run_pipeline(spark: SparkSession, lines: DataFrame, layout: Layout) -> DataFrame:
    """Delivered lines to cleaned files, warehouse, reconciliation and reports.

    Stops with :class:`ReconciliationError` unless every month's detail and
    summary milliseconds agree. Returns the per-month reconciliation status.
    """
    staging = clean_play_log(spark, lines, layout)
    build_warehouse(spark, staging, layout)
    fact = layout.read(spark, FACT_TABLE)
    time_counts = layout.read(spark, TIME_COUNTS_TABLE)
    status = reconcile.reconciliation_status(fact, time_counts)
    failed = status.where(F.col("status") != F.lit(reconcile.MATCH))
    # Any failing month stops the run; the first twenty name it in the error.
    examples = failed.limit(20).collect()
    if examples:
        raise ReconciliationError(
            f"detail and summary disagree in {failed.count()} month(s): {[row.asDict() for row in examples]}"
        )
    warehouse.write_reports(report_set(fact, layout.read(spark, ALBUMS_TABLE), time_counts), layout.reports)
    return status


def run_pipeline_from_files(spark: SparkSession, src: str, layout: Layout) -> DataFrame:
    """:func:`run_pipeline` over delivered export files under ``src``."""
    return run_pipeline(spark, read_lines(spark, src), layout)


def quarantine_lines(spark: SparkSession, lines: DataFrame, layout: Layout) -> DataFrame:
    """Split delivered lines into cleaned rows and quarantined lines with reasons.

    One pass: every line is tagged, then written once, partitioned by outcome,
    under ``layout.quarantine``. Returns the quarantined lines read back.
    """
    out = quality.tag_lines(lines).select(
        F.when(F.col("kept"), F.lit("cleaned")).otherwise(F.lit("quarantined")).alias("outcome"),
        "file_name",
        "line_no",
        "reason",
        "line",
        *PLAY_FIELDS,
        pseudo_bpm("track_name").alias("bpm"),
    )
    out.write.mode("overwrite").partitionBy("outcome").parquet(layout.quarantine)
    return _sorted_out(spark, layout, "quarantined").select("file_name", "line_no", "reason", "line")


def _sorted_out(spark: SparkSession, layout: Layout, outcome: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(layout.quarantine).where(F.col("outcome") == outcome)


def accepted_lines(spark: SparkSession, layout: Layout) -> DataFrame:
    """Cleaned rows written by :func:`quarantine_lines`: exactly the lines that are not quarantined."""
    return _sorted_out(spark, layout, "cleaned").select("file_name", "line_no", *CLEANED_FIELDS)


def line_warnings(spark: SparkSession, layout: Layout) -> DataFrame:
    """Cleaned rows from lines with a wrong number of fields or a bad number, which a reader may want to look at."""
    found = _sorted_out(spark, layout, "cleaned").where(F.col("reason").isNotNull())
    return found.select("file_name", "line_no", F.col("reason").alias("warning"), "line")


# Jobs over a data folder, writing under a fresh folder of the session's work area
# and into a database named after that folder, so runs never touch each other.


def _job_layout(spark: SparkSession, job: str) -> Layout:
    root = work_area(spark, job)
    return Layout(root, db=f"{DEFAULT_DB}_{root.rstrip('/').rsplit('/', 1)[-1][:16]}")


def clean_play_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_play_log(spark, read_play_lines(spark, data_dir), _job_layout(spark, "clean_play_log"))


def cleaned_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _job_layout(spark, "cleaned_roundtrip")
    write_cleaned(clean_plays(read_plays(spark, data_dir)), layout.cleaned)
    return read_staging(spark, layout.processed)


def build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _job_layout(spark, "build_warehouse")
    return build_warehouse(spark, clean_plays(read_plays(spark, data_dir)), layout)


def audit_and_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = _job_layout(spark, "audit_and_reports")
    build_warehouse(spark, clean_plays(read_plays(spark, data_dir)), layout)
    return audit_and_reports(spark, layout)


def end_to_end_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_pipeline(spark, read_play_lines(spark, data_dir), _job_layout(spark, "end_to_end_run"))


def quarantine_bad_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_lines(spark, read_play_lines(spark, data_dir), _job_layout(spark, "quarantine_bad_lines"))


# Plain-SQL statements of the results (see encore.plans.sql_text).

CLEANED_ROUNDTRIP_SQL = f"""SELECT NULLIF(end_time, '') AS end_time, end_year, end_month, end_date,
    NULLIF(end_day, '') AS end_day, end_hour_utc, end_hour_pst, NULLIF(artist_name, '') AS artist_name,
    NULLIF(track_name, '') AS track_name, NULLIF(album_name, '') AS album_name, release_year,
    NULLIF(release_country, '') AS release_country, NULLIF(album_type, '') AS album_type, played_ms,
    NULLIF(played_min, '') AS played_min, NULLIF(played_h, '') AS played_h, {BPM} AS bpm
FROM plays WHERE {KEPT}"""

BUILD_WAREHOUSE_SQL = FACT_CTE + """SELECT 'dim_albums' AS table_verification, count(*) AS total_records FROM (
    SELECT DISTINCT release_year, album_type, album_name, track_name, bpm FROM fact)
UNION ALL SELECT 'dim_time_counts', count(*) FROM (
    SELECT DISTINCT year, month, substr(end_time, 4, 2), end_day, end_hour_utc, end_hour_pst FROM fact)"""

AUDIT_AND_REPORTS_SQL = FACT_CTE + f"""SELECT year, month,
    {ratio('sum(played_ms)', '60000')} AS detail_calculated_minutes,
    {ratio('sum(played_ms)', '60000')} AS snapshot_recorded_minutes
FROM fact WHERE month IS NOT NULL GROUP BY year, month ORDER BY year, month"""

CLEAN_PLAY_LOG_SQL = LINE_FIELDS_CTE + f"""SELECT end_time, end_year, end_month, end_date, end_day, end_hour_utc, end_hour_pst, artist_name, track_name, album_name, release_year, release_country, album_type, played_ms, played_min, played_h, {BPM} AS bpm
FROM parsed WHERE {KEPT}"""

END_TO_END_RUN_SQL = LINE_FIELDS_CTE + f"""SELECT end_year AS year, end_month AS month,
    sum(played_ms)::BIGINT AS detail_ms, sum(played_ms)::BIGINT AS snapshot_ms, 0::BIGINT AS diff_ms,
    'match' AS status
FROM parsed WHERE {KEPT} AND end_year IS NOT NULL GROUP BY end_year, end_month"""

QUARANTINE_BAD_LINES_SQL = """WITH l AS (
    SELECT file_name, line_no, line, starts_with(line, chr(65279)) AS bom,
        regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '') AS body
    FROM play_lines
), f AS (
    SELECT *, """ + "list_transform(" + SPLIT_FIELDS.format(body="body") + ", " + UNQUOTE + ") AS fs" + """
    FROM l
), r AS (
    SELECT file_name, line_no, line,
        (bom OR coalesce(fs[1], '') NOT IN ('', 'end_time')) AND regexp_full_match(coalesce(fs[14], ''), '-?[0-9]+')
            AND coalesce(TRY_CAST(fs[14] AS BIGINT) > 30000, false) AS kept,
        CASE
            WHEN length(body) = 0 THEN 'empty'
            WHEN fs[1] = 'end_time' THEN 'header'
            WHEN len(fs) <> 16 THEN 'field_count'
            WHEN list_bool_or([coalesce(fs[i], '') <> '' AND (NOT regexp_full_match(fs[i], '-?[0-9]+')
                OR TRY_CAST(fs[i] AS BIGINT) IS NULL OR (i <> 14 AND TRY_CAST(fs[i] AS INTEGER) IS NULL))
                for i in [2, 3, 4, 6, 7, 11, 14]]) THEN 'bad_number'
            WHEN coalesce(fs[1], '') = '' OR coalesce(fs[14], '') = '' THEN 'missing_field'
            ELSE 'short_play'
        END AS reason
    FROM f
)
SELECT file_name, line_no, reason, line FROM r WHERE NOT kept"""
