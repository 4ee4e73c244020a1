"""Loading new plays into an existing warehouse.

``incremental_month_load`` replaces just the year-month partitions that new
rows touch. ``load_pending_files`` resumes an interrupted load: it loads only
delivered files without a committed ledger entry, and records each attempt
before and after its rows are written, so a second stop and restart neither
loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.expressions import pseudo_bpm
from encore.operators.cleaning import clean_plays, fact_from_plays
from encore.plans.sql_text import BPM, FACT_COLUMNS, FACT_CTE, KEPT, LINE_FIELDS_CTE
from encore.schemas import CLEANED_FIELDS, CLEANED_SCHEMA, FACT_FIELDS
from encore.session import checkpoint_root, work_area
from encore.sources import ledger as ledger_io
from encore.sources import warehouse
from encore.sources.delimited import parse_play_lines
from encore.sources.tables import read_play_lines, read_plays, read_table

LOADED_PARTITIONS = ["end_year", "end_month"]
TRACK_KEYS = ["release_year", "album_type", "album_name", "track_name"]

# Rows stored by a resumable load: where each line came from, its cleaned
# values and the load attempt that wrote it.
LOADED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), True), T.StructField("line_no", T.IntegerType(), True)]
    + list(CLEANED_SCHEMA.fields)
    + [T.StructField("load_attempt", T.IntegerType(), True)]
)


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    """Every stored row of a resumable load's table, committed or not."""
    return spark.read.schema(LOADED_SCHEMA).parquet(table_path)


def incremental_month_load(new_fact_rows: DataFrame, fact_path: str) -> None:
    """Overwrite only the (year, month) partitions present in ``new_fact_rows``."""
    warehouse.overwrite_partitions(new_fact_rows.select(*FACT_FIELDS), fact_path)


def repair_stored_tempo(spark: SparkSession, fact_path: str) -> DataFrame:
    """Give every stored play the tempo of its title; return the per-track summary with the plays repaired.

    Older loads measured some titles differently, which split a track into two rows of the summary. Only
    partitions that hold such plays are rewritten, so a second run writes nothing.
    """
    checkpoint_root(spark)
    fact = warehouse.read_fact(spark, fact_path)
    stale = fact.where(~F.col("bpm").eqNullSafe(pseudo_bpm()))
    counts = stale.groupBy("year", "month", *TRACK_KEYS).agg(F.count("*").alias("repaired")).checkpoint()
    months = counts.select(F.col("year").alias("_year"), F.col("month").alias("_month")).distinct()
    if not months.isEmpty():
        touched = F.col("year").eqNullSafe(F.col("_year")) & F.col("month").eqNullSafe(F.col("_month"))
        rows = fact.join(months, touched, "left_semi").withColumn("bpm", pseudo_bpm())
        warehouse.overwrite_partitions(rows.select(*FACT_FIELDS), fact_path)
    plays = warehouse.read_fact(spark, fact_path).select(*TRACK_KEYS, "bpm", F.lit(1).alias("plays"), F.lit(0).alias("repaired"))
    repaired = counts.select(*TRACK_KEYS, pseudo_bpm().alias("bpm"), F.lit(0).alias("plays"), "repaired")
    return plays.union(repaired).groupBy(*TRACK_KEYS, "bpm").agg(
        F.sum("plays").alias("number_of_streams"), F.sum("repaired").alias("repaired_streams")
    )


def load_pending_files(
    spark: SparkSession, lines: DataFrame, ledger_path: str, table_path: str
) -> DataFrame:
    """Load lines of files without a committed ledger entry; return the rows loaded.

    Steps: fix the set of pending files and their attempt numbers (checkpointed,
    so later ledger writes cannot change it), log 'started', append the cleaned
    rows tagged with their attempt, log 'committed'. The stored table keeps
    ``file_name, line_no``, the cleaned columns and ``load_attempt``,
    partitioned by ``end_year, end_month``.
    """
    checkpoint_root(spark)
    attempts = ledger_io.next_attempts(ledger_io.read_ledger(spark, ledger_path), lines).checkpoint()
    ledger_io.log_attempts(attempts, ledger_io.STARTED, ledger_path)
    pending_lines = lines.join(attempts.withColumnRenamed("attempt", "load_attempt"), "file_name", "inner")
    rows = clean_plays(parse_play_lines(pending_lines, keep=("file_name", "line_no", "load_attempt")))
    warehouse.append_partitioned(rows, table_path, LOADED_PARTITIONS)
    ledger_io.log_attempts(attempts, ledger_io.COMMITTED, ledger_path)
    stored = read_loaded(spark, table_path)
    this_run = attempts.withColumnRenamed("attempt", "load_attempt")
    return stored.join(this_run, ["file_name", "load_attempt"], "left_semi").select(
        "file_name", "line_no", *CLEANED_FIELDS
    )


def committed_rows(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    """Rows of the loaded table written by committed attempts only."""
    stored = read_loaded(spark, table_path)
    done = ledger_io.committed_attempts(ledger_io.read_ledger(spark, ledger_path)).withColumnRenamed(
        "attempt", "load_attempt"
    )
    return stored.join(done, ["file_name", "load_attempt"], "left_semi").select(
        "file_name", "line_no", *CLEANED_FIELDS
    )


# Jobs over a data folder. The stored fact table and ledger of a data folder are
# read-only, so each job first copies them into a fresh folder of the work area
# and then loads into that copy.


def incremental_month_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact_path = f"{work_area(spark, 'incremental_month_load')}/fact"
    warehouse.write_fact(read_table(spark, data_dir, "warehouse_plays").select(*FACT_FIELDS), fact_path)
    incremental_month_load(fact_from_plays(read_plays(spark, data_dir)), fact_path)
    return warehouse.read_fact(spark, fact_path).select(*FACT_FIELDS)


def repair_stored_tempo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fact_path = f"{work_area(spark, 'repair_stored_tempo')}/fact"
    warehouse.write_fact(read_table(spark, data_dir, "warehouse_plays").select(*FACT_FIELDS), fact_path)
    return repair_stored_tempo(spark, fact_path)


def resume_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_area(spark, "resume_after_stop")
    ledger_path = f"{root}/ledger"
    read_table(spark, data_dir, "loaded_files").select(*ledger_io.LEDGER_SCHEMA.fieldNames()).write.parquet(
        ledger_path
    )
    return load_pending_files(spark, read_play_lines(spark, data_dir), ledger_path, f"{root}/loaded")





# Plain-SQL statement of the loaded fact table (see encore.plans.sql_text).

INCREMENTAL_MONTH_LOAD_SQL = FACT_CTE + f""", new AS (SELECT {FACT_COLUMNS}, bpm, year, month FROM fact)
SELECT {FACT_COLUMNS}, bpm, year, month FROM warehouse_plays w
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.year = w.year AND n.month IS NOT DISTINCT FROM w.month)
UNION ALL
SELECT * FROM new"""

REPAIR_STORED_TEMPO_SQL = f"""SELECT release_year, album_type, album_name, track_name, {BPM} AS bpm,
    count(*) AS number_of_streams, count(*) FILTER (bpm IS DISTINCT FROM {BPM}) AS repaired_streams
FROM warehouse_plays GROUP BY release_year, album_type, album_name, track_name"""

RESUME_AFTER_STOP_SQL = LINE_FIELDS_CTE + f"""SELECT file_name, line_no, end_time, end_year, end_month, end_date, end_day, end_hour_utc, end_hour_pst, artist_name, track_name, album_name, release_year, release_country, album_type, played_ms, played_min, played_h, {BPM} AS bpm
FROM parsed
WHERE {KEPT} AND file_name NOT IN (SELECT file_name FROM loaded_files WHERE status = 'committed')"""
