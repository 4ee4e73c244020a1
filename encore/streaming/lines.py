"""Streaming jobs over delivered export lines.

Lines land as Parquet files of ``file_name, line_no, line, received_at`` in a
landing folder; the file source picks them up in arrival (modification time)
order. Progress is kept in a checkpoint folder, so a restarted query resumes
where it stopped, without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore.operators.cleaning import build_fact, clean_plays
from encore.schemas import FACT_PARTITIONS
from encore.sources.delimited import parse_play_lines
from encore.sources.warehouse import append_partitioned

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

HOUR_KEYS = ["end_year", "end_month", "end_date", "end_hour_utc"]


def read_line_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of delivered lines from Parquet files in ``landing_dir``.

    Files count however old they are: by default the source would leave out those dated more than a
    week before the newest.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("latestFirst", "false").option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


def fact_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Fact rows with their ``file_name, line_no`` from delivered lines (batch or stream)."""
    return build_fact(clean_plays(parse_play_lines(lines.select("file_name", "line_no", "line"))))


def start_lines_to_fact(
    lines: DataFrame, fact_path: str, checkpoint_dir: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Append the cleaned fact rows of each batch to the fact table at ``fact_path``.

    Rows are added as ordinary partition files, so those of batch loads stay visible and single months
    can still be replaced. They also carry ``file_name, line_no``. After a stop, the first batch may be one
    whose rows were stored just before; it leaves out lines that the table already holds.
    With ``until_caught_up`` the query processes what has landed and stops.
    """
    started = []

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not started:
            spark.createDataFrame([], batch.schema).write.mode("append").partitionBy(*FACT_PARTITIONS).parquet(fact_path)
            stored = spark.read.schema(batch.schema).parquet(fact_path).where("file_name IS NOT NULL")
            batch = batch.join(stored.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        append_partitioned(batch, fact_path)
        started.append(batch_id)

    writer = fact_rows_from_lines(lines).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Plays and played milliseconds per hour of play among dated cleaned rows."""
    rows = clean_plays(parse_play_lines(lines.select("file_name", "line_no", "line")))
    return (
        rows.where(F.col("end_year").isNotNull())
        .groupBy(*HOUR_KEYS)
        .agg(F.count(F.lit(1)).alias("number_of_streams"), F.sum("played_ms").alias("total_time_played_ms"))
    )


HOURLY_SCHEMA = T.StructType(
    [T.StructField(k, T.IntegerType(), True) for k in HOUR_KEYS]
    + [
        T.StructField("number_of_streams", T.LongType(), True),
        T.StructField("total_time_played_ms", T.LongType(), True),
    ]
)


def read_hourly_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The per-hour totals published by :func:`start_hourly_counts`."""
    return spark.read.schema(HOURLY_SCHEMA).parquet(out_path).select(*HOURLY_SCHEMA.fieldNames())


def start_hourly_counts(
    lines: DataFrame, out_path: str, checkpoint_dir: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Keep per-hour totals at ``out_path`` up to date as lines arrive.

    The running totals live in the checkpointed state store; no watermark is
    set, so late lines still count into their own hour. Each batch republishes
    the full table of hours, which makes a replayed batch harmless; that table
    has one row per hour of play (under 9,000 a year), so its size follows the
    calendar, not the number of plays.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (
        hourly_counts(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    return writer.start()
