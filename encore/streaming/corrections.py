"""Plays per hour from a stream of play versions, where a correction takes out what it replaces.

Spark's state store keeps the versions seen of every play, so each batch touches only the plays it brings, however
late. What a batch changes in each hour is stored as a small partition of its own. A batch that is run
again after a stop replaces its partition, so nothing is lost or counted twice. The state grows with the number of
plays; set the session to the RocksDB state store where it exceeds memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from encore.functions.expressions import SHORT_PLAY_MS
from encore.sources.warehouse import overwrite_partitions

VERSION_SCHEMA = "play_id long, revision int, ended_at timestamp, played_ms long, arrived_at timestamp"
CHANGE_SCHEMA = "hour long, plays long, played_ms long, late_plays long, batch long"
LATE_DAYS = 7
_SECOND, _HOUR = 1_000_000, 3600


def read_version_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Play versions from the Parquet files that land at `path`, however old these are."""
    reader = spark.readStream.schema(VERSION_SCHEMA).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def hourly_changes(versions: DataFrame) -> DataFrame:
    """What each batch of the stream changes for its plays: hour (since 1970), plays, played_ms, late_plays.

    The state of a play holds one entry for each batch and revision that delivered it. The time of the batch, which
    a repeated batch keeps, tells new entries from those already booked.
    """
    ended, arrived = F.unix_micros("ended_at"), F.unix_micros("arrived_at")
    counts = F.col("ended_at").isNotNull() & (F.col("played_ms") > SHORT_PLAY_MS)
    version = F.struct(
        "revision",
        F.when(counts, F.floor(ended / F.lit(_HOUR * _SECOND))).alias("hour"),
        "played_ms",
        F.when(arrived - ended > LATE_DAYS * 24 * _HOUR * _SECOND, 1).otherwise(0).alias("late"),
        "batch_time",
    )
    plays = versions.withColumn("batch_time", F.current_timestamp()).groupBy("play_id").agg(F.collect_set(version).alias("seen")).withColumn("now", F.current_timestamp())
    before = F.filter("seen", lambda v: v["batch_time"] != F.col("now"))
    current = plays.select(F.array_max("seen").alias("new"), F.array_max(before).alias("old"))
    replaced = current.where(F.col("old").isNull() | (F.col("new.revision") > F.col("old.revision")))

    def booked(name: str, sign: int):
        values = {"hour": F.col(f"{name}.hour"), "plays": F.lit(sign), "played_ms": F.col(f"{name}.played_ms") * sign}
        return F.struct(*[value.alias(to) for to, value in values.items()], (F.col(f"{name}.late") * sign).alias("late_plays"))

    return replaced.select(F.inline(F.array(booked("new", 1), booked("old", -1)))).where("hour IS NOT NULL")


def start_corrected_hours(versions: DataFrame, path: str, checkpoint_dir: str, until_caught_up: bool = True) -> StreamingQuery:
    """Keep the hourly results at `path` up to date with a stream of play versions.

    With `until_caught_up` the query processes what has landed and stops.
    """
    versions.sparkSession.createDataFrame([], CHANGE_SCHEMA).write.mode("append").partitionBy("batch").parquet(path)

    def store(batch: DataFrame, batch_id: int) -> None:
        sums = [F.sum(name).alias(name) for name in ("plays", "played_ms", "late_plays")]
        hours = batch.groupBy("hour").agg(*sums).withColumn("batch", F.lit(batch_id))
        overwrite_partitions(hours, path, ["batch"])

    writer = hourly_changes(versions).writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_corrected_hours(spark: SparkSession, path: str) -> DataFrame:
    """Plays, played_ms and late_plays of every hour that has plays now."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(path)
    hours = changes.groupBy("hour").agg(*[F.sum(name).alias(name) for name in ("plays", "played_ms", "late_plays")])
    return hours.where(F.col("plays") > 0).select(F.timestamp_seconds(F.col("hour") * _HOUR).alias("hour_start"), "plays", "played_ms", "late_plays")
