"""Reading the delivered Parquet tables by name from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed play log (sixteen columns)."""
    return read_table(spark, data_dir, "plays")


def read_play_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered export lines: ``file_name, line_no, line, received_at``."""
    return read_table(spark, data_dir, "play_lines")
