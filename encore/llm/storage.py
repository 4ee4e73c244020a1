"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import work_area


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` to a new folder in the shared work area and read it back.

    Later steps then start from files that outlive any executor instead of repeating the work.
    """
    path = work_area(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
