"""The warehouse: a database of one partitioned fact table and two summaries.

Tables are registered in the session catalog and always backed by explicit
paths, so they stay readable by path from any later session and a rerun can
replace them. The fact table is partitioned by ``year`` and ``month``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import FACT_PARTITIONS, FACT_SCHEMA

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def reset_warehouse(spark: SparkSession, db: str, location: str) -> None:
    """Drop database ``db`` with its tables and create it again at ``location``.

    Destructive by design, so a rerun starts from an empty catalog; the name
    must be given explicitly.
    """
    db = _checked(db)
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{location}'")


def balanced_by_partition(df: DataFrame, partitions: list[str] = FACT_PARTITIONS) -> DataFrame:
    """Route rows to writer tasks by partition value, letting adaptive execution
    split large partitions, so each month is written as a few large files and
    no month falls to a single task."""
    return df.hint("rebalance", *partitions)


def write_fact(fact: DataFrame, path: str, table: str | None = None) -> None:
    """Write the whole fact table at ``path``, partitioned by year and month.

    Replaces every partition, so months absent from ``fact`` disappear. With
    ``table`` (``db.name``) the table is also registered in the catalog.
    """
    writer = balanced_by_partition(fact).write.mode("overwrite").partitionBy(*FACT_PARTITIONS).format("parquet")
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.save(path)


def overwrite_partitions(rows: DataFrame, path: str, partitions: list[str] = FACT_PARTITIONS) -> None:
    """Replace only the partitions of the table at ``path`` that ``rows`` touch.

    Other partitions stay as they are. A NULL partition value is a partition of
    its own.
    """
    (
        balanced_by_partition(rows, partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def append_partitioned(rows: DataFrame, path: str, partitions: list[str] = FACT_PARTITIONS) -> None:
    """Append ``rows`` to the partitioned table at ``path``."""
    balanced_by_partition(rows, partitions).write.mode("append").partitionBy(*partitions).parquet(path)


def save_summary(df: DataFrame, table: str, path: str | None = None) -> None:
    """Store a query result as table ``table``, replacing it.

    With ``path`` the table is backed by that folder (readable by path from any
    session, and replaceable by a rerun in a new session); without it the
    table is managed by the catalog.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def read_warehouse_table(spark: SparkSession, db: str, name: str) -> DataFrame:
    """A warehouse table by database and table name."""
    return spark.table(f"{_checked(db)}.{_checked(name)}")


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact table at ``path``; year and month come from the folder names.

    Read with the declared layout, so an empty table reads as empty.
    """
    return spark.read.schema(FACT_SCHEMA).option("basePath", path).parquet(path)


def write_reports(reports: Mapping[str, DataFrame], path: str) -> dict[str, str]:
    """Save one Parquet dataset per report under ``path``, replacing earlier ones."""
    written = {}
    for name, df in reports.items():
        target = f"{path.rstrip('/')}/{_checked(name)}"
        df.write.mode("overwrite").parquet(target)
        written[name] = target
    return written
