"""Reconciling fact rows against the hourly summary, and summary row counts.

Both results are read off one frame of per-month totals (``year, month,
detail_ms, snapshot_ms``, a side's total NULL where that side has no rows).
For a stored fact table and summary the frame comes from a NULL-safe full
join of the two month-level aggregates, so the join moves one row per month
and side whatever the size of the fact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import MS_PER_MINUTE, round_ratio

MATCH, MISMATCH, MISSING_SUMMARY, MISSING_DETAIL = "match", "mismatch", "missing_summary", "missing_detail"


def month_totals(fact: DataFrame, time_counts: DataFrame) -> DataFrame:
    """Per-month played milliseconds of the fact rows and of a stored hourly summary."""
    detail = fact.groupBy("year", "month").agg(F.sum("played_ms").alias("detail_ms"), F.lit(True).alias("_d"))
    summary = time_counts.groupBy(F.col("end_year").alias("s_year"), F.col("end_month").alias("s_month")).agg(
        F.sum("total_time_played_ms").alias("snapshot_ms"), F.lit(True).alias("_s")
    )
    joined = detail.join(
        summary,
        detail["year"].eqNullSafe(summary["s_year"]) & detail["month"].eqNullSafe(summary["s_month"]),
        "full",
    )
    return joined.select(
        F.when(F.col("_d"), F.col("year")).otherwise(F.col("s_year")).alias("year"),
        F.when(F.col("_d"), F.col("month")).otherwise(F.col("s_month")).alias("month"),
        "detail_ms",
        "snapshot_ms",
    )


def minutes_from_totals(totals: DataFrame) -> DataFrame:
    """The audit view: months with a number present on both sides, minutes at two decimals."""
    matched = totals.where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
        & F.col("detail_ms").isNotNull() & F.col("snapshot_ms").isNotNull()
    )
    return matched.select(
        "year",
        "month",
        round_ratio("detail_ms", F.lit(MS_PER_MINUTE)).alias("detail_calculated_minutes"),
        round_ratio("snapshot_ms", F.lit(MS_PER_MINUTE)).alias("snapshot_recorded_minutes"),
    ).orderBy("year", "month")


def status_from_totals(totals: DataFrame) -> DataFrame:
    """Per-month verdict on exact milliseconds: match, mismatch or a missing side."""
    status = (
        F.when(F.col("snapshot_ms").isNull(), F.lit(MISSING_SUMMARY))
        .when(F.col("detail_ms").isNull(), F.lit(MISSING_DETAIL))
        .when(F.col("detail_ms") == F.col("snapshot_ms"), F.lit(MATCH))
        .otherwise(F.lit(MISMATCH))
    )
    return totals.select(
        "year",
        "month",
        "detail_ms",
        "snapshot_ms",
        (F.col("detail_ms") - F.col("snapshot_ms")).alias("diff_ms"),
        status.alias("status"),
    )


def reconcile_minutes(fact: DataFrame, time_counts: DataFrame) -> DataFrame:
    """Played minutes per month on both sides, two decimals, matched months only.

    The audit view: an inner match on year and month, so months missing on one
    side and months without a number do not appear. Ordered by year and month.
    """
    return minutes_from_totals(month_totals(fact, time_counts))


def reconciliation_status(fact: DataFrame, time_counts: DataFrame) -> DataFrame:
    """Per-month verdict on exact milliseconds: match, mismatch or a missing side.

    Months are matched NULL-safely, so a month without a number is compared
    with its own kind on the other side.
    """
    return status_from_totals(month_totals(fact, time_counts))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_verification, total_records`` per named table; an empty table gives 0."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("total_records")).select(
            F.lit(name).alias("table_verification"), "total_records"
        )
        for name, df in tables.items()
    ]
    out = counts[0]
    for other in counts[1:]:
        out = out.unionByName(other)
    return out
