"""Sorting, top-k and positions.

Top-k is written as ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-k followed by a merge of k rows per task (``TakeOrderedAndProject``).
Top-k per group filters ``row_number() <= k``, which Spark plans with a partial
per-task group limit before the shuffle, so a hot group cannot flood one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expressions import weekday_sort_key
from encore.session import checkpoint_root


def top_k(df: DataFrame, by: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties ascending by ``ties``, NULLs last."""
    return df.orderBy(F.col(by).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties]).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    by: str,
    k: int,
    ties: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``by`` descending, ties ascending, NULLs last."""
    w = Window.partitionBy(*groups).orderBy(
        F.col(by).desc_nulls_last(), *[F.col(t).asc_nulls_last() for t in ties]
    )
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def order_by_weekday(df: DataFrame, day: str = "end_day") -> DataFrame:
    """Monday to Sunday, then other labels by text, then NULL."""
    return df.orderBy(weekday_sort_key(day), F.col(day).asc_nulls_last())


def with_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Positions 1..n in ``order`` without a window over all rows.

    Rows are cut into ranges of the order, numbered within their range and offset by the rows of the ranges
    ahead, so ties in the leading column spread over tasks too. The ranges are checkpointed, as their
    bounds are sampled and could differ if they were drawn again.
    """
    checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    # One row per shuffle partition.
    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranges.withColumn("_within", within).join(offsets, "_range")
    return numbered.withColumn(position_col, (F.col("_offset") + F.col("_within")).cast("int")).drop(
        "_range", "_offset", "_within"
    )
