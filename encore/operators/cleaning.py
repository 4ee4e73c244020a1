"""Cleaning the typed play log and shaping fact rows.

All steps are narrow (filters and projections), so Spark runs them in the scan
stage with the predicates pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import SHORT_PLAY_MS, is_header_row, pseudo_bpm
from encore.schemas import FACT_DATA_FIELDS, HEADER_TEXT, PLAY_FIELDS


def drop_header_rows(plays: DataFrame) -> DataFrame:
    """Drop header lines read as data: rows whose ``end_time`` is exactly the header text.

    Header rows are dropped wherever they occur. Rows with a NULL ``end_time``
    are dropped too, as a comparison with NULL is never true.
    """
    return plays.where(F.col("end_time") != F.lit(HEADER_TEXT))


def drop_short_plays(plays: DataFrame, min_ms: int = SHORT_PLAY_MS) -> DataFrame:
    """Keep plays strictly longer than ``min_ms``; NULL durations are dropped."""
    return plays.where(F.col("played_ms") > F.lit(min_ms))


def raw_rows(plays: DataFrame) -> DataFrame:
    """Rows that are plays at all: everything but header lines (NULL end times stay)."""
    return plays.where(~is_header_row("end_time"))


def clean_plays(plays: DataFrame, min_ms: int = SHORT_PLAY_MS) -> DataFrame:
    """Header rows and short plays removed, then the pseudo tempo ``bpm`` appended.

    Values are not trimmed, recased or deduplicated; extra input columns (such
    as a file name and line number) are carried in front of the play columns.
    """
    extra = [c for c in plays.columns if c not in PLAY_FIELDS]
    kept = drop_short_plays(drop_header_rows(plays), min_ms)
    return kept.select(*extra, *PLAY_FIELDS, pseudo_bpm("track_name").alias("bpm"))


def drop_undated(df: DataFrame) -> DataFrame:
    """Drop rows without a year; rows without a month stay."""
    return df.where(F.col("end_year").isNotNull())


def build_fact(cleaned: DataFrame) -> DataFrame:
    """Fact rows from cleaned rows: dated only, ``end_date`` left out, year and month last."""
    extra = [c for c in cleaned.columns if c not in PLAY_FIELDS and c != "bpm"]
    return drop_undated(cleaned).select(
        *extra,
        *FACT_DATA_FIELDS,
        F.col("end_year").alias("year"),
        F.col("end_month").alias("month"),
    )


def fact_from_plays(plays: DataFrame, min_ms: int = SHORT_PLAY_MS) -> DataFrame:
    """Fact rows straight from the typed play log."""
    return build_fact(clean_plays(plays, min_ms))
