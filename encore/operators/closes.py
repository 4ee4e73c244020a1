"""Monthly closes: listening totals as they were known at each month's end, and how later rows restate them.

A close knows the rows that arrived up to the end of its month. Every version of a play is turned into what it
adds to a month of play and what it takes back, booked at the close that first knows it. Each row is read once
for all closes that are due, and what is left after adding up has one row for each close and month.

Months are numbered year * 12 + month - 1, in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expressions import SHORT_PLAY_MS
from encore.operators.listeners import utc_date


def month_number(time: Column) -> Column:
    date = utc_date(F.unix_micros(time))
    return F.year(date) * 12 + F.month(date) - 1


def changes_by_close(exports: DataFrame) -> DataFrame:
    """What each close changes in each month of play: close, month, plays, played_ms.

    Versions of a play that arrived in one month are merged before the shuffle, so a play delivered very many
    times leaves at most one row a month. A play counts if its latest known version has an end and lasts more than 30
    seconds; an older version that arrives later changes nothing.
    """
    counts = F.col("ended_at").isNotNull() & (F.col("played_ms") > SHORT_PLAY_MS)
    version = F.struct("revision", F.when(counts, month_number(F.col("ended_at"))).alias("month"), "played_ms")
    known = exports.groupBy("play_id", month_number(F.col("arrived_at")).alias("close")).agg(F.max(version).alias("version"))
    before = Window.partitionBy("play_id").orderBy("close").rowsBetween(Window.unboundedPreceding, -1)
    restated = known.withColumn("old", F.max("version").over(before))
    newer = restated.where(F.col("old").isNull() | (F.col("version.revision") > F.col("old.revision")))
    booked = newer.select("close", F.inline(F.array(
        F.struct(F.col("version.month").alias("month"), F.lit(1).alias("plays"), F.col("version.played_ms").alias("played_ms")),
        F.struct(F.col("old.month").alias("month"), F.lit(-1).alias("plays"), (-F.col("old.played_ms")).alias("played_ms")),
    )))
    totals = booked.where(F.col("month").isNotNull()).groupBy("close", "month")
    return totals.agg(F.sum("plays").alias("plays"), F.sum("played_ms").alias("played_ms"))


def totals_at_closes(changes: DataFrame, closes: Sequence[int]) -> DataFrame:
    """Totals of every month of play at each of `closes`, with their change since the close before.

    A month appears from the first close at which one of its plays counts, also once it has none left.
    """
    # At most one entry for each close.
    months = changes.groupBy("month").agg(F.collect_list(F.struct("close", "plays", "played_ms")).alias("entries"))
    due = F.array(*[F.lit(close) for close in closes]).cast("array<int>")
    rows = months.select("month", "entries", F.explode(due).alias("close")).where(F.col("close") >= F.array_min("entries.close"))

    def added(name: str, known: Column) -> Column:
        return F.aggregate(F.filter("entries", lambda e: known(e["close"])), F.lit(0).cast("long"), lambda total, e: total + e[name])

    until, at = (lambda close: close <= F.col("close")), (lambda close: close == F.col("close"))
    part = lambda number, name: [F.floor(F.col(number) / 12).cast("int").alias(f"{name}year"), (F.col(number) % 12 + 1).cast("int").alias(f"{name}month")]
    return rows.select(
        *part("close", "close_"), *part("month", ""),
        added("plays", until).alias("plays"), added("played_ms", until).alias("played_ms"),
        added("plays", at).alias("plays_change"), added("played_ms", at).alias("played_ms_change"),
    )
