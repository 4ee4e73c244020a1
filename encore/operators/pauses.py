"""How likely each listener is to stay away for a whole month.

A logistic regression learns from earlier months: what was known of every listener when a month began, and whether they
played anything in it. It is then asked about the month that matters. Plays are added up by listener and month
first, so a listener with very many plays has no more rows than the log has months.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.listeners import counted_plays, utc_date
from encore.session import checkpoint_root

# Months that the model learns from, the latest ones before the month in question.
LEARNED_MONTHS = 6
REGULARISATION = 0.001
FEATURES = ["days_away", "long_away", "recent_days", "recent_plays", "usual_days", "active_share", "months_known"]


def active_months(exports: DataFrame, until: str) -> DataFrame:
    """What each listener played in each month before that of `until` (a first day, UTC): month, days, plays, last day."""
    plays = counted_plays(exports).select("listener_id", utc_date(F.col("end")).alias("day")).where(F.col("day") < F.lit(until).cast("date"))
    days = plays.groupBy("listener_id", "day").agg(F.count("*").alias("plays"))
    return days.groupBy("listener_id", F.trunc("day", "month").alias("month")).agg(
        F.count("*").alias("days"), F.sum("plays").alias("plays"), F.max("day").alias("last_day")
    )


def known_before(months: DataFrame, until: str, learned: int = LEARNED_MONTHS) -> DataFrame:
    """What was known of each listener when `until` and each of the `learned` months before it began.

    Returns listener_id, start, the features and paused: 1.0 if the listener played nothing in the month from
    start. For `until` itself, whose plays are not known, paused has no meaning.
    """
    end = F.lit(until).cast("date")
    starts = F.transform(F.sequence(F.lit(0), F.lit(learned)), lambda back: F.add_months(end, -back))
    seen = months.withColumn("start", F.explode(F.filter(starts, lambda start: start >= F.col("month"))))
    past, latest = F.col("month") < F.col("start"), F.col("month") == F.add_months("start", -1)
    found = seen.groupBy("listener_id", "start").agg(
        F.datediff("start", F.max(F.when(past, F.col("last_day")))).alias("away"),
        F.coalesce(F.sum(F.when(latest, F.col("days"))), F.lit(0)).alias("days"),
        F.coalesce(F.sum(F.when(latest, F.col("plays"))), F.lit(0)).alias("plays"),
        F.sum(F.when(past, F.col("days"))).alias("all_days"),
        F.count(F.when(past, 1)).alias("active"),
        F.months_between("start", F.min("month")).alias("months_known"),
        # Only the month from start itself is not past.
        F.min(F.when(past, 1.0).otherwise(0.0)).alias("paused"),
    )
    return found.where(F.col("active") > 0).select(
        "listener_id", "start", "paused",
        F.log1p("away").alias("days_away"),
        F.when(F.col("away") > 31, 1.0).otherwise(0.0).alias("long_away"),
        F.log1p("days").alias("recent_days"),
        F.log1p("plays").alias("recent_plays"),
        F.log1p(F.col("all_days") / F.col("months_known")).alias("usual_days"),
        (F.col("active") / F.col("months_known")).alias("active_share"),
        F.log1p("months_known").alias("months_known"),
    )


def pause_probabilities(exports: DataFrame, until: str) -> DataFrame:
    """For every listener with a play before `until`, the probability of none in the month that begins there.

    Plays from `until` on have no influence. Without an earlier month to learn from, every listener gets 0.5.
    """
    checkpoint_root(exports.sparkSession)
    known = known_before(active_months(exports, until), until).checkpoint()
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
    asked = F.col("start") == F.lit(until).cast("date")
    past = rows.where(~asked)
    if past.isEmpty():
        return known.where(asked).select("listener_id", F.lit(0.5).alias("pause_probability"))
    model = LogisticRegression(labelCol="paused", regParam=REGULARISATION).fit(past)
    return model.transform(rows.where(asked)).select("listener_id", vector_to_array("probability")[1].alias("pause_probability"))
