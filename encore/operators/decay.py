"""How plays of an album fade over time.

Plays are first added up to one row per album and month, so everything after that is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month_index() -> F.Column:
    return F.col("year") * 12 + F.col("month")


def album_decay_curve(fact: DataFrame) -> DataFrame:
    """Plays per album by months since the album's first month of play.

    Only rows with an album name and a month count; months without plays give
    no row.
    """
    monthly = (
        fact.where(F.col("album_name").isNotNull() & F.col("month").isNotNull())
        .groupBy("album_name", _month_index().alias("month_index"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    first = F.min("month_index").over(Window.partitionBy("album_name"))
    return monthly.select(
        "album_name",
        (F.col("month_index") - first).cast("int").alias("months_since_first"),
        "plays",
    )


def post_release_decay_model(fact: DataFrame, min_months: int = 3, max_age_months: int = 60) -> DataFrame:
    """Exponential decay of an album's monthly plays with the months since its release.

    Exports know the release year only, so age counts from January of that year; this shifts all ages of
    an album alike and leaves its rate as it is. Plays dated before the release year are left out. For age
    ``t`` in months, ``ln(plays) = a + b * t`` is fitted by least squares. ``monthly_retention`` is
    ``exp(b)``, the share of a month's plays that the next month keeps, and ``half_life_months`` is
    ``ln 2 / -b`` while plays fall. ``fit`` tells why there are no values: ``too few months``, or
    ``too old`` when the log starts over ``max_age_months`` after the release.
    """
    dated = fact.where("album_name IS NOT NULL AND month IS NOT NULL AND release_year IS NOT NULL")
    age = _month_index() - F.col("release_year") * 12 - 1
    monthly = dated.groupBy("album_name", "release_year", age.alias("age")).agg(F.count("*").alias("plays"))
    t, y = F.col("age").cast("double"), F.log(F.col("plays").cast("double"))
    sums = monthly.where("age >= 0").groupBy("album_name", "release_year").agg(
        F.sum("plays").alias("total_plays"),
        F.min("age").cast("int").alias("first_age_months"),
        F.count("*").cast("int").alias("months_fitted"),
        F.regr_slope(y, t).alias("b"),
    )
    fit = F.when(F.col("first_age_months") > max_age_months, "too old").when(
        F.col("months_fitted") < min_months, "too few months"
    )
    slope = F.when(fit.isNull(), F.col("b"))
    return sums.select(
        "album_name",
        "release_year",
        "total_plays",
        "first_age_months",
        "months_fitted",
        F.coalesce(fit, F.lit("fitted")).alias("fit"),
        F.exp(slope).alias("monthly_retention"),
        F.when(slope < 0, F.log(F.lit(2.0)) / -slope).alias("half_life_months"),
    )


# Halvings of the range of a rate's logarithm; from +-60 they reach the last digit of a double.
_HALVINGS = 64
_WIDEST = 60.0


def _mean_month(rate: F.Column, months: F.Column) -> F.Column:
    """Mean month, from 0, of plays that fade by exp(`rate`) a month. Weights are relative to the largest, which is 1."""
    largest = F.greatest(F.lit(0.0), rate * (months - 1))
    weigh = lambda s, t: F.struct(
        (s["w"] + F.exp(rate * t - largest)).alias("w"), (s["tw"] + t * F.exp(rate * t - largest)).alias("tw")
    )
    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("tw"))
    return F.aggregate(F.sequence(F.lit(0), months - 1), zero, weigh, lambda s: s["tw"] / s["w"])


def album_fade_rates(fact: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """How fast each album's monthly plays fade, months without plays included.

    Counts plays from the month `first` to `last` (year, month). From an album's first month ``t = 0`` on, its plays in month ``t``
    are taken as Poisson distributed with mean ``start_level * monthly_factor ** t``. The most likely factor is the one whose
    plays have the same mean month as the real ones, which is found by halving its range. All that it takes of an
    album is its number of months, its plays and the sum of their months. Both values are NULL for an album that
    was played in one month only.
    """
    start, end = (year * 12 + month for year, month in (first, last))
    monthly = fact.where(F.col("album_name").isNotNull() & _month_index().between(start, end)).groupBy("album_name", _month_index().alias("m")).agg(
        F.count("*").alias("plays")
    )
    sums = monthly.groupBy("album_name").agg(
        (F.lit(end + 1) - F.min("m")).cast("int").alias("months"),
        F.sum("plays").alias("plays"),
        (F.sum(F.col("m") * F.col("plays")) - F.min("m") * F.sum("plays")).alias("late"),
    )
    mean, months = F.col("late") / F.col("plays"), F.col("months")
    middle = lambda range_: (range_["low"] + range_["high"]) / 2

    def halve(range_: F.Column, _: F.Column) -> F.Column:
        fades_less = _mean_month(middle(range_), months) < mean
        return F.struct(
            F.when(fades_less, middle(range_)).otherwise(range_["low"]).alias("low"),
            F.when(fades_less, range_["high"]).otherwise(middle(range_)).alias("high"),
        )

    widest = F.struct(F.lit(-_WIDEST).alias("low"), F.lit(_WIDEST).alias("high"))
    rate = F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), widest, halve, middle)
    rated = sums.withColumn("rate", F.when(F.col("late") > 0, rate))
    total = F.aggregate(F.sequence(F.lit(0), months - 1), F.lit(0.0), lambda s, t: s + F.exp(F.col("rate") * t))
    return rated.select(
        "album_name", "months", "plays", (F.col("plays") / total).alias("start_level"), F.exp("rate").alias("monthly_factor")
    )
