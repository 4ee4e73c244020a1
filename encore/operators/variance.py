"""Whether a number differs between groups: one-way analysis of variance.

Spark adds up a count, a sum and a sum of squares for each group. Those few numbers then give the result in
exact fractions, so it doesn't lose digits however many rows there are and however small the differences.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import WEEKDAYS, pseudo_bpm

# From here on, the logarithm of a ratio of gamma functions comes from its series, which is then more exact.
_LARGE = 1e5


def _log_gamma_step(a: float, b: float) -> float:
    """log(gamma(a + b) / gamma(a))."""
    if a < _LARGE:
        return math.lgamma(a + b) - math.lgamma(a)
    return b * math.log(a) + b * (b - 1) / (2 * a)


def f_tail(f: float, between: int, within: int) -> float:
    """Probability that an F-distributed value with these degrees of freedom is at least `f`.

    This is the regularised incomplete beta function, by its continued fraction.
    """
    if f <= 0:
        return 1.0
    a, b = within / 2, between / 2
    ratio = between * f / within
    x, y = 1 / (1 + ratio), ratio / (1 + ratio)
    front = math.exp(_log_gamma_step(a, b) - math.lgamma(b) - a * math.log1p(ratio) + b * math.log(y))
    if x < (a + 1) / (a + b + 2):
        return front * _beta_fraction(x, a, b) / a
    return 1 - front * _beta_fraction(y, b, a) / b


def _beta_fraction(x: float, a: float, b: float) -> float:
    """Continued fraction of the incomplete beta function, evaluated from the front."""
    tiny = 1e-300
    c, d = 1.0, 1 / ((1 - (a + b) * x / (a + 1)) or tiny)
    value = d
    for m in range(1, 10_000):
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even, odd):
            d = 1 / ((1 + term * d) or tiny)
            c = (1 + term / c) or tiny
            value *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    return value


def _test(groups: list[tuple[int, int, int]]) -> tuple[float | None, float | None, float | None]:
    """F statistic, its tail probability and the explained share, from (count, sum, sum of squares) per group."""
    k, n = len(groups), sum(count for count, _, _ in groups)
    explained = sum((Fraction(total**2, count) for count, total, _ in groups), Fraction(0))
    between = explained - Fraction(sum(total for _, total, _ in groups) ** 2, n or 1)
    within = sum(squares for _, _, squares in groups) - explained
    share = float(between / (between + within)) if between + within else None
    if k == 1 or n == k or not within:
        return None, None, share
    f = float(between / (k - 1) / (within / (n - k)))
    return f, f_tail(f, k - 1, n - k), share


def variance_test(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Analysis of variance of the whole number `value` between groups, as one row.

    Columns: groups, n, f_statistic, p_value, eta_squared (the share of the variance that the groups explain). A
    value whose divisor is 0 is NULL. Three numbers for each group come to the driver, so groups must be few, like
    weekdays.
    """
    number = F.col(value).cast("long")
    sums = rows.groupBy(group).agg(F.count("*").alias("n"), F.sum(number).alias("s"), F.sum(number * number).alias("q"))
    groups = [tuple(row) for row in sums.select("n", "s", "q").collect()]
    found = (len(groups), sum(n for n, _, _ in groups), *_test(groups))
    return rows.sparkSession.createDataFrame([found], "groups int, n long, f_statistic double, p_value double, eta_squared double")


def weekday_tempo_test(cleaned: DataFrame) -> DataFrame:
    """Whether the mean tempo of dated plays differs between the seven weekdays, written in full."""
    counted = cleaned.where(F.col("end_year").isNotNull() & F.col("track_name").isNotNull() & F.col("end_day").isin(WEEKDAYS))
    return variance_test(counted.withColumn("tempo", pseudo_bpm()), "end_day", "tempo").withColumnsRenamed({"groups": "weekdays", "n": "plays"})
