from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.functions import expressions as X
from encore.functions.delimited import field_count


def _one(spark, *cols):
    return spark.range(1).select(*cols).first()


def _half_up(num: int, den: int, scale: int, times: int) -> float:
    exact = Fraction(times * num, den) * 10**scale
    sign = -1 if exact < 0 else 1
    q = (abs(exact) + Fraction(1, 2)).__floor__()
    return sign * q / 10**scale


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**9), st.sampled_from([1, 2]), st.sampled_from([1, 100])),
        min_size=1,
        max_size=40,
    )
)
def test_round_ratio_is_exact_half_up(spark, cases):
    df = spark.createDataFrame(cases, "n long, d long, s int, t int")
    got = []
    for scale in (1, 2):
        for times in (1, 100):
            got += [
                r[0]
                for r in df.where((F.col("s") == scale) & (F.col("t") == times))
                .select(X.round_ratio("n", "d", scale, times))
                .collect()
            ]
    want = []
    for scale in (1, 2):
        for times in (1, 100):
            want += [_half_up(n, d, scale, times) for n, d, s, t in cases if s == scale and t == times]
    assert got == want


def test_round_ratio_ties_and_zero(spark):
    row = _one(
        spark,
        X.round_ratio(F.lit(60300), F.lit(60000)).alias("a"),
        X.round_ratio(F.lit(389999), F.lit(3 * 60000)).alias("b"),
        X.round_ratio(F.lit(1), F.lit(0)).alias("c"),
        X.round_ratio(F.lit(2), F.lit(3), scale=1, times=100).alias("d"),
    )
    assert (row.a, row.b, row.c, row.d) == (1.01, 2.17, None, 66.7)


def test_pseudo_bpm_counts_code_points(spark):
    titles = ["Alpha", "Twenty Chars Exactly", "소리", "Go😀", None, ""]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(X.pseudo_bpm("t")).collect()]
    assert got == [95, 80, 86, 89, None, 80]


def test_duration_zone_edges(spark):
    ms = [0, 9999, 10000, 29999, 30000, 119999, 120000, None]
    df = spark.createDataFrame([(m,) for m in ms], "m long")
    got = [r[0] for r in df.select(X.duration_zone("m")).collect()]
    assert got == [
        "0-10s (Bounce)", "0-10s (Bounce)", "10-30s (Intro Filter)", "10-30s (Intro Filter)",
        "30s-2m (Dropout)", "30s-2m (Dropout)", "2m+ (Conversion)", "2m+ (Conversion)",
    ]


def test_day_from_end_time(spark):
    texts = ["04/07/2025 10:05", "2025-04-07T10:05:00", "04/ 7/2025", "04/0", None, "04/x7/2025"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(X.day_from_end_time("t")).collect()] == [7, None, None, None, None, None]


def test_parse_integer_is_strict(spark):
    texts = ["12", "-3", "+4", " 5", "1.5", "", None, "99999999999", "007"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(X.parse_integer("t")).collect()]
    assert got == [12, -3, None, None, None, None, None, None, 7]


def test_completion_and_cap_keep_null(spark):
    row = _one(
        spark,
        X.completion_pct(F.lit(None).cast("long")).alias("a"),
        X.completion_pct(F.lit(240000)).alias("b"),
        X.capped_ms(F.lit(90000)).alias("c"),
        X.capped_ms(F.lit(None).cast("long")).alias("d"),
    )
    assert (row.a, row.b, row.c, row.d) == (None, 100.0, 90000, None)


def test_end_time_parts_reject_unreal_times(spark):
    texts = ["02/30/2025 10:00", "02/28/2025 24:00", "04/07/2025 10:05", "4/07/2025 10:05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parts = X.end_time_parts("t")
    got = df.select(parts["valid"], parts["weekday"]).collect()
    assert [tuple(r) for r in got] == [(False, None), (False, None), (True, "Monday"), (False, None)]


def test_unit_conversions_and_zone_order(spark):
    row = _one(
        spark,
        X.ms_to_minutes(F.lit(90000)).alias("m"),
        X.ms_to_hours(F.lit(5400000)).alias("h"),
        X.zone_ordinal(F.lit("30s-2m (Dropout)")).alias("z"),
        X.zone_ordinal(F.lit("other")).alias("u"),
    )
    assert (row.m, row.h, row.z, row.u) == (1.5, 1.5, 3, 0)


def test_patterns_match_whole_values_only(spark):
    """Made-up values that end in a line break, and a line whose quote is never closed."""
    row = spark.range(1).select(
        X.parse_integer(F.lit("12\r"), "int").alias("number"),
        field_count(F.lit('a,"b,c,d')).alias("fields"),
    ).first()
    assert (row.number, row.fields) == (None, 2)
