"""Analysis of variance on hand-worked groups and against a printed F table."""

import pytest

from encore.operators import variance
from encore.operators.cleaning import clean_plays
from tests.helpers import golden_plays

# Upper tail points as statistics books print them: F, degrees of freedom, probability.
F_TABLE = [
    (4.9646, 1, 10, 0.05), (5.8489, 2, 20, 0.01), (2.1750, 6, 120, 0.05), (161.448, 1, 1, 0.05), (99.332, 6, 2, 0.01),
    (2.6049, 3, 10**9, 0.05), (2.0986, 6, 10**13, 0.05), (1.0, 5, 5, 0.5), (0.0, 6, 10, 1.0),
]


@pytest.mark.parametrize("f, between, within, p", F_TABLE)
def test_tail_matches_the_table(f, between, within, p):
    assert variance.f_tail(f, between, within) == pytest.approx(p, rel=1e-4)


def run(spark, pairs):
    return tuple(variance.variance_test(spark.createDataFrame(pairs, "g string, v int"), "g", "v").first())


def test_hand_worked_groups(spark):
    # Means 2, 3 and 7 around 4: squares between groups 3 * (4 + 1 + 9) = 42, within groups 2 + 2 + 2 = 6.
    pairs = [(g, v) for g, values in {"a": [1, 2, 3], "b": [2, 3, 4], "c": [6, 7, 8]}.items() for v in values]
    groups, n, f, p, share = run(spark, pairs)
    assert (groups, n, f, share) == (3, 9, 21.0, 0.875)
    assert p == pytest.approx(0.001953125)  # (1 + 2 * 21 / 6) ** -3, as the first degree of freedom is 2


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([], (0, 0, None, None, None)),
        ([("a", 1), ("a", 3)], (1, 2, None, None, 0.0)),
        ([("a", 5), ("a", 5), ("b", 5)], (2, 3, None, None, None)),
        ([("a", 1), ("b", 3)], (2, 2, None, None, 1.0)),
        ([("a", 1), ("a", 1), ("b", 3)], (2, 3, None, None, 1.0)),
        ([("a", 1), ("a", 3), ("b", 2)], (2, 3, 0.0, 1.0, 0.0)),
    ],
)
def test_missing_divisors_give_null(spark, pairs, expected):
    assert run(spark, pairs) == expected


def test_weekdays_of_dated_plays_count(spark):
    row = variance.weekday_tempo_test(clean_plays(golden_plays(spark))).first()
    assert (row.weekdays, row.plays) == (3, 9)
