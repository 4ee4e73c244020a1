"""Approximate reports stay within their stated error bounds; the decay fit matches numpy."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from encore.operators import approximate, decay
from encore.plans import play_reports


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def fact(spark, request):
    data_dir = request.getfixturevalue(request.param)
    cached = play_reports.fact_rows(spark, data_dir).cache()
    yield cached, data_dir
    cached.unpersist()


def test_distinct_tracks_within_five_percent(spark, fact):
    df, data_dir = fact
    exact = defaultdict(set)
    for r in df.select("year", "month", "track_name").collect():
        if r.track_name is not None:
            exact[(r.year, r.month)].add(r.track_name)
    got = play_reports.approx_distinct_tracks_per_month(spark, data_dir).collect()
    assert {(r.year, r.month) for r in got} == {(r.year, r.month) for r in df.select("year", "month").distinct().collect()}
    for r in got:
        n = len(exact[(r.year, r.month)])
        assert abs(r.distinct_tracks - n) <= 0.05 * n


def test_top_tracks_bounds(spark, fact):
    df, data_dir = fact
    counts = Counter(r.track_name for r in df.select("track_name").collect())
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[min(14, len(counts) - 1)]
    got = {r.track_name: r.est_plays for r in play_reports.approx_top_tracks(spark, data_dir).collect()}
    assert len(got) <= 15
    for title, est in got.items():
        assert abs(est - counts[title]) <= 0.001 * n
        assert counts[title] >= kth - 0.002 * n
    for title, f in counts.items():
        if f > kth + 0.002 * n:
            assert title in got


def test_quantile_ranks_within_one_percent(spark, fact):
    df, data_dir = fact
    groups = defaultdict(list)
    for r in df.select("album_type", "played_ms").collect():
        groups[r.album_type].append(r.played_ms)
    for r in play_reports.play_duration_quantiles(spark, data_dir).collect():
        values = sorted(groups[r.album_type])
        assert r.plays == len(values)
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            lo = values.index(v) + 1
            hi = len(values) - values[::-1].index(v)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_decay_is_measured_from_the_release(spark):
    """Made-up plays that lose a tenth a month, of albums released in different years."""
    rows = []
    for album, year, start in (("new", 2025, 0), ("older", 2022, 36), ("ancient", 2010, 180), ("early", 2026, -6)):
        for age in range(start, start + 8):
            months = year * 12 + age
            rows += [(album, year, months // 12, months % 12 + 1)] * round(5000 * 0.9 ** (age - start))
    rows += [("thin", 2025, 2025, 5)] * 3
    fact = spark.createDataFrame(rows, "album_name string, release_year int, year int, month int")
    got = {r.album_name: r for r in decay.post_release_decay_model(fact).collect()}
    assert got["new"].monthly_retention == pytest.approx(0.9, abs=0.001)
    assert got["older"].monthly_retention == pytest.approx(0.9, abs=0.001)
    assert got["older"].first_age_months == 36
    assert (got["ancient"].fit, got["thin"].fit) == ("too old", "too few months")
    assert got["ancient"].monthly_retention is None
    assert got["early"].months_fitted == 2


def test_many_titles_fit_a_small_sketch(spark):
    """One title in fifty plays among 40,000 others, with room for 256."""
    rows = spark.range(200_000).selectExpr("if(id % 50 = 0, 'hit', concat('t', id % 40000)) AS track_name").repartition(7)
    (top,) = approximate.approx_top_tracks(rows, k=1, followed=256).collect()
    assert top.track_name == "hit" and 4000 <= top.est_plays <= 4000 + 200_000 * 3.5 / 256


def _likelihood(series, level, factor):
    """Poisson log-likelihood of a series, without the part that does not depend on the fit."""
    return sum(y * (math.log(level) + t * math.log(factor)) - level * factor**t for t, y in enumerate(series))


FADING = {
    "exact": [1024, 512, 256, 128, 64, 32],
    "silent": [900, 0, 30, 0, 0, 1],
    "rising": [1, 0, 4, 0, 0, 900],
    "two": [3, 0, 0, 0, 0, 3],
    "late": [7, 2, 0],
    "once": [5, 0, 0, 0, 0, 0],
    "last": [5],
    "outside": [],
}


def test_fade_rates_are_the_most_likely(spark):
    rows = [("outside", 2025, 12), ("outside", 2026, 7), ("outside", 2026, None), (None, 2026, 3), ("late", 2025, 12)]
    for album, series in FADING.items():
        for t, plays in enumerate(series):
            rows += [(album, 2026, 7 - len(series) + t)] * plays
    fact = spark.createDataFrame(rows, "album_name string, year int, month int").repartition(3)
    found = {row.album_name: row for row in decay.album_fade_rates(fact, (2026, 1), (2026, 6)).collect()}
    assert set(found) == set(FADING) - {"outside"}
    for album, row in found.items():
        series = FADING[album]
        assert (row.months, row.plays) == (len(series), sum(series))
        if sum(plays > 0 for plays in series) == 1:
            assert (row.start_level, row.monthly_factor) == (None, None)
            continue
        best = _likelihood(series, row.start_level, row.monthly_factor)
        for level, factor in ((1.001, 1), (0.999, 1), (1, 1.001), (1, 0.999), (1.001, 0.999), (0.999, 1.001)):
            assert _likelihood(series, row.start_level * level, row.monthly_factor * factor) < best
    assert found["exact"].start_level == pytest.approx(1024, rel=1e-12)
    assert found["exact"].monthly_factor == pytest.approx(0.5, rel=1e-12)
