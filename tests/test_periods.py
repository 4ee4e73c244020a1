"""Estimates for spans of months, from stored monthly sketches."""

import os
from collections import Counter
from datetime import date

import duckdb
import pytest

from encore.operators import periods
from encore.plans import listener_reports


def test_charts_keep_their_error_bounds(spark, odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    plays = con.execute(
        f"""SELECT date_trunc('month', ended_at AT TIME ZONE 'UTC')::DATE, track_name FROM (
            SELECT DISTINCT * EXCLUDE arrived_at FROM '{odd_dir}/listener_plays.parquet'
            QUALIFY rank() OVER (PARTITION BY play_id ORDER BY revision DESC) = 1)
        WHERE track_name IS NOT NULL AND ended_at IS NOT NULL AND played_ms > 30000"""
    ).fetchall()
    months = sorted({month for month, _ in plays})
    found = {}
    for row in listener_reports.period_charts(spark, odd_dir).collect():
        found.setdefault((row.first_month, row.last_month), {})[row.track_name] = row.est_plays
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), chart in found.items():
        exact = Counter(title for month, title in plays if first <= month <= last)
        n, ranked = exact.total(), sorted(exact.values(), reverse=True)
        fifteenth = ranked[14] if len(ranked) > 14 else 0
        assert len(chart) <= 15
        assert all(abs(estimate - exact[title]) <= 0.001 * n for title, estimate in chart.items())
        assert all(exact[title] >= fifteenth - 0.002 * n for title in chart)
        assert {title for title, count in exact.items() if count > fifteenth + 0.002 * n} <= set(chart)


@pytest.fixture(scope="module")
def plays(spark):
    """Made-up plays: 30,000 listeners in January and as many in March, a third of them the same."""
    return spark.range(60_000).selectExpr(
        "if(id < 30000, id, id - 10000) AS listener_id",
        "concat('t', id % 20000) AS track_name",
        "if(id % 3 = 0, null, '') AS album_name",
        "if(id < 30000, date'2025-01-01', date'2025-03-01') AS month",
    )


def test_large_audiences_are_estimated(spark, plays):
    rows = {(r.first_month.month, r.last_month.month): r for r in periods.reach_of_spans(periods.reach_of_months(plays)).collect()}
    assert set(rows) == {(1, 1), (1, 3), (3, 3)}
    assert rows[1, 3].listeners == pytest.approx(50_000, rel=0.05)
    assert rows[1, 3].tracks == pytest.approx(20_000, rel=0.05)
    assert rows[1, 3].albums == 1
    assert rows[1, 3].kept_listeners == pytest.approx(10_000, abs=0.05 * 50_000)
    assert rows[1, 1].kept_listeners == rows[1, 1].listeners == pytest.approx(30_000, rel=0.05)


def test_a_months_summary_is_replaced_alone(spark, plays, scratch_dir):
    path = f"{scratch_dir}/months"
    stored = listener_reports.store_months(periods.titles_of_months(plays), path)
    assert stored.count() == 2
    january = os.listdir(f"{path}/month=2025-01-01")
    few = plays.where("month = date'2025-03-01' AND track_name = 't5'")
    listener_reports.store_months(periods.titles_of_months(few), path)
    assert os.listdir(f"{path}/month=2025-01-01") == january
    charts = periods.charts_of_spans(spark.read.schema(stored.schema).parquet(path)).where("first_month = date'2025-03-01'")
    assert [tuple(row) for row in charts.collect()] == [(date(2025, 3, 1), date(2025, 3, 1), "t5", float(few.count()))]


def test_no_plays_give_no_spans(plays):
    none = plays.limit(0)
    assert periods.reach_of_spans(periods.reach_of_months(none)).collect() == []
    assert periods.charts_of_spans(periods.titles_of_months(none)).collect() == []
