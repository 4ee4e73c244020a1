"""Operators over the golden play log, with results worked out by hand."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.operators import cleaning, quality, reconcile, reports, summaries
from encore.plans import warehouse_views
from tests.helpers import golden_plays, rows_of


@pytest.fixture(scope="module")
def plays(spark):
    return golden_plays(spark)


@pytest.fixture(scope="module")
def fact(plays):
    return cleaning.fact_from_plays(plays)


@pytest.fixture(scope="module")
def albums(fact):
    return summaries.album_track_metrics(fact)


def test_row_counts(plays, fact):
    assert plays.count() == 12
    assert cleaning.clean_plays(plays).count() == 10
    assert fact.count() == 9


def test_time_counts(fact):
    got = rows_of(summaries.time_counts(fact))
    assert got == Counter(
        [
            (2025, 4, 7, "Monday", 10, 2, 3, 450000, 0.13, 150000.0, 2.5),
            (2025, 4, 8, "Tuesday", 23, 15, 1, 240000, 0.07, 240000.0, 4.0),
            (2025, 6, 1, "Sunday", 0, 16, 1, 30001, 0.01, 30001.0, 0.5),
            (2025, 6, 1, "Sunday", 1, 17, 1, 60300, 0.02, 60300.0, 1.01),
            (2026, 4, 6, "Monday", 9, 1, 3, 389999, 0.11, 129999.67, 2.17),
        ]
    )


def test_album_track_metrics(albums):
    got = rows_of(albums.drop("average_ms_played", "song_length_min"))
    assert got == Counter(
        [
            (2020, "Mini Album", "First", "Alpha", 95, 3, 7.5, 0.13, 2.5, 83.33),
            (2023, "Compilation", "Best Of", "Alpha", 95, 1, 4.0, 0.07, 4.0, 100.0),
            (2020, "Mini Album", "First", "Beta", 92, 1, 0.5, 0.01, 0.5, 16.67),
            (None, "Single", "Loose", "Go😀", 89, 1, 2.0, 0.03, 2.0, 66.67),
            (2023, "Studio Album", "Second", "Hello, World", 116, 1, 2.5, 0.04, 2.5, 83.33),
            (2023, "Studio Album", "Second", "Twenty Chars Exactly", 80, 1, 1.01, 0.02, 1.01, 33.5),
            (2023, "Studio Album", "Second", "소리", 86, 1, 2.0, 0.03, 2.0, 66.67),
        ]
    )
    assert {r.song_length_min for r in albums.collect()} == {"3:30"}


def test_reconcile_minutes(fact):
    got = [tuple(r) for r in reconcile.reconcile_minutes(fact, summaries.time_counts(fact)).collect()]
    assert got == [(2025, 4, 11.5, 11.5), (2025, 6, 1.51, 1.51), (2026, 4, 6.5, 6.5)]


def test_row_counts_of_summaries(fact, albums):
    got = rows_of(reconcile.table_row_counts({"dim_albums": albums, "dim_time_counts": summaries.time_counts(fact)}))
    assert got == Counter([("dim_albums", 7), ("dim_time_counts", 5)])


def test_reports(fact, albums):
    assert rows_of(reports.release_mix(albums)) == Counter(
        [(2020, "Mini Album", 2), (2023, "Compilation", 1), (2023, "Studio Album", 3)]
    )
    assert [tuple(r) for r in reports.weekday_tempo(fact).collect()] == [
        ("Monday", 96.0), ("Tuesday", 95.0), ("Sunday", 86.0)
    ]
    assert rows_of(reports.country_share(fact)) == Counter([("KR", 2, 66.7), ("JP", 1, 33.3)])
    top = [tuple(r) for r in reports.top_tracks(fact).collect()]
    assert top[0] == ("Alpha", 4) and sorted(f for _, f in top[1:]) == [1] * 5 and len(top) == 6
    assert [tuple(r) for r in reports.album_type_volume(albums).collect()] == [
        ("Mini Album", 4), ("Studio Album", 3), ("Compilation", 1), ("Single", 1)
    ]
    assert rows_of(reports.retention_share(fact)) == Counter(
        [("30s-2m (Dropout)", 4, 44.4), ("2m+ (Conversion)", 5, 55.6)]
    )
    monthly = reports.monthly_volume(fact)
    assert [tuple(r) for r in reports.peak_and_trough(monthly).collect()] == [("peak", 4, 7), ("trough", 6, 2)]
    assert rows_of(reports.formats_per_year(albums)) == Counter([(2020, 1), (2023, 2)])


def test_top_hits_breaks_ties_by_title_then_album(albums):
    got = [tuple(r)[:2] for r in reports.top_hits(albums).collect()]
    assert got[0] == ("Alpha", 3)
    assert got[1:] == [
        ("Alpha", 1), ("Beta", 1), ("Go😀", 1), ("Hello, World", 1), ("Twenty Chars Exactly", 1), ("소리", 1)
    ]


def test_quality_figures(plays):
    profile = dict((r.column_name, r.missing_count) for r in quality.missing_value_profile(plays).collect())
    ones = {"end_year", "release_year", "release_country", "played_ms", "played_min", "played_h"}
    assert profile == {c: (1 if c in ones else 0) for c in plays.columns}
    assert tuple(quality.duplicate_row_count(plays).first()) == (12, 11, 1)
    assert tuple(quality.cleaning_summary(plays).first()) == (12, 2, 10, 16.67, 83.33)


def test_header_only_input(spark, plays):
    header = plays.limit(0).unionByName(
        spark.createDataFrame([("end_time",) + (None,) * 15], plays.schema)
    )
    fact = cleaning.fact_from_plays(header)
    assert reports.top_tracks(fact).count() == 0
    counts = rows_of(reconcile.table_row_counts({"a": summaries.album_track_metrics(fact), "t": summaries.time_counts(fact)}))
    assert counts == Counter([("a", 0), ("t", 0)])
    assert tuple(quality.cleaning_summary(header).first()) == (0, 0, 0, None, None)


def test_raw_log_zones_include_skips(spark, plays):
    extra = spark.createDataFrame(
        [("05/01/2025 10:00", 2025, 5) + (None,) * 10 + (ms, None, None) for ms in (9999, 10000)], plays.schema
    )
    raw = cleaning.raw_rows(plays.unionByName(extra)).where(F.col("played_ms").isNotNull())
    zones = dict(tuple(r) for r in reports.retention_zones(raw).collect())
    assert zones["0-10s (Bounce)"] == 1 and zones["10-30s (Intro Filter)"] == 1


def test_reconciliation_status_reports_damage(spark, fact):
    tc = summaries.time_counts(fact)

    def statuses(f, t):
        return {(r.year, r.month): r.status for r in reconcile.reconciliation_status(f, t).collect()}

    assert set(statuses(fact, tc).values()) == {"match"}
    assert statuses(fact, tc.where(F.col("end_month") != 6))[(2025, 6)] == "missing_summary"
    assert statuses(fact.where(F.col("month") != 6), tc)[(2025, 6)] == "missing_detail"
    bumped = tc.withColumn(
        "total_time_played_ms",
        F.when((F.col("end_month") == 4) & (F.col("end_year") == 2025) & (F.col("end_date") == 8), F.col("total_time_played_ms") + 1).otherwise(F.col("total_time_played_ms")),
    )
    assert statuses(fact, bumped)[(2025, 4)] == "mismatch"
    minutes = [tuple(r) for r in reconcile.reconcile_minutes(fact, bumped).collect()]
    assert minutes[0] == (2025, 4, 11.5, 11.5)


def test_month_without_number_reaches_fact_but_not_the_audit(spark, plays):
    extra = spark.createDataFrame(
        [("05/02/2025 11:00", 2025, None, 2, "Friday", 11, 4, "Artist A", "Alpha", "First", 2020, "KR",
          "Mini Album", 100000, "1.67", "0.03")],
        plays.schema,
    )
    fact = cleaning.fact_from_plays(plays.unionByName(extra))
    assert fact.where(F.col("month").isNull()).count() == 1
    tc = summaries.time_counts(fact)
    assert [(r.year, r.month) for r in reconcile.reconcile_minutes(fact, tc).collect()] == [
        (2025, 4), (2025, 6), (2026, 4)
    ]
    statuses = {(r.year, r.month): r.status for r in reconcile.reconciliation_status(fact, tc).collect()}
    assert statuses[(2025, None)] == "match" and set(statuses.values()) == {"match"}


@pytest.mark.parametrize("job", ["reconcile_minutes", "reconciliation_status"])
def test_registered_reconciliation_sees_a_damaged_summary(spark, small_dir, monkeypatch, job):
    whole = summaries.time_counts
    monkeypatch.setattr(summaries, "time_counts", lambda fact: whole(fact).where("end_month <> 6"))
    months = getattr(warehouse_views, job)(spark, small_dir).where("month = 6").collect()
    assert months == [] if job == "reconcile_minutes" else {row.status for row in months} == {"missing_summary"}
