"""Invariants that hold for any play log, checked on the odd-rows copy and on generated logs."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.operators import cleaning, quality, reports, summaries
from encore.schemas import PLAY_SCHEMA
from encore.sources.tables import read_plays
from tests.helpers import rows_of


def _total(df, column):
    return df.agg(F.coalesce(F.sum(column), F.lit(0))).first()[0]


def test_counts_agree_across_summaries(spark, odd_dir):
    plays = read_plays(spark, odd_dir)
    fact = cleaning.fact_from_plays(plays)
    albums = summaries.album_track_metrics(fact)
    n = fact.count()
    assert _total(summaries.time_counts(fact), "number_of_streams") == n
    assert _total(albums, "number_of_streams") == n
    assert _total(reports.album_type_volume(albums), "total_streams") == n
    assert _total(reports.retention_zones(fact), "log_cnt") == n
    assert _total(reports.monthly_volume(fact), "stream_velocity") == n
    summary = quality.cleaning_summary(plays).first()
    assert summary.raw_rows == summary.kept_rows + summary.removed_rows
    loss = quality.cleaning_loss_by_month(plays)
    assert (_total(loss, "raw_rows"), _total(loss, "kept_rows")) == (summary.raw_rows, summary.kept_rows)


def test_completion_stays_in_range(spark, odd_dir):
    fact = cleaning.fact_from_plays(read_plays(spark, odd_dir))
    bounds = summaries.album_track_metrics(fact).agg(
        F.min("avg_percent_song_played"), F.max("avg_percent_song_played")
    ).first()
    assert 0 <= bounds[0] <= bounds[1] <= 100


def test_results_ignore_order_and_partitioning(spark, odd_dir):
    plays = read_plays(spark, odd_dir)
    shuffled = plays.repartition(7).orderBy(F.rand(seed=3))
    for op in (
        lambda p: summaries.time_counts(cleaning.fact_from_plays(p)),
        lambda p: summaries.album_track_metrics(cleaning.fact_from_plays(p)),
        lambda p: reports.top_tracks(cleaning.fact_from_plays(p)),
        lambda p: reports.album_completion_ranking(cleaning.fact_from_plays(p)),
        quality.duplicate_row_count,
    ):
        assert rows_of(op(plays)) == rows_of(op(shuffled))


_TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "end_time", "Alpha", "alpha ", "소리", "Go😀", "a,b"]))
_INT = st.one_of(st.none(), st.integers(min_value=0, max_value=30))
_ROW = st.tuples(
    st.one_of(st.none(), st.sampled_from(["end_time", "04/07/2025 10:05", "04/08/2025 23:10", "x", "12/3"])),
    st.one_of(st.none(), st.sampled_from([2025, 2026])),
    st.one_of(st.none(), st.integers(min_value=1, max_value=12)),
    _INT, _TEXT, _INT, _INT, _TEXT, _TEXT, _TEXT,
    st.one_of(st.none(), st.sampled_from([2019, 2020])), _TEXT, _TEXT,
    st.one_of(st.none(), st.sampled_from([0, 29999, 30000, 30001, 120000, 179999, 180000, 3600000])),
    _TEXT, _TEXT,
)


@settings(max_examples=8, deadline=None)
@given(st.lists(_ROW, max_size=30))
def test_time_counts_match_plain_python(spark, rows):
    plays = spark.createDataFrame(rows, PLAY_SCHEMA)
    got = rows_of(summaries.time_counts(cleaning.fact_from_plays(plays)).select(
        "end_year", "end_month", "end_day", "end_hour_utc", "end_hour_pst", "number_of_streams", "total_time_played_ms"
    ))
    groups = defaultdict(lambda: [0, 0])
    for r in rows:
        if r[0] is not None and r[0] != "end_time" and r[13] is not None and r[13] > 30000 and r[1] is not None:
            key = (r[1], r[2], r[0][3:5], r[4], r[5], r[6])
            groups[key][0] += 1
            groups[key][1] += r[13]
    expected = Counter((k[0], k[1], k[3], k[4], k[5], n, s) for k, (n, s) in groups.items())
    assert got == expected
    summary = quality.cleaning_summary(plays).first()
    raw = [r for r in rows if r[0] != "end_time"]
    kept = [r for r in raw if r[0] is not None and r[13] is not None and r[13] > 30000]
    assert (summary.raw_rows, summary.kept_rows) == (len(raw), len(kept))
