"""Streaming jobs process landed files in order and resume from their checkpoint."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.plans import streams, warehouse_views
from encore.schemas import FACT_FIELDS
from encore.sources import warehouse
from encore.sources.tables import read_play_lines
from encore.streaming import lines as line_jobs
from tests.helpers import duckdb_rows, plain_bpm, plain_split, rows_of


def _land(spark, small_dir, landing, files):
    lines = read_play_lines(spark, small_dir)
    for name in files:
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)


def _arrival_order(spark, small_dir):
    lines = read_play_lines(spark, small_dir)
    return [r.file_name for r in lines.groupBy("file_name").agg(F.min("received_at").alias("t")).orderBy("t").collect()]


def _expected_fact(spark, small_dir):
    expected = Counter()
    for r in read_play_lines(spark, small_dir).collect():
        v = plain_split(r.line)
        if v and v[0] not in (None, "end_time") and v[13] is not None and v[13] > 30000 and v[1] is not None:
            fact = [v[0], *v[4:16], plain_bpm(v[8]), v[1], v[2]]
            expected[(r.file_name, r.line_no, *fact)] += 1
    return expected


def test_lines_to_fact_resumes_without_repeats(spark, small_dir, scratch_dir):
    files = _arrival_order(spark, small_dir)
    landing, fact, ck = (os.path.join(scratch_dir, p) for p in ("landing", "fact", "ck"))
    _land(spark, small_dir, landing, files[:1])
    line_jobs.start_lines_to_fact(line_jobs.read_line_stream(spark, landing, 1), fact, ck).awaitTermination()
    _land(spark, small_dir, landing, files[1:])
    line_jobs.start_lines_to_fact(line_jobs.read_line_stream(spark, landing, 1), fact, ck).awaitTermination()
    line_jobs.start_lines_to_fact(line_jobs.read_line_stream(spark, landing, 1), fact, ck).awaitTermination()
    stored = spark.read.parquet(fact)
    cols = ["file_name", "line_no", "end_time", "end_day", "end_hour_utc", "end_hour_pst", "artist_name",
            "track_name", "album_name", "release_year", "release_country", "album_type", "played_ms",
            "played_min", "played_h", "bpm", "year", "month"]
    assert rows_of(stored.select(*cols)) == _expected_fact(spark, small_dir)


def test_hourly_counts_resume_without_double_counting(spark, small_dir, scratch_dir):
    files = _arrival_order(spark, small_dir)
    landing, out, ck = (os.path.join(scratch_dir, p) for p in ("landing", "hourly", "ck"))
    _land(spark, small_dir, landing, files[:2])
    line_jobs.start_hourly_counts(line_jobs.read_line_stream(spark, landing, 1), out, ck).awaitTermination()
    _land(spark, small_dir, landing, files[2:])
    line_jobs.start_hourly_counts(line_jobs.read_line_stream(spark, landing, 1), out, ck).awaitTermination()
    totals = {}
    for r in read_play_lines(spark, small_dir).collect():
        v = plain_split(r.line)
        if v and v[0] not in (None, "end_time") and v[13] is not None and v[13] > 30000 and v[1] is not None:
            k = (v[1], v[2], v[3], v[5])
            n, s = totals.get(k, (0, 0))
            totals[k] = (n + 1, s + v[13])
    expected = Counter((*k, n, s) for k, (n, s) in totals.items())
    got = line_jobs.read_hourly_counts(spark, out)
    assert rows_of(got) == expected


def test_old_files_still_arrive(spark, small_dir, scratch_dir):
    files = _arrival_order(spark, small_dir)
    landing, fact, ck = (os.path.join(scratch_dir, p) for p in ("landing", "fact", "ck"))
    _land(spark, small_dir, landing, files[1:])
    line_jobs.start_lines_to_fact(line_jobs.read_line_stream(spark, landing), fact, ck).awaitTermination()
    known = set(os.listdir(landing))
    _land(spark, small_dir, landing, files[:1])
    for name in set(os.listdir(landing)) - known:
        os.utime(os.path.join(landing, name), (1_600_000_000, 1_600_000_000))
    line_jobs.start_lines_to_fact(line_jobs.read_line_stream(spark, landing), fact, ck).awaitTermination()
    assert spark.read.parquet(fact).count() == sum(_expected_fact(spark, small_dir).values())


def test_stream_adds_to_a_batch_built_fact_table(spark, small_dir, scratch_dir):
    landing, fact = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "fact")
    built = warehouse_views.build_fact(spark, small_dir)
    warehouse.write_fact(built, fact)
    before = built.count()
    _land(spark, small_dir, landing, _arrival_order(spark, small_dir))
    streamed = sum(_expected_fact(spark, small_dir).values())
    # A second query without the first one's checkpoint replays every batch: nothing is stored twice.
    for name in ("ck", "replay"):
        stream = line_jobs.read_line_stream(spark, landing)
        line_jobs.start_lines_to_fact(stream, fact, os.path.join(scratch_dir, name)).awaitTermination()
        assert warehouse.read_fact(spark, fact).count() == before + streamed
    april = built.where("year = 2025 AND month = 4").select(*FACT_FIELDS)
    warehouse.overwrite_partitions(april, fact)
    assert warehouse.read_fact(spark, fact).where("year = 2025 AND month = 4").count() == april.count()


@pytest.mark.parametrize("job", ["stream_lines_to_fact", "stream_hourly_counts"])
def test_jobs_match_their_sql(spark, odd_dir, job):
    got = getattr(streams, job)(spark, odd_dir)
    columns, expected = duckdb_rows(odd_dir, getattr(streams, f"{job.upper()}_SQL"))
    assert got.columns == columns
    assert rows_of(got) == expected
