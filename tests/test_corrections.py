"""Hourly plays from a stream of versions. All plays are made up for the tests."""

import os
from datetime import datetime, timezone

from encore.streaming import corrections


def _at(text):
    return text and datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=timezone.utc)


DELIVERIES = [
    [
        (1, 1, "2025-01-05 10:59", 40_000, "2025-01-05 11:00"),
        (1, 1, "2025-01-05 10:59", 40_000, "2025-01-05 11:00"),
        (2, 2, "2025-01-05 10:00", 50_000, "2025-01-12 10:00"),  # exactly seven days
        (3, 1, "2025-01-05 12:00", 60_000, "2025-01-12 12:01"),
    ],
    [
        (1, 1, "2025-01-05 10:59", 40_000, "2025-01-05 11:00"),  # delivered again
        (2, 1, "2025-01-05 13:00", 50_000, "2025-01-05 13:01"),  # an older version
        (3, 2, "2025-01-05 10:30", 61_000, "2025-01-05 10:31"),  # leaves its hour empty
    ],
    [(1, 2, None, 40_000, "2025-03-01 00:00"), (4, 1, "2025-01-05 10:10", 30_000, "2025-01-05 10:11")],
    [(1, 3, "2025-01-05 09:00", 70_000, "2025-03-02 00:00"), (2, 3, "2025-01-05 10:00", 50_001, "2025-01-05 10:01")],
]
HOURS = [
    {"10": (2, 90_000, 0), "12": (1, 60_000, 1)},
    {"10": (3, 151_000, 0)},
    {"10": (2, 111_000, 0)},
    {"09": (1, 70_000, 1), "10": (2, 111_001, 0)},
]


def _land(spark, rows, landing):
    full = [(p, r, _at(end), ms, _at(arrived)) for p, r, end, ms, arrived in rows]
    spark.createDataFrame(full, corrections.VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, folder):
    landing, out, progress = (os.path.join(folder, name) for name in ("landing", "hours", "progress"))
    corrections.start_corrected_hours(corrections.read_version_stream(spark, landing, 1), out, progress).awaitTermination()
    found = corrections.read_corrected_hours(spark, out).selectExpr("date_format(hour_start, 'HH') AS hour", "plays", "played_ms", "late_plays")
    return {row[0]: tuple(row[1:]) for row in found.collect()}


def test_corrections_move_plays_between_hours_across_restarts(spark, scratch_dir):
    for rows, expected in zip(DELIVERIES, HOURS, strict=True):
        _land(spark, rows, os.path.join(scratch_dir, "landing"))
        assert _run(spark, scratch_dir) == expected
    assert _run(spark, scratch_dir) == HOURS[-1]


def test_order_and_batches_do_not_matter(spark, scratch_dir):
    for rows in reversed(DELIVERIES):
        _land(spark, rows, os.path.join(scratch_dir, "landing"))
    assert _run(spark, scratch_dir) == HOURS[-1]


def test_a_batch_that_was_stored_but_not_recorded_is_not_counted_twice(spark, scratch_dir):
    for rows in DELIVERIES:
        _land(spark, rows, os.path.join(scratch_dir, "landing"))
        _run(spark, scratch_dir)
    # As after a stop between storing the last batch and recording it.
    commits = os.path.join(scratch_dir, "progress", "commits")
    for name in ("3", ".3.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    assert _run(spark, scratch_dir) == HOURS[-1]
