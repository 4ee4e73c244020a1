"""Monthly closes on hand-worked rows. All plays are made up for the tests."""

import glob
import os
from datetime import datetime, timezone

from encore.plans import listener_reports

SCHEMA = "play_id long, revision int, ended_at timestamp, played_ms long, arrived_at timestamp"


def _at(text):
    return text and datetime.strptime(text, "%Y-%m-%d").replace(tzinfo=timezone.utc)


def _exports(spark, rows):
    return spark.createDataFrame([(p, r, _at(end), ms, _at(arrived)) for p, r, end, ms, arrived in rows], SCHEMA)


ROWS = [
    (1, 1, "2025-01-05", 40_000, "2025-01-06"),
    (1, 1, "2025-01-05", 40_000, "2025-02-06"),  # delivered again
    (2, 1, "2025-01-31", 50_000, "2025-02-01"),  # late
    (3, 2, "2025-02-10", 60_000, "2025-02-11"),
    (3, 1, "2025-01-10", 70_000, "2025-04-01"),  # an older version that came later
    (1, 2, "2025-02-05", 45_000, "2025-04-02"),  # moved to another month
    (2, 2, None, 50_000, "2025-04-03"),
    (4, 1, "2025-03-05", 30_000, "2025-03-05"),  # too short, yet March has a close
    (5, None, "2025-03-05", None, "2025-04-05"),
]

EXPECTED = [
    (2025, 1, 2025, 1, 1, 40_000, 1, 40_000),
    (2025, 2, 2025, 1, 2, 90_000, 1, 50_000),
    (2025, 2, 2025, 2, 1, 60_000, 1, 60_000),
    (2025, 3, 2025, 1, 2, 90_000, 0, 0),
    (2025, 3, 2025, 2, 1, 60_000, 0, 0),
    (2025, 4, 2025, 1, 0, 0, -2, -90_000),
    (2025, 4, 2025, 2, 2, 105_000, 1, 45_000),
]


def _stored(spark, path):
    return sorted(map(tuple, listener_reports.read_closes(spark, path).collect()))


def test_closes_restate_months_and_do_not_depend_on_when_they_run(spark, scratch_dir):
    exports = _exports(spark, ROWS)
    at_once, one_by_one = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    listener_reports.publish_closes(exports, at_once)
    assert _stored(spark, at_once) == EXPECTED
    for month in ("2025-01", "2025-02", "2025-03"):
        listener_reports.publish_closes(exports, one_by_one, month, month)
    earlier = sorted(glob.glob(f"{one_by_one}/close_year=*/close_month=*/*.parquet"))
    assert _stored(spark, one_by_one) == EXPECTED[:5]
    for _ in range(2):
        listener_reports.publish_closes(exports, one_by_one, "2025-04", "2025-04")
        assert _stored(spark, one_by_one) == EXPECTED
    assert set(earlier) <= set(glob.glob(f"{one_by_one}/close_year=*/close_month=*/*.parquet"))


def test_no_rows_publish_nothing(spark, scratch_dir):
    path = os.path.join(scratch_dir, "closes")
    listener_reports.publish_closes(_exports(spark, []), path)
    assert _stored(spark, path) == []
