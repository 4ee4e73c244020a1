"""Titles that share sessions, on hand-worked rows. All plays are made up for the tests."""

from datetime import datetime, timedelta, timezone

import pytest

from encore.operators import playlists

SCHEMA = "play_id long, revision int, listener_id long, ended_at timestamp, track_name string, played_ms long"
START = datetime(2025, 1, 31, 22, 0, tzinfo=timezone.utc)


def _exports(spark, rows):
    """(listener, minutes after the start, title) for plays of a minute each."""
    full = [(number, 1, who, START + timedelta(minutes=at), title, 60_000) for number, (who, at, title) in enumerate(rows)]
    return spark.createDataFrame(full + full[:1], SCHEMA)


def test_pairs_count_sessions_once_and_compare_with_chance(spark):
    exports = _exports(
        spark,
        [
            (1, 0, "b"), (1, 2, "a"), (1, 4, "b"), (1, 6, None),
            (1, 300, "a"),
            (2, 110, "a"), (2, 125, "😀"), (2, 140, "￿"),  # over midnight
            (3, 0, "b"), (3, 5, "A"), (3, 30, "a"),
            (4, 0, None),
        ],
    )
    found = {(row.track_a, row.track_b): (row.sessions_together, round(row.lift, 9)) for row in playlists.titles_together(exports).collect()}
    # Five sessions; "a" is in four, "b" in two, the others in one.
    assert found == {
        ("a", "b"): (2, 1.25),
        ("A", "a"): (1, 1.25),
        ("A", "b"): (1, 2.5),
        ("a", "￿"): (1, 1.25),
        ("a", "😀"): (1, 1.25),
        ("￿", "😀"): (1, 5.0),
    }


@pytest.mark.parametrize("rows", [[], [(1, 0, "a")], [(1, 0, None), (2, 0, None)]])
def test_no_two_titles_give_no_pairs(spark, rows):
    plays = _exports(spark, rows) if rows else spark.createDataFrame([], SCHEMA)
    assert playlists.titles_together(plays).collect() == []
