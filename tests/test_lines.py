"""Jobs over delivered lines against a plain-Python reading of the same lines."""

import csv
import io
from collections import Counter

import pytest

from encore.operators import quality
from encore.plans import loads, pipeline, quality_reports
from encore.sources.tables import read_play_lines, read_table
from tests.helpers import plain_bpm, plain_split, rows_of

_NUMBERS = [1, 2, 3, 5, 6, 10, 13]


def _lines(spark, data_dir):
    return [tuple(r) for r in read_play_lines(spark, data_dir).select("file_name", "line_no", "line").collect()]


def _kept(values):
    return values is not None and values[0] not in (None, "end_time") and values[13] is not None and values[13] > 30000


def plain_reason(line: str):
    """What is wrong with a line: the first fault of its text, or that the play is too short."""
    values = plain_split(line, keep_bom=False)
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    if line == "":
        return "empty"
    fields = next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True))
    if fields[0] == "end_time":
        return "header"
    if len(fields) != 16:
        return "field_count"
    if any(fields[i] != "" and values[i] is None for i in _NUMBERS):
        return "bad_number"
    if fields[0] == "" or fields[13] == "":
        return "missing_field"
    return "short_play"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_scan_play_log(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = Counter()
    for file_name, line_no, line in _lines(spark, data_dir):
        values = plain_split(line)
        if values is not None:
            expected[(file_name, line_no, *values)] += 1
    assert rows_of(quality_reports.scan_play_log(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_play_log_writes_and_reads_back(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = Counter()
    for _, _, line in _lines(spark, data_dir):
        values = plain_split(line)
        if _kept(values):
            expected[(*values, plain_bpm(values[8]))] += 1
    assert rows_of(pipeline.clean_play_log_job(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quarantine_reasons(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = Counter()
    for file_name, line_no, line in _lines(spark, data_dir):
        if not _kept(plain_split(line)):
            expected[(file_name, line_no, plain_reason(line), line)] += 1
    assert rows_of(quality.quarantined_lines(read_play_lines(spark, data_dir))) == expected


# Made-up lines around the rules: what each is set aside for, or the warning that its play carries.
PLAY = "04/07/2025 10:05,2025,4,7,Monday,10,2,A,T,First,2020,KR,Single,{},,"
SORTED_LINES = [
    (PLAY.format(40000), "cleaned", None),
    (PLAY.format(40000) + ",extra", "cleaned", "field_count"),
    (PLAY.format(40000).rstrip(","), "cleaned", "field_count"),
    (PLAY.format(40000).replace("2020", "unknown"), "cleaned", "bad_number"),
    (PLAY.format(40000).replace("2020", "99999999999"), "cleaned", "bad_number"),
    ("﻿" + PLAY.format(40000)[16:], "cleaned", None),
    (PLAY.format(40000)[16:], "quarantined", "missing_field"),
    (PLAY.format("9" * 25), "quarantined", "bad_number"),
    (PLAY.format("1.5"), "quarantined", "bad_number"),
    (PLAY.format(""), "quarantined", "missing_field"),
    (PLAY.format(30000) + "\r", "quarantined", "short_play"),
    (PLAY.format(-40000), "quarantined", "short_play"),
    (PLAY.format(30000) + ",extra", "quarantined", "field_count"),
    ("﻿end_time,end_year", "quarantined", "header"),
    ("﻿", "quarantined", "empty"),
    ("\r", "quarantined", "empty"),
    ("", "quarantined", "empty"),
]


def test_quarantine_sorts_lines_and_lists_warnings(spark, scratch_dir):
    layout = pipeline.Layout(scratch_dir)
    rows = [("f", i, line) for i, (line, _, _) in enumerate(SORTED_LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    quarantined = {row.line_no: row.reason for row in pipeline.quarantine_lines(spark, lines, layout).collect()}
    assert quarantined == {i: reason for i, (_, outcome, reason) in enumerate(SORTED_LINES) if outcome == "quarantined"}
    assert {row.line_no for row in pipeline.accepted_lines(spark, layout).collect()} == set(range(len(rows))) - set(quarantined)
    warnings = {row.line_no: row.warning for row in pipeline.line_warnings(spark, layout).collect()}
    assert warnings == {i: reason for i, (_, outcome, reason) in enumerate(SORTED_LINES) if outcome == "cleaned" and reason}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_resume_after_stop_loads_uncommitted_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ledger = read_table(spark, data_dir, "loaded_files").collect()
    committed = {r.file_name for r in ledger if r.status == "committed"}
    expected = Counter()
    for file_name, line_no, line in _lines(spark, data_dir):
        values = plain_split(line)
        if file_name not in committed and _kept(values):
            expected[(file_name, line_no, *values, plain_bpm(values[8]))] += 1
    assert rows_of(loads.resume_after_stop_job(spark, data_dir)) == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_end_to_end_status_matches_line_totals(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    totals = Counter()
    for _, _, line in _lines(spark, data_dir):
        values = plain_split(line)
        if _kept(values) and values[1] is not None:
            totals[(values[1], values[2])] += values[13]
    got = {(r.year, r.month): r for r in pipeline.end_to_end_run_job(spark, data_dir).collect()}
    assert set(got) == set(totals)
    for key, ms in totals.items():
        row = got[key]
        assert (row.detail_ms, row.snapshot_ms, row.diff_ms, row.status) == (ms, ms, 0, "match")
