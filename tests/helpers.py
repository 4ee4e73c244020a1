"""Helpers shared by the tests: building play frames and comparing results."""

from __future__ import annotations

import csv
import glob
import io
import math
import os
import re
from collections import Counter

import duckdb

from encore.schemas import NUMBER_FIELDS, PLAY_FIELDS, PLAY_SCHEMA

# The golden play log: made up for the tests, covering the 30 s, 2 min and 3 min
# thresholds, NULLs, a quoted comma, a duplicate, rounding ties and non-ASCII titles.
GOLDEN_CSV = """end_time,end_year,end_month,end_date,end_day,end_hour_utc,end_hour_pst,artist_name,track_name,album_name,release_year,release_country,album_type,played_ms,played_min,played_h
04/07/2025 10:05,2025,4,7,Monday,10,2,Artist A,Alpha,First,2020,KR,Mini Album,180000,3.00,0.05
04/07/2025 10:40,2025,4,7,Monday,10,2,Artist A,Alpha,First,2020,KR,Mini Album,90000,1.50,0.03
04/08/2025 23:10,2025,4,8,Tuesday,23,15,Artist A,Alpha,Best Of,2023,JP,Compilation,240000,4.00,0.07
04/08/2025 23:15,2025,4,8,Tuesday,23,15,Artist A,Beta,First,2020,KR,Mini Album,30000,0.50,0.01
06/01/2025 00:01,2025,6,1,Sunday,0,16,Artist A,Beta,First,2020,KR,Mini Album,30001,0.50,0.01
06/01/2025 01:30,2025,6,1,Sunday,1,17,Artist A,Twenty Chars Exactly,Second,2023,KR,Studio Album,60300,1.01,0.02
04/06/2026 09:00,2026,4,6,Monday,9,1,Artist A,소리,Second,2023,KR,Studio Album,120000,2.00,0.03
04/06/2026 09:05,2026,4,6,Monday,9,1,Artist A,Go😀,Loose,,,Single,119999,2.00,0.03
04/07/2025 10:05,2025,4,7,Monday,10,2,Artist A,Alpha,First,2020,KR,Mini Album,180000,3.00,0.05
04/06/2026 09:10,,4,6,Monday,9,1,Artist A,Alpha,First,2020,KR,Mini Album,200000,3.33,0.06
04/06/2026 09:15,2026,4,6,Monday,9,1,Artist A,Alpha,First,2020,KR,Mini Album,n/a,,
04/06/2026 09:20,2026,4,6,Monday,9,1,Artist A,"Hello, World",Second,2023,KR,Studio Album,150000,2.50,0.04
"""

_INTEGER = re.compile(r"-?[0-9]+")


def plain_split(line: str | None, keep_bom: bool = True) -> list | None:
    """Plain-Python split of one delivered line into 16 typed values (None for no row)."""
    if line is None:
        return None
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return None
    bom = line.startswith("﻿")
    body = line[1:] if bom else line
    fields = next(csv.reader(io.StringIO(body), quotechar='"', doublequote=True)) if body else [""]
    fields = (fields + [""] * 16)[:16]
    values = []
    for name, text in zip(PLAY_FIELDS, fields):
        text = text if text != "" else None
        if name in NUMBER_FIELDS:
            if text is None or not _INTEGER.fullmatch(text):
                values.append(None)
                continue
            number = int(text)
            limit = 2**63 if name == "played_ms" else 2**31
            values.append(number if -limit <= number < limit else None)
        else:
            values.append(text)
    if bom and keep_bom:
        values[0] = "﻿" + (values[0] or "")
    return values


def plain_bpm(title: str | None) -> int | None:
    return None if title is None else (len(title) * 3) % 60 + 80


def golden_plays(spark):
    """The golden play log as a typed DataFrame, parsed by the plain-Python reader."""
    rows = [tuple(plain_split(line)) for line in GOLDEN_CSV.strip("\n").split("\n")[1:]]
    return spark.createDataFrame(rows, PLAY_SCHEMA)


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, Counter(tuple(norm(v) for v in row) for row in result.fetchall())
