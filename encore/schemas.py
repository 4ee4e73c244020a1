"""Column layouts of the play log, the cleaned log and the fact table.

The raw export is positional: sixteen columns in a fixed order, typed on read
and never inferred. Cleaning appends one column (``bpm``). The fact table drops
``end_date`` and moves the calendar year and month last, as partition values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export columns in file order, with their declared types.
PLAY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("end_time", T.StringType()),
    ("end_year", T.IntegerType()),
    ("end_month", T.IntegerType()),
    ("end_date", T.IntegerType()),
    ("end_day", T.StringType()),
    ("end_hour_utc", T.IntegerType()),
    ("end_hour_pst", T.IntegerType()),
    ("artist_name", T.StringType()),
    ("track_name", T.StringType()),
    ("album_name", T.StringType()),
    ("release_year", T.IntegerType()),
    ("release_country", T.StringType()),
    ("album_type", T.StringType()),
    ("played_ms", T.LongType()),
    ("played_min", T.StringType()),
    ("played_h", T.StringType()),
]

PLAY_FIELDS: list[str] = [name for name, _ in PLAY_COLUMNS]
TEXT_FIELDS: list[str] = [n for n, t in PLAY_COLUMNS if isinstance(t, T.StringType)]
NUMBER_FIELDS: list[str] = [n for n, t in PLAY_COLUMNS if not isinstance(t, T.StringType)]

PLAY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PLAY_COLUMNS])

CLEANED_COLUMNS = PLAY_COLUMNS + [("bpm", T.IntegerType())]
CLEANED_FIELDS: list[str] = [name for name, _ in CLEANED_COLUMNS]
CLEANED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CLEANED_COLUMNS])

# Fact columns: the cleaned columns without the calendar parts, then the partitions.
FACT_DATA_FIELDS: list[str] = [
    "end_time", "end_day", "end_hour_utc", "end_hour_pst", "artist_name",
    "track_name", "album_name", "release_year", "release_country", "album_type",
    "played_ms", "played_min", "played_h", "bpm",
]
FACT_PARTITIONS: list[str] = ["year", "month"]
FACT_FIELDS: list[str] = FACT_DATA_FIELDS + FACT_PARTITIONS

_TYPES = dict(CLEANED_COLUMNS) | {"year": T.IntegerType(), "month": T.IntegerType()}
FACT_SCHEMA = T.StructType([T.StructField(n, _TYPES[n], True) for n in FACT_FIELDS])

# Header text of the first column; a row carrying it is a header line read as data.
HEADER_TEXT = "end_time"
