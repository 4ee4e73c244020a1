"""Building blocks for the plain-SQL statements of the jobs' results.

The statements (constants named ``*_SQL`` beside each job) state what a job
returns in portable SQL over the delivered tables, registered as views under
their names. They are written for DuckDB and serve as an independent check of
the Spark jobs; they are not used to run them.
"""

from __future__ import annotations


def ratio(num: str, den: str, scale: int = 2, times: int = 1) -> str:
    """SQL for ``times * num / den`` rounded half up to ``scale`` decimals, exactly,
    for non-negative integer operands; NULL when ``den`` is zero."""
    unit = 10**scale
    return (
        f"((({2 * times * unit})::HUGEINT * ({num}) + ({den})) // NULLIF(2 * ({den})::HUGEINT, 0))::DOUBLE"
        f" / {unit}"
    )


BPM = "((length(track_name) * 3) % 60 + 80)::INTEGER"

KEPT = "end_time IS NOT NULL AND end_time <> 'end_time' AND played_ms > 30000"

FACT_COLUMNS = (
    "end_time, end_day, end_hour_utc, end_hour_pst, artist_name, track_name, album_name, release_year, "
    "release_country, album_type, played_ms, played_min, played_h"
)

# Fact rows of the play log: cleaned, dated, with the tempo stand-in and the partition values.
FACT_CTE = f"""WITH fact AS (
    SELECT {FACT_COLUMNS}, {BPM} AS bpm, end_year AS year, end_month AS month, end_date
    FROM plays
    WHERE {KEPT} AND end_year IS NOT NULL
)
"""

WEEKDAY_ORDER = (
    "CASE {c} WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3 WHEN 'Thursday' THEN 4 "
    "WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 ELSE CASE WHEN {c} IS NULL THEN 9 "
    "ELSE 8 END END"
)

ZONE = (
    "CASE WHEN played_ms < 10000 THEN '0-10s (Bounce)' WHEN played_ms < 30000 THEN '10-30s (Intro Filter)' "
    "WHEN played_ms < 120000 THEN '30s-2m (Dropout)' ELSE '2m+ (Conversion)' END"
)

_INT_FIELD = "CASE WHEN regexp_full_match(fs[{i}], '-?[0-9]+') THEN TRY_CAST(fs[{i}] AS {t}) END AS {name}"
_TEXT_FIELD = "NULLIF(fs[{i}], '') AS {name}"
_LINE_FIELDS = [
    ("end_time", None), ("end_year", "INTEGER"), ("end_month", "INTEGER"), ("end_date", "INTEGER"),
    ("end_day", None), ("end_hour_utc", "INTEGER"), ("end_hour_pst", "INTEGER"), ("artist_name", None),
    ("track_name", None), ("album_name", None), ("release_year", "INTEGER"), ("release_country", None),
    ("album_type", None), ("played_ms", "BIGINT"), ("played_min", None), ("played_h", None),
]


def _line_value(i: int, name: str, sql_type: str | None) -> str:
    if name == "end_time":
        return "CASE WHEN bom THEN chr(65279) || coalesce(NULLIF(fs[1], ''), '') ELSE NULLIF(fs[1], '') END AS end_time"
    if sql_type:
        return _INT_FIELD.format(i=i, t=sql_type, name=name)
    return _TEXT_FIELD.format(i=i, name=name)


# Fields of a line body: a quoted field (doubled quotes inside), a quoted field
# left open until the end of the line, or a run of non-commas; chr(1) marks the
# end of the line, so the last field needs no trailing comma.
SPLIT_FIELDS = (
    "regexp_extract_all({body} || chr(1), "
    "'(\"(?:[^\"\\x01]|\"\")*\"|\"(?:[^\"\\x01]|\"\")*|[^,\\x01]*)[,\\x01]', 1)"
)
UNQUOTE = (
    "lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '\"') AND ends_with(x, '\"') "
    "THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') "
    "WHEN starts_with(x, '\"') THEN replace(substr(x, 2), '\"\"', '\"') ELSE x END"
)

# Delivered lines split into fields: one trailing CR dropped, a leading BOM set
# aside, then every field taken as a quoted field (doubled quotes inside) or a
# run of non-commas, each followed by a comma.
LINE_FIELDS_CTE = """WITH l0 AS (
    SELECT file_name, line_no, received_at, regexp_replace(line, '\\r$', '') AS body0 FROM play_lines
), l1 AS (
    SELECT *, starts_with(body0, chr(65279)) AS bom,
        CASE WHEN starts_with(body0, chr(65279)) THEN substr(body0, 2) ELSE body0 END AS body
    FROM l0 WHERE length(body0) > 0
), l2 AS (
    SELECT *, """ + "list_transform(" + SPLIT_FIELDS.format(body="body") + ", " + UNQUOTE + ") AS fs" + """
    FROM l1
), parsed AS (
    SELECT file_name, line_no, received_at, """ + ",\n        ".join(
    _line_value(i + 1, name, t) for i, (name, t) in enumerate(_LINE_FIELDS)
) + """
    FROM l2
)
"""
