"""Scalar column expressions of the listening log.

Every function takes and returns a ``Column`` built from ``pyspark.sql.functions``,
so the work stays inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.schemas import HEADER_TEXT

# Full English weekday names, in listening-week order (Monday first).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Duration zone labels, shortest first, and the upper bounds (exclusive, in ms)
# of all zones but the last.
ZONE_LABELS = ["0-10s (Bounce)", "10-30s (Intro Filter)", "30s-2m (Dropout)", "2m+ (Conversion)"]
ZONE_EDGES = (10000, 30000, 120000)

# A play counts as a skip at or below this many milliseconds.
SHORT_PLAY_MS = 30000
# A play at or above this many milliseconds counts as a full listen.
FULL_PLAY_MS = 180000
# Display label of the assumed song length in the per-track summary.
SONG_LENGTH_LABEL = "3:30"

MS_PER_MINUTE = 60000
MS_PER_HOUR = 3600000

_INTEGER_TEXT = r"^-?[0-9]+\z"
_END_TIME_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header_row(end_time: str | Column = "end_time") -> Column:
    """True for a header line read as data; NULL-safe, so NULL gives False."""
    return col(end_time).eqNullSafe(F.lit(HEADER_TEXT))


def pseudo_bpm(title: str | Column = "track_name") -> Column:
    """Tempo stand-in from the title length in code points: (len * 3) % 60 + 80.

    NULL for a NULL title. Ranges over 20 values from 80 to 137.
    """
    return ((F.length(col(title)) * 3) % 60 + 80).cast("int")


def day_text(end_time: str | Column = "end_time") -> Column:
    """The two characters at positions 4-5 of the end time (the day in MM/dd/...)."""
    return F.substring(col(end_time), 4, 2)


def day_number(text: str | Column) -> Column:
    """Integer of a two-digit day text, NULL unless both characters are digits."""
    c = col(text)
    return F.when(c.rlike(r"^[0-9]{2}$"), c.cast("int"))


def day_from_end_time(end_time: str | Column = "end_time") -> Column:
    return day_number(day_text(end_time))


def parse_integer(text: str | Column, type_name: str = "int") -> Column:
    """Typed integer of a text field: an optional minus and digits, else NULL.

    Blanks, signs other than a leading minus, decimals and out-of-range values
    give NULL instead of failing the job.
    """
    c = col(text)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast(type_name))


def round_ratio(num: str | Column, den: str | Column, scale: int = 2, times: int = 1) -> Column:
    """``times * num / den`` rounded half away from zero to ``scale`` decimals.

    Exact for integer inputs: the quotient is formed with integer division on
    38-digit decimals, so no floating-point error can move a value across a
    rounding boundary. A zero or NULL denominator gives NULL.
    """
    n = col(num).cast("decimal(38,0)") * F.lit(times * 10 ** scale).cast("decimal(38,0)")
    d = F.nullif(col(den).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed.cast("double") / F.lit(float(10 ** scale))).alias("round_ratio")


def ms_to_minutes(ms: str | Column) -> Column:
    return col(ms) / F.lit(float(MS_PER_MINUTE))


def ms_to_hours(ms: str | Column) -> Column:
    return col(ms) / F.lit(float(MS_PER_HOUR))


def capped_ms(ms: str | Column = "played_ms", full_ms: int = FULL_PLAY_MS) -> Column:
    """Played time capped at the assumed song length; NULL stays NULL."""
    c = col(ms)
    return F.when(c >= full_ms, F.lit(full_ms).cast("long")).otherwise(c)


def completion_pct(ms: str | Column = "played_ms", full_ms: int = FULL_PLAY_MS) -> Column:
    """Per-play completion: 100 at or above ``full_ms``, else ``ms / full_ms * 100``."""
    c = col(ms)
    return F.when(c >= full_ms, F.lit(100.0)).otherwise(c / F.lit(float(full_ms)) * 100.0)


def duration_zone(
    ms: str | Column = "played_ms",
    edges: Sequence[int] = ZONE_EDGES,
    labels: Sequence[str] = ZONE_LABELS,
) -> Column:
    """Zone label by played time: each edge is the exclusive upper bound of a zone.

    Anything not below the last edge, NULL included, falls in the last zone.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("duration_zone needs one more label than edges")
    c = col(ms)
    expr = F.when(c < edges[0], F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def zone_ordinal(zone: str | Column = "duration_zone", labels: Sequence[str] = ZONE_LABELS) -> Column:
    return F.array_position(F.array(*[F.lit(x) for x in labels]), col(zone))


def weekday_sort_key(day: str | Column = "end_day") -> Column:
    """Monday..Sunday as 1..7, any other label 8, NULL 9."""
    c = col(day)
    pos = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), c)
    return F.when(c.isNull(), F.lit(9)).when(pos == 0, F.lit(8)).otherwise(pos)


def end_time_parts(text: str | Column) -> dict[str, Column]:
    """Calendar parts of an ``MM/dd/yyyy HH:mm`` text; all NULL unless it is a real time.

    The layout must match exactly (two-digit month, day, hour and minute, a
    four-digit year); invalid dates such as February 30 give NULL.
    """
    c = col(text)
    shaped = c.rlike(_END_TIME_TEXT)

    def part(pos: int, length: int) -> Column:
        return F.when(shaped, F.substring(c, pos, length).cast("int"))

    year, month, day, hour, minute = part(7, 4), part(1, 2), part(4, 2), part(12, 2), part(15, 2)
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    valid = local.isNotNull()
    return {
        "valid": valid,
        "year": F.when(valid, year),
        "month": F.when(valid, month),
        "day": F.when(valid, day),
        "hour": F.when(valid, hour),
        "local_time": local,
        "utc_time": F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC")),
        "weekday": F.when(
            valid,
            F.element_at(
                F.array(*[F.lit(d) for d in ["Sunday"] + WEEKDAYS[:-1]]),
                F.dayofweek(local),
            ),
        ),
    }
