"""Splitting delivered export lines into the sixteen play columns.

A line is split on commas; a double-quoted field may hold commas, and a doubled
quote inside it stands for one quote. Fields map to the play columns by
position: missing or empty fields are NULL, fields past the sixteenth are
ignored, and a number field that is not an optional minus and digits is NULL.

Splitting uses Spark's CSV expression ``from_csv`` (a streaming tokenizer, linear
in the line length), so it runs inside the JVM with no Python per row. The
tokenizer runs once per line: :func:`with_play_values` parses into one struct
column in a first projection and reads the sixteen values from it in a second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.expressions import col, parse_integer
from encore.schemas import NUMBER_FIELDS, PLAY_COLUMNS, PLAY_FIELDS

BOM = "﻿"

# Tokenizer settings: comma separated, double-quote quoting with doubled quotes
# as the escape, and no trimming of blanks around values.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

_TEXT_LAYOUT = ", ".join(f"{name} string" for name in PLAY_FIELDS)
_TYPE_NAMES = {"IntegerType()": "int", "LongType()": "bigint"}

# A quoted field, with doubled quotes inside, up to the line's end if it is never closed; possessive so long titles cannot
# exhaust the regex engine's stack.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+(?:"|\z)'


def without_trailing_cr(line: str | Column) -> Column:
    """The line minus one trailing carriage return."""
    return F.regexp_replace(col(line), r"\r\z", "")


def without_bom(text: str | Column) -> Column:
    """The text minus a leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(col(text), "^" + BOM, "")


def has_bom(text: str | Column) -> Column:
    return col(text).startswith(BOM)


def line_body(line: str | Column) -> Column:
    """The line without its trailing carriage return and leading byte-order mark."""
    return without_bom(without_trailing_cr(line))


def csv_options(sep: str = ",", quote: str = '"') -> dict[str, str]:
    """Tokenizer settings for a separator and quote character; ``quote=""`` turns
    quoting off, so every separator splits."""
    if not quote:
        return CSV_OPTIONS | {"sep": sep, "quote": "\u0000", "escape": "\u0000"}
    return CSV_OPTIONS | {"sep": sep, "quote": quote, "escape": quote}


def csv_fields(body: str | Column, sep: str = ",", quote: str = '"') -> Column:
    """Struct of the sixteen raw text fields of a line body (empty fields NULL)."""
    return F.from_csv(col(body), _TEXT_LAYOUT, csv_options(sep, quote))


def play_values(fields: str | Column, bom: str | Column | None = None) -> list[Column]:
    """The sixteen play columns, typed, from a :func:`csv_fields` struct column.

    With ``bom`` (a boolean column) a byte-order mark that led the line is put
    back in front of the first field, as delivered.
    """
    s = col(fields)
    out = []
    for name, dtype in PLAY_COLUMNS:
        value = F.nullif(s[name], F.lit(""))
        if name in NUMBER_FIELDS:
            value = parse_integer(value, _TYPE_NAMES[repr(dtype)])
        elif name == PLAY_FIELDS[0] and bom is not None:
            value = F.when(col(bom), F.concat(F.lit(BOM), F.coalesce(value, F.lit("")))).otherwise(value)
        out.append(value.alias(name))
    return out


def with_play_values(
    lines: DataFrame,
    keep: Sequence[str] = (),
    line: str = "line",
    keep_bom: bool = True,
    sep: str = ",",
    quote: str = '"',
) -> DataFrame:
    """``keep`` columns followed by the sixteen typed play values of each line."""
    staged = lines.select(
        *keep,
        csv_fields(line_body(line), sep, quote).alias("_fields"),
        has_bom(line).alias("_bom"),
    )
    values = play_values("_fields", "_bom" if keep_bom else None)
    # The values come out of a one-row generator: Catalyst does not push filters
    # on generator output below it, so a later filter on, say, played_ms cannot
    # copy the tokenizer into the scan's filter and run it once more per line.
    row = F.struct(*[F.col(k) for k in keep], *values)
    return staged.select(F.inline(F.array(row)))


def field_count(body: str | Column) -> Column:
    """Number of fields of a line body: commas outside double-quoted fields, plus one."""
    unquoted = F.regexp_replace(col(body), _QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))
