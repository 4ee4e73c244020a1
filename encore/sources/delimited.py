"""Delimited text at the edges: delivered exports in, cleaned log out and back.

Inside the pipeline data stays columnar; text is parsed once on the way in and
written once when the cleaned log must be handed over as files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import delimited
from encore.schemas import CLEANED_SCHEMA

# Writer and reader settings that keep values exact through a round trip:
# doubled quotes, no trimming, no header.
ROUNDTRIP_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_play_lines(
    lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no"), sep: str = ",", quote: str = '"'
) -> DataFrame:
    """One typed play row per non-empty line, after the ``keep`` columns it has.

    Header lines give rows like any other (``end_time`` = 'end_time', numbers
    NULL); a byte-order mark stays part of the first field. Lines that are empty
    once a trailing carriage return is removed give no row. ``quote=""`` splits
    on every separator, quoted or not.
    """
    keys = [c for c in keep if c in lines.columns]
    non_empty = lines.where(F.length(delimited.without_trailing_cr("line")) > 0)
    return delimited.with_play_values(non_empty, keep=keys, sep=sep, quote=quote)


def read_play_log(spark: SparkSession, path: str, sep: str = ",", quote: str = '"') -> DataFrame:
    """Delivered export files under ``path`` (recursively) as typed play rows.

    Files are read as lines and split with the same rules as
    :func:`parse_play_lines`, so files and line tables give identical rows.
    """
    return parse_play_lines(read_lines(spark, path), sep=sep, quote=quote).drop("file_name")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the delivered files under ``path`` (recursively): ``file_name, line``.

    Only a line feed ends a line.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))


def without_line_breaks(text: Column) -> Column:
    """The text on one line: escapes for backslashes and line breaks."""
    for char, escape in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(char), F.lit(escape))
    return text


def with_line_breaks(text: Column) -> Column:
    """Undo :func:`without_line_breaks`, pair by pair from the left."""
    pieces = F.split(text, r"\\\\", -1)
    breaks = F.transform(
        pieces, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    )
    return F.when(text.contains("\\"), F.array_join(breaks, "\\")).otherwise(text)


def _texts(rows: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with every text column changed."""
    return rows.select([change(F.col(n)).alias(n) if t == "string" else F.col(n) for n, t in rows.dtypes])


def write_cleaned(cleaned: DataFrame, path: str, sep: str = ",") -> None:
    """Write the seventeen cleaned columns as headerless comma-separated files.

    Replaces earlier output at ``path``. Values keep leading and trailing
    blanks; fields with commas or quotes are quoted with doubled quotes. Line
    breaks and backslashes in values are written as ``\\n``, ``\\r`` and ``\\\\``, so
    every row is one line and files can be split.
    """
    options = ROUNDTRIP_OPTIONS | {"sep": sep}
    _texts(cleaned.select(*CLEANED_SCHEMA.fieldNames()), without_line_breaks).write.mode("overwrite").options(**options).csv(path)


def read_staging(spark: SparkSession, path: str, skip_header: bool = False, sep: str = ",") -> DataFrame:
    """The cleaned files under ``path``, subfolders included, as the typed staging table.

    Undoes the escapes of :func:`write_cleaned`. Read by position with the declared seventeen-column layout; empty text
    comes back NULL. ``skip_header`` drops the first line of every file, for
    exports that carry one.
    """
    reader = (
        spark.read.schema(CLEANED_SCHEMA)
        .options(**ROUNDTRIP_OPTIONS)
        .option("sep", sep)
        .option("header", "true" if skip_header else "false")
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
    )
    return _texts(reader.csv(path), with_line_breaks)

