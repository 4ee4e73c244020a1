"""Data-quality figures over the raw play log and the delivered lines.

Each figure is a single aggregation pass (conditional counts in one ``agg``)
followed, where the result is per column or per field, by an ``unpivot`` of the
one aggregated row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions import delimited
from encore.functions.expressions import (
    SHORT_PLAY_MS,
    day_text,
    end_time_parts,
    round_ratio,
)
from encore.operators.cleaning import raw_rows
from encore.schemas import HEADER_TEXT, NUMBER_FIELDS, PLAY_FIELDS

LATE_AFTER_DAYS = 7


def _kept(min_ms: int = SHORT_PLAY_MS) -> F.Column:
    """Kept by cleaning: a non-NULL, non-header end time and a duration above ``min_ms``."""
    return F.coalesce(
        (F.col("end_time") != F.lit(HEADER_TEXT)) & (F.col("played_ms") > F.lit(min_ms)), F.lit(False)
    )


def missing_value_profile(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or exactly '' for text columns."""
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    counts = df.agg(
        *[
            F.count_if(F.col(c).isNull() | (F.col(c) == "") if c in text else F.col(c).isNull()).alias(c)
            for c in df.columns
        ]
    )
    return counts.unpivot([], df.columns, "column_name", "missing_count")


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Total, distinct and duplicate rows over all columns (NULL equals NULL)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return totals.withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def cleaning_summary(plays: DataFrame, min_ms: int = SHORT_PLAY_MS) -> DataFrame:
    """Raw plays removed and kept by cleaning, with percentages at two decimals.

    Header lines are not plays; a NULL end time or duration counts as removed.
    """
    agg = raw_rows(plays).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(_kept(min_ms)).alias("kept_rows")
    )
    return agg.select(
        "raw_rows",
        (F.col("raw_rows") - F.col("kept_rows")).alias("removed_rows"),
        "kept_rows",
        round_ratio(F.col("raw_rows") - F.col("kept_rows"), "raw_rows", times=100).alias("removed_pct"),
        round_ratio("kept_rows", "raw_rows", times=100).alias("kept_pct"),
    )


def cleaning_loss_by_month(plays: DataFrame, min_ms: int = SHORT_PLAY_MS) -> DataFrame:
    """Raw, kept and removed plays per supplied year and month."""
    agg = (
        raw_rows(plays)
        .groupBy("end_year", "end_month")
        .agg(F.count(F.lit(1)).alias("raw_rows"), F.count_if(_kept(min_ms)).alias("kept_rows"))
    )
    return agg.withColumn("removed_rows", F.col("raw_rows") - F.col("kept_rows"))


def stage_row_lineage(plays: DataFrame, min_ms: int = SHORT_PLAY_MS) -> DataFrame:
    """Row counts from raw log to both summaries, in one scan of the log.

    The two summary grains are grouping sets over the same scan; a flag column
    marks fact rows, so groups formed only by non-fact rows are not counted.
    """
    raw = raw_rows(plays).select(
        _kept(min_ms).alias("kept"),
        (_kept(min_ms) & F.col("end_year").isNotNull()).alias("is_fact"),
        "end_year", "end_month", day_text("end_time").alias("day_text"), "end_day",
        "end_hour_utc", "end_hour_pst", "release_year", "album_type", "album_name", "track_name",
    )
    time_keys = ["end_year", "end_month", "day_text", "end_day", "end_hour_utc", "end_hour_pst"]
    album_keys = ["release_year", "album_type", "album_name", "track_name"]
    columns = ["is_fact", *time_keys, *album_keys]
    grouping_sets = {"all": [], "time": ["is_fact", *time_keys], "album": ["is_fact", *album_keys]}
    # grouping_id(): one bit per column, first column highest, set when the column is not grouped.
    gid = {
        name: sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in keys)
        for name, keys in grouping_sets.items()
    }
    sets = raw.groupingSets(list(grouping_sets.values()), *columns).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if("kept").alias("kept_rows"),
        F.count_if("is_fact").alias("fact_rows"),
    )
    overall = F.col("gid") == F.lit(gid["all"])
    totals = sets.agg(
        F.max(F.when(overall, F.col("rows"))).alias("raw"),
        F.max(F.when(overall, F.col("kept_rows"))).alias("cleaned"),
        F.max(F.when(overall, F.col("fact_rows"))).alias("fact"),
        F.count_if((F.col("gid") == F.lit(gid["time"])) & F.col("is_fact")).alias("dim_time_counts"),
        F.count_if((F.col("gid") == F.lit(gid["album"])) & F.col("is_fact")).alias("dim_albums"),
    )
    stages = ["raw", "cleaned", "fact", "dim_time_counts", "dim_albums"]
    return totals.select(*[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in stages]).unpivot(
        [], stages, "stage", "row_count"
    )


def calendar_field_check(plays: DataFrame) -> DataFrame:
    """Agreement of the supplied calendar columns with the ``MM/dd/yyyy HH:mm`` end time.

    Only rows whose end time is a real time in that exact layout are checked; a
    NULL field counts as a mismatch.
    """
    parts = end_time_parts("end_time")
    checks = {
        "end_year": ("end_year", "year"),
        "end_month": ("end_month", "month"),
        "end_date": ("end_date", "day"),
        "end_hour_utc": ("end_hour_utc", "hour"),
        "end_day": ("end_day", "weekday"),
    }
    # Parse the end time once per row in a projection, then count.
    staged = plays.select(
        parts["valid"].alias("_valid"),
        *[F.col(c) for c, _ in checks.values()],
        *[parts[p].alias(f"_{p}") for _, p in checks.values()],
    )
    valid = F.col("_valid")
    agg = staged.agg(
        F.count_if(valid).alias("checked"),
        *[
            F.count_if(valid & ~F.coalesce(F.col(c) == F.col(f"_{p}"), F.lit(False))).alias(name)
            for name, (c, p) in checks.items()
        ],
    )
    fields = list(checks)
    return agg.unpivot(["checked"], fields, "field", "mismatched_rows").select(
        "field", F.col("checked").alias("checked_rows"), "mismatched_rows"
    )


def fold_title(title: str | F.Column = "track_name") -> F.Column:
    """Title with surrounding white space removed and letters lower-cased."""
    c = F.col(title) if isinstance(title, str) else title
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def title_variant_report(cleaned: DataFrame) -> DataFrame:
    """Folded titles with at least two distinct spellings among kept plays."""
    agg = cleaned.groupBy(fold_title("track_name").alias("folded_title")).agg(
        F.count_distinct("track_name").alias("variant_count"), F.count(F.lit(1)).alias("play_count")
    )
    return agg.where(F.col("variant_count") >= 2)


def skip_rate_by_track(plays: DataFrame, min_ms: int = SHORT_PLAY_MS) -> DataFrame:
    """Per title, the share of its raw plays at or below ``min_ms``."""
    rows = plays.where(
        (F.col("end_time") != F.lit(HEADER_TEXT)) & F.col("played_ms").isNotNull()
    )
    agg = rows.groupBy("track_name").agg(
        F.count(F.lit(1)).alias("total_plays"),
        F.count_if(F.col("played_ms") <= min_ms).alias("skipped_plays"),
    )
    return agg.withColumn(
        "skip_pct", round_ratio("skipped_plays", "total_plays", times=100)
    )


def _first_field(line: str) -> F.Column:
    """Text before the first comma of a line, without a leading byte-order mark."""
    return delimited.without_bom(F.substring_index(F.col(line), ",", 1))


def late_arrival_report(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivered file: data lines and lines that arrived over ``late_after_days`` late.

    A data line starts with an ``MM/dd/yyyy HH:mm`` end time (read as UTC) naming
    a real date and time; the first field is taken as the text before the first
    comma, without a leading byte-order mark.
    """
    staged = lines.select("file_name", "received_at", _first_field("line").alias("_first"))
    play_time = end_time_parts("_first")["utc_time"]
    late = (F.unix_micros(F.col("received_at")) - F.unix_micros(play_time)) > F.lit(
        late_after_days * 86400 * 1_000_000
    )
    return staged.groupBy("file_name").agg(
        F.count_if(play_time.isNotNull()).alias("data_lines"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"),
    )


def tag_lines(lines: DataFrame, min_ms: int = SHORT_PLAY_MS) -> DataFrame:
    """Delivered lines with what is wrong with them.

    Returns ``file_name, line_no, line, kept, reason`` and the sixteen typed play
    values. A line is kept if it becomes a cleaned play. The reason is the first of: 'empty', 'header',
    'field_count' (not exactly 16 fields), 'bad_number' (a number field with text that gives no number),
    'missing_field' (no end time or duration), 'short_play'. A trailing carriage return and a
    leading byte-order mark are ignored for it. A kept line has one of the two reasons about its fields, as
    a warning, or none.
    """
    keys = ["file_name", "line_no", "line"]
    staged = lines.select(*keys, delimited.line_body("line").alias("_body"), delimited.has_bom("line").alias("_bom"))
    parsed = staged.select(
        *keys,
        "_body",
        "_bom",
        delimited.csv_fields("_body").alias("_fields"),
        delimited.field_count("_body").alias("_n"),
    )
    # One-row generators keep the tokenizer and the typed values from being computed again for every column that
    # reads them (see delimited.with_play_values).
    typed = parsed.select("_body", "_fields", "_n", F.inline(F.array(F.struct(*keys, *delimited.play_values("_fields", "_bom")))))
    fields = F.col("_fields")
    bad_number = reduce(Column.__or__, [fields[name].isNotNull() & F.col(name).isNull() for name in NUMBER_FIELDS])
    kept = _kept(min_ms)
    reason = (
        F.when(F.length("_body") == 0, F.lit("empty"))
        .when(~kept & fields["end_time"].eqNullSafe(F.lit(HEADER_TEXT)), F.lit("header"))
        .when(F.col("_n") != len(PLAY_FIELDS), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
        .when(~kept & (fields["end_time"].isNull() | fields["played_ms"].isNull()), F.lit("missing_field"))
        .when(~kept, F.lit("short_play"))
    )
    return typed.select(F.inline(F.array(F.struct(*keys, kept.alias("kept"), reason.alias("reason"), *PLAY_FIELDS))))


def quarantined_lines(lines: DataFrame, min_ms: int = SHORT_PLAY_MS) -> DataFrame:
    """Lines that do not become a cleaned play: ``file_name, line_no, reason, line`` as stored."""
    return tag_lines(lines, min_ms).where(~F.col("kept")).select("file_name", "line_no", "reason", "line")


def late_share_by_play_month(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per year and month of play: data lines, lines that arrived late, and the late share.

    Data lines and lateness are read as in :func:`late_arrival_report`; a month
    with many late lines is one whose reports can still change after it ends.
    """
    staged = lines.select("received_at", _first_field("line").alias("_first"))
    parts = end_time_parts("_first")
    late = (F.unix_micros(F.col("received_at")) - F.unix_micros(parts["utc_time"])) > F.lit(
        late_after_days * 86400 * 1_000_000
    )
    agg = (
        staged.where(parts["utc_time"].isNotNull())
        .groupBy(parts["year"].alias("play_year"), parts["month"].alias("play_month"))
        .agg(F.count(F.lit(1)).alias("data_lines"), F.count_if(late).alias("late_lines"))
    )
    return agg.withColumn("late_pct", round_ratio("late_lines", "data_lines", times=100))
