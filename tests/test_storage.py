"""Writes, round trips, partition overwrites, reruns and resumed loads."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.operators import cleaning
from encore.plans import loads, pipeline
from encore.schemas import CLEANED_SCHEMA, FACT_FIELDS
from encore.sources import delimited, warehouse
from tests.helpers import GOLDEN_CSV, golden_plays, rows_of


def _lines_frame(spark, text: str, file_name: str = "incoming/2026/04/07/plays_000_00000.csv"):
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.strip("\n").split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_cleaned_roundtrip_keeps_awkward_text(spark, scratch_dir):
    # Made-up values chosen to stress the delimited format.
    awkward = [
        " lead", "trail ", 'say "hi"', "a,b", '"quoted, all"', "",
        "소리 😀", "back\\slash", "   ", None,
    ]
    base = ("04/07/2025 10:05", 2025, 4, 7, "Monday", 10, 2, "Artist A")
    rows = [base + (t, "Album", 2020, "KR", "Single", 200000, "3.33", "0.06", 95) for t in awkward]
    df = spark.createDataFrame(rows, CLEANED_SCHEMA)
    root = os.path.join(scratch_dir, "processed")
    delimited.write_cleaned(df.limit(5), os.path.join(root, "part_a"))
    delimited.write_cleaned(df.subtract(df.limit(5)), os.path.join(root, "nested", "part_b"))
    back = delimited.read_staging(spark, root)
    expected = Counter(tuple(None if v == "" else v for v in r) for r in rows)
    assert rows_of(back) == expected


def test_staging_header_option_drops_a_row_per_file(spark, scratch_dir):
    df = golden_plays(spark).transform(cleaning.clean_plays)
    path = os.path.join(scratch_dir, "processed")
    delimited.write_cleaned(df.coalesce(1), path)
    assert delimited.read_staging(spark, path).count() == 10
    assert delimited.read_staging(spark, path, skip_header=True).count() == 9


def test_overwrite_partitions_keeps_untouched_months(spark, scratch_dir):
    fact = cleaning.fact_from_plays(golden_plays(spark))
    path = os.path.join(scratch_dir, "fact")
    warehouse.write_fact(fact, path)
    june = fact.where(F.col("month") == 6).withColumn("played_ms", F.lit(99999).cast("long"))
    warehouse.overwrite_partitions(june, path)
    stored = warehouse.read_fact(spark, path).select(*FACT_FIELDS)
    by_month = {(r.year, r.month): r.n for r in stored.groupBy("year", "month").agg(F.count("*").alias("n")).collect()}
    assert by_month == {(2025, 4): 4, (2025, 6): 2, (2026, 4): 3}
    assert {r.played_ms for r in stored.where(F.col("month") == 6).collect()} == {99999}


def test_null_month_is_its_own_partition(spark, scratch_dir):
    fact = cleaning.fact_from_plays(golden_plays(spark))
    path = os.path.join(scratch_dir, "fact")
    undated_month = fact.limit(1).withColumn("month", F.lit(None).cast("int"))
    warehouse.write_fact(fact.unionByName(undated_month), path)
    loads.incremental_month_load(undated_month.withColumn("played_ms", F.lit(77777).cast("long")), path)
    stored = warehouse.read_fact(spark, path)
    assert stored.count() == 10
    assert [r.played_ms for r in stored.where(F.col("month").isNull()).collect()] == [77777]


def test_month_filter_prunes_partitions(spark, scratch_dir):
    fact = cleaning.fact_from_plays(golden_plays(spark))
    path = os.path.join(scratch_dir, "fact")
    warehouse.write_fact(fact, path)
    pruned = warehouse.read_fact(spark, path).where(F.col("month") == 6)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert pruned.count() == 2


def test_pipeline_rerun_drops_missing_months(spark, scratch_dir):
    layout = pipeline.Layout(scratch_dir, db="rerun_check")
    lines = _lines_frame(spark, GOLDEN_CSV)
    status = pipeline.run_pipeline(spark, lines, layout)
    assert {r.status for r in status.collect()} == {"match"}
    assert {(r.year, r.month) for r in status.collect()} == {(2025, 4), (2025, 6), (2026, 4)}
    without_june = _lines_frame(spark, "\n".join(l for l in GOLDEN_CSV.split("\n") if not l.startswith("06/")))
    pipeline.run_pipeline(spark, without_june, layout)
    fact = spark.read.parquet(layout.table_path(pipeline.FACT_TABLE))
    assert fact.where(F.col("month") == 6).count() == 0
    tc = spark.read.parquet(layout.table_path(pipeline.TIME_COUNTS_TABLE))
    assert tc.where(F.col("end_month") == 6).count() == 0
    monthly = spark.read.parquet(os.path.join(layout.reports, "monthly_volume"))
    assert sorted(r.month for r in monthly.collect()) == [4]
    assert spark.table("rerun_check.fact_streams_detail").count() == 7
    assert len(os.listdir(layout.reports)) == 8


def test_cleaning_drops_header_anywhere(spark):
    text = GOLDEN_CSV + GOLDEN_CSV.split("\n")[0] + "\n"
    lines = _lines_frame(spark, text)
    assert pipeline.clean_lines(lines).count() == 10


def test_reset_requires_plain_name(spark, scratch_dir):
    with pytest.raises(ValueError):
        warehouse.reset_warehouse(spark, "x; DROP", scratch_dir)


def test_plain_split_loses_the_quoted_comma_row(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    with open(os.path.join(folder, "plays.csv"), "w", encoding="utf-8") as out:
        out.write(GOLDEN_CSV)
    quoted = cleaning.clean_plays(delimited.read_play_log(spark, folder))
    plain = cleaning.clean_plays(delimited.read_play_log(spark, folder, quote=""))
    assert (quoted.count(), plain.count()) == (10, 9)
    assert plain.where(F.col("track_name").startswith('"Hello')).count() == 0


def test_other_separator_round_trips(spark, scratch_dir):
    df = golden_plays(spark).transform(cleaning.clean_plays)
    path = os.path.join(scratch_dir, "processed")
    delimited.write_cleaned(df, path, sep="|")
    assert rows_of(delimited.read_staging(spark, path, sep="|")) == rows_of(
        df.na.replace("", None)
    )


def test_pipeline_on_header_only_input(spark, scratch_dir):
    layout = pipeline.Layout(scratch_dir, db="header_only_check")
    lines = _lines_frame(spark, GOLDEN_CSV.split("\n")[0])
    status = pipeline.run_pipeline(spark, lines, layout)
    assert status.count() == 0
    counts = {r.table_verification: r.total_records for r in pipeline.build_warehouse(
        spark, delimited.read_staging(spark, layout.processed), layout
    ).collect()}
    assert counts == {"dim_albums": 0, "dim_time_counts": 0}
    assert spark.read.parquet(os.path.join(layout.reports, "top_tracks")).count() == 0


def test_pipeline_stops_when_a_month_loses_time(spark, scratch_dir, monkeypatch):
    from encore.operators import summaries

    layout = pipeline.Layout(scratch_dir, db="loss_check")
    real = summaries.time_counts

    def losing_june(fact):
        return real(fact).where(~((F.col("end_year") == 2025) & (F.col("end_month") == 6)))

    monkeypatch.setattr(summaries, "time_counts", losing_june)
    with pytest.raises(pipeline.ReconciliationError, match="1 month"):
        pipeline.run_pipeline(spark, _lines_frame(spark, GOLDEN_CSV), layout)
    assert not os.path.exists(layout.reports)


def test_pipeline_from_delivered_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "incoming", "2026", "04", "07")
    os.makedirs(folder)
    with open(os.path.join(folder, "plays_000_00000.csv"), "w", encoding="utf-8") as out:
        out.write(GOLDEN_CSV.replace("\n", "\r\n"))
    layout = pipeline.Layout(os.path.join(scratch_dir, "warehouse"), db="from_files_check")
    status = pipeline.run_pipeline_from_files(spark, os.path.join(scratch_dir, "incoming"), layout)
    assert {(r.year, r.month, r.status) for r in status.collect()} == {
        (2025, 4, "match"), (2025, 6, "match"), (2026, 4, "match")
    }
    assert spark.table("from_files_check.fact_streams_detail").count() == 9


def test_line_breaks_survive_the_cleaned_files(spark, scratch_dir):
    """Made-up titles with every mix of line breaks and backslashes."""
    titles = ["a\nb", "a\rb", "a\\nb", "\\\n\\", "\\\\r", 'q"\n,"', "plain"]
    rows = [{"end_time": "04/01/2025 10:00", "track_name": title, "played_ms": 40000} for title in titles]
    delimited.write_cleaned(spark.createDataFrame(rows, CLEANED_SCHEMA), scratch_dir)
    assert sorted(r.track_name for r in delimited.read_staging(spark, scratch_dir).collect()) == sorted(titles)


def test_tempo_repair_rewrites_only_stale_months(spark, scratch_dir):
    path = f"{scratch_dir}/fact"
    fact = cleaning.fact_from_plays(golden_plays(spark)).withColumn("year", F.lit(2025)).withColumn("month", F.lit(5))
    stale = fact.withColumn("month", F.lit(None).cast("int")).withColumn("bpm", F.lit(1))
    warehouse.write_fact(fact.union(stale), path)
    files = lambda: set(spark.read.parquet(path).inputFiles())
    before = files()
    assert loads.repair_stored_tempo(spark, path).agg(F.sum("repaired_streams")).first()[0] == stale.count()
    after = files()
    assert {f for f in before if "month=5" in f} == {f for f in after if "month=5" in f}
    assert loads.repair_stored_tempo(spark, path).agg(F.sum("repaired_streams")).first()[0] == 0
    assert files() == after
    assert rows_of(warehouse.read_fact(spark, path).drop("month")) == rows_of(fact.union(fact).drop("month"))
