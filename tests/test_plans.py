"""Physical plans: no Python in any job, pushed-down filters, pruned columns, partial top-k."""

import pytest

from encore.plans import play_reports, quality_reports, warehouse_views

_PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    jobs = []
    for module in (play_reports, warehouse_views, quality_reports):
        for name in sorted(vars(module)):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                if name not in ("fact_rows", "album_summary", "ratio"):
                    jobs.append(pytest.param(fn, id=f"{module.__name__.rsplit('.', 1)[-1]}.{name}"))
    return jobs


@pytest.mark.parametrize("job", _jobs())
def test_no_python_in_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in _PYTHON_NODES)


def test_cleaning_filters_reach_the_scan(spark, small_dir):
    plan = _plan(play_reports.top_tracks(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThan(played_ms,30000)" in scan
    assert "IsNotNull(end_year)" in scan
    assert "Not(EqualTo(end_time,end_time))" in scan
    assert "ReadSchema: struct<end_time:string,end_year:int,track_name:string,played_ms:bigint>" in scan


def test_top_k_is_partial(spark, small_dir):
    assert "TakeOrderedAndProject" in _plan(play_reports.top_tracks(spark, small_dir))
    assert "TakeOrderedAndProject" in _plan(play_reports.top_hits(spark, small_dir))
    per_month = play_reports.top_tracks_per_month(spark, small_dir)
    per_month.collect()
    assert "WindowGroupLimit" in _plan(per_month)


def test_aggregation_is_partial_before_shuffle(spark, small_dir):
    plan = _plan(play_reports.track_frequency_vs_completion(spark, small_dir))
    assert "partial_count(1)" in plan and "partial_sum" in plan


def test_ranking_has_no_unbounded_single_partition_step(spark, small_dir):
    df = play_reports.album_completion_ranking(spark, small_dir)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    positions = sorted(r.position for r in df.collect())
    assert positions == list(range(1, len(positions) + 1))


def test_tokenizer_runs_once_per_line(spark, small_dir):
    from encore.operators import quality
    from encore.plans import pipeline
    from encore.sources.tables import read_play_lines

    lines = read_play_lines(spark, small_dir)
    assert _plan(pipeline.clean_lines(lines)).count("from_csv(") == 1
    assert _plan(quality.quarantined_lines(lines)).count("from_csv(") == 1


def test_reports_read_summaries_where_they_can(spark, small_dir, scratch_dir):
    from encore.operators import reports
    from encore.plans import pipeline

    layout = pipeline.Layout(scratch_dir, db="report_plans")
    pipeline.build_warehouse(spark, warehouse_views.clean_plays(spark, small_dir), layout)
    fact, albums, hours = (layout.read(spark, name) for name in (pipeline.FACT_TABLE, pipeline.ALBUMS_TABLE, pipeline.TIME_COUNTS_TABLE))
    found = pipeline.report_set(fact, albums, hours)
    assert sum(pipeline.FACT_TABLE in _plan(report) for report in found.values()) == 3
    assert found["top_tracks"].collect() == reports.top_tracks(fact).collect()
    assert found["monthly_volume"].collect() == reports.monthly_volume(fact).collect()
