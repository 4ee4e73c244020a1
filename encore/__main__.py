"""Command line: run the pipeline or write one report.

    python -m encore run --files /landing/incoming --out /warehouse/listening --db listening
    python -m encore run --lines /data/listening/play_lines.parquet --out /warehouse/listening
    python -m encore report top_tracks --data /data/listening --out /reports/top_tracks

The same module runs under ``spark-submit``; the session comes from the
submitting environment, so cluster settings such as ``spark.checkpoint.dir``
are taken from there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from encore.plans import pipeline, play_reports, quality_reports, warehouse_views

REPORT_MODULES = (play_reports, quality_reports, warehouse_views)


def _report_jobs() -> dict:
    jobs = {}
    for module in REPORT_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                if name not in ("fact_rows", "album_summary"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="encore", description="Listening-log warehouse and reports on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", help="delivered lines to checked warehouse and reports")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="folder of delivered export files (read recursively)")
    source.add_argument("--lines", help="Parquet table of delivered lines (file_name, line_no, line)")
    run.add_argument("--out", required=True, help="warehouse root folder")
    run.add_argument("--db", default=pipeline.DEFAULT_DB, help="catalog database to (re)create")
    report = commands.add_parser("report", help="write one report as Parquet")
    report.add_argument("name", choices=sorted(_report_jobs()))
    report.add_argument("--data", required=True, help="folder holding <table>.parquet")
    report.add_argument("--out", required=True, help="output folder (replaced)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"encore-{args.command}").getOrCreate()
    if args.command == "run":
        layout = pipeline.Layout(args.out, db=args.db)
        if args.files:
            status = pipeline.run_pipeline_from_files(spark, args.files, layout)
        else:
            status = pipeline.run_pipeline(spark, spark.read.parquet(args.lines), layout)
        status.show(truncate=False)
    else:
        _report_jobs()[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
