import os

from encore.__main__ import main


def test_report_command_writes_parquet(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["report", "top_tracks", "--data", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 15
