"""Positions over a whole table, with most rows tied in the leading column."""

from pyspark.sql import functions as F

from encore.operators.ranking import with_positions


def test_positions_are_gapless_across_ties(spark):
    rows = spark.range(5000).select((F.col("id") % 7 == 0).cast("int").alias("score"), F.hex("id").alias("name"))
    found = with_positions(rows, [F.col("score").desc(), F.col("name").asc()]).collect()
    expected = sorted(((-int(i % 7 == 0), f"{i:X}") for i in range(5000)))
    assert [(-row.score, row.name) for row in sorted(found, key=lambda row: row.position)] == expected
    assert sorted(row.position for row in found) == list(range(1, 5001))


def test_no_rows_have_no_positions(spark):
    rows = spark.createDataFrame([], "score int")
    assert with_positions(rows, [F.col("score").desc()]).columns == ["score", "position"]
    assert with_positions(rows, [F.col("score").desc()]).collect() == []
