"""Mixing sources to target weights, in blocks.

Every source has a target weight. Its i-th block may start once the mix holds i / weight blocks and
is due before (i + 1) / weight; of the blocks that may start, the one due first comes next. So at any
point each source is less than one block away from its exact share.

The schedule is worked out from the exact weights over the whole mix, so no rounding adds up. It is
made on the driver and lists blocks, not documents: some tens of bytes each. Each document then finds
its place by itself.

Every document keeps one place. Once a source has run out, the others go on by their weights;
`all_sources_left` marks the part of the mix before that. The deviation from the targets is below
one block there.

Defined results: a null source is a source of its own. Documents of a source come in an order drawn
from their content, so copies lie next to each other. An empty table gives an empty mix. Without
given weights a source weighs as the number of its documents to the power `flatten`; a source that is
missing from given weights is an error, as leaving it out would drop its documents. Columns of an earlier
mix are replaced.
"""

from __future__ import annotations

import heapq
import math
from array import array
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.storage import read_table

# Sources are components of a mixture, listed on the driver: a few rows each.
MOST_SOURCES = 100_000


def block_schedule(weights: list[int], sizes: list[int] | None = None) -> array:
    """The source of each block of the mix, where source i has sizes[i] blocks, by default weights[i]."""
    sizes, total = sizes or weights, sum(weights)
    waiting = [(0, -(-total // n), i, 0) for i, n in enumerate(weights) if n]  # release, deadline, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []
    order, place = array("i"), 0
    while waiting or ready:
        if not ready:  # places of sources that have run out
            place = max(place, waiting[0][0])
        while waiting and waiting[0][0] <= place:
            _, due, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (due, source, block))
        _, source, block = heapq.heappop(ready)
        order.append(source)
        place += 1
        if block + 1 < sizes[source]:
            n = weights[source]
            heapq.heappush(waiting, ((block + 1) * total // n, -(-(block + 2) * total // n), source, block + 1))
    return order


def whole_weights(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the proportions of `weights`."""
    exact = [Fraction(weight) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact))
    return [int(weight * scale) for weight in exact]


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_rows: int = 64,
    cycle: int | None = None,
    flatten: float = 0.7,
    parts: int | None = None,
) -> DataFrame:
    """`docs` (with a column source) and each row's place in the mix.

    Adds source_block (the block of its source that a row belongs to), mix_position (rows in the
    order of the mix; places are unique but not gapless) and all_sources_left. Each source is numbered
    in `parts` parts, by default as many as the session's shuffle partitions, so a source that holds most
    rows is spread over all tasks. `cycle` has no effect, as the schedule is exact without one; callers may
    still pass it.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.drop("source_block", "mix_position", "all_sources_left")
    draw = F.xxhash64("doc_id", "text")
    part = docs.select("*", F.pmod(draw, F.lit(parts)).alias("_part"), draw.alias("_draw"))
    counts = part.groupBy("source", "_part").count()
    sizes = counts.groupBy("source").agg(F.sum("count").alias("rows")).limit(MOST_SOURCES + 1).collect()
    if len(sizes) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them before mixing")
    sizes.sort(key=lambda row: (row.source is not None, row.source))
    share = [row.rows**flatten if weights is None else weights[row.source] for row in sizes]
    if any(not weight > 0 for weight in share):
        raise ValueError("every source needs a positive weight")
    # With one block beyond the full ones: partly filled or empty, it is the first that a source lacks.
    blocks = [row.rows // block_rows + 1 for row in sizes]
    places = np.argsort(np.frombuffer(block_schedule(whole_weights(share), blocks), np.int32), kind="stable")
    ends = np.cumsum([0, *blocks])
    empty = int(places[ends[1:] - 1].min()) if blocks else 0
    slots = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(places, pa.int64())).cast(pa.list_(pa.int64()))
    plan = spark.createDataFrame(pa.table({"source": pa.array([row.source for row in sizes], pa.string()), "slots": slots}))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("source", "_part", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    # At most MOST_SOURCES * parts rows, each with the places of its own blocks.
    first = F.floor(F.col("offset") / block_rows)
    own = F.slice("slots", (first + 1).cast("int"), F.floor(F.col("count") / block_rows + 2).cast("int"))
    known = offsets.join(plan, offsets["source"].eqNullSafe(plan["source"])).select(
        offsets["source"].alias("_source"), F.col("_part").alias("_known"), "offset", first.alias("first"), own.alias("slots")
    )
    in_part = Window.partitionBy("source", "_part").orderBy("_draw", "doc_id")
    number = F.col("offset") + F.col("_row") - 1
    block = F.floor(number / block_rows)
    place = F.element_at("slots", (block - F.col("first") + 1).cast("int"))
    numbered = part.withColumn("_row", F.row_number().over(in_part))
    same = numbered["source"].eqNullSafe(known["_source"]) & (numbered["_part"] == known["_known"])
    return numbered.join(known, same).select(
        *[numbered[name] for name in docs.columns],
        block.alias("source_block"),
        (place * block_rows + number % block_rows).alias("mix_position"),
        (place < empty).alias("all_sources_left"),
    )


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """Rows of a mix laid out so that reading the files one after the other gives the mix."""
    return mixed.repartitionByRange("mix_position").sortWithinPartitions("mix_position")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in an order that interleaves their sources by flattened shares."""
    return mix_sources(read_table(spark, data_dir, "documents"))
