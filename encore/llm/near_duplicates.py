"""Near duplicates: documents whose sets of word shingles have a high Jaccard similarity.

The join is a sparse product of the document by shingle matrix, taken column by column, which
leaves out everything that cannot reach the threshold:

1. Documents with the same shingle set are one row of the matrix.
2. Each row keeps its rarest shingles only: as many as two sets that are similar enough cannot all
   differ in. How rare a shingle is comes from a table of counts with a fixed number of cells, over
   all documents. It decides the order, and so the cost, but never the result.
3. Rows that meet in a column are compared by size and by a 256-bit parity sketch. The sketches of
   two sets differ in no more bits than the sets differ in shingles, so a pair that fails here is
   surely dissimilar.
4. The pairs left are compared once more in the same way, by sketches as long as their sets ask for. These
   leave few pairs that are not similar.
5. For the pairs left, the overlap of the full sets is counted.

Large groups of near copies would still give a pair for any two members. So each column first
compares its rows with one of them only, and components of those links are found. In the second pass,
crowded columns compare their rows with a central one, as copies with many changes are often similar
to it alone. The last pass compares all rows of different components. No link between components is lost.

Defined results: a null or empty text has no shingles and no links. A text of fewer words than a
shingle is one shingle. Rows that repeat a doc_id are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.storage import read_table, stored
from encore.llm.words import BLOCK_BYTES, mix, split_words, text_blocks, window_hashes, within_texts

# Cells of the table of shingle counts, and rows it is cut into for summing.
CELL_BITS, CELL_CHUNKS = 18, 16
# Bits of the bitmaps that tell tasks which documents a step needs.
ID_BITS = 24
PARITY_BITS = 256
# Low bits of a shingle that its column leaves out: shorter numbers take less room in a shuffle. Shingles that then
# share a column only bring a few more rows together.
SPARED_BITS = 24
# A column with more rows is crowded.
CROWDED_ROWS = 32
KNOWN_COLUMNS = 16
_PARITY = [f"p{i}" for i in range(PARITY_BITS // 64)]


def shingle_sets(texts: list[bytes], width: int, rank: Callable[[np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (text index, shingle hash), by text and within it by `rank`."""
    words = split_words(texts, lower=True)
    hashes, owner = words.hashes(), words.text_of_word()
    shingles = window_hashes(hashes, width)
    whole = within_texts(words.bounds, len(shingles), width)
    found, owners = [shingles[whole]], [owner[: len(shingles)][whole]]
    lengths = np.diff(words.bounds)
    for n in range(1, width):
        short = np.flatnonzero(lengths == n)
        start = words.bounds[short]
        found.append(mix(window_hashes(hashes, n)[start] + np.uint64(n)) if len(short) else np.zeros(0, np.uint64))
        owners.append(short)
    shingle, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((shingle, rank(shingle), owner) if rank else (shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], shingle[new]


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents have a shingle in each cell. Tasks add up their own rows; then chunks are summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for _, texts in text_blocks(batches):
            cells += np.bincount(_cell(shingle_sets(texts, width)[1]), minlength=len(cells))
        chunks = [part.tobytes() for part in np.split(cells, CELL_CHUNKS)]
        yield pa.RecordBatch.from_pydict({"chunk": range(CELL_CHUNKS), "cells": chunks})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, cells in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(cells, np.int64)
        yield pa.RecordBatch.from_pydict(
            {"chunk": pa.array(list(sums), pa.int64()), "cells": pa.array([x.tobytes() for x in sums.values()], pa.binary())}
        )

    layout = "chunk long, cells binary"
    parts = docs.select("text").mapInArrow(count, layout).repartition(CELL_CHUNKS, "chunk").mapInArrow(add, layout)
    return np.concatenate([np.frombuffer(row.cells, np.int64) for row in parts.orderBy("chunk").collect()])


def parity_sketches(owner: np.ndarray, shingle: np.ndarray, size: np.ndarray) -> pa.Array:
    """For each set, which of its cells hold an odd number of shingles; it has one to two cells for each shingle."""
    cells = np.maximum(8, 1 << np.ceil(np.log2(np.maximum(size, 1))).astype(np.int64))
    ends = np.cumsum(cells)
    cell = (ends - cells)[owner] + (mix(shingle) & (cells[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits(np.bincount(cell, minlength=ends[-1] if len(ends) else 0).astype(np.uint8) & 1, bitorder="little")
    offsets = np.concatenate([[0], ends // 8]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(odd)])


def differing_cells(a: bytes, b: bytes) -> int:
    """In how many cells two parity sketches differ, after folding the longer one; no more than the sets differ in shingles."""
    x, y = int.from_bytes(a, "little"), int.from_bytes(b, "little")
    long, short = 8 * max(len(a), len(b)), 8 * min(len(a), len(b))
    while long > short:
        long //= 2
        half = (1 << long) - 1
        x, y = (x & half) ^ (x >> long), (y & half) ^ (y >> long)
    return (x ^ y).bit_count()


def _close(percent: int) -> Callable[[str, str, str, str], Column]:
    """Whether sketches and sizes of two sets leave room for a link."""

    @F.arrow_udf("boolean")
    def close(a: pa.Array, b: pa.Array, na: pa.Array, nb: pa.Array) -> pa.Array:
        differ = np.array([differing_cells(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], np.int64)
        return pa.array(differ * (100 + percent) <= (na.to_numpy() + nb.to_numpy()) * (100 - percent))

    return close


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit signature of the set, its parity sketches and its rarest shingles."""
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs, width))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            owner, shingle = shingle_sets(texts, width, lambda x: counts.value[_cell(x)])
            size = np.bincount(owner, minlength=len(texts))
            start = np.cumsum(size) - size
            sums = np.zeros((len(texts), 2), np.uint64)
            full = size > 0
            for i, values in enumerate((shingle, mix(shingle + np.uint64(1)))):
                sums[full, i] = np.add.reduceat(values, start[full]) if full.any() else 0
            bit = owner * PARITY_BITS + (mix(shingle) % np.uint64(PARITY_BITS)).astype(np.int64)
            odd = np.bincount(bit, minlength=len(texts) * PARITY_BITS).astype(np.uint8) & 1
            parity = np.packbits(odd.reshape(len(texts), PARITY_BITS), axis=1).view(np.int64)
            keep = np.where(full, size - (percent * size + 99) // 100 + 1, 0)
            rare = shingle[np.arange(len(shingle)) - start[owner] < keep[owner]]
            rare = (rare >> np.uint64(SPARED_BITS) << np.uint64(SPARED_BITS)).view(np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "n_shingles": pa.array(size),
                    "signature": [row.tobytes() if n else None for row, n in zip(sums, size, strict=True)],
                    **{name: parity[:, i] for i, name in enumerate(_PARITY)},
                    "sketch": parity_sketches(owner, shingle, size),
                    "rare": pa.ListArray.from_arrays(np.cumsum([0, *keep]).astype(np.int32), rare),
                }
            )

    parity = ", ".join(f"{name} long" for name in _PARITY)
    layout = f"doc_id long, n_shingles long, signature binary, {parity}, sketch binary, rare array<long>"
    return stored(docs.select("doc_id", "text").mapInArrow(profile, layout), "near_duplicates")


def _among(nodes: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """A test for tasks: which doc_ids are in `nodes` (node). It holds for a few others too, as it reads a bitmap of a fixed size."""
    cells = nodes.select(F.pmod("node", F.lit(1 << ID_BITS)).alias("cell")).distinct().toArrow().column(0).to_numpy()
    bits = np.zeros(1 << ID_BITS, bool)
    bits[cells] = True
    bitmap = nodes.sparkSession.sparkContext.broadcast(np.packbits(bits))

    def among(ids: pa.Array) -> np.ndarray:
        cell = ids.fill_null(0).to_numpy(zero_copy_only=False) % (1 << ID_BITS)
        return (bitmap.value[cell >> 3] >> (7 - (cell & 7)) & 1).astype(bool)

    return among


def _first_copies(filled: DataFrame, classes: DataFrame) -> DataFrame:
    """Rows of `filled` whose doc_id stands for a class. Only those that may be further copies are moved to find out."""
    nodes = classes.select("node")
    among = _among(filled.select(F.col("doc_id").alias("node")).join(nodes, "node", "left_anti"))

    @F.arrow_udf("boolean")
    def may_be_further(ids: pa.Array) -> pa.Array:
        return pa.array(among(ids))

    further = may_be_further("doc_id")
    return filled.where(~further).union(filled.where(further).join(nodes, F.col("doc_id") == F.col("node"), "left_semi"))


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compressed texts of the documents in `wanted` (node), and of a few more; the other texts aren't moved."""
    among = _among(wanted)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch, texts in text_blocks(batches):
            chosen = np.flatnonzero(among(batch.column(0)))
            packed = pa.array([compressor.compress(texts[i]) for i in chosen], pa.binary())
            yield pa.RecordBatch.from_pydict({"node": batch.column(0).take(pa.array(chosen)), "packed": packed})

    return docs.select("doc_id", "text").mapInArrow(pack, "node long, packed binary")


def _similar(width: int, percent: int) -> Callable[[str, str], Column]:
    """Whether the full shingle sets of two compressed texts overlap enough."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        open_ = zstandard.ZstdDecompressor().decompress
        out, texts, size = [], [], 0

        def judge() -> None:
            owner, shingle = shingle_sets(texts, width)
            pair = owner // 2
            _, first, count = np.unique(shingle ^ mix(pair.astype(np.uint64)), return_index=True, return_counts=True)
            union = np.bincount(pair[first], minlength=len(texts) // 2)
            overlap = np.bincount(pair[first[count == 2]], minlength=len(texts) // 2)
            out.extend((overlap * 100 >= union * percent).tolist())
            texts.clear()

        for a, b in zip(left, right, strict=True):
            texts += [open_(a.as_py()), open_(b.as_py())]
            size += len(texts[-1]) + len(texts[-2])
            if size > BLOCK_BYTES:
                judge()
                size = 0
        judge()
        return pa.array(out, pa.bool_())

    return similar


def _distance(x: str, y: str) -> Column:
    """Bits in which the parity sketches of rows `x` and `y` differ."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{x}.{p}").bitwiseXOR(F.col(f"{y}.{p}"))) for p in _PARITY])


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether sizes and parity sketches leave room for a link between rows `x` and `y`."""
    nx, ny = F.col(f"{x}.n"), F.col(f"{y}.n")
    close = _distance(x, y) * (100 + percent) <= (nx + ny) * (100 - percent)
    return (F.least(nx, ny) * 100 >= F.greatest(nx, ny) * percent) & close


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents of `docs` (doc_id, text) whose similarity is at least `percent` in 100.

    Returns one row per document: doc_id, n_shingles, component_id (the lowest doc_id that links
    lead to) and same_set_id (the lowest doc_id with the same shingle set).
    """
    profiles = _profiles(docs, width, percent)
    filled = profiles.where("n_shingles > 0")
    classes = stored(filled.groupBy("signature").agg(F.min("doc_id").alias("node")), "near_duplicates")

    # Rows of the matrix, and the columns that hold more than one. Both sides of the join read one shuffle.
    facts = filled.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), *_PARITY).dropDuplicates(["node"])
    rows = _first_copies(filled.select("doc_id", "rare"), classes)
    places = rows.select(F.explode("rare").alias("column"), F.col("doc_id").alias("node"))
    places = places.where("column IS NOT NULL AND node IS NOT NULL").repartition("column")
    shared = places.groupBy("column").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("rows"))
    shared = shared.where("low < high").select("column", (F.col("rows") > CROWDED_ROWS).alias("crowded"))
    matrix = stored(places.join(shared, "column").join(facts, "node"), "near_duplicates")

    # From here on, only rows that may link with any other. With the flag on both sides, the join reads one shuffle.
    x, y = matrix.alias("x"), matrix.alias("y")
    meet = F.col("x.column") == F.col("y.column")
    same = meet & (F.col("x.crowded") == F.col("y.crowded"))
    able = x.join(y, same & (F.col("x.node") != F.col("y.node")) & _may_link("x", "y", percent), "left_semi")
    matrix = stored(able, "near_duplicates")
    sketches = filled.select("doc_id", "sketch", "n_shingles").join(matrix.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    sketches = stored(sketches.dropDuplicates(["doc_id"]), "near_duplicates")
    close, similar = _close(percent), _similar(width, percent)

    def links(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) whose full sets overlap enough."""
        a, b = sketches.toDF("a", "sketch_a", "n_a"), sketches.toDF("b", "sketch_b", "n_b")
        sketched = pairs.join(a, "a").join(b, "b").where(close("sketch_a", "sketch_b", "n_a", "n_b"))
        likely = stored(sketched.select("a", "b"), "near_duplicates")
        # Both joins read one shuffle of the texts.
        texts = _texts_of(docs, likely.select(F.explode(F.array("a", "b")).alias("node"))).dropDuplicates(["node"])
        a, b = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
        return likely.join(a, "a").join(b, "b").where(similar("text_a", "text_b")).select("a", "b")

    # First pass: each column compares its rows with one of them, a different one in every column.
    # Both sides of the join read one shuffle, as nothing in it is null that only one of them would leave out.
    columns = matrix.drop("crowded")
    columns = columns.where(" AND ".join(f"{name} IS NOT NULL" for name in columns.columns)).repartition("column")
    row = F.struct(F.xxhash64("column", "node").alias("draw"), "node", "n", *_PARITY)
    chosen = columns.groupBy("column").agg(F.min(row).alias("row")).select("column", "row.*")
    to_chosen = columns.alias("x").join(chosen.alias("y"), meet & (F.col("x.node") != F.col("y.node")) & _may_link("x", "y", percent))
    offers = to_chosen.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    first = stored(links(offers), "near_duplicates")
    joined = connected_components(first)
    component = F.coalesce("component", "node").alias("component")

    # Second pass: crowded columns compare their rows with a central one, unless one component holds both. The central row
    # is the one that is closest, on average over its crowded columns, to the rows drawn there.
    crowded = stored(matrix.where("crowded").drop("crowded"), "near_duplicates")
    if not crowded.isEmpty():
        drawn = crowded.groupBy("column").agg(F.min(row).alias("row")).select("column", "row.*")
        to_drawn = crowded.alias("x").join(drawn.alias("y"), meet & (F.col("x.node") != F.col("y.node")))
        spread = to_drawn.groupBy("x.node").agg(F.avg(_distance("x", "y")).alias("spread"))
        placed = crowded.join(joined, "node", "left").join(spread, "node")
        placed = placed.select("column", "node", component, "spread", "n", *_PARITY)
        central = F.struct("spread", "node", "component", "n", *_PARITY)
        hubs = placed.groupBy("column").agg(F.min(central).alias("row")).select("column", "row.*")
        to_hub = placed.alias("x").join(hubs.alias("y"), meet & (F.col("x.component") != F.col("y.component")) & _may_link("x", "y", percent))
        offers = to_hub.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        joined = connected_components(joined.toDF("a", "b").union(links(offers)))

    # Last pass: columns that hold rows of different components. Both sides of the join read one shuffle.
    placed = matrix.select("column", "node").join(joined, "node", "left").select("column", "node", component).repartition("column")
    mixed = placed.groupBy("column").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = stored(placed.join(mixed.select("column"), "column"), "near_duplicates")
    # Each row knows the first of these columns that it is in; a pair that has one of them in common counts there
    # only, instead of in every column where it meets.
    known = placed.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("column")), 1, KNOWN_COLUMNS).alias("columns"))
    grouped = stored(placed.join(known.join(facts, "node"), "node"), "near_duplicates")
    x, y = grouped.alias("x"), grouped.alias("y")
    apart = (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
    once = F.coalesce(F.array_min(F.array_intersect("x.columns", "y.columns")), "x.column") == F.col("x.column")
    across = x.join(y, meet & apart & _may_link("x", "y", percent) & once)
    last = links(across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    components = connected_components(joined.toDF("a", "b").union(last))

    named = classes.join(components, "node", "left").select("signature", "node", F.coalesce("component", "node").alias("component"))
    found = filled.select("doc_id", "n_shingles", "signature").join(stored(named, "near_duplicates"), "signature")
    alone = profiles.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id", "doc_id")
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), F.col("node").alias("same_set_id")).union(alone)


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` without near duplicates: the lowest doc_id of each component stays."""
    groups = similar_documents(docs, width, percent)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % similar."""
    return similar_documents(read_table(spark, data_dir, "documents"), width=4, percent=85)
