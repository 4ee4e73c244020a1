"""Finding benchmark items in training documents, even with some words replaced.

A document holds an item when 13 words in a row agree with the item in at least 11 places. Such a
window always agrees in all positions of one of three fixed masks, so the two sides are joined on the
hashes of masked words, and the words around every hit are compared. Case and punctuation don't
matter. Shorter items must agree in 11 words too, and those of 5 to 10 words in all of them.

Documents have far more masked hashes than items. A bitmap of the items' hashes, of a fixed size,
stops nearly all of them before the shuffle, whatever the number of items. The join is an ordinary one.

Defined results: null texts are empty. Items of fewer than 5 words are not looked for, as so few
words also occur by chance. Equal items are reported each. Rows that repeat a doc_id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import read_table, stored
from encore.llm.words import LETTERS, mix, split_words, text_blocks

WINDOW, AGREE = 13, 11
# Word positions that count. Whichever two words of a window differ, one mask fits between them.
MASKS = [(0, 1, 2, 3, 5, 6, 7), (0, 1, 4, 6, 7, 8, 9), (0, 1, 3, 4, 8, 10, 11)]
# Items too short for a mask are hashed whole, each length by itself.
WHOLE = [tuple(range(n)) for n in (5, 6, 7)]
# Bits of the bitmap that stops hashes no item has.
CELL_BITS = 24
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_AROUND = 2 * WINDOW - 1


def _masked(hashes: np.ndarray, mask: tuple[int, ...], number: int) -> np.ndarray:
    n = max(0, len(hashes) - mask[-1])
    out = np.full(n, number, np.uint64)
    for offset in mask:
        out = out * _MULTIPLIER + hashes[offset : offset + n]
    return mix(out)


def _cells(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two cells of the bitmap for each hash."""
    shift = np.uint64(64 - CELL_BITS)
    return (seeds >> shift).astype(np.int64), ((seeds << np.uint64(CELL_BITS)) >> shift).astype(np.int64)


def masked_hashes(texts: DataFrame, bitmap: object = None, lengths: frozenset[int] | None = None) -> DataFrame:
    """Masked word hashes of `texts` (id, text): seed, id, position, number of words, and the words around the position.

    Those of items by default. For documents, `bitmap` is a broadcast array of packed bits that lets only hashes
    pass whose cells are set, and `lengths` tells the lengths of items that are hashed whole.
    """

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if bitmap is None else np.unpackbits(bitmap.value).astype(bool)
        for batch, found in text_blocks(batches):
            words = split_words(found, lower=True, separators=LETTERS)
            hashes, owner = words.hashes(), words.text_of_word()
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            counts = np.diff(words.bounds)
            for number, mask in enumerate(MASKS + WHOLE):
                if number >= len(MASKS) and lengths is not None and len(mask) not in lengths:
                    continue
                seed = _masked(hashes, mask, number)
                hit = owner[: len(seed)] == owner[mask[-1] :]
                if number >= len(MASKS) and lengths is None:
                    hit &= counts[owner[: len(seed)]] == len(mask)
                if known is not None:
                    one, two = _cells(seed)
                    hit &= known[one]
                    hit[hit] = known[two[hit]]
                at = np.flatnonzero(hit)
                for some in np.array_split(at, len(at) // 20_000 + 1):
                    # Words before and after within the text; 0 stands for none.
                    places = some[:, None] + np.arange(1 - WINDOW, WINDOW)
                    inside = (places >= words.bounds[owner[some]][:, None]) & (places < words.bounds[owner[some] + 1][:, None])
                    around = np.where(inside, hashes[np.clip(places, 0, max(0, len(hashes) - 1))], 0)
                    lists = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * _AROUND, around.ravel().view(np.int64))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "seed": seed[some].view(np.int64),
                            "id": pa.array(ids[owner[some]], pa.int64()),
                            "position": pa.array(some - words.bounds[owner[some]], pa.int64()),
                            "words": pa.array(counts[owner[some]], pa.int64()),
                            "around": lists,
                        }
                    )

    return texts.mapInArrow(seeds, "seed long, id long, position long, words long, around array<long>")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items of `benchmark` (item_id, text) that documents hold.

    Returns doc_id, item_id, first_word and last_word (of the passage in the document, counted from 0)
    and agreeing_words (most in one window).
    """
    spark = docs.sparkSession
    items = stored(masked_hashes(benchmark.select(F.col("item_id").alias("id"), "text")), "decontamination")
    # At most one row for each cell, however many items there are.
    shift = 64 - CELL_BITS
    cells = items.select(
        F.explode(F.array(F.shiftrightunsigned("seed", shift), F.shiftrightunsigned(F.shiftleft("seed", CELL_BITS), shift))).alias("cell")
    ).distinct()
    bits = np.zeros(1 << CELL_BITS, bool)
    bits[cells.toArrow().column(0).to_numpy()] = True
    bitmap = spark.sparkContext.broadcast(np.packbits(bits))

    whole = items.where(F.col("words") <= len(WHOLE[-1])).select("words").distinct().collect()
    lengths = frozenset(row.words for row in whole)

    hits = masked_hashes(docs.select("doc_id", "text"), bitmap, lengths).alias("d").join(items.alias("i"), "seed")
    same = F.zip_with("d.around", "i.around", lambda x, y: F.when((x == y) & (x != 0), 1).otherwise(0))
    # Agreeing words of each of the windows around a hit.
    windows = F.transform(F.sequence(F.lit(1), F.lit(WINDOW)), lambda i: F.struct(
        F.aggregate(F.slice("same", i, WINDOW), F.lit(0), lambda total, x: total + x).alias("agree"), (-i).alias("back")))
    judged = hits.select(
        F.col("d.id").alias("doc_id"), F.col("i.id").alias("item_id"), F.col("d.position"), F.col("d.words").alias("doc_words"),
        F.col("i.words"), (F.col("d.position") - F.col("i.position")).alias("start"), same.alias("same"),
    ).withColumn("best", F.array_max(windows)).where(F.col("best.agree") >= F.least(F.lit(AGREE), "words"))
    # An item shorter than a window lies where its first word would be.
    short = F.col("words") < WINDOW
    first = F.when(short, F.greatest("start", F.lit(0))).otherwise(F.col("position") - F.col("best.back") - WINDOW)
    last = F.when(short, F.least(F.col("start") + F.col("words"), "doc_words") - 1).otherwise(first + WINDOW - 1)
    return judged.groupBy("doc_id", "item_id").agg(
        F.min(first).alias("first_word"), F.max(last).alias("last_word"), F.max("best.agree").alias("agreeing_words")
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item."""
    held = benchmark_overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
