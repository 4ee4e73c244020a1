"""How text filters interact: what each removes when they are applied in every possible order.

A document's failed filters are one number, a bit for each filter. All that the orders need is how many
documents of a part have each number, so whole texts are read once and everything after that works on
counts. The removing step of a document in an order is the smallest position among the filters that it
fails. For all numbers and all orders at once, that is a min-plus product: the matrix of failures, with an
infinite entry for a filter passed, by the matrix of positions. The counts are then added up by removing step.

A copy fails the last filter, whichever part holds the first document with its text. Copies are counted by
text and part before any shuffle, and the first document is then taken off, so a text that fills a
third of the table is no hot group.

Defined results: a null text is empty, a null source is the part ''. A text without words fails the filter
for short texts alone. Of rows that repeat a doc_id and its text, all but one are copies; a null doc_id counts as
the largest. A document without a label is neither good nor toxic; of several labels, one is enough. An
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import read_table, stored
from encore.llm.words import text_blocks

# The filters by letter: too few words, repetitive, many capitals, markup symbols, copy of another text.
FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes that go on with a character in UTF-8
COUNTS = ["documents", "good", "toxic"]


def failed_filters(text: bytes) -> int:
    """The filters that a text fails by itself, as bits in the order of the letters."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * capitals > MOST_CAPITALS_PERCENT * len(text.translate(None, _CONTINUED)),
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(fail << i for i, fail in enumerate(fails))


def _measured(docs: DataFrame) -> DataFrame:
    """Each document's part, failed filters and text digest."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "part": batch.column(1),
                    "failed": pa.array([failed_filters(text) for text in texts], pa.int32()),
                    "digest": pa.array([hashlib.sha256(text).digest() for text in texts], pa.binary()),
                }
            )

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    return docs.select(F.col("doc_id").cast("long"), part, "text").mapInArrow(measure, "doc_id long, part string, failed int, digest binary")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and failed filters: part, failed, documents, good, toxic."""
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    marked = _measured(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "good", "toxic")
    texts = stored(
        marked.groupBy("digest", "failed", "part").agg(
            F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"), F.min(first).alias("first")
        ),
        "filter_audit",
    )
    # All documents of a text as copies, then the first one moved to those that are none.
    as_copies = texts.select("part", (F.col("failed") + COPY).alias("failed"), *COUNTS)
    firsts = texts.groupBy("digest", "failed").agg(F.min("first").alias("first"))
    moves = F.explode(F.array(F.struct(F.lit(0).alias("bit"), F.lit(1).alias("by")), F.struct(F.lit(COPY).alias("bit"), F.lit(-1).alias("by"))))
    moved = firsts.select("failed", "first", moves.alias("move")).select(
        "first.part",
        (F.col("failed") + F.col("move.bit")).alias("failed"),
        F.col("move.by").cast("long").alias("documents"),
        (F.col("first.good") * F.col("move.by")).alias("good"),
        (F.col("first.toxic") * F.col("move.by")).alias("toxic"),
    )
    return as_copies.union(moved).groupBy("part", "failed").agg(*[F.sum(name).alias(name) for name in COUNTS])


def removing_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step that removes each set of failures in each order.

    Returns orders (order, step -> filter) and steps (failures, order -> step from 0; `filters` for never).
    """
    orders = np.array(list(permutations(range(filters))))
    positions = np.argsort(orders, axis=1)
    passed = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1 == 0
    return orders, np.min(np.where(passed[:, None, :], filters, positions[None]), axis=2)


def removal_report(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at every step of every order, from the counts of :func:`failure_counts`."""
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("counts"))
    measures = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, steps = removing_steps(len(filters))
        every = np.arange(len(orders))
        names = ["".join(filters[i] for i in order) for order in orders]
        failing = np.arange(1 << len(filters))[:, None] >> np.arange(len(filters)) & 1
        for batch in batches:
            for part, rows in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                known = np.zeros((1 << len(filters), len(COUNTS)), np.int64)
                for row in rows:
                    known[row["failed"]] = [row[name] for name in COUNTS]
                lost = np.zeros((len(orders), len(filters) + 1, len(COUNTS)), np.int64)
                for failed, weights in enumerate(known):
                    lost[every, steps[failed]] += weights
                removed = lost[:, :-1, 0]
                shapley = np.zeros(len(filters), np.int64)
                np.add.at(shapley, orders, removed)
                values = [
                    known[:, 0].sum() - np.cumsum(removed, axis=1),
                    removed,
                    (known[:, 0] @ failing)[orders] - removed,
                    known[1 << orders, 0],
                    lost[:, :-1, 1],
                    lost[:, :-1, 2],
                    shapley[orders],
                ]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": [part] * orders.size,
                        "filter_order": np.repeat(names, len(filters)),
                        "step": np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)),
                        **{name: value.ravel() for name, value in zip(measures, values, strict=True)},
                    }
                )

    return by_part.mapInArrow(report, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in measures))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, what five filters remove from its documents in each of their 120 orders."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return removal_report(failure_counts(docs, labels))
