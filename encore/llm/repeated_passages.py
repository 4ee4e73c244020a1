"""Removing passages that an earlier document already holds.

A window is a run of `width` words of one document. Every word that lies in a window which also
starts in a document with a lower doc_id goes; the first document keeps its text.

Windows are compared by 64-bit hashes. A task settles the repeats within a block of documents by
itself and sends on each window once, with its first document, so a line that stands in a third of
all documents costs one entry a block. The tasks behind the shuffle find each window's first
document overall and answer those that came later.

Defined results: windows are judged on the input, not on what is left. A null text has no words.
Documents shorter than a window lose nothing. Rows that repeat a doc_id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import read_table
from encore.llm.words import BLOCK_BYTES, split_words, text_blocks, window_hashes, within_texts

# Bytes of text that are settled together before the shuffle.
_MERGED_BYTES = 4 * BLOCK_BYTES
# Tasks that compare windows, at least; with more shuffle partitions there are as many. Each holds its
# share of all windows, so few tasks would need much memory.
FEWEST_PARTS = 64


def _windows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window and the index of its text."""
    words = split_words(texts)
    hashes = window_hashes(words.hashes(), width)
    whole = within_texts(words.bounds, len(hashes), width)
    return hashes[whole], words.text_of_word()[: len(hashes)][whole]


def _firsts(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by hash and id; also tell which entries have the lowest id of their hash."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    lowest = ids[new][np.cumsum(new) - 1] if len(ids) else ids
    return hashes, ids, ids == lowest


def _packed(part: np.ndarray, hashes: np.ndarray, ids: np.ndarray, repeat: bool) -> pa.RecordBatch:
    """A row for each part, with its hashes and ids as bytes."""
    order = np.lexsort((hashes, ids, part))
    part, hashes, ids = part[order], hashes[order], ids[order]
    new = np.ones(len(part), bool)
    new[1:] = part[1:] != part[:-1]
    cuts = np.flatnonzero(new)
    ends = np.append(cuts, len(part))[1:]
    return pa.RecordBatch.from_pydict(
        {
            "part": pa.array(part[cuts], pa.int64()),
            "repeat": pa.array([repeat] * len(cuts), pa.bool_()),
            "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
            "ids": pa.array([ids[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
        }
    )


def later_windows(docs: DataFrame, width: int) -> DataFrame:
    """Windows that start in an earlier document too: doc_id and their hashes, as bytes, in several rows."""
    parts = max(FEWEST_PARTS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0

        def send() -> Iterator[pa.RecordBatch]:
            hashes, ids, first = _firsts(*(np.concatenate(x) for x in zip(*held, strict=True)))
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
            for repeat, chosen in ((False, first & new), (True, ~first & new)):
                part = ids if repeat else hashes.view(np.int64) >> 1
                yield _packed(part[chosen] % parts, hashes[chosen], ids[chosen], repeat)

        for batch, texts in text_blocks(batches):
            hashes, owner = _windows(texts, width)
            held.append((hashes, batch.column(0).to_numpy(zero_copy_only=False)[owner]))
            size += sum(map(len, texts))
            if size >= _MERGED_BYTES:
                yield from send()
                held, size = [], 0
        if held:
            yield from send()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for repeat, hashes, ids in zip(*(column.to_pylist() for column in batch.columns[1:]), strict=True):
                pair = np.frombuffer(hashes, np.uint64), np.frombuffer(ids, np.int64)
                if repeat:
                    yield by_document(*pair)
                else:
                    asked.append(pair)
        if asked:
            hashes, ids, first = _firsts(*(np.concatenate(x) for x in zip(*asked, strict=True)))
            yield by_document(hashes[~first], ids[~first])

    def by_document(hashes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        rows = _packed(ids, hashes, ids, True)
        return pa.RecordBatch.from_arrays([rows.column(0), rows.column(2)], ["doc_id", "hashes"])

    sent = docs.select("doc_id", "text").mapInArrow(settle, "part long, repeat boolean, hashes binary, ids binary")
    return sent.repartition(parts, "part").mapInArrow(answer, "doc_id long, hashes binary")


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """`docs` without the words of repeated windows: doc_id, text (words left, joined by a blank), n_words, n_removed."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            words = split_words(texts)
            hashes = window_hashes(words.hashes(), width)
            gone = [np.frombuffer(b"".join(found or []), np.uint64) for found in batch.column(2).to_pylist()]
            cover = np.zeros(len(words.starts) + 1, np.int64)
            for i in np.flatnonzero([len(found) for found in gone]):
                start = words.bounds[i]
                stop = words.bounds[i + 1] - width + 1
                hit = start + np.flatnonzero(np.isin(hashes[start:stop], gone[i]))
                np.add.at(cover, hit, 1)
                np.add.at(cover, hit + width, -1)
            keep = np.cumsum(cover)[:-1] == 0
            left = [b" ".join(compress(text.split(), keep[a:b])) for text, a, b in zip(texts, words.bounds, words.bounds[1:], strict=False)]
            n_words = np.diff(words.bounds)
            n_kept = np.diff(np.concatenate([[0], np.cumsum(keep)])[words.bounds])
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "text": pa.array(left, pa.binary()).cast(pa.string()),
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_words - n_kept, pa.int64()),
                }
            )

    later = later_windows(docs, width).groupBy("doc_id").agg(F.collect_list("hashes").alias("later"))
    asked = docs.select("doc_id", "text").join(later, "doc_id", "left")
    return asked.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once passages of earlier documents are removed."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
