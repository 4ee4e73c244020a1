"""A quality classifier that needs no labels.

Several simple checks each vote on a document: good, bad or no opinion. They overlap and err in
different ways. Expectation-maximisation over all documents estimates how each check votes on good
text and on each kind of bad text, from where they agree, and turns every combination of votes into a
probability of good text. A linear model over hashed words and the shape of the text then learns these
probabilities, so it also judges what the checks cannot tell.

Defined results: a null text is empty, and a text of under three words is bad by its length. Texts
with the same words in the same shape score the same. Without documents there is nothing to score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import read_table
from encore.llm.words import LETTERS, mix, split_words, text_blocks

# Documents that the linear model learns from, and its cells for words.
SAMPLE_ROWS, CELLS = 8000, 1 << 14
CHECKS = ("symbols", "length", "word_length", "short_words", "repeated_words", "repeated_lines", "upper_case", "stutter")
# Each check's measure votes bad outside the outer limits and good within the inner ones.
LIMITS = np.array(
    [  # bad below, good from, good up to, bad above
        (-1, 0, 0.10, 0.30),  # symbols for each word
        (3, 20, 1e9, 1e9),  # words
        (2.5, 3.5, 8.0, 10.0),  # mean letters of a word
        (0.10, 0.20, 0.65, 0.80),  # share of words of up to three letters
        (0.20, 0.40, 1e9, 1e9),  # share of distinct words, times the root of each 100 words, as longer texts repeat more
        (-1, 0, 0.10, 0.30),  # share of lines that repeat an earlier one
        (-1, 0, 0.20, 0.50),  # share of capitals among the letters A to Z
        (-1, 0, 0.03, 0.10),  # share of words that repeat the word before
    ]
)
# Largest share of good text that fails any one check.
MOST_GOOD_FAILING = 0.01
_SYMBOLS = np.array([33 <= i < 127 and not chr(i).isalnum() and chr(i) not in ".,;:'\"()-" for i in range(256)])
_CAPITALS = np.array([65 <= i < 91 for i in range(256)])
_LATIN = np.array([chr(i).isalpha() and i < 128 for i in range(256)])


def measures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the checks look at, by text; and the distinct cells of its words, with the text's index."""
    words = split_words(texts, lower=True, separators=LETTERS)
    owner = words.text_of_word()
    # Letters, not bytes: those that go on with a character in UTF-8 don't count.
    letters = np.concatenate([[0], np.cumsum((np.frombuffer(words.joined, np.uint8) & 0xC0) != 0x80)])
    lengths = letters[words.ends] - letters[words.starts]
    n_words = np.diff(words.bounds)
    size = np.array([len(text) for text in texts])
    starts = np.cumsum(size + 1) - size - 1
    characters = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    number = lambda kind: np.add.reduceat(kind[characters], starts, dtype=np.int64) if texts else np.zeros(0, np.int64)
    mean = lambda values: np.bincount(owner, values, minlength=len(texts)) / np.maximum(n_words, 1)
    hashes = words.hashes()
    _, first = np.unique(hashes ^ mix(owner.astype(np.uint64)), return_index=True)
    distinct = np.bincount(owner[first], minlength=len(texts))
    stutter = np.zeros(len(hashes))
    stutter[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    lines = [text.split(b"\n") for text in texts]
    found = np.stack(
        [
            number(_SYMBOLS) / np.maximum(n_words, 1),
            n_words,
            mean(lengths),
            mean(lengths <= 3),
            np.where(n_words, distinct / np.maximum(n_words, 1) * np.sqrt(np.maximum(n_words, 100) / 100), 0),
            np.array([1 - len(set(some)) / len(some) for some in lines]),
            number(_CAPITALS) / np.maximum(number(_LATIN), 1),
            mean(stutter),
        ],
        axis=1,
    )
    cells = np.unique(owner[first] * CELLS + (hashes[first] % np.uint64(CELLS)).astype(np.int64))
    return found, cells // CELLS, cells % CELLS


def votes(found: np.ndarray) -> np.ndarray:
    """1 for good, -1 for bad, 0 for no opinion; by text and check."""
    bad_low, good_low, good_high, bad_high = LIMITS.T
    return np.where((found < bad_low) | (found > bad_high), -1, ((found >= good_low) & (found <= good_high)).astype(int))


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns and how many documents have each.

    Bad text comes in kinds that pass most checks, so besides good text there is one kind of bad text for
    each check, which always votes against it. At the start a text is taken as bad if any check says so. The outer
    limits of the checks are wide, so each holds for nearly all good text; without that knowledge, one kind of bad text
    could as well be good text that often fails one check.
    Returns each pattern's probability of good text, and how often each check votes bad, nothing and
    good on good text and on each kind of bad text (kind by check by vote).
    """
    possible = np.column_stack([np.ones(len(patterns)), patterns < 0])
    kinds = possible * np.array([0.1] + [1.0] * patterns.shape[1])
    kinds /= kinds.sum(axis=1, keepdims=True)
    cast = np.stack([patterns == vote for vote in (-1, 0, 1)], axis=2).astype(float)
    # One imagined document of each kind keeps rates off 0. It passes most checks, but not that of its kind.
    imagined = np.tile([0.02, 0.2, 0.78], (kinds.shape[1], patterns.shape[1], 1))
    own = np.arange(patterns.shape[1])
    imagined[own + 1, own] = [0.98, 0.01, 0.01]
    rates = imagined
    for _ in range(rounds):
        weight = kinds.T * counts
        seen = np.einsum("cp,pkv->ckv", weight, cast) + imagined
        rates = seen / seen.sum(axis=2, keepdims=True)
        failing = np.minimum(rates[0, :, 0], MOST_GOOD_FAILING)
        rates[0] *= ((1 - failing) / (1 - rates[0, :, 0]))[:, None]
        rates[0, :, 0] = failing
        sizes = (weight.sum(axis=1) + 1) / (weight.sum() + len(weight))
        likely = np.log(sizes) + np.einsum("pkv,ckv->pc", cast, np.log(rates))
        kinds = possible * np.exp(likely - np.where(possible, likely, -np.inf).max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return kinds[:, 0], rates


def _shape(found: np.ndarray) -> np.ndarray:
    """The measures within the limits of their checks, from 0 to 1, in ten steps each."""
    low, high = LIMITS[:, 0], np.minimum(LIMITS[:, 3], LIMITS[:, 1] * 5 + 1)
    step = np.clip((found - low) / (high - low) * 10, 0, 10).astype(int)
    return CELLS + np.arange(found.shape[1]) * 11 + step


def _scores(weights: np.ndarray, found: np.ndarray, owner: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Word weights count by their mean, so a text's length alone doesn't matter."""
    n = np.maximum(np.bincount(owner, minlength=len(found)), 1)
    total = np.bincount(owner, weights[cells], minlength=len(found)) / np.sqrt(n) + weights[_shape(found)].sum(axis=1) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_scorer(
    found: np.ndarray, owner: np.ndarray, cells: np.ndarray, targets: np.ndarray, rounds: int = 300, rate: float = 0.5
) -> np.ndarray:
    """Logistic regression on probabilities, by gradient steps scaled to each weight's history."""
    weights = np.zeros(CELLS + 11 * len(CHECKS) + 1)
    history = np.full(len(weights), 1e-6)
    n = np.sqrt(np.maximum(np.bincount(owner, minlength=len(found)), 1))
    shape = _shape(found)
    for _ in range(rounds):
        error = (_scores(weights, found, owner, cells) - targets) / max(1, len(found))
        step = np.bincount(cells, (error / n)[owner], minlength=len(weights))
        step += np.bincount(shape.ravel(), np.repeat(error, shape.shape[1]), minlength=len(weights))
        step[-1] += error.sum()
        step += 1e-5 * weights
        history += step**2
        weights -= rate * step / np.sqrt(history)
    return weights


def vote_patterns(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The combinations of votes that occur, with their numbers of documents: at most 3 to the number of checks."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            code = (votes(measures(texts)[0]) + 1) @ 3 ** np.arange(len(CHECKS))
            patterns, counts = np.unique(code, return_counts=True)
            yield pa.RecordBatch.from_pydict({"pattern": patterns, "n": counts})

    rows = docs.select("text").mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n")).orderBy("pattern").collect()
    codes = np.array([row[0] for row in rows], np.int64)
    return codes[:, None] // 3 ** np.arange(len(CHECKS)) % 3 - 1, np.array([row[1] for row in rows], float)


def learn_quality(docs: DataFrame) -> np.ndarray:
    """Weights of the linear scorer.

    Texts are measured where they lie. The driver gets the measures of at most SAMPLE_ROWS texts, and at
    most CELLS small numbers for each, however long a text is.
    """
    patterns, counts = vote_patterns(docs)
    good, _ = estimate_accuracies(patterns, counts)
    known = {tuple(pattern): value for pattern, value in zip(patterns, good, strict=True)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            found, owner, cells = measures(texts)
            by_text = np.split(cells.astype(np.uint16), np.searchsorted(owner, np.arange(1, len(texts))))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0), "found": [row.tobytes() for row in found], "cells": [some.tobytes() for some in by_text]}
            )

    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS).distinct()
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = sample.mapInArrow(measure, "doc_id long, found binary, cells binary").toArrow().sort_by([("doc_id", "ascending"), ("cells", "ascending")])
    if not len(rows):
        return np.zeros(CELLS + 11 * len(CHECKS) + 1)
    found = np.frombuffer(b"".join(rows["found"].to_pylist())).reshape(len(rows), len(CHECKS))
    cells = [np.frombuffer(some, np.uint16) for some in rows["cells"].to_pylist()]
    owner = np.repeat(np.arange(len(cells)), [len(some) for some in cells])
    return fit_scorer(found, owner, np.concatenate(cells).astype(np.int64), np.array([known[tuple(row)] for row in votes(found)]))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id, score (0 to 1, higher: better text) and the votes of the checks."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            found, owner, cells = measures(texts)
            cast = votes(found)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0), "score": _scores(shared.value, found, owner, cells), **{name: cast[:, i] for i, name in enumerate(CHECKS)}}
            )

    checks = ", ".join(f"{name} long" for name in CHECKS)
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id long, score double, {checks}")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with the checks' votes."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(docs, learn_quality(docs))
    return scores.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"), *CHECKS)
