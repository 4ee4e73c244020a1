"""Toxicity scores from the labelled texts most like a document.

A bounded number of labelled texts of each class is kept as examples. Terms are words and their first
four and five letters. Each term of the examples weighs as TF-IDF, with frequencies counted over all
documents, times how much it tells about the class, so a rare word counts as well as a common one. The
nearest examples by cosine vote, each weighted by its similarity.

The vote becomes a probability by a logistic curve. It is fitted on the votes that each example gets
from the examples outside its own part of them, with both classes weighted by their shares among all
labels, so a score of 0.5 means the same whatever the share of toxic texts is.

Similarities are exact: common terms are compared as a matrix, the others by lists of the examples
that hold them.

Defined results: a null text is empty. A text without any weighing term is near no example and
gets the share of toxic texts among such examples. Of examples equally near, any may count. Without
labels every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import read_table
from encore.llm.words import LETTERS, hash_spans, split_words, text_blocks

# Labelled texts kept of each class.
EXAMPLES = 2000
NEAREST = 25
STEMS = (4, 5)
# Texts compared at a time, which bounds the memory for their terms' lists.
_ROWS = 50
# Examples whose terms are looked up at a time.
_LEARNT = 200
# Votes for each class without evidence, in units of one example of similarity 1.
DOUBT = 0.5
# Texts of average classes that a term's class shares are smoothed with.
PRIOR = 5.0
# Parts of the examples, each judged by the others to fit the curve.
FOLDS = 4
# A term in more than this share of the examples is common.
COMMON = 0.04


class Counts(NamedTuple):
    """How often each text holds each known term."""

    owner: np.ndarray  # index of the text, ascending
    place: np.ndarray  # index of the term
    times: np.ndarray


class Examples(NamedTuple):
    """Labelled texts as an inverted index."""

    terms: np.ndarray  # sorted hashes
    weights: np.ndarray  # of each term
    row: np.ndarray  # of each common term in `common`, else -1
    common: np.ndarray  # common terms by examples
    bounds: np.ndarray  # the other term i is in examples holders[bounds[i]:bounds[i + 1]]
    holders: np.ndarray
    held: np.ndarray  # its weight in each of these
    ids: np.ndarray
    toxic: np.ndarray
    slope: float
    shift: float
    without_evidence: float


def terms_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a term: its text's index and its hash."""
    words = split_words(texts, lower=True, separators=LETTERS)
    owner, lengths = words.text_of_word(), words.ends - words.starts
    terms, owners = [words.hashes()], [owner]
    for n in STEMS:
        long = lengths > n
        terms.append(hash_spans(words.joined, words.starts[long], words.starts[long] + n) ^ np.uint64(1))
        owners.append(owner[long])
    return np.concatenate(owners), np.concatenate(terms)


def count_terms(texts: list[bytes], terms: np.ndarray) -> Counts:
    """Occurrences of the sorted `terms` in each text."""
    owner, term = terms_of(texts)
    if not len(terms):
        return Counts(*(np.zeros(0, np.int64) for _ in range(3)))
    place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    known = terms[place] == term
    cells, times = np.unique(owner[known] * len(terms) + place[known], return_counts=True)
    return Counts(cells // len(terms), cells % len(terms), times)


def terms_in(texts: list[bytes]) -> np.ndarray:
    """Sorted distinct terms of the texts, found for some texts at a time."""
    terms = np.zeros(0, np.uint64)
    for start in range(0, len(texts), _LEARNT):
        terms = np.union1d(terms, terms_of(texts[start : start + _LEARNT])[1])
    return terms


def count_all_terms(texts: list[bytes], terms: np.ndarray) -> Counts:
    """As `count_terms`, for some texts at a time."""
    parts = [Counts(*(np.zeros(0, np.int32) for _ in range(3)))]
    for start in range(0, len(texts), _LEARNT):
        some = count_terms(texts[start : start + _LEARNT], terms)
        parts.append(Counts(*(values.astype(np.int32) for values in (some.owner + start, some.place, some.times))))
    return Counts(*map(np.concatenate, zip(*parts, strict=True)))


def unit_vectors(counts: Counts, weights: np.ndarray, n: int) -> np.ndarray:
    """Weight of each count in its text's vector of length 1; 0 throughout where no term weighs."""
    weight = (1 + np.log(counts.times)) * weights[counts.place]
    length = np.sqrt(np.bincount(counts.owner, weight**2, minlength=n))
    return (weight / np.maximum(length, 1e-9)[counts.owner]).astype(np.float32)


def class_evidence(counts: Counts, toxic: np.ndarray, n_terms: int) -> np.ndarray:
    """How far the log odds of a toxic text move with each term, either way."""
    found = np.bincount(counts.place, minlength=n_terms)
    in_toxic = np.bincount(counts.place[toxic[counts.owner]], minlength=n_terms)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    odds = (in_toxic + PRIOR * share) / (found - in_toxic + PRIOR * (1 - share))
    return np.abs(np.log(odds * (1 - share) / share))


def _index(counts: Counts, ids: np.ndarray, toxic: np.ndarray, terms: np.ndarray, rarity: np.ndarray) -> Examples:
    """Inverted index of examples, whose curve is still to be fitted."""
    weights = rarity * class_evidence(counts, toxic, len(terms))
    vectors = unit_vectors(counts, weights, len(ids))
    found = np.bincount(counts.place, minlength=len(terms))
    often = found > COMMON * len(ids)
    row = np.where(often, np.cumsum(often) - 1, -1)
    inside = often[counts.place]
    common = np.zeros((int(often.sum()), len(ids)), np.float32)
    common[row[counts.place[inside]], counts.owner[inside]] = vectors[inside]
    rare = np.flatnonzero(~inside)
    rare = rare[np.argsort(counts.place[rare], kind="stable")]
    bounds = np.concatenate([[0], np.cumsum(np.where(often, 0, found))])
    return Examples(terms, weights, row, common, bounds, counts.owner[rare], vectors[rare], ids, toxic, 1.0, 0.0, 0.0)


def _cosines(counts: Counts, n_texts: int, index: Examples) -> np.ndarray:
    """Similarity of each text to each example."""
    vectors = unit_vectors(counts, index.weights, n_texts)
    row = index.row[counts.place]
    inside = row >= 0
    asked = np.zeros((n_texts, len(index.common)), np.float32)
    asked[counts.owner[inside], row[inside]] = vectors[inside]
    near = asked @ index.common
    owner, place, weight = counts.owner[~inside], counts.place[~inside], vectors[~inside]
    first, many = index.bounds[place], index.bounds[place + 1] - index.bounds[place]
    at = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
    cells = np.repeat(owner, many) * len(index.ids) + index.holders[at]
    near += np.bincount(cells, np.repeat(weight, many) * index.held[at], minlength=near.size).reshape(near.shape)
    return near


def nearest_examples(counts: Counts, n_texts: int, index: Examples, n: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
    """Similarity and place of the `n` examples nearest to each text; fewer if there are fewer examples."""
    n = min(n, len(index.ids))
    found, places = np.zeros((n_texts, n), np.float32), np.zeros((n_texts, n), np.int64)
    for start in range(0, n_texts, _ROWS):
        stop = min(start + _ROWS, n_texts)
        some = slice(*np.searchsorted(counts.owner, [start, stop]))
        near = _cosines(Counts(counts.owner[some] - start, counts.place[some], counts.times[some]), stop - start, index)
        places[start:stop] = np.argpartition(-near, n - 1, axis=1)[:, :n]
        found[start:stop] = np.take_along_axis(near, places[start:stop], 1)
    return found, places


def _votes(near: np.ndarray, place: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log odds of the votes for toxic."""
    against = (near * toxic[place]).sum(axis=1)
    return np.log((against + DOUBT) / (near.sum(axis=1) - against + DOUBT))


def _chance(votes: np.ndarray, slope: float, shift: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(slope * votes + shift, -30, 30)))


def fit_curve(votes: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift of the logistic curve from votes to the chance of toxic, where `share` of all texts are."""
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    weight = np.where(toxic, share / max(n_toxic, 1), (1 - share) / max(n_clean, 1))
    # Goals just inside 0 and 1 keep the curve finite where votes tell the classes apart without fail.
    goal = np.where(toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    x = np.stack([votes, np.ones(len(votes))])

    def loss(curve: np.ndarray) -> float:
        z = curve @ x
        return float((weight * (np.logaddexp(0, z) - goal * z)).sum())

    curve = np.array([0.0, np.log((share + 1e-6) / (1 - share + 1e-6))])
    for _ in range(100):
        chance = _chance(votes, *curve)
        bend = (x * weight * chance * (1 - chance)) @ x.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(bend, x @ (weight * (chance - goal)))
        while loss(curve - step) > loss(curve) and np.abs(step).max() > 1e-6:
            step /= 2
        curve = curve - step
        if np.abs(step).max() <= 1e-6:
            break
    return float(curve[0]), float(curve[1])


def index_examples(
    ids: np.ndarray, texts: list[bytes], toxic: np.ndarray, share: float, terms: np.ndarray, rarity: np.ndarray
) -> Examples:
    """Index labelled texts by `terms`; `share` is the share of toxic texts among all labels."""
    counts = count_all_terms(texts, terms)
    if not len(ids):
        return _index(counts, ids, toxic, terms, rarity)
    # Each class is shuffled and dealt to the parts in turn; ids may follow a pattern.
    fold, shuffle = np.zeros(len(ids), int), np.random.default_rng(0).permutation
    for some in (np.flatnonzero(toxic), np.flatnonzero(~toxic)):
        fold[shuffle(some)] = np.arange(len(some)) % FOLDS

    def part(chosen: np.ndarray) -> Counts:
        inside = chosen[counts.owner]
        return Counts((np.cumsum(chosen) - 1)[counts.owner[inside]], counts.place[inside], counts.times[inside])

    def judged(asked: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Votes that some examples get from others, and whether any of these is near."""
        rest = _index(part(others), ids[others], toxic[others], terms, rarity)
        near, place = nearest_examples(part(asked), int(asked.sum()), rest)
        return _votes(near, place, rest.toxic), near.max(axis=1) > 0

    # One index exists at a time, as all this happens on the driver.
    votes, seen = np.zeros(len(ids)), np.zeros(len(ids), bool)
    for i in range(FOLDS):
        asked, others = fold == i, fold != i
        if asked.any() and others.any():
            votes[asked], seen[asked] = judged(asked, others)
    slope, shift = fit_curve(votes[seen], toxic[seen], share)
    weight = np.where(toxic, share / max(toxic.sum(), 1), (1 - share) / max((~toxic).sum(), 1)) * len(ids)
    without = (weight[~seen & toxic].sum() + share) / (weight[~seen].sum() + 1)
    index = _index(counts, ids, toxic, terms, rarity)
    return index._replace(slope=slope, shift=shift, without_evidence=float(without))


def document_frequencies(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of `docs` each of the sorted `terms` occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(len(shared.value), np.int64), 0
        for _, texts in text_blocks(batches):
            found += np.bincount(count_terms(texts, shared.value).place, minlength=len(found))
            n += len(texts)
        place = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *place], pa.int64()), pa.array([n, *found[place]], pa.int64())], ["place", "n"])

    counted = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    place, n = counted["place"].to_numpy(), counted["n"].to_numpy()
    found = np.zeros(len(terms), np.int64)
    found[place[place >= 0]] = n[place >= 0]
    return found, int(n[place < 0].sum())


def learn_examples(docs: DataFrame, labels: DataFrame) -> Examples:
    """Examples from `labels` (doc_id, toxic); at most EXAMPLES texts of each class reach the driver."""
    marked = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    shares = {row.toxic: row["count"] for row in marked.groupBy("toxic").count().collect()}
    drawn = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES) for k in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda row: row.doc_id)
    texts = [(row.text or "").encode() for row in rows]
    ids = np.array([row.doc_id for row in rows], np.int64)
    toxic = np.array([row.toxic == 1 for row in rows], bool)
    terms = terms_in(texts)
    found, n = document_frequencies(docs, terms) if len(ids) else (np.zeros(0), 0)
    return index_examples(ids, texts, toxic, shares.get(1, 0) / max(1, sum(shares.values())), terms, np.log(1 + n / (1 + found)))


def toxicity_of(text: str | Column, examples: Examples, spark: SparkSession) -> Column:
    """Score of a text (0 to 1), and as evidence the nearest example with its similarity."""
    shared = spark.sparkContext.broadcast(tuple(examples))

    def score(texts: list[bytes], index: Examples) -> pa.StructArray:
        near, place = nearest_examples(count_terms(texts, index.terms), len(texts), index)
        best = near.argmax(axis=1)[:, None]
        similarity = np.take_along_axis(near, best, 1)[:, 0].astype(float)
        nearest = index.ids[np.take_along_axis(place, best, 1)[:, 0]]
        chance = _chance(_votes(near, place, index.toxic), index.slope, index.shift)
        return pa.StructArray.from_arrays(
            [
                pa.array(np.where(similarity > 0, chance, index.without_evidence)),
                pa.array(nearest, pa.int64(), mask=similarity <= 0),
                pa.array(similarity),
            ],
            ["score", "nearest_id", "similarity"],
        )

    @F.arrow_udf("struct<score: double, nearest_id: long, similarity: double>")
    def scores(texts: pa.Array) -> pa.Array:
        index = Examples(*shared.value)
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([score(some, index) for _, some in text_blocks(iter([batch]))])

    text = F.col(text) if isinstance(text, str) else text
    if not len(examples.ids):
        return F.struct(F.lit(0.0).alias("score"), F.lit(None).cast("long").alias("nearest_id"), F.lit(0.0).alias("similarity"))
    return scores(text)


def held_out(doc_id: str) -> Column:
    """Rows whose labels are kept for measuring: a fifth, drawn by id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` that score below `threshold`, judged where they are read."""
    examples = learn_examples(docs, labels)
    return docs.where(toxicity_of("text", examples, docs.sparkSession)["score"] < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    examples = learn_examples(docs, labels.where(~held_out("doc_id")))
    found = docs.select("doc_id", toxicity_of("text", examples, spark).alias("found"))
    return found.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.nearest_id",
        "found.similarity",
    )
