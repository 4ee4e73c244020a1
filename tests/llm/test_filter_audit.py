"""Filters applied one after the other in plain Python, against the counts for all orders."""

import random
import re
from itertools import permutations

import pytest

from encore.llm import filter_audit

DOCS = "doc_id long, text string, source string, failed long, part string"
LABELS = "doc_id long, quality int, toxic int"


def made_up_rows():
    """Texts around every limit, with copies across sources, and labels for most of them."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "É" * 99 + "AB", "É" * 97 + "ABC", "a\x85b", "x" * 50000]
    for words, kinds in [(199, 150), (200, 100), (200, 99), (201, 180), (400, 30)]:
        for extra in ("", " 50% | off", " AAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAAA"):
            texts.append(" ".join(f"w{i % kinds}" for i in range(words)) + extra)
    rows = []
    for i in range(120):
        rows.append((i * 7 % 120, rng.choice(texts), rng.choice([None, "", "a", "a", "b"]), 1, "clash"))
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150) if i % 5]
    return rows, labels


def plain_fails(text, copy):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": copy,
    }


def plain_report(rows, labels):
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        first.setdefault(text or "", doc_id)
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    parts = {}
    for doc_id, text, source, *_ in rows:
        parts.setdefault(source or "", []).append((doc_id, plain_fails(text, first[text or ""] < doc_id)))
    report = {}
    for part, docs in parts.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [i for i, fails in left if fails[name]]
                left = [doc for doc in left if not doc[1][name]]
                failing = sum(fails[name] for _, fails in docs)
                only = sum(fails[name] and sum(fails.values()) == 1 for _, fails in docs)
                removed_by[name] += len(gone)
                report[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), only, len(good & set(gone)), len(toxic & set(gone)), name
                ]
        for key, values in report.items():
            if key[0] == part:
                values[-1] = removed_by[values[-1]]
    return {(*key, *values) for key, values in report.items()}


def test_report_matches_filters_applied_in_turn(spark):
    rows, labels = made_up_rows()
    counts = filter_audit.failure_counts(
        spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame(labels, LABELS)
    )
    found = [tuple(row) for row in filter_audit.removal_report(counts).collect()]
    assert len(found) == 3 * 120 * 5
    assert set(found) == plain_report(rows, labels)


def test_repeated_rows_and_missing_ids_count_as_copies(spark):
    rows = [(1, "same", "a", 0, ""), (1, "same", "a", 0, ""), (None, "same", "b", 0, ""), (None, "other", "b", 0, "")]
    labels = [(1, 0, 1), (1, 1, 0), (None, 1, 1)]
    counts = filter_audit.failure_counts(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))
    alone, copy = 1, 1 + filter_audit.COPY
    found = {tuple(row) for row in counts.collect() if row.documents}
    assert found == {("a", alone, 1, 1, 1), ("a", copy, 1, 1, 1), ("b", copy, 1, 0, 0), ("b", alone, 1, 0, 0)}


@pytest.mark.parametrize("labelled", [True, False])
def test_no_documents_give_no_rows(spark, labelled):
    labels = spark.createDataFrame([(1, 1, 1)] if labelled else [], LABELS)
    counts = filter_audit.failure_counts(spark.createDataFrame([], DOCS), labels)
    assert filter_audit.removal_report(counts).collect() == []
