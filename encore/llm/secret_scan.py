"""Secrets in texts: passwords, tokens and keys in source code, configuration and prose.

Lines that assign anything are read as pairs of a name and a value, the way most programming and
configuration languages write them: `name = "literal"`, `"name": "literal"`, `name: str = "literal"`, `NAME=literal`,
`name := other`, `table["name"] = "a" + other`. A value's literals and the names it refers to are kept, so a literal
reaches every later name that it is passed on to. Each literal is then scored by the most sensitive of those
names and by how much it looks like a secret.

Three patterns find secrets that no name gives away or whose name is part of prose: `assign`, `access` and
`hex`. They always count; literals inside their spans are not told again.

Defined results: a null or empty text holds nothing. Spans count characters and end before their last number.
Rows are judged one by one, so repeated rows give repeated results. Work and memory grow with a text's length only.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import read_table
from encore.llm.words import text_blocks

ASSIGN, ACCESS, HEX, LITERAL = KINDS = ("assign", "access", "hex", "literal")
SHORTEST = 6
# A literal counts from this product of its name's and its own score, both from 0 to 1.
LEAST_SCORE = 0.5

_ASSIGN = re.compile(r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_SETS = re.compile("[:=]")
_TARGET = re.compile(
    r"""
    (?: (?<![\w$.-]) (?P<name> [^\W\d][\w$.-]*+ )           # a name or attribute,
      | (?P<quote>["']) (?P<key> [^"'\n]++ ) (?P=quote) )   # or a quoted key,
    \x20*+ \]? \x20*+                                       # maybe in brackets
    (?: : \x20*+ [\w.<>\[\]|]++ \x20*+ (?==[^=]) )?         # and with a declared type
    (?: => | := | [:=](?![:=]) ) [\x20\t]*+
    """,
    re.VERBOSE,
)
_VALUE = re.compile(
    r"""
    (?P<quote>["'`]) (?P<quoted> (?: \\. | (?!(?P=quote)) . )*+ ) (?P=quote)
    | \$\{? (?P<variable> \w++ ) \}?
    | (?P<plain> [^\s"'`(){}\[\],;+]++ ) (?P<call> [(\[] )?
    """,
    re.VERBOSE,
)
_JOIN = re.compile(r"[\x20\t]*+\+[\x20\t]*+")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# Parts of names that hold secrets; `key` needs a part that says what it opens.
SECRET_PARTS = {"password", "passwd", "passphrase", "pwd", "secret", "token", "credential", "credentials", "apikey"}
KEY_PARTS = {"access", "api", "auth", "encryption", "master", "private", "signing"}
WEAK_PARTS = {"auth", "key", "pass", "pin", "salt"}
# Last parts of names that tell something about a secret.
ABOUT_PARTS = {
    "count", "dir", "enabled", "expiry", "field", "file", "header", "hint", "id", "label", "length", "limit", "name",
    "path", "pattern", "policy", "prefix", "prompt", "required", "size", "ttl", "type", "uri", "url",
}
_PLACEHOLDER = re.compile(r"(?i)^(?:<.*>|.*\{\{.*|.*\$\{.*|\*+|x+|\.+|.*(?:change_?me|example|placeholder|your[_-]).*)$")


class Span(NamedTuple):
    """A secret in a text: characters from `start` up to `end`."""

    start: int
    end: int
    kind: str


class _Value(NamedTuple):
    """What a name was set to: the spans of its literals and the earlier values it refers to."""

    score: float
    literals: list[tuple[int, int]]
    sources: list[int]


def name_score(name: str) -> float:
    """How sure a name tells that its value is a secret."""
    parts = [part.lower() for part in _NAME_PARTS.findall(name)]
    if not parts or parts[-1] in ABOUT_PARTS:
        return 0.0
    if SECRET_PARTS.intersection(parts) or ("key" in parts and KEY_PARTS.intersection(parts)):
        return 1.0
    return 0.6 if WEAK_PARTS.intersection(parts) else 0.0


def literal_score(value: str, quoted: bool) -> float:
    """How much a value looks like a secret. One without quotes may be a word of prose, so it needs a digit and a letter."""
    if len(value) < SHORTEST or re.search(r"\s", value) or _PLACEHOLDER.match(value):
        return 0.0
    mixed = bool(re.search(r"[0-9]", value)) and bool(re.search(r"[^\W\d]", value))
    if not mixed and not quoted:
        return 0.0
    return min(1.0, len(set(value)) / 8) * (1.0 if mixed else 0.7)


def assigning_lines(text: str) -> list[tuple[int, int]]:
    """Start and end of every line that holds an equals sign or a colon."""
    lines, end = [], 0
    while sign := _SETS.search(text, end):
        start = text.rfind("\n", end, sign.start()) + 1 or end
        end = text.find("\n", sign.end())
        end = len(text) if end < 0 else end
        lines.append((start, end))
    return lines


def _values(text: str, lines: list[tuple[int, int]]) -> list[_Value]:
    """Everything that the lines assign, in order; each value knows the earlier ones it is made of."""
    values: list[_Value] = []
    latest: dict[str, int] = {}
    for start, end in lines:
        while target := _TARGET.search(text, start, end):
            name = target["name"] or target["key"]
            literals, sources, at = [], [], target.end()
            start = at
            while part := _VALUE.match(text, at, end):
                plain, at = part["variable"] or part["plain"], part.end()
                if part["plain"] and _SETS.search(plain):
                    start = at  # a value such as a URL, which sets nothing itself
                if part["call"]:
                    break
                if plain in latest:
                    sources.append(latest[plain])
                elif part["quoted"] is not None:
                    literals.append(part.span("quoted"))
                elif part["plain"]:
                    literals.append(part.span("plain"))
                joint = _JOIN.match(text, at, end)
                if not joint:
                    break
                at = joint.end()
            latest[name] = len(values)
            values.append(_Value(name_score(name), literals, sources))
    return values


def sensitive_literals(text: str, lines: list[tuple[int, int]]) -> Iterator[Span]:
    """Literals that reach a sensitive name, directly or through other names, and look like secrets."""
    values = _values(text, lines)
    seen = [False] * len(values)
    # From the most sensitive names down, so that every literal meets its best name first.
    for start in sorted((i for i, value in enumerate(values) if value.score), key=lambda i: -values[i].score):
        todo = [start]
        while todo:
            i = todo.pop()
            if seen[i]:
                continue
            seen[i] = True
            todo += values[i].sources
            for begin, end in values[i].literals:
                quoted = text[begin - 1] in "\"'`" if begin else False
                if values[start].score * literal_score(text[begin:end], quoted) >= LEAST_SCORE:
                    yield Span(begin, end, LITERAL)


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text, by start and kind."""
    found = [Span(*m.span(), ACCESS) for m in _ACCESS.finditer(text)] + [Span(*m.span(), HEX) for m in _HEX.finditer(text)]
    lines = assigning_lines(text)
    if lines:
        found += [Span(*m.span(), ASSIGN) for line in lines for m in _ASSIGN.finditer(text, *line) if len(m[1]) >= SHORTEST]
        found.sort()
        # Furthest end among the spans up to each one, to tell what they cover.
        reach, furthest = [], 0
        for span in found:
            furthest = max(furthest, span.end)
            reach.append(furthest)
        starts = [span.start for span in found]
        for literal in set(sensitive_literals(text, lines)):
            before = bisect_right(starts, literal.start)
            if not before or reach[before - 1] < literal.end:
                found.append(literal)
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of each document of `docs` (doc_id, text): doc_id, secrets (start, end, kind)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch, texts in text_blocks(batches):
            found = [[span._asdict() for span in find_secrets(text.decode(errors="replace"))] for text in texts]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "secrets": pa.array(found, layout)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, secrets array<struct<start:long,end:long,kind:string>>")


def span_report(found: DataFrame) -> DataFrame:
    """Counts by kind and all spans as kind:start:end, from the secrets of :func:`scan`."""

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = joined(F.filter("secrets", lambda s: s["kind"] != LITERAL))
    return found.select(
        "doc_id", count(ASSIGN), count(ACCESS), count(HEX), F.sha2(base, 256).alias("base_sha256"), joined("secrets").alias("spans"), count(LITERAL)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many each pattern finds, and all spans."""
    return span_report(scan(read_table(spark, data_dir, "documents")))
