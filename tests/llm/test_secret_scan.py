"""Secrets in small texts. All names, passwords and keys here are made up for the tests."""

import hashlib
import re

import pytest

from encore.llm import secret_scan
from encore.llm.secret_scan import find_secrets


def texts_found(text, kind=None):
    return [text[s.start : s.end] for s in find_secrets(text) if kind in (None, s.kind)]


@pytest.mark.parametrize(
    "text, literals",
    [
        ('db_pwd = "kite-42-lamp"', ["kite-42-lamp"]),
        ("greeting = 'kite-42-lamp'", []),
        ('first = "kite-42-lamp"\nsecond = first\nsmtpPwd = second', ["kite-42-lamp"]),
        ('first = "kite-42-lamp"\nfirst = read()\nsmtpPwd = first', []),
        ('smtpPwd = first\nfirst = "kite-42-lamp"', []),
        ('tail = "lamp77"\nADMIN_PWD = "kite42" + tail', ["lamp77", "kite42"]),
        ("export KEEP=kite42lamp\nDB_PWD=${KEEP}", ["kite42lamp"]),
        ("settings['smtp_pwd'] = 'kite-42-lamp'", ["kite-42-lamp"]),
        ('{"user": "ada", "credentials": "kite:42:lamp"}', ["kite:42:lamp"]),
        ('pwd: str = "kite-42-lamp"', ["kite-42-lamp"]),
        ("signingKey := `kite42lamp`", ["kite42lamp"]),
        ("'pwd' => 'kite-42-lamp',", ["kite-42-lamp"]),
        ('pwd_hint = "kite-42-lamp"', []),
        ('pwd = "${FROM_VAULT_1}"', []),
        ("pwd = vault.read1(kite)", []),
        ("The credentials: nobody knows them", []),
        ('if pwd == "kite-42-lamp":', []),
        ('pwd = "it\\"s-42-lamp"', ['it\\"s-42-lamp']),
    ],
)
def test_literals_reach_sensitive_names(text, literals):
    assert texts_found(text, "literal") == literals


def test_literals_inside_a_pattern_are_told_once():
    text = 'é password = "kite42lamp"; other_pwd = "lamp42kite"'
    assert texts_found(text) == ['password = "kite42lamp', "lamp42kite"]


def plain_patterns(text):
    """The three patterns as they are worded, applied one by one to the whole text."""
    rules = {
        "assign": (r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    order = list(rules)
    found = [(m.start(), order.index(kind), m.end()) for kind, (rule, keep) in rules.items() for m in re.finditer(rule, text) if keep(m)]
    return [f"{order[kind]}:{start}:{end}" for start, kind, end in sorted(found)]


ODD_TEXTS = [
    None, "", "\n", "token=secret=abcdefgh", "password=token = abcdefgh", "PassWord:\t'abcdef'", "toKen = abcdef",
    "AKIA" + "A" * 15, "AKIAAKIA" + "B" * 16, "akia" + "a" * 30, "0" * 23, "g" + "0" * 24 + "g", "api_key:api-key=abcdef\nsecret:\nabcdef",
    "token" * 9000 + "=" + "a" * 9000, "日本語 secret='" + "ab12" * 10 + "' é", "a:" * 20000, "x='" * 20000, 'a="\\' * 20000, "token=ab token=abcdefg",
]


def test_patterns_match_their_wording(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    texts = {row.doc_id: row.text for row in docs} | {-1 - i: text for i, text in enumerate(ODD_TEXTS)}
    rows = [(doc_id, text, "clash") for doc_id, text in texts.items()]
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string, secrets string").repartition(3)).collect()
    assert len(found) == len(texts)
    for row in found:
        base = [f"{s.kind}:{s.start}:{s.end}" for s in row.secrets if s.kind != "literal"]
        assert base == plain_patterns(texts[row.doc_id] or "")


def test_report_joins_the_spans(spark):
    texts = [text + '\nroot_pwd = "kite-42-lamp"' if text else text for text in ODD_TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secret_scan.span_report(secret_scan.scan(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base = plain_patterns(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(kind) for s in base) for kind in ("assign", "access", "hex")]
        spans = row.spans.split(",") if row.spans else []
        assert [span for span in spans if not span.startswith("literal")] == base
        assert len(spans) == len(base) + row.n_literal
    assert sum(row.n_literal for row in rows) >= 10


def test_no_documents_give_no_rows(spark):
    assert secret_scan.scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []
