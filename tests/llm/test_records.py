"""Chat formatting, URL lists and web archives: round trips and hand-worked results."""

import os
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from encore.llm import chat_format, url_lists, warc

# Made up: turns whose texts and roles look like marks of a template.
TURNS = [
    (1, 0, "system", None), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", r"<\s> <\\|im_end|> <|im_end|>" + "\n"),
    (1, 3, "assistant", ""), (1, 4, "user", "bye\n\n"), (2, None, None, "<<|im_start|>user"), (3, 0, "assistant", "é😀"),
    (3, 0, "assistant", "é😀"), (4, 0, "odd role\n<|im_end|>", "text"),
]


def test_examples_train_one_reply_each_and_read_back(spark):
    turns = spark.createDataFrame([(*t, 9) for t in TURNS], "conv_id long, turn long, role string, text string, n int")
    examples = chat_format.reply_examples(turns)
    rows = examples.select("*", chat_format.read_turns("text").alias("turns"), chat_format.trainable_text(examples).alias("reply")).collect()
    for conv in (1, 2, 3, 4):
        said = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        own = sorted((r for r in rows if r.conv_id == conv), key=lambda r: r.example)
        replies = [i for i, (role, _) in enumerate(said) if role == "assistant"]
        assert [[tuple(t) for t in r.turns] for r in own] == [said[: i + 1] for i in replies] + ([] if said[-1][0] == "assistant" else [said])
        assert [r.reply for r in own][: len(replies)] == [said[i][1] for i in replies]
        assert [r.closes for r in own] == [False] * (len(own) - 1) + [True]
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_lists_count_as_they_were_on_the_day(spark):
    day = lambda n: datetime(2025, 1, n)
    entries = spark.createDataFrame(
        [
            ("Example.com", "spam", "add", day(5)), ("example.com", "spam", "remove", day(10)), ("example.com", "spam", "add", day(20)),
            ("http://b.org/ads/", "ads", "add", day(1)), ("same.net", "spam", "add", day(3)), ("same.net", "spam", "remove", day(3)),
            (None, "spam", "add", day(1)), ("nodate.com", "spam", "add", None),
        ],
        "rule string, category string, action string, listed_at timestamp",
    )
    cases = [
        ("https://www.example.com:80/x?q", 4, None), ("https://u@www.EXAMPLE.com./x?q", 5, "example.com"), ("http://example.com", 10, None),
        ("http://example.com", 21, "example.com"), ("http://notexample.com", 21, None), ("b.org/ads/1#top", 2, "b.org/ads"),
        ("b.org/adsense", 2, None), ("same.net", 4, None), ("nodate.com", 9, None), (None, 9, None), ("", 9, None), ("b.org/ads", None, None),
    ]
    captures = spark.createDataFrame(
        [(i, url, n and day(n), "clash") for i, (url, n, _) in enumerate(cases)], "page_id long, url string, fetched_at timestamp, rule string"
    )
    got = {r.page_id: r.rule for r in url_lists.judge_captures(captures, entries).collect()}
    assert got == {i: rule for i, (_, _, rule) in enumerate(cases)}
    assert url_lists.judge_captures(captures, entries.limit(0)).where("blocked").count() == 0


def test_an_entry_added_again_stays_listed_since_its_first_day(spark):
    day = lambda n: datetime(2025, 1, n)
    changes = [("add", 2), ("add", 4), ("add", 4), ("remove", 6), ("remove", 8), ("add", 9), ("remove", 9), ("add", 12)]
    entries = spark.createDataFrame([("a.org", "spam", action, day(n)) for action, n in changes], "rule string, category string, action string, listed_at timestamp")
    captures = spark.createDataFrame([(n, "a.org", day(n)) for n in range(1, 15)], "page_id long, url string, fetched_at timestamp")
    since = {r.page_id: r.listed_since and r.listed_since.day for r in url_lists.judge_captures(captures, entries).collect()}
    assert since == {n: 2 if 2 <= n < 6 else 12 if n >= 12 else None for n in range(1, 15)}


def test_the_lowest_page_keeps_a_shared_payload(spark, scratch_dir):
    pages = [(n, "<p>same</p>") for n in (3, -1, 10, -2)]
    spark.createDataFrame(pages, "page_id long, html string").selectExpr("page_id", "'a.b' AS url", "html").write.parquet(f"{scratch_dir}/pages.parquet")
    found = {r.page_id: (r.record_type, r.refers_to) for r in warc.archived_pages(spark, scratch_dir).collect()}
    assert found == {-2: ("response", None), -1: ("revisit", -2), 3: ("revisit", -2), 10: ("revisit", -2)}


def test_archives_round_trip(spark, scratch_dir):
    payloads = [b"", None, b"<p>one</p>", b"<p>one</p>", b"\r\n\r\nWARC/1.1\r\n", bytes(range(256)) * 900, "é".encode()]
    pages = [(f"urn:page:{i}", f"http://a.b/{i}\r\nX: y" if i % 2 else None, p, 1) for i, p in enumerate(payloads * 2)]
    path = os.path.join(scratch_dir, "archives")
    frame = spark.createDataFrame(pages, "record_id string, url string, payload binary, digest int")
    warc.write_archives(frame, path, "2025-01-01T00:00:00Z")
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    first = {}
    for name, url, payload, _ in pages:
        payload = payload or b""
        origin = first.setdefault(payload, name)
        row = got[name]
        assert (row.problem, row.payload_bytes, row.payload_digest) == (None, len(payload), warc.sha1_base32(payload))
        assert (row.record_type, row.refers_to) == (("response", None) if origin == name else ("revisit", origin))
        assert row.payload is None if origin != name else bytes(row.payload) == payload
        assert row.target_uri == (url and url.replace("\r\n", "%0D%0A").replace(" ", "%20"))


def test_damaged_records_are_reported():
    """A record with wrong lengths, digest and headers, and a file that ends early."""
    record = warc.record_bytes("urn:1", "http://a", "urn:1", b"payload", "2025-01-01T00:00:00Z")
    assert warc.parse_record(record)["payload"] == b"payload"
    for broken in (record[:-1], record.replace(b"payload\r\n\r\n", b"paYload\r\n\r\n"), record.replace(b"WARC-Date", b"WARC-Dame"), b"x"):
        assert warc.parse_record(broken)["problem"]
    import zstandard

    whole = zstandard.compress(record)
    assert [r for _, r in warc._frames(whole + whole[:-5])] == [record, None]
    assert [r for _, r in warc._frames(warc.SEPARATOR.encode() + whole)] == [record]


@given(st.lists(st.sampled_from(["<", "[", "\\", "s>", "/s>", "INST]", "|im_end|>", "|im_start|>", "a", "\n", "$1"])).map("".join))
def test_escaping_is_reversible(text):
    import re

    # The same patterns in Python's syntax.
    hidden = re.sub(r"([<\[])(\\*)" + chat_format._CONTROL, r"\1\\\2\3", text)
    assert not re.search(r"[<\[]" + chat_format._CONTROL, hidden)
    assert re.sub(r"([<\[])\\(\\*)" + chat_format._CONTROL, r"\1\2\3", hidden) == text


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_archived_pages_are_all_there(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    assert sorted(r.page_id for r in warc.archived_pages(spark, data_dir).collect()) == sorted(r.page_id for r in pages.collect())
