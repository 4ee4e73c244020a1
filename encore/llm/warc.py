"""Web archives: WARC records in Zstandard files with a dictionary.

A file starts with a skippable frame that holds the dictionary, and each record is a frame of its
own, so a reader can take single records. Spark's text writer stores the files through its commit
protocol on any file system: one row is one frame, and the line separator is an empty skippable
frame, which every reader passes over.

Of records with equal payloads, the one with the lowest id is written as a response. The others are
revisits, which name it and hold HTTP headers only.

Defined results: a null payload is empty, and empty payloads are equal too. A null URL leaves out the
target header. Control characters and blanks in URLs are percent-encoded, so no URL can add a header.
Reading returns a damaged record with its `problem`. After a frame that cannot be decoded the rest of
its file is given up, with a row that says where.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import read_table
from encore.session import work_area

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
# An empty skippable frame: its magic number and a length of zero.
SEPARATOR = "P*M\x18\0\0\0\0"
DICTIONARY_BYTES = 32 << 10
# Payloads that a file's dictionary is trained on: the file's first ones, up to this many bytes.
SAMPLE_BYTES = 2 << 20
_READ_BYTES = 16 << 10

RECORDS = (
    "archive string, offset long, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, url: str | None, first_id: str, payload: bytes, date: str) -> bytes:
    """A response record, or a revisit when `first_id` names another record."""
    revisit = first_id != record_id
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Refers-To": f"<{first_id}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block) + (0 if revisit else len(payload))),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + (b"" if revisit else payload) + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few samples to learn from: take their own bytes
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:] or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, path: str, date: str, order: str | None = None) -> None:
    """Write `pages` (record_id, url, payload; record ids are URIs) as archives below `path`.

    `date` is the time of capture, in the form 2025-01-31T00:00:00Z. A task writes one file. Of equal payloads,
    the record that comes first keeps it: by the column `order`, or by the length and text of the record ids.
    """
    pages = pages.select(
        F.coalesce("record_id", F.lit("urn:none")).alias("record_id"),
        "url",
        F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"),
        (F.col(order) if order else F.length("record_id")).alias("order"),
    ).withColumn("digest", F.sha2("payload", 256))
    firsts = pages.groupBy("digest").agg(F.min(F.struct("order", "record_id"))["record_id"].alias("first_id"))

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = None
        for batch in batches:
            rows = [dict(zip(batch.schema.names, row, strict=True)) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            out = []
            if compressor is None and rows:
                samples, size = [], 0
                for row in rows:
                    samples.append(row["payload"][:SAMPLE_BYTES])
                    size += len(samples[-1])
                    if size > SAMPLE_BYTES:
                        break
                dictionary = _dictionary(samples)
                data = dictionary.as_bytes()
                out.append(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
                compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
            out += [
                compressor.compress(record_bytes(row["record_id"], row["url"], row["first_id"], row["payload"], date))
                for row in rows
            ]
            yield pa.RecordBatch.from_pydict({"frame": pa.array(out, pa.binary())})

    written = pages.join(firsts, "digest").select("record_id", "url", "first_id", "payload").mapInArrow(frames, "frame binary")
    written.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def _frames(data: bytes) -> Iterator[tuple[int, bytes | None]]:
    """Offset and content of each record's frame; None for one that cannot be decoded, which is the last."""
    view, at, dictionary = memoryview(data), 0, None
    while at < len(data):
        magic, size = struct.unpack_from("<II", data.ljust(at + 8, b"\0") if len(data) < at + 8 else data, at)
        if magic in SKIPPABLE_MAGICS:
            if magic == DICTIONARY_MAGIC and at == 0:
                held = data[8 : 8 + size]
                if held[:4] == zstandard.FRAME_HEADER:
                    held = zstandard.ZstdDecompressor().decompress(held)
                dictionary = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        start, parts = at, []
        try:
            while not reader.eof:
                piece = view[at : at + _READ_BYTES]
                if not piece:
                    raise zstandard.ZstdError("the file ends within a frame")
                parts.append(reader.decompress(piece))
                at += len(piece) - len(reader.unused_data)
        except zstandard.ZstdError:
            yield start, None
            return
        yield start, b"".join(parts)


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def parse_record(record: bytes | None) -> dict[str, object]:
    """Fields of a record, with the first `problem` found."""
    if record is None:
        return {"problem": "the frame cannot be decoded"}
    head, gap, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head)
    clean = lambda name: headers[name].strip("<>") if name in headers else None
    found: dict[str, object] = {
        "record_id": clean("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "refers_to": clean("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    length = headers.get("content-length", "")
    if not gap or not head.startswith(b"WARC/1."):
        return found | {"problem": "no WARC header"}
    if missing := [name for name in ("warc-type", "warc-record-id", "warc-date") if name not in headers]:
        return found | {"problem": f"no {missing[0]}"}
    if not re.fullmatch(r"[0-9]+", length) or rest[int(length) :] != b"\r\n\r\n":
        return found | {"problem": "content-length does not match the record"}
    block = rest[: int(length)]
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _headers(http).get("content-length", "")
    else:
        payload, stated = block, ""
    if headers["warc-type"] == "revisit":
        return found | {"payload_bytes": int(stated) if stated.isdigit() else None}
    found |= {"payload": payload, "payload_bytes": len(payload)}
    if stated.isdigit() and int(stated) != len(payload):
        return found | {"problem": "the payload's length differs from its HTTP header"}
    if found["payload_digest"] and found["payload_digest"] != sha1_base32(payload):
        return found | {"problem": "the payload does not match its digest"}
    return found


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below `path`; a task holds one archive at a time."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    layout = pa.schema([(field.split()[0], types[field.split()[1]]) for field in RECORDS.split(", ")])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows, size = [], 0
                for offset, record in _frames(data):
                    rows.append(dict.fromkeys(names) | {"archive": archive, "offset": offset} | parse_record(record))
                    size += len(record or b"")
                    if size > SAMPLE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, layout)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, layout)

    return files.where("length > 0").select("path", "content").mapInArrow(records, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell how each page is stored."""
    path = work_area(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    name = F.concat(F.lit("urn:page:"), F.col("page_id").cast("string"))
    named = pages.select(name.alias("record_id"), "url", F.col("html").alias("payload"), "page_id")
    write_archives(named, path, "2025-01-01T00:00:00Z", order="page_id")
    records = read_archives(spark, path)
    page = lambda uri: F.regexp_extract(uri, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    sound = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat_ws(" ", "archive", "offset", "problem")))
    return records.select(
        F.coalesce(sound.cast("long"), page("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )
