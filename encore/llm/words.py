"""Splitting and hashing the words of many texts at once.

Operators on word sequences compare 64-bit word hashes. The helpers here work on whole blocks of
texts with numpy, so a task spends some nanoseconds per word and holds one block at a time.
Texts are UTF-8 bytes. By default a word is a run of bytes other than the blank and the control
characters tab to carriage return; with `LETTERS` every ASCII character that is no letter or digit
separates words too, so punctuation does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Bytes of text that a task splits at a time; a longer text makes a block of its own.
BLOCK_BYTES = 4 << 20

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
LETTERS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
# Masks that keep the first n bytes of a little-endian 8-byte group.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
# Longer words are hashed one by one.
_GROUPED_BYTES = 64


class Words(NamedTuple):
    """The words of a block of texts, one after the other."""

    joined: bytes  # the texts, joined by blanks
    starts: np.ndarray  # byte offsets of each word in `joined`
    ends: np.ndarray
    bounds: np.ndarray  # the words of text i are bounds[i]:bounds[i + 1]

    def hashes(self) -> np.ndarray:
        return hash_spans(self.joined, self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> _HALF)) * _STEP
    values = (values ^ (values >> _HALF)) * _STEP
    return values ^ (values >> _HALF)


def split_words(texts: list[bytes], lower: bool = False, separators: np.ndarray = BLANKS) -> Words:
    """Find the words of `texts`; `lower` lower-cases A-Z first."""
    joined = b" ".join(texts) + b" "
    if lower:
        joined = joined.lower()
    between = separators[np.frombuffer(joined, np.uint8)]
    edges = np.flatnonzero(np.diff(between, prepend=True))
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Words(joined, edges[::2], edges[1::2], np.searchsorted(edges[::2], offsets))


def hash_spans(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes, taking eight bytes a step."""
    groups = np.ndarray(len(joined) + 1, "<u8", joined + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64)
    todo = np.flatnonzero(lengths <= _GROUPED_BYTES)
    for done in range(0, _GROUPED_BYTES, 8):
        todo = todo[lengths[todo] > done]
        if not len(todo):
            break
        group = groups[starts[todo] + done] & _KEEP[np.minimum(lengths[todo] - done, 8)]
        state = (hashes[todo] ^ group) * _MULTIPLIER
        hashes[todo] = state ^ (state >> _HALF)
    for i in np.flatnonzero(lengths > _GROUPED_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : ends[i]])
    return mix(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` words; the last width - 1 words start none."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * _MULTIPLIER + hashes[i : i + n]
    return mix(out)


def within_texts(bounds: np.ndarray, n_windows: int, width: int) -> np.ndarray:
    """Which of the windows over a block's words lie within one text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))[:n_windows]
    return ends - np.arange(n_windows) >= width


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into blocks of about BLOCK_BYTES of text; null texts are empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"").to_pylist()
        read = np.cumsum([0, *map(len, texts)])
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(read, read[start] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start), texts[start:stop]
            start = stop
