"""Vectorised word access for whole Arrow batches of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All functions work on the UTF-8 bytes of a batch at
once, so a text of any length costs the same per byte and no Python object is
made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

M1 = np.uint64(0x9E3779B97F4A7C15)
M2 = np.uint64(0xBF58476D1CE4E5B9)
M3 = np.uint64(0x94D049BB133111EB)


@dataclass
class Words:
    """Words of a batch: byte ranges in ``data`` and the range of words of each text."""

    data: np.ndarray      # bytes of all texts, one after the other
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    first: np.ndarray     # texts + 1 entries: number of the first word of each text
    offsets: np.ndarray   # texts + 1 entries: first byte of each text

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string array; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_batches(batches: Iterator[pa.RecordBatch], column: int, limit: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text, or one longer text, to bound a task's memory."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Locate the words of a batch; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = (data != 32) & ((data < 9) | (data > 13))
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = before[1:].copy()
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False                     # a text begins: the byte before is not part of its words
    starts = np.flatnonzero(inside & ~before[:-1])
    after[:-1] = inside[1:]
    if len(after):
        after[-1] = False
    after[cuts[cuts > 0] - 1] = False        # a text ends
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed 64-bit mixing function."""
    x = (x ^ (x >> np.uint64(30))) * M2
    x = (x ^ (x >> np.uint64(27))) * M3
    return x ^ (x >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every batch and process.

    Words are read eight bytes at a time; only words with bytes left take part
    in a further step.
    """
    size = (words.ends - words.starts).astype(np.int64)
    lanes = np.ndarray((len(words.data) + 1,), "<u8", np.concatenate([words.data, np.zeros(16, np.uint8)]).tobytes(),
                       strides=(1,))
    out = size.astype(np.uint64) * M1
    at, left, who = words.starts, size, slice(None)
    while len(at):
        part = lanes[at] & (~np.uint64(0) >> (np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64)))
        out[who] = scramble((out[who] ^ part) + M1)
        more = np.flatnonzero(left > 8)
        who = more if isinstance(who, slice) else who[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of a sequence made of two parts (which may overlap)."""
    return scramble(left * M1 + (right ^ M3))
