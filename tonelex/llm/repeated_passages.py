"""Removal of word passages that occur more than once in a corpus, found by level-wise doubling.

A window of ``length`` words can only repeat if the shorter windows inside it
repeat.  The search therefore starts with short windows; those that repeat at one
length alone are extended to (about) twice that length, until the wanted length is
reached or no candidate survives.  At each level a candidate is represented by the
smallest hash among the short windows inside it: copies of a passage agree on that
hash, so no repeat is missed, and only a few short windows per passage are counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelex.llm.hash_tables import BLOCK, HashTable, build_table, in_chunks, shard_count
from tonelex.llm.memory import freeing
from tonelex.llm.words import Words, find_words, hash_words, join_hashes, split_batches
from tonelex.session import job_dir

SHORTEST = 8


def level_lengths(length: int) -> list[int]:
    """Window lengths of the search: each at most twice the one before, ending at ``length``."""
    out = [length]
    while (out[0] + 1) // 2 >= SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` words of a word-hash sequence, made from two overlapping halves each."""
    if length == 1 or len(hashes) < length:
        return hashes[:max(0, len(hashes) - length + 1)]
    half = (length + 1) // 2
    parts = window_hashes(hashes, half)
    return join_hashes(parts[:len(hashes) - length + 1], parts[length - half:])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    if width == 1:
        return values
    half = (width + 1) // 2
    parts = _sliding(values, half, pick)
    return pick(parts[:len(values) - width + 1], parts[width - half:])


def surviving(words: Words, hashes: np.ndarray, length: int, levels: list[int], tables: list[HashTable]) -> np.ndarray:
    """Starts (word numbers in the batch) of the windows that are still candidates after the levels of ``tables``."""
    places = max(0, len(hashes) - length + 1)
    text_end = np.repeat(words.first[1:], words.counts())[:places]
    alive = np.flatnonzero(np.arange(places) + length <= text_end)
    for size, table in zip(levels, tables, strict=False):
        if not len(alive):
            break
        smallest = _sliding(window_hashes(hashes, size), length - size + 1, np.minimum)
        alive = alive[table.contains(smallest[alive])]
    return alive


def representatives(hashes: np.ndarray, alive: np.ndarray, length: int, size: int) -> np.ndarray:
    """The hash at every place where a window of ``size`` words has the smallest hash inside some candidate."""
    if not len(alive):
        return np.zeros(0, np.uint64)
    inside = length - size + 1
    short = window_hashes(hashes, size)
    smallest = np.zeros(len(short) + inside - 1, np.uint64)      # by window start, after inside - 1 places of padding
    smallest[alive + inside - 1] = _sliding(short, inside, np.minimum)[alive]
    return short[short == _sliding(smallest, inside, np.maximum)]


def _repeated(docs: DataFrame, text: str, length: int, levels: list[int], tables: list[HashTable], shards: int,
              folder: str) -> tuple[HashTable, int]:
    """The representatives at the next level that stand at two or more places of the corpus, and their number."""
    size = levels[len(tables)]

    def places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(batch.column(0))
        hashes = hash_words(words)
        found = representatives(hashes, surviving(words, hashes, length, levels, tables), length, size)
        return found, np.ones((len(found), 1), np.uint32)

    def keep(hashes: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
        twice = amounts[:, 0] > 1
        return hashes[twice], amounts[twice], {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_chunks(split_batches(batches, 0), places, shards)

    table, summary = build_table(docs.select(text).mapInArrow(freeing(count), BLOCK), f"{folder}/{size}", shards, "uint32",
                                 finish=keep)
    return table, summary.agg(F.sum("entries")).first()[0]


def remove_repeated_passages(docs: DataFrame, length: int = 35, text: str = "text") -> DataFrame:
    """``docs`` without the words that lie in a window of ``length`` words found at two or more places.

    Every copy loses the passage, the first included, also within one document;
    windows are judged on the input.  All columns are kept; ``text`` holds what is
    left, and ``n_words``, ``n_removed`` and ``kept_sha256`` (of the kept words
    joined by one space) replace columns of those names.  A kept word keeps the
    white space after it; a text that loses nothing is returned as it was.  Null text
    counts as no words and stays null; repeated rows are copies of each other.
    """
    spark = docs.sparkSession
    folder, shards, levels = job_dir(spark, "repeated-passages", fresh=True), shard_count(docs), level_lengths(length)
    tables: list[HashTable] = []
    for _ in levels:
        table, entries = _repeated(docs, text, length, levels, tables, shards, folder)
        tables.append(table)
        if not entries:                                          # no candidate survives
            break
    added = [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]
    kept_columns = [c for c in docs.columns if c not in dict(added)]
    schema = docs.select(kept_columns).schema.add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string")

    def cut(batches):
        for batch in split_batches(batches, kept_columns.index(text)):
            column = batch.column(kept_columns.index(text))
            words = find_words(column)
            starts = surviving(words, hash_words(words), length, levels, tables)
            covered = np.zeros(len(words.starts) + 1, np.int64)
            covered[starts] += 1
            covered[starts + length] -= 1
            gone = np.cumsum(covered[:-1]) > 0
            texts, digests, removed = _kept_texts(column, words, gone)
            columns = [pa.array(texts, column.type) if name == text else batch.column(i)
                       for i, name in enumerate(kept_columns)]
            columns += [pa.array(words.counts(), pa.int64()), pa.array(removed, pa.int64()), pa.array(digests)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept_columns, *dict(added)])

    return docs.select(kept_columns).mapInArrow(freeing(cut), schema)


def _kept_texts(column: pa.Array, words: Words, gone: np.ndarray) -> tuple[list, list, np.ndarray]:
    """Per text: what is left of it, the SHA-256 of its kept words, and how many words went."""
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = total[words.first[1:]] - total[words.first[:-1]]
    data, texts, digests = words.data.tobytes(), [], []
    for i, n in enumerate(removed):
        a, b = words.first[i], words.first[i + 1]
        whole = data[words.offsets[i]:words.offsets[i + 1]]
        if not n:
            texts.append(column[i].as_py())
            digests.append(hashlib.sha256(b" ".join(whole.split())).hexdigest())
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]).astype(np.int8)))
        bounds = np.append(words.starts[a:b], words.offsets[i + 1])
        left = b"".join(data[bounds[p]:bounds[q]] for p, q in zip(edges[::2], edges[1::2], strict=True))
        texts.append(left.decode())
        digests.append(hashlib.sha256(b" ".join(left.split())).hexdigest())
    return texts, digests, removed


def passage_removal_digest(spark, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in repeated 35-word passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
