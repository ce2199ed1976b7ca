"""Corpus-wide tables of 64-bit hashes: counted in Spark, kept as sorted arrays, memory-mapped by tasks.

Each task reduces its rows to sorted unique hashes with summed values and sends
one packed block per shard, so a hash that fills the corpus costs one entry per
task.  One task per shard merges the blocks and writes the shard as plain arrays
into the job's folder under ``spark.checkpoint.dir``.  Later tasks look hashes up
in the mapped files: the table is never broadcast, nor held in any process's own
memory.  A shard holds one range of hashes; as their number follows
``spark.sql.shuffle.partitions``, shards keep their size when that setting grows
with the data.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

BLOCK = "shard int, hashes binary, amounts binary"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{os.path.abspath(uri)}")


def write_array(uri: str, values: np.ndarray) -> None:
    """Write an array's bytes; the file appears under its name only when complete, so a repeated task is harmless."""
    store, path = _located(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(np.ascontiguousarray(values).data)
    store.move(draft, path)


@lru_cache(maxsize=4096)
def map_array(uri: str, dtype: str) -> np.ndarray:
    """Memory-map an array file.  A file that is not on a mounted folder is first copied to this process's own
    temporary file, which is already unlinked and so disappears with the process."""
    store, path = _located(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.zeros(0, dtype)
    with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
        while piece := source.read(1 << 24):
            copy.write(piece)
        copy.flush()
        return np.memmap(copy, dtype, "r") if copy.tell() else np.zeros(0, dtype)


def shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash: shards are equal ranges, in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def sum_by_hash(hashes: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted unique hashes and, for each, the sums of the rows of ``amounts``."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
    return hashes[first], np.add.reduceat(amounts[order], first, axis=0, dtype=amounts.dtype) if len(first) else amounts[:0]


def pack_blocks(hashes: np.ndarray, amounts: np.ndarray, shards: int) -> pa.RecordBatch:
    """One row per shard with that shard's part of sorted hashes and their amounts."""
    cuts = np.searchsorted(shard_of(hashes, shards), np.arange(shards + 1))
    full = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array([hashes[cuts[s]:cuts[s + 1]].tobytes() for s in full], pa.binary()),
         pa.array([amounts[cuts[s]:cuts[s + 1]].tobytes() for s in full], pa.binary())],
        names=["shard", "hashes", "amounts"])


@dataclass(frozen=True)
class HashTable:
    """A written table: hashes as uint64 and one row of ``width`` values of type ``dtype`` for each."""

    folder: str
    shards: int
    dtype: str
    width: int = 1

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The values of each hash, zero for a hash that the table lacks."""
        wanted, back = np.unique(hashes, return_inverse=True)
        found = np.zeros((len(wanted), self.width), self.dtype)
        cuts = np.searchsorted(shard_of(wanted, self.shards), np.arange(self.shards + 1))
        for s in np.flatnonzero(np.diff(cuts)):
            keys = map_array(f"{self.folder}/{s}.keys", "uint64")
            if len(keys):
                part = wanted[cuts[s]:cuts[s + 1]]
                at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
                hit = keys[at] == part
                values = map_array(f"{self.folder}/{s}.values", self.dtype).reshape(-1, self.width)
                found[cuts[s]:cuts[s + 1]][hit] = values[at[hit]]
        return found[back]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        return self.lookup(hashes)[:, 0] != 0


def build_table(blocks: DataFrame, folder: str, shards: int, dtype: str, width: int = 1,
                finish: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, dict]] | None = None,
                summary: str = "entries long", stored: str | None = None) -> tuple[HashTable, DataFrame]:
    """Merge packed blocks into a table under ``folder`` and return it with one summary row per shard.

    ``dtype`` is that of the blocks; counts are added up as 64-bit numbers, so no sum wraps round.  ``stored`` is the
    type of the table's values, if another: float32 holds counts up to 16,777,216 exactly and any larger one to seven digits.

    ``finish`` may change or filter a shard's summed rows before they are
    written, and adds the values of ``summary``.  Every shard gets files, so a
    lookup never meets a missing one.  Evaluating the summary runs the build.
    """
    names, kept_as = [part.split()[0] for part in summary.split(",")], stored or dtype

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(rows["hashes"]), "uint64")
        amounts = np.frombuffer(b"".join(rows["amounts"]), dtype).reshape(-1, width)
        amounts = amounts.astype("uint64") if amounts.dtype.kind == "u" else amounts
        del rows
        hashes, amounts = sum_by_hash(hashes, amounts)
        extra = {}
        if finish:
            hashes, amounts, extra = finish(hashes, amounts)
        write_array(f"{folder}/{key[0]}.keys", hashes)
        if np.dtype(kept_as).kind == "u":
            amounts = np.minimum(amounts, np.iinfo(kept_as).max)
        write_array(f"{folder}/{key[0]}.values", amounts.astype(kept_as))
        return pd.DataFrame([{"entries": len(hashes), **extra}])[names]

    spark = blocks.sparkSession
    empty = spark.range(shards).selectExpr("int(id) shard", "binary('') hashes", "binary('') amounts")
    return (HashTable(folder, shards, kept_as, width),
            blocks.unionByName(empty).groupBy("shard").applyInPandas(merge, summary))


def shard_count(blocks_of: DataFrame) -> int:
    """Shards for a table built in this session."""
    return int(blocks_of.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_chunks(batches: Iterator[pa.RecordBatch], rows: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
              shards: int, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Sum the (hashes, amounts) of a task's batches in chunks of about ``limit`` entries and pack them."""
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        kept.append(rows(batch))
        if sum(len(h) for h, _ in kept) >= limit:
            yield pack_blocks(*sum_by_hash(*map(np.concatenate, zip(*kept, strict=True))), shards)
            kept = []
    if kept:
        yield pack_blocks(*sum_by_hash(*map(np.concatenate, zip(*kept, strict=True))), shards)
