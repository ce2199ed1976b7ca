"""Packing of tokenized documents into sequences of bounded length: best fit, then swap-based local search."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tonelex.llm.memory import freeing
from tonelex.llm.token_ids import tokenizer_path, word_encoder
from tonelex.llm.words import split_batches
from tonelex.session import job_dir


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each length: longest first, each into the fullest bin that still has room."""
    bins, open_bins, used = np.empty(len(lengths), np.int64), defaultdict(list), 0
    free_sizes = 0                                               # bit r is set while some bin has r tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = free_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[free].pop()
            if not open_bins[free]:
                free_sizes ^= 1 << free
        else:
            free, chosen, used = capacity, used, used + 1
        bins[i] = chosen
        if free > size:
            open_bins[free - size].append(chosen)
            free_sizes |= 1 << (free - size)
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Exchange documents between underfull bins until no exchange is left.

    Bins are taken least filled first.  Each step moves a document out, exchanges one
    for a shorter one, or two for one, always so that an at least equally full bin
    gets as full as it can.  The sum of squared fills rises with every step, so the
    search ends.  It also ends once fewer bins could not hold what is there.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    needed = -(-int(fill.sum()) // capacity)
    underfull = np.flatnonzero(fill < capacity)
    part = np.flatnonzero(np.isin(bins, underfull))              # only these documents can take part
    size, where = lengths[part], bins[part]
    count, moving = len(fill), True
    while moving and count > needed:
        moving = False
        for source in underfull[np.argsort(fill[underfull], kind="stable")]:
            while 0 < fill[source] < capacity and count > needed:
                free = np.where((fill > 0) & (fill >= fill[source]), capacity - fill, -1)
                free[source] = -1
                step = _best_step(size, where, np.flatnonzero(where == source), free)
                if step is None:
                    break
                moving = True
                leaving, entering, target = step
                moved = size[leaving].sum() - size[entering].sum()
                where[leaving], where[entering] = target, source
                fill[source] -= moved
                fill[target] += moved
                count -= not fill[source]
    bins[part] = where
    return bins


def _best_step(size: np.ndarray, where: np.ndarray, own: np.ndarray, free: np.ndarray
               ) -> tuple[list[int], list[int], int] | None:
    """The move or exchange that takes most out of a bin: documents leaving, entering, and the other bin.

    ``free`` is the room in each bin, or -1 where nothing may go.
    """
    best, step, room = 0, None, int(free.max())
    own = own[np.unique(size[own], return_index=True)[1]]        # documents of one length are alike
    for leaving in [[i] for i in own] + [list(pair) for pair in combinations(own, 2)]:
        out = int(size[leaving].sum())
        if len(leaving) == 1 and best < out <= room:
            fits = np.flatnonzero(free >= out)
            best, step = out, (leaving, [], int(fits[np.argmin(free[fits])]))
        gain = out - size
        allowed = np.flatnonzero((gain > best) & (gain <= free[where]))
        if len(allowed):
            other = allowed[np.argmax(gain[allowed])]
            best, step = int(gain[other]), (leaving, [int(other)], int(where[other]))
    return step


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each length (0 to ``capacity``), in few bins."""
    return empty_bins(lengths, best_fit(lengths, capacity), capacity) if len(lengths) else np.zeros(0, np.int64)


def token_pieces(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", size: int = 4096, end_id: int = 1
                 ) -> DataFrame:
    """Tokenize every text, add ``end_id``, and cut what is longer than ``size``.

    Returns a row per piece: ``key``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids_crc32``, the CRC-32 of its little-endian 32-bit ids.  Null
    text is empty: one piece with the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(path), np.array([end_id], "<u4").tobytes()
        for batch in split_batches(batches, 1):
            rows = []
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()), strict=True):
                ids += end
                rows += [(name, n, a // 4, len(ids[a:a + 4 * size]) // 4, zlib.crc32(ids[a:a + 4 * size]))
                         for n, a in enumerate(range(0, len(ids), 4 * size))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             names=names)

    names = [key, "piece", "start", "length", "ids_crc32"]
    schema = docs.select(key).schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    types = [to_arrow_type(f.dataType) for f in schema]
    return docs.select(key, text).mapInArrow(freeing(cut), schema)


def pack_documents(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", size: int = 4096,
                   end_id: int = 1, group_pieces: int = 100_000) -> DataFrame:
    """Place every document in as few sequences of at most ``size`` tokens as the search finds.

    Returns the pieces of ``token_pieces`` with ``sequence_id`` and ``offset``, the
    piece's place in its sequence; sequences have no gaps.  Pieces are dealt evenly
    into groups of about ``group_pieces``, each packed by one task; a group wastes at
    most about one sequence more than packing all pieces together.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "token-pieces", fresh=True)
    token_pieces(docs, path, key, text, size, end_id).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    groups = -(-pieces.count() // group_pieces) or 1
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(groups)).cast("int"))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins = pack_lengths(lengths, size)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.concatenate([[True], np.diff(bins[order]) != 0])
        offsets = np.empty(len(rows), np.int64)
        offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        return rows.assign(sequence_id=bins * groups + rows["deal"], offset=offsets).drop(columns="deal")

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy("deal").applyInPandas(place, schema)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, tokenizer_path())
