"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

Fingerprints within the radius agree on at least two of ``radius + 2`` groups of
bits, so each fingerprint is filed under every pair of its groups and only
fingerprints filed together are compared; crowded keys are split by further bits.  A comparison stores bit planes
vertically: one 64-bit word holds one bit of 64 fingerprints.  Distances of all of
them grow together in carry-save counters, and a word is abandoned once all its
distances exceed the radius.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelex.llm.components import connected_components
from tonelex.llm.words import M1
from tonelex.operators.util import checked_broadcast
from tonelex.session import job_dir, work_dir

BITS = 64
ALL = ~np.uint64(0)
SMALL_GROUP = 64


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text as a signed 64-bit number.

    A-Z count as a-z.  A bit is set if it is set in over half of the XXH64 hashes of
    the word shingles, repeats included.  A text with fewer words than a shingle is
    one shingle; a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) \
        if len(words) >= shingle_words else [b" ".join(words)]
    digests = np.frombuffer(b"".join([xxhash.xxh64_digest(s, seed) for s in shingles]), np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(digests), 1 << 14):                  # bounded memory for very long texts
        counts += np.unpackbits(digests[at:at + (1 << 14)], axis=1).sum(axis=0, dtype=np.int64)
    return struct.unpack(">q", np.packbits(2 * counts > len(digests)).tobytes())[0]


def simhash_column(text: str, shingle_words: int = 3) -> Column:
    """The SimHash of a text column."""
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return fingerprints(F.col(text))


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """64 rows of words; bit i of row b is bit b of fingerprint i.  The last word is filled with zeros."""
    bits = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return pack(bits)


def pack(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words, first bit lowest."""
    missing = -bits.shape[-1] % 64
    bits = np.concatenate([bits, np.zeros((*bits.shape[:-1], missing), bits.dtype)], axis=-1)
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view("<u8")


def unpack(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=-1, bitorder="little").astype(bool)


def within_radius(differing: Callable[[int, np.ndarray], np.ndarray], wanted: np.ndarray, radius: int) -> np.ndarray:
    """Which of the ``wanted`` comparisons (packed bits, rows of words) differ in at most ``radius`` bits.

    ``differing(b, columns)`` gives, for the words in ``columns``, the comparisons
    that differ in bit b.
    """
    columns, over = np.arange(wanted.shape[1]), ~wanted
    size = radius.bit_length()
    start = (1 << size) - 1 - radius                            # so that a counter overflows at radius + 1
    counters = [np.full_like(over, ALL if start >> k & 1 else 0) for k in range(size)]
    for b in range(BITS):
        if b % 4 == 0:
            open_ = (over != ALL).any(axis=0)
            if open_.mean() < 0.75:                             # abandon words whose distances all exceed the radius
                columns, over, counters = columns[open_], over[:, open_], [c[:, open_] for c in counters]
            if not len(columns):
                break
        carry = differing(b, columns)
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over = over | carry
    found = np.zeros_like(wanted)
    found[:, columns] = ~over
    return found


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest reachable position for each position, given flat ``roots`` and further links."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right = left[apart], right[apart]
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (flat := roots[roots]).tobytes() != roots.tobytes():
            roots = flat


def _link_small(prints: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """Roots within groups of at most ``SMALL_GROUP`` neighbours: all groups are compared at once, offset by offset."""
    planes, roots = bit_planes(prints), np.arange(len(prints))
    planes = np.concatenate([planes, np.zeros((BITS, 1), np.uint64)], axis=1)
    for offset in range(1, SMALL_GROUP):
        same = np.zeros(len(prints), bool)
        same[:-offset] = group[offset:] == group[:-offset]
        if not same.any():
            break
        low, high = np.uint64(offset), np.uint64(64 - offset)

        def differing(b: int, columns: np.ndarray, low=low, high=high) -> np.ndarray:
            here = planes[b, columns]
            return (here ^ (here >> low | planes[b, columns + 1] << high))[None, :]

        left = np.flatnonzero(unpack(within_radius(differing, pack(same)[None, :], radius)[0])[:len(prints)])
        roots = merge_roots(roots, left, left + offset)
    return roots


def _link_large(prints: np.ndarray, radius: int) -> np.ndarray:
    """Roots within one large group: 64 members at a time are compared with all that follow."""
    planes, roots, count = bit_planes(prints), np.arange(len(prints)), len(prints)
    for at in range(0, count, 64):
        block = planes[:, at // 64]
        own = np.arange(min(64, count - at))
        set_bits = np.where((block[:, None] >> own.astype(np.uint64)) & np.uint64(1) != 0, ALL, np.uint64(0))
        rest = planes[:, at // 64:]
        wanted = pack(np.arange(at, count)[None, :] > (at + own)[:, None])
        found = within_radius(lambda b, columns, rest=rest, bits=set_bits: rest[b, columns][None, :] ^ bits[b][:, None],
                              wanted, radius)
        for i in own:                                           # a row's links at a time, so memory grows with the group
            near = np.flatnonzero(unpack(found[i])) + at
            near = near[roots[near] != roots[at + i]]
            if len(near):
                roots = merge_roots(roots, np.full(len(near), at + i), near)
    return roots


def link_groups(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, root fingerprint) that connect what is within the radius inside each run of equal keys."""
    group = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]])[:len(keys)])
    sizes = np.bincount(group)
    of_size = sizes[group]
    out = [(prints[:0], prints[:0])]
    small = (of_size > 1) & (of_size <= SMALL_GROUP)
    if small.any():
        part = prints[small]
        out.append((part, part[_link_small(part, group[small], radius)]))
    ends = np.cumsum(sizes)
    for g in np.flatnonzero(sizes > SMALL_GROUP):
        part = prints[ends[g] - sizes[g]:ends[g]]
        out.append((part, part[_link_large(part, radius)]))
    member, root = map(np.concatenate, zip(*out, strict=True))
    return member[member != root], root[member != root]


def finer_masks(mask: int, parts: int) -> list[int]:
    """``mask`` (signed 64-bit) widened by each of ``parts`` equal shares of the bits it leaves out."""
    left_out = [b for b in range(BITS) if not mask >> b & 1]
    wider = [mask % 2**BITS | sum(1 << int(b) for b in share) for share in np.array_split(left_out, parts)]
    return [struct.unpack("<q", struct.pack("<Q", m))[0] for m in wider]


def file_fingerprints(prints: DataFrame, radius: int, most_together: int) -> DataFrame:
    """Rows ``mask``, ``key``, ``fingerprint``: whatever is within the radius shares some mask and key.

    Fingerprints are filed under each pair of ``radius + 2`` bit groups.  Where more
    than ``most_together`` share a key, they are filed anew under longer keys: the bits
    left out are cut into ``radius + 1`` shares, and fingerprints within the radius
    agree on at least one of them.  This repeats until no key is crowded, so no task
    compares a large set and no link is lost.
    """
    spark = prints.sparkSession
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    groups = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [struct.unpack("<q", struct.pack("<Q", a | b))[0] for a, b in combinations(groups, 2)]
    filed = (prints.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
             .select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint"))
    settled = []
    while True:
        # Keys that leave out ``radius`` bits or fewer hold a handful of fingerprints at most.
        crowded = (filed.groupBy("mask", "key").count()
                   .where((F.col("count") > most_together) & (F.bit_count("mask") < BITS - radius))
                   .select("mask", "key").checkpoint())
        wider = [(m, w) for (m,) in crowded.select("mask").distinct().collect() for w in finer_masks(m, radius + 1)]
        if not wider:
            return reduce(DataFrame.unionByName, settled, filed)
        settled.append(filed.join(checked_broadcast(crowded), ["mask", "key"], "left_anti"))
        steps = crowded.join(F.broadcast(spark.createDataFrame(wider, "mask long, wider long")), "mask")
        filed = (filed.join(checked_broadcast(steps), ["mask", "key"])
                 .select(F.col("wider").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("wider")).alias("key"), "fingerprint"))


def link_fingerprints(prints: DataFrame, radius: int = 3, most_together: int = 1 << 15) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``, long) that differ in at most ``radius`` bits.

    Returns ``node`` and ``other``: not all pairs, but enough links to connect
    whatever is connected.  At most about ``most_together`` fingerprints are compared
    with each other in one task; larger sets are split by further bits.
    """
    work_dir(prints.sparkSession)
    filed = (file_fingerprints(prints, radius, most_together)
             .repartition("mask", "key").sortWithinPartitions("mask", "key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                mask, key, value = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                # One number per (mask, key); two that meet would only be compared needlessly.
                keys = np.concatenate([keys, key.astype(np.uint64) * M1 + mask.astype(np.uint64)])
                values = np.concatenate([values, value.astype(np.uint64)])
                if not len(keys):
                    continue
            # The last run of equal keys may go on in the next batch.
            end = len(keys) if batch is None else np.max(np.flatnonzero(keys != keys[-1]), initial=-1) + 1
            if end:
                member, root = link_groups(keys[:end], values[:end], radius)
                yield pa.RecordBatch.from_arrays([pa.array(member.astype(np.int64)), pa.array(root.astype(np.int64))],
                                                 names=["node", "other"])
                keys, values = keys[end:], values[end:]

    return filed.mapInArrow(link, "node long, other long")


def fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """Of every fingerprint in ``prints`` (``key``, ``fingerprint``) its ``smallest`` key and the ``root`` of its group."""
    distinct = prints.groupBy("fingerprint").agg(F.min("key").alias("smallest")).checkpoint()
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), radius))
    return (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select("fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")))


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          radius: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every row: ``key``, ``fingerprint`` (long) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits;
    a group is whatever is connected by links, named by its smallest ``key``.
    Texts without words share fingerprint 0 and are linked like any other.  Repeated
    rows stay; a row with a null key is grouped but never names a group unless all
    its members lack a key.  Only fingerprints are compared and connected, so any
    number of exact copies costs one of them.
    """
    work_dir(docs.sparkSession)
    prints = docs.select(F.col(key).alias("key"), simhash_column(text, shingle_words).alias("fingerprint")).checkpoint()
    placed = fingerprint_groups(prints, radius)
    named = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return (prints.join(placed.join(named, "root").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                       radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key (null last).

    Groups are told apart by their fingerprints, as different texts can share a key or lack one.  All columns
    are kept, whatever their names.  The documents are stored once with their fingerprints and a number per row.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "fingerprints", fresh=True)
    # A row is kept as one value, so that its columns cannot clash with these.
    (docs.select(F.struct("*").alias("doc"), F.col(key).alias("key"), simhash_column(text, shingle_words).alias("fingerprint"),
                 F.monotonically_increasing_id().alias("row")).write.parquet(folder))
    stored = spark.read.parquet(folder)
    placed = fingerprint_groups(stored.select("key", "fingerprint"), radius)
    kept = (stored.select("key", "fingerprint", "row").join(placed.select("fingerprint", "root"), "fingerprint").groupBy("root")
            .agg(F.min_by("row", F.struct(F.col("key").isNull(), "key", "fingerprint", "row")).alias("row")))
    return stored.join(kept, "row", "left_semi").select("doc.*")


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
