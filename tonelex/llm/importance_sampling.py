"""Documents drawn so that their n-grams resemble a target collection.

Every run of one to three words is a feature, hashed into buckets.  A bucket's gain is
the logarithm of how much more often the target has it than the documents do.  A
document's weight is the sum of its features' gains; adding Gumbel noise to it and
taking the highest sums draws documents without replacement, each in proportion to the
exponential of its weight.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonelex.llm.byte_words import plain_words
from tonelex.llm.words import split_batches
from tonelex.session import work_dir

BUCKETS = 10_000


def feature_codes(words: list[bytes], longest: int = 3) -> Iterator[int]:
    """CRC-32 of every run of 1 to ``longest`` words joined by a space.

    The checksum of a run continues that of the run without its last word, so each
    costs one step over one word.
    """
    spaced = [b" " + word for word in words]
    codes = list(map(crc32, words))
    yield from codes
    for size in range(2, longest + 1):
        codes = list(map(crc32, spaced[size - 1:], codes))
        yield from codes


def feature_buckets(words: list[bytes], buckets: int, longest: int) -> np.ndarray:
    """The bucket of each run."""
    return np.fromiter(feature_codes(words, longest), np.int64) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS, longest: int = 3) -> Counter:
    """How often each bucket occurs in all texts; at most ``buckets`` rows reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in split_batches(batches, 0):
            for document in batch.column(0).cast(pa.binary()).to_pylist():
                found.update(feature_buckets(plain_words(document), buckets, longest).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())],
                                         names=["bucket", "n"])

    rows = texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return Counter({r.bucket: r.n for r in rows.collect()})


def bucket_gains(raw: Counter, target: Counter, buckets: int = BUCKETS) -> list[int]:
    """Per bucket, 1000 times the natural logarithm of its share in the target over that in the documents, rounded down.

    Each bucket counts once more than it was seen, so that none has a share of zero.
    """
    all_raw, all_target = raw.total() + buckets, target.total() + buckets
    return [math.floor(1000 * math.log((target[b] + 1) * all_raw / ((raw[b] + 1) * all_target))) for b in range(buckets)]


def noise(key: object, seed: int) -> int:
    """1000 times a Gumbel-distributed number, rounded down, fixed by the key and the seed."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))


def importance_scores(docs: DataFrame, gains: list[int], key: str = "doc_id", text: str = "text", seed: int = 42,
                      longest: int = 3) -> DataFrame:
    """Per document: its key, ``n_words``, ``n_features``, ``weight`` (the sum of its gains) and ``score`` (with noise)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain_of = np.array(gains)
        for batch in split_batches(batches, 1):
            rows = []
            for name, document in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                words = plain_words(document)
                found = feature_buckets(words, len(gains), longest)
                weight = int(gain_of[found].sum())
                rows.append((len(words), len(found), weight, weight + noise(name, seed)))
            columns = [pa.array(map(itemgetter(i), rows), pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=schema.names)

    schema = docs.select(key).schema
    for name in ("n_words", "n_features", "weight", "score"):
        schema = schema.add(name, "long")
    return docs.select(key, F.col(text).cast("string")).mapInArrow(score, schema)


def draw_by_importance(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, key: str = "doc_id",
                       text: str = "text", seed: int = 42) -> DataFrame:
    """Every document's ``n_features``, ``weight`` and ``score``, and the ``rank`` of those drawn (null for the rest).

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn,
    highest scores first and ties by key.  Null text has no features; a null key is
    scored as the text "None" and comes after other keys; repeated rows are drawn one by one.  Only
    the columns named here are returned, whatever else ``docs`` has.  Without documents
    there are no rows; without a target all features weigh by their rarity in it alone.

    Ranks come from rows sorted over many tasks: each task numbers its own rows, and the
    tasks before it add how many they hold.
    """
    work_dir(docs.sparkSession)                                  # checkpoints go to the session's shared folder
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    scored = importance_scores(docs, gains, key, text, seed).withColumn("eligible", F.col("n_words") >= least_words).checkpoint()
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last(key), F.asc("weight"), F.asc("n_features")]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (scored.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
              .select("*", F.monotonically_increasing_id().alias("place")).checkpoint())
    part = F.shiftright("place", 33)                             # the number of the task, above the row number in it
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.count_if("eligible").alias("eligible_rows"))
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    everywhere = F.sum("eligible_rows").over(Window.partitionBy())
    offsets = sizes.select("part", before.alias("before"), F.floor(percent * everywhere / 100).alias("drawn"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    drawn = F.col("eligible") & (rank <= F.col("drawn"))
    return (placed.withColumn("part", part).join(F.broadcast(offsets), "part")       # one row per task
            .select(key, "n_features", "weight", "score", F.when(drawn, rank).alias("rank")))


def importance_draw(spark, data_dir: str) -> DataFrame:
    """The twentieth of all documents that is most like the benchmark texts, with every document's weight."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_by_importance(docs, target)
