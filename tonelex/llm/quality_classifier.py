"""A factorisation machine that scores the quality of texts.

Features are a text's words, hashed, and bins of structure statistics and of its
size.  The pairwise interactions of all features cost linear time: their sum is half
of the squared sum less the sum of squares, per factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonelex.llm.language_model import held_out
from tonelex.llm.memory import freeing
from tonelex.llm.words import Words, find_words, hash_words, split_batches

WORD_FEATURES = 1 << 14
BINS = 16
SHARES = np.array([0.002, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.85, 0.95])


def structure_bins(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Per text, the bin of each structure statistic: shares of kinds of bytes and words, and logarithms of sizes."""
    data, owner = words.data, words.owner()

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[words.offsets])

    upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
    digits, marks = (data >= 48) & (data <= 57), (data > 32) & (data < 127)
    size, counts = np.diff(words.offsets), words.counts()
    order = np.lexsort((hashes, owner))
    repeated = np.bincount(owner[order][1:][(np.diff(owner[order]) == 0) & (hashes[order][1:] == hashes[order][:-1])],
                           minlength=len(size))
    shares = [per_text(upper) / np.maximum(per_text(upper | lower), 1), per_text(marks & ~upper & ~lower & ~digits) / np.maximum(size, 1),
              per_text(digits) / np.maximum(size, 1), per_text(data >= 128) / np.maximum(size, 1),
              per_text(data == 10) / np.maximum(counts, 1), repeated / np.maximum(counts, 1)]
    sizes = [size, counts, size / np.maximum(counts, 1)]
    return np.stack([np.searchsorted(SHARES, s, "right") for s in shares]
                    + [np.minimum(np.log2(s + 1), BINS - 1).astype(np.int64) for s in sizes], axis=1)


STATISTICS = 9
FEATURES = WORD_FEATURES + STATISTICS * BINS


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of a batch as (text number, feature number, value), ordered by text.

    Word counts have unit length per text; each statistic adds 1 at its bin.
    """
    words = find_words(texts, lower=False)
    hashes = hash_words(words)
    lowered = hash_words(Words(np.where((words.data >= 65) & (words.data <= 90), words.data + np.uint8(32), words.data),
                               words.starts, words.ends, words.first, words.offsets))
    pairs, counts = np.unique(words.owner() * WORD_FEATURES + (lowered % np.uint64(WORD_FEATURES)).astype(np.int64),
                              return_counts=True)
    owner = pairs // WORD_FEATURES
    length = np.sqrt(np.bincount(owner, counts.astype(float) ** 2, minlength=len(texts)))
    bins = structure_bins(words, hashes) + WORD_FEATURES + BINS * np.arange(STATISTICS)
    rows = np.concatenate([owner, np.repeat(np.arange(len(texts)), STATISTICS)])
    order = np.argsort(rows, kind="stable")
    return (rows[order], np.concatenate([pairs % WORD_FEATURES, bins.ravel()])[order],
            np.concatenate([counts / length[owner], np.ones(bins.size)])[order])


@dataclass
class FactorisationMachine:
    """Weights of the features: a constant, one weight each, and one vector of factors each."""

    constant: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
        """The score before the logistic function, for ``count`` texts."""
        out = self.constant + np.bincount(rows, self.weights[features] * values, minlength=count)
        for factor in self.factors.T:
            part = factor[features] * values
            out += 0.5 * (np.bincount(rows, part, minlength=count) ** 2 - np.bincount(rows, part ** 2, minlength=count))
        return out


def fit(sizes: np.ndarray, features: np.ndarray, values: np.ndarray, labels: np.ndarray, n_factors: int = 6, epochs: int = 12, batch: int = 256, rate: float = 0.02,
        decay: float = 1e-4) -> FactorisationMachine:
    """Fit to binary labels by Adam on the logistic loss.

    ``features`` and ``values`` hold the texts' features one text after the other, ``sizes`` their numbers.
    """
    rng = np.random.default_rng(0)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    theta = np.concatenate([np.zeros((FEATURES + 1, 1)), rng.normal(0, 0.02, (FEATURES + 1, n_factors))], axis=1)
    mean, square, step = np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(epochs):
        for chosen in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // batch)):
            if not len(chosen):
                continue
            at = np.concatenate([np.arange(cuts[i], cuts[i + 1]) for i in chosen])
            who, f, x = np.repeat(np.arange(len(chosen)), cuts[chosen + 1] - cuts[chosen]), features[at], values[at]
            machine = FactorisationMachine(theta[-1, 0], theta[:-1, 0], theta[:-1, 1:])
            error = (1 / (1 + np.exp(-machine.margins(who, f, x, len(chosen)))) - labels[chosen]) / len(chosen)
            slope = decay * theta
            slope[-1] = 0
            slope[-1, 0] = error.sum()
            slope[:-1, 0] += np.bincount(f, error[who] * x, minlength=FEATURES)
            for k in range(1, n_factors + 1):
                part = theta[f, k] * x
                slope[:-1, k] += np.bincount(f, error[who] * x * (np.bincount(who, part, minlength=len(chosen))[who] - part),
                                             minlength=FEATURES)
            step += 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            theta = theta - rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return FactorisationMachine(float(theta[-1, 0]), theta[:-1, 0], theta[:-1, 1:])


def train_quality_classifier(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                             label: str = "quality", most_rows: int = 6000) -> FactorisationMachine:
    """Fit to labelled documents: at most ``most_rows`` of them, chosen by a hash of the key.

    This bound is what limits the work and memory of the fit, which runs in the
    driver.  Rows without a key, text or label are left out.  Without any rows every
    text scores 0.5.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("label_key")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("label_key"), "label_key").limit(most_rows))
    texts = (docs.select(F.col(text).alias("text"), F.col(key).alias("label_key")).where("text is not null")
             .join(F.broadcast(chosen), "label_key")             # at most most_rows small rows
             .select("text", "label", F.xxhash64("label_key").alias("place"), F.xxhash64("text").alias("print")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 0):
            rows, features, values = text_features(batch.column(0))
            cuts = np.searchsorted(rows, np.arange(1, batch.num_rows))
            packed = [pa.array([part.tobytes() for part in np.split(x, cuts)], pa.binary())
                      for x in (features.astype(np.int32), values.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([*packed, *batch.columns[1:]], names=["features", "amounts", "label", "place", "print"])

    schema = "features binary, amounts binary, label " + dict(texts.dtypes)["label"] + ", place long, print long"
    rows = texts.mapInArrow(freeing(describe), schema).orderBy("place", "print").limit(most_rows).toArrow()
    features, values = (np.frombuffer(b"".join(rows[name].to_pylist()), kind)
                        for name, kind in (("features", np.int32), ("amounts", np.float32)))
    sizes = np.array([len(f) // 4 for f in rows["features"].to_pylist()], np.int64)
    return fit(sizes, features, values, rows["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, machine: FactorisationMachine, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 as column ``name`` (replacing one of that name).

    Every text gets a score from its whole length; null counts as empty.
    """
    kept = [c for c in docs.columns if c != name]
    schema = docs.select(kept).schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, kept.index(text)):
            margins = machine.margins(*text_features(batch.column(kept.index(text))), batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return docs.select(kept).mapInArrow(freeing(run), schema)


def fit_on_folder(spark, data_dir: str) -> FactorisationMachine:
    """The classifier of a data folder, fitted to its labels outside the held-out fold."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return train_quality_classifier(docs, labels.where(~held_out("doc_id", 4, 2)))


def quality_scores(spark, data_dir: str, accept: float = 0.7) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of ``accept`` on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, fit_on_folder(spark, data_dir)).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))
