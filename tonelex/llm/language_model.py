"""An interpolated modified Kneser-Ney bigram model, counted in Spark and read from memory-mapped arrays.

Counts live in two corpus-wide tables of sorted hashes (see ``hash_tables``): how
often each word pair occurs, and for each word its count, the probability mass its
discounted pairs leave over, and the number of different words before it.  The
second table needs no pass over the pairs: summed over all places in the corpus, one
over the count of the pair found there is the number of different pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelex.llm.hash_tables import BLOCK, HashTable, build_table, in_chunks, shard_count, sum_by_hash
from tonelex.llm.memory import freeing
from tonelex.llm.words import find_words, hash_words, join_hashes, split_batches
from tonelex.session import job_dir

START, END = np.uint64(1), np.uint64(2)


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a batch's tokens, of the token before each, and the first token number of each text.

    Tokens are the words, A-Z as a-z, and one end per text; the first token follows a start mark.
    """
    words = find_words(texts, lower=True)
    first = words.first[:-1] + np.arange(len(texts))
    tokens = np.full(len(words.starts) + len(texts), END)
    tokens[np.arange(len(words.starts)) + words.owner()] = hash_words(words)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first] = START
    return tokens, before, first


def discounts(kinds: np.ndarray) -> np.ndarray:
    """Discount for counts 0, 1, 2 and 3 or more, from how many kinds were seen once to four times.

    The closed form of modified Kneser-Ney, kept within a twentieth of the count and
    the whole count, so that every word keeps some probability on tiny corpora.
    """
    n1, n2, n3, n4 = np.maximum(kinds, 1e-9)
    y = n1 / (n1 + 2 * n2)
    closed = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, k / 20), k) for k, d in enumerate(closed, 1))])


def _discount(counts: np.ndarray, by_count: np.ndarray) -> np.ndarray:
    return by_count[np.minimum(np.rint(counts), 3).astype(np.int64)]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: tables of pairs and words, discounts, and the totals that the formulas need."""

    pairs: HashTable
    words: HashTable           # count, mass left over after the word, number of different words before it
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    n_tokens: float
    n_words: float
    n_pair_kinds: float
    word_mass: float           # what the discounts of the lower order leave over

    def token_scores(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token after the one before it, and its count in training."""
        together = self.pairs.lookup(join_hashes(before, tokens))[:, 0].astype(float)
        context, own = self.words.lookup(before), self.words.lookup(tokens)
        unseen = 1 / (self.n_words + 1)
        lower = ((own[:, 2] - _discount(own[:, 2], self.word_discounts) + self.word_mass * unseen) / self.n_pair_kinds
                 if self.n_pair_kinds else np.full(len(tokens), unseen))
        total = np.maximum(context[:, 0], 1)
        higher = (together - _discount(together, self.pair_discounts) + context[:, 1] * lower) / total
        return np.log10(np.where(context[:, 0] > 0, higher, lower)), own[:, 0]

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` without ``text``, with these columns added (replacing any of those names).

        ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` (add-one unigram log10 probability of the text) and ``score``
        (the model's).  Null text counts as empty: its one token is the end.
        """
        added = [("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"),
                 ("score", "double")]
        kept = [c for c in docs.columns if c != text and c not in dict(added)]
        schema = docs.select(kept).schema
        for name, kind in added:
            schema = schema.add(name, kind)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, len(kept)):
                tokens, before, first = token_pairs(batch.column(len(kept)))
                scores, counts = self.token_scores(tokens, before)
                base = np.log10((counts + 1) / (self.n_tokens + self.n_words + 1))
                sizes = np.diff(np.append(first, len(tokens)))
                values = [pa.array(sizes), pa.array(np.add.reduceat((counts > 0).astype(np.int64), first)),
                          pa.array(np.full(len(first), int(self.n_tokens))), pa.array(np.add.reduceat(base, first)),
                          pa.array(np.add.reduceat(scores, first))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *values], names=schema.names)

        return docs.select(*kept, text).mapInArrow(freeing(run), schema)


def _kinds(values: np.ndarray) -> dict[str, float]:
    return {f"n{k}": float((np.rint(values) == k).sum()) for k in (1, 2, 3, 4)}


def train_language_model(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count a bigram model over all of ``docs``; null text is a text without words."""
    folder, shards = job_dir(docs.sparkSession, "language-model", fresh=True), shard_count(docs)
    texts = docs.select(text)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            tokens, before, _ = token_pairs(batch.column(0))
            return join_hashes(before, tokens), np.ones((len(tokens), 1), np.uint32)
        return in_chunks(split_batches(batches, 0), pairs, shards)

    table, summary = build_table(
        texts.mapInArrow(freeing(count_pairs), BLOCK), f"{folder}/pairs", shards, "uint32",
        finish=lambda hashes, counts: (hashes, counts, _kinds(counts[:, 0])),
        summary="n1 double, n2 double, n3 double, n4 double", stored="float32")
    pair_discounts = discounts(np.array(summary.groupBy().sum().first(), float))

    def describe_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            tokens, before, first = token_pairs(batch.column(0))
            together = table.lookup(join_hashes(before, tokens))[:, 0].astype(float)
            values = np.zeros((2 * len(tokens) + len(first), 3))
            values[:len(tokens), 0], values[:len(tokens), 2] = 1, 1 / together
            values[len(tokens):2 * len(tokens), 1] = _discount(together, pair_discounts) / together
            values[2 * len(tokens):, 0] = 1                      # the start mark, once a text
            return sum_by_hash(np.concatenate([tokens, before, np.full(len(first), START)]), values)
        return in_chunks(split_batches(batches, 0), words, shards)

    def totals(hashes: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
        own = values[hashes != START]
        return hashes, values, {"tokens": float(own[:, 0].sum()), "words": float(len(own)),
                                "kinds": float(np.rint(own[:, 2]).sum()), **_kinds(own[:, 2])}

    words, summary = build_table(
        texts.mapInArrow(freeing(describe_words), BLOCK), f"{folder}/words", shards, "float64", 3, finish=totals,
        summary="tokens double, words double, kinds double, n1 double, n2 double, n3 double, n4 double")
    n_tokens, n_words, n_kinds, *kinds = map(float, summary.groupBy().sum().first())
    word_discounts = discounts(np.array(kinds))
    more = n_words - kinds[0] - kinds[1]
    return LanguageModel(table, words, pair_discounts, word_discounts, n_tokens, n_words, n_kinds,
                         float(np.dot(word_discounts[1:], [kinds[0], kinds[1], more])))


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold: CRC-32 of the key as text, modulo ``folds``.  A null key does not."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def language_model_scores(spark, data_dir: str) -> DataFrame:
    """Score every document by a model trained on six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out("doc_id", 7, 2))
    return train_language_model(docs.where("not held_out")).score(docs)
