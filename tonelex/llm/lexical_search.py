"""Ranked lexical search with posting lists in blocks of similar documents.

Each task indexes its documents a batch at a time.  A term's posting list is ordered by
document similarity and cut into blocks, and each block keeps a summary: the largest
gain that any of its documents has for each term.  A query's score against a summary is
therefore never less than its score against a document of the block, so a block is
skipped exactly when that bound stays below the lowest score still of use.  All
scores are integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonelex.llm.byte_words import plain_words
from tonelex.llm.words import split_batches

QUERIES_AT_ONCE = 2048
SAMPLE = 4096
BLOCK = 16
MERGE_GROUPS = 256
BATCH_BYTES = 4_000_000                                          # more documents at once make more alike blocks


@dataclass(frozen=True)
class Query:
    """A query's different terms, as positions in the vocabulary, and how often it has each."""

    terms: np.ndarray
    repeats: np.ndarray


@dataclass(frozen=True)
class Scoring:
    """What the score of a document needs to know about the collection."""

    documents: int             # with at least one word
    length: int                # words of all documents
    weights: np.ndarray        # of each term of the vocabulary

    def gains(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Score of one query term in a document of ``lengths`` words that has it ``counts`` times."""
        scale = 75 + 25 * lengths * self.documents // max(self.length, 1)
        return self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * scale))


def term_weight(documents: int, frequency: int) -> int:
    """Weight of a term that ``frequency`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency + 1)))


def count_terms(texts: pa.Array, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per document, then one entry for each document and term of the vocabulary it holds: document, term, count."""
    words = [plain_words(text) for text in texts.cast(pa.binary()).to_pylist()]
    lengths = np.array([len(w) for w in words], np.int64)
    terms = np.fromiter(map(vocabulary.get, chain.from_iterable(words), repeat(-1)), np.int64, int(lengths.sum()))
    pairs = (np.repeat(np.arange(len(words)), lengths) * len(vocabulary) + terms)[terms >= 0]
    pairs, counts = np.unique(pairs, return_counts=True)
    return lengths, pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1), counts


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def total_by_span(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, each at least one long."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0, np.int64)


class BatchIndex:
    """Documents of one batch: their gains by document and by term, and blocks of the lists that need them."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, gains: np.ndarray, n_docs: int, n_terms: int):
        self.terms, self.gains, self.n_docs, self.n_terms = terms, gains, n_docs, n_terms
        self.doc_cuts = np.searchsorted(docs, np.arange(n_docs + 1))
        self.by_term = np.argsort(terms, kind="stable")
        self.list_docs = docs[self.by_term]
        self.list_cuts = np.searchsorted(terms[self.by_term], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, terms, gains)

    def all_scores(self, query: Query) -> np.ndarray:
        """The query's score in every document."""
        starts, ends = self.list_cuts[query.terms], self.list_cuts[query.terms + 1]
        at = spans(starts, ends)
        values = self.gains[self.by_term[at]] * np.repeat(query.repeats, ends - starts)
        scores = np.zeros(self.n_docs, np.int64)
        np.add.at(scores, self.list_docs[at], values)
        return scores

    def needed_terms(self, query: Query, least: int) -> np.ndarray:
        """Terms of which a document must hold one to reach ``least``: the others' highest gains add up to less."""
        caps = self.highest[query.terms] * query.repeats
        order = np.argsort(caps, kind="stable")
        needed = query.terms[order[np.cumsum(caps[order]) >= least]]
        return needed[self.highest[needed] > 0]

    def build_blocks(self, terms: np.ndarray) -> None:
        """Cut the lists of ``terms`` (sorted) into blocks of similar documents and summarise each block."""
        starts, ends = self.list_cuts[terms], self.list_cuts[terms + 1]
        owner = np.repeat(np.arange(len(terms)), ends - starts)
        docs = self.list_docs[spans(starts, ends)]
        docs = docs[np.lexsort((docs, self.similarity_order()[docs], owner))]
        first = np.repeat(np.cumsum(ends - starts) - (ends - starts), ends - starts)
        number = np.arange(len(docs)) - first                    # place in the term's list
        opens = np.flatnonzero(number % BLOCK == 0)
        self.block_docs, self.block_cuts = docs, np.append(opens, len(docs))
        self.term_blocks = np.full(self.n_terms + 1, -1)
        self.term_blocks[terms] = np.searchsorted(owner[opens], np.arange(len(terms)))
        self.block_counts = np.zeros(self.n_terms, np.int64)
        self.block_counts[terms] = np.bincount(owner[opens], minlength=len(terms))
        block = np.repeat(np.arange(len(opens)), np.diff(self.block_cuts))
        entries = spans(self.doc_cuts[docs], self.doc_cuts[docs + 1])
        place = np.repeat(block, self.doc_cuts[docs + 1] - self.doc_cuts[docs]) * self.n_terms + self.terms[entries]
        order = np.argsort(place, kind="stable")
        place = place[order]
        new = np.flatnonzero(np.diff(place, prepend=-1))
        self.summary_terms = place[new] % self.n_terms
        self.summary_gains = np.maximum.reduceat(self.gains[entries][order], new)
        self.summary_cuts = np.searchsorted(place[new] // self.n_terms, np.arange(len(opens) + 1))

    def similarity_order(self) -> np.ndarray:
        """A number per document, close for similar ones: on which side of 12 fixed random planes its gains lie."""
        planes = np.random.default_rng(0).standard_normal((self.n_terms, 12)).astype(np.float32)
        sizes = np.diff(self.doc_cuts)
        sums = np.zeros((self.n_docs, 12), np.float32)
        if len(self.terms):
            full = np.flatnonzero(sizes)
            sums[full] = np.add.reduceat(planes[self.terms] * self.gains[:, None].astype(np.float32), self.doc_cuts[full])
        sides = sums > np.median(sums, axis=0)
        return sides @ (1 << np.arange(12))

    def candidates(self, query: Query, needed: np.ndarray, least: int, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the blocks that may reach ``least``, and their scores.  ``repeats`` is the query by vocabulary."""
        blocks = spans(self.term_blocks[needed], self.term_blocks[needed] + self.block_counts[needed])
        at = spans(self.summary_cuts[blocks], self.summary_cuts[blocks + 1])
        bounds = total_by_span(self.summary_gains[at] * repeats[self.summary_terms[at]], self.summary_cuts[blocks + 1] - self.summary_cuts[blocks])
        blocks = blocks[bounds >= least]
        docs = np.unique(self.block_docs[spans(self.block_cuts[blocks], self.block_cuts[blocks + 1])])
        at = spans(self.doc_cuts[docs], self.doc_cuts[docs + 1])
        return docs, total_by_span(self.gains[at] * repeats[self.terms[at]], self.doc_cuts[docs + 1] - self.doc_cuts[docs])


class Best:
    """The highest scores of one query so far, ties by smaller key."""

    def __init__(self, size: int, least: int):
        self.size, self.least = size, max(least, 1)
        self.keys, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            keys, scores = np.append(self.keys, keys[good]), np.append(self.scores, scores[good])
            order = np.lexsort((keys, -scores))[:self.size]
            self.keys, self.scores = keys[order], scores[order]
            if len(order) == self.size:
                self.least = int(self.scores[-1])


def best_in_batch(index: BatchIndex, keys: np.ndarray, queries: list[Query], best: list[Best]) -> None:
    """Add a batch's documents to the best of each query."""
    needed = {}
    for number, query in enumerate(queries):
        if best[number].least > 1:
            needed[number] = index.needed_terms(query, best[number].least)
        elif len(query.terms):
            best[number].add(keys, index.all_scores(query))      # too few found so far for any bound
    wanted = np.unique(np.concatenate([*needed.values(), np.zeros(0, np.int64)]))
    if not len(wanted):
        return
    index.build_blocks(wanted)
    repeats = np.zeros(index.n_terms, np.int64)
    for number, terms in needed.items():
        if len(terms):
            query = queries[number]
            repeats[query.terms] = query.repeats
            docs, scores = index.candidates(query, terms, best[number].least, repeats)
            best[number].add(keys[docs], scores)
            repeats[query.terms] = 0


def collection_scoring(docs: DataFrame, vocabulary: dict[bytes, int]) -> Scoring:
    """Counts over all documents; one row per query term reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)         # the last two: documents with words, and words
        for batch in split_batches(batches, 0):
            lengths, _, terms, _ = count_terms(batch.column(0), vocabulary)
            totals[:-2] += np.bincount(terms, minlength=len(vocabulary))
            totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], names=["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = Counter({r.term: r.n for r in rows})
    documents = found[len(vocabulary)]
    return Scoring(documents, found[len(vocabulary) + 1], np.array([term_weight(documents, found[t]) for t in range(len(vocabulary))], np.int64))


def best_documents(docs: DataFrame, queries: list[Query], vocabulary: dict[bytes, int], scoring: Scoring, k: int, least: list[int]) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``query`` (its number), ``rank``, ``doc``, ``score``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k, score) for score in least]
        for batch in split_batches(batches, 1, BATCH_BYTES):
            lengths, owner, terms, counts = count_terms(batch.column(1), vocabulary)
            index = BatchIndex(owner, terms, scoring.gains(terms, counts, lengths[owner]), batch.num_rows, len(vocabulary))
            best_in_batch(index, batch.column(0).to_numpy(), queries, best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.keys) for b in best]), pa.int32()),
             pa.array(np.concatenate([b.keys for b in best])), pa.array(np.concatenate([b.scores for b in best]))], names=["query", "doc", "score"])

    found = docs.where("doc is not null").select("doc", "text").mapInArrow(search, "query int, doc long, score long")
    found = found.withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
    # Tasks are merged in groups first, so no task receives a query's finds of every task.
    for keys in (["query", "part"], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc"))).where(F.col("rank") <= k)
    return found.select("query", "rank", "doc", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text", query_key: str = "item_id",
           query_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query, all of them if fewer score above 0.

    A term's score in a document grows with its count there, levels off, and is smaller in
    longer documents and for terms that many documents hold; a query's score adds those of its terms,
    repeats included.  Returns ``query_key``, ``rank`` (from 1), ``key`` and ``score``; equal scores
    rank by smaller key.  Keys of documents are whole numbers.

    Null and empty texts match nothing.  Documents without a key count in the statistics but are never
    returned; repeated documents are ranked one by one.  Texts that share a query key form one query,
    equal ones once; a null query key is a key like any other.  Other columns are ignored.

    Queries are answered ``QUERIES_AT_ONCE`` at a time, each lot against all documents.  The best
    scores within about ``SAMPLE`` documents are found first: every true result scores as much or
    more, so all tasks start with a bound.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("text"))
    asked = queries.groupBy(F.col(query_key).alias("name")).agg(F.array_join(F.array_sort(F.collect_set(query_text)), " ").alias("text"))
    lots = -(-asked.count() // QUERIES_AT_ONCE)
    out = spark.createDataFrame([], queries.select(query_key).schema.add("rank", "integer").add(key, "long").add("score", "long"))
    for lot in range(lots):
        items = asked.where(F.pmod(F.xxhash64("name"), F.lit(lots)) == lot).collect()
        words = [Counter(plain_words(r.text.encode())) for r in items]
        vocabulary = {word: number for number, word in enumerate(sorted(set().union(*words)))}
        asked_terms = [Query(np.array([vocabulary[w] for w in found], np.int64), np.array(list(found.values()), np.int64)) for found in words]
        scoring = collection_scoring(docs, vocabulary)
        least = [0] * len(items)
        if scoring.documents > 2 * SAMPLE:
            sample = docs.where(F.pmod(F.xxhash64("doc"), F.lit(scoring.documents // SAMPLE)) == 0)
            for row in best_documents(sample, asked_terms, vocabulary, scoring, k, least).where(F.col("rank") == k).collect():
                least[row.query] = row.score
        found = best_documents(docs, asked_terms, vocabulary, scoring, k, least)
        names = spark.createDataFrame([(number, r.name) for number, r in enumerate(items)],
                                      queries.select(F.lit(0).alias("query"), F.col(query_key).alias("name")).schema)
        out = out.unionByName(found.join(F.broadcast(names), "query").select(F.col("name").alias(query_key), "rank", F.col("doc").alias(key), "score"))
    return out


def benchmark_search(spark, data_dir: str) -> DataFrame:
    """The 20 documents nearest in words to each benchmark text."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
