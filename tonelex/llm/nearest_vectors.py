"""Approximate nearest neighbours by inner product, from several shifted Hilbert curves.

Vectors are projected to a few dimensions in several ways, and each projection is
ordered along a Hilbert curve, on which near points tend to stay near.  Each curve is
cut into ranges of equal size.  A query is compared with the ranges around its own
place on every curve; the candidates of all curves are merged and ranked by their
exact inner product.  How many ranges it takes is measured, not assumed: a bounded
sample of queries is searched exhaustively first, and the search reaches as far along
the curves as their true neighbours lie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonelex.session import work_dir

AXES, BITS = 8, 7


def hilbert_order(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each cell (rows of coordinates below ``2 ** bits``) along a Hilbert curve.

    Works on all rows at once, from the highest bit down: where a coordinate's bit is
    set the lower bits of the first one are inverted, elsewhere they are exchanged.
    """
    x = cells.astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for axis in x:
            is_set = (axis >> b & 1).astype(bool)
            swap = np.where(is_set, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(is_set, low, swap)
            axis ^= swap
    for n in range(1, len(x)):
        x[n] ^= x[n - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flip
    place = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> b & 1
    return place


@dataclass(frozen=True)
class Curves:
    """Projections of vectors onto several Hilbert curves.

    For the largest inner product, a stored vector gets one more coordinate that
    brings it to the length ``longest``, and a query gets that length with the extra
    coordinate zero; nearest then means closest.
    """

    longest: float
    directions: np.ndarray     # curve, dimension + 1, axis
    low: np.ndarray            # curve, axis: where the grid begins
    width: np.ndarray          # curve, axis: its extent

    def places(self, vectors: np.ndarray, as_query: bool) -> np.ndarray:
        """Place of each vector on each curve, with some bits of its own so that a crowded cell can be divided."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        if as_query:
            full = np.hstack([vectors * (self.longest / length), np.zeros_like(length)])
        else:
            full = np.hstack([vectors, np.sqrt(np.maximum(self.longest ** 2 - length ** 2, 0))])
        own = np.abs(np.floor(vectors.sum(axis=1) * 1e6)).astype(np.int64) % 127
        out = []
        for turn, low, width in zip(self.directions, self.low, self.width, strict=True):
            cells = np.clip((full @ turn - low) / width * (1 << BITS), 0, (1 << BITS) - 1)
            out.append(hilbert_order(cells) << 7 | own)
        return np.stack(out, axis=1)


def draw_curves(sample: np.ndarray, longest: float, count: int) -> Curves:
    """Random projections whose grids, each shifted by a part of a cell, cover a sample of the vectors."""
    rng = np.random.default_rng(7)
    extra = np.sqrt(np.maximum(longest ** 2 - (sample ** 2).sum(axis=1, keepdims=True), 0))
    directions = rng.normal(size=(count, sample.shape[1] + 1, AXES))
    seen = np.stack([np.hstack([sample, extra]) @ d for d in directions])
    middle, spread = seen.mean(axis=1), np.maximum(seen.std(axis=1), 1e-9)
    shift = rng.uniform(0, 1, middle.shape) * spread
    return Curves(longest, directions, middle - 3 * spread - shift, 7 * spread)


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def best_matches(queries: np.ndarray, vectors: np.ndarray, ids: pa.Array, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ``most`` best (id, score), ties to the smaller id; short rows are filled with score -inf.

    ``ids`` lists, for each vector, the smallest ids of the rows that hold it.
    """
    if isinstance(ids, pa.ChunkedArray):
        ids = ids.combine_chunks()
    flat, owner = ids.flatten().to_numpy(), np.repeat(np.arange(len(ids)), np.diff(ids.offsets.to_numpy()))
    found, scores = np.full((len(queries), most), -1), np.full((len(queries), most), -np.inf)
    for at in range(0, len(queries), 256):
        products = (queries[at:at + 256] @ vectors.T)
        take = min(most, products.shape[1])
        limit = np.partition(products, -take, axis=1)[:, -take]
        row, vector = np.nonzero(products >= limit[:, None])
        per_vector = np.bincount(owner, minlength=len(vectors))
        first = np.concatenate([[0], np.cumsum(per_vector)])
        row_of = np.repeat(row, per_vector[vector])
        step = np.arange(len(row_of)) - np.repeat(np.cumsum(per_vector[vector]) - per_vector[vector], per_vector[vector])
        id_at = np.repeat(first[vector], per_vector[vector]) + step
        score, name = np.repeat(products[row, vector], per_vector[vector]), flat[id_at]
        order = np.lexsort((name, -score, row_of))
        row_of, score, name = row_of[order], score[order], name[order]
        rank = np.arange(len(row_of)) - np.searchsorted(row_of, row_of)
        kept = rank < most
        found[at + row_of[kept], rank[kept]], scores[at + row_of[kept], rank[kept]] = name[kept], score[kept]
    return found, scores


def _merge(names: np.ndarray, found: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` best different ids of each query from many partial lists, as sorted (query, id, score)."""
    query = np.repeat(names, found.shape[1])
    keep = scores.ravel() > -np.inf
    query, found, scores = query[keep], found.ravel()[keep], scores.ravel()[keep]
    order = np.lexsort((found, query))
    query, found, scores = query[order], found[order], scores[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (found[1:] != found[:-1])  # one vector can be met on several curves
    query, found, scores = query[new], found[new], scores[new]
    order = np.lexsort((found, -scores, query))
    query, found, scores = query[order], found[order], scores[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < most
    return query[kept], found[kept], scores[kept]


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can take part: finite, not all zero, of the most common dimension."""
    v = F.col("vector")
    good = (rows.select(F.col(key).alias("id"), F.col(vector).alias("vector")).where("id is not null and vector is not null")
            .where(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)))
    dimension = good.agg(F.mode(F.size("vector"))).first()[0] or 0
    return good.where(F.size("vector") == dimension)


def nearest_vectors(rows: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = 20,
                    curves: int = 4, recall: float = 0.97, sampled_queries: int = 200, range_rows: int = 4096,
                    task_queries: int = 20_000) -> DataFrame:
    """The ``k`` nearest rows of each query by largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on column ``id``.  All rows but the query's own are
    candidates; ties go to the smaller id.  Null, zero or non-finite vectors, and
    rows without an id, take no part.  Equal vectors are compared once and stand for
    their ``k + 1`` smallest ids, which is all that a result can need.  ``recall`` is
    the share of true neighbours that the reach along the curves must cover for
    ``sampled_queries`` queries.
    """
    spark = rows.sparkSession
    work_dir(spark)
    most = k + 1
    usable = usable_vectors(rows, key, vector).distinct()
    same = Window.partitionBy("vector").orderBy("id")
    points = (usable.withColumn("n", F.row_number().over(same)).where(F.col("n") <= most)
              .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    asked = usable.where(is_query).join(points.select("vector", F.col("ids")[0].alias("name")), "vector").select("id", "name")
    names = asked.select("name").distinct()
    questions = points.withColumn("name", F.col("ids")[0]).join(names, "name").select("name", "vector").checkpoint()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n_points, n_questions = points.count(), questions.count()
    if not n_questions:
        return empty
    longest = math.sqrt(points.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()[0])
    sample = questions.orderBy(F.xxhash64("name"), "name").limit(sampled_queries).toArrow()
    tried = _matrix(sample["vector"])
    space = draw_curves(tried, longest, curves)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = space.places(_matrix(batch.column(0)), as_query=False)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(places))], names=["vector", "ids", "places"])

    kind = dict(points.dtypes)["vector"]
    placed = points.mapInArrow(place, f"vector {kind}, ids array<bigint>, places array<bigint>").checkpoint()
    ranges = max(1, math.ceil(n_points / range_rows))
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = [np.array(b) for b in placed.agg(*[
        F.percentile_approx(F.col("places")[c], cuts, max(10_000, 20 * ranges)) for c in range(curves)]).first()] if cuts \
        else [np.zeros(0)] * curves

    def range_of(places: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, p, "right") for b, p in zip(bounds, places.T, strict=True)], axis=1)

    reach = _measure_reach(placed, tried, range_of, space, k, recall) if ranges > 1 else 0
    parts = max(1, math.ceil(n_questions * min(1, (2 * reach + 1) / ranges) / task_queries))

    def spread_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = range_of(np.array(batch.column(2).to_pylist()).reshape(-1, curves))
            for c in range(curves):
                for part in range(parts):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((own[:, c] * curves + c) * parts + part), batch.column(0), batch.column(1)],
                        names=["cell", "vector", "ids"])

    def spread_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name = batch.column(0).to_numpy()
            own = range_of(space.places(_matrix(batch.column(1)), as_query=True)) if len(name) else np.zeros((0, curves), int)
            for c in range(curves):
                for step in range(-reach, reach + 1):
                    there = np.flatnonzero((own[:, c] + step >= 0) & (own[:, c] + step < ranges))
                    cell = ((own[there, c] + step) * curves + c) * parts + name[there] % parts
                    yield pa.RecordBatch.from_arrays([pa.array(cell), *(x.take(pa.array(there)) for x in batch.columns)],
                                                     names=["cell", "name", "vector"])

    def search(queries: pa.Table, stored: pa.Table) -> pa.Table:
        names, found, scores = np.zeros(0, np.int64), np.zeros((0, most), np.int64), np.zeros((0, most))
        if len(queries) and len(stored):
            names = queries["name"].to_numpy()
            found, scores = best_matches(_matrix(queries["vector"]), _matrix(stored["vector"]), stored["ids"], most)
        return pa.table({"name": names, "found": pa.array([f.tobytes() for f in found], pa.binary()),
                         "scores": pa.array([s.tobytes() for s in scores], pa.binary())})

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        found = np.frombuffer(b"".join(lists["found"]), np.int64).reshape(-1, most)
        scores = np.frombuffer(b"".join(lists["scores"])).reshape(-1, most)
        query, found, scores = _merge(lists["name"].to_numpy(), found, scores, most)
        first = np.flatnonzero(np.diff(query, prepend=query[:1] - 1))
        return pd.DataFrame({"name": query[first], "ids": np.split(found, first[1:]), "scores": np.split(scores, first[1:])})

    partial = (questions.mapInArrow(spread_queries, f"cell long, name long, vector {kind}").groupBy("cell")
               .cogroup(placed.mapInArrow(spread_points, f"cell long, vector {kind}, ids array<bigint>").groupBy("cell"))
               .applyInArrow(search, "name long, found binary, scores binary"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = (partial.groupBy(F.pmod(F.xxhash64("name"), F.lit(tasks)))
              .applyInPandas(merge, "name long, ids array<bigint>, scores array<double>"))
    others = F.filter(F.arrays_zip("ids", "scores"), lambda x: x.ids != F.col("id"))
    return (asked.join(merged, "name").select("id", F.posexplode(F.slice(others, 1, k)).alias("at", "match"))
            .select(F.col("id").alias("query_id"), (F.col("at") + 1).alias("rank"), F.col("match.ids").alias("vec_id"),
                    F.col("match.scores").alias("score")))


def _measure_reach(placed: DataFrame, tried: np.ndarray, range_of, space: Curves, k: int, recall: float) -> int:
    """Ranges to search to each side so that the sampled queries find ``recall`` of their true neighbours."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = pa.array([[n] for n in range(batch.num_rows)])
            found, scores = best_matches(tried, _matrix(batch.column(0)), numbers, k)
            query, rank = np.nonzero(scores > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(scores[query, rank]), batch.column(2).take(pa.array(found[query, rank]))],
                names=["query", "score", "places"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    true = (placed.mapInArrow(scan, "query long, score double, places array<bigint>")
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k).select("query", "places").toArrow())
    own = range_of(space.places(tried, as_query=True))[true["query"].to_numpy()]
    apart = np.abs(range_of(np.array(true["places"].to_pylist())) - own).min(axis=1)
    return int(np.quantile(apart, recall, method="higher"))


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("id") % 20 == 0)
