"""News features for walk-forward models: article vectors, clusters and samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.porter import stem_tokens
from .large_clusters import cluster_across_tasks
from .util import dealt_by

EMBEDDING_MODES = ("classic_we", "sentiment_we", "specialized_we", "live_specialized_we")
MODE_MODEL = {"classic_we": "classic", "sentiment_we": "sentiment", "specialized_we": "sentiment",
              "live_specialized_we": "sentiment"}
CLUSTER_ALGORITHMS = ("kmeans", "skmeans", "kmeans_cosine")
# Largest table of word vectors that is broadcast, by its size in memory.
MOST_BROADCAST_BYTES = 256 << 20
# Largest group of vectors clustered in one task.
MOST_TASK_VECTORS = 200_000


def model_vectors(word_vectors: DataFrame, model: str) -> DataFrame:
    """term and vector (array<double>) of one vector model, one row per term."""
    return (word_vectors.filter(F.col("model") == model).dropDuplicates(["term"])
            .select("term", F.col("vector").cast("array<double>").alias("vector")))


def broadcast_vectors(vectors: DataFrame, most_bytes: int = MOST_BROADCAST_BYTES) -> DataFrame:
    """``vectors`` (term, vector) marked for broadcast if they take at most ``most_bytes``; larger ones are joined by shuffle."""
    size = vectors.agg(F.sum(64 + F.octet_length("term") + 8 * F.size("vector"))).first()[0] or 0
    return F.broadcast(vectors) if size <= most_bytes else vectors


def embed_articles(tokens: DataFrame, word_vectors: DataFrame, mode: str = "sentiment_we",
                   lexicon: DataFrame | None = None, keys: Sequence[str] = ("walk",)) -> DataFrame:
    """Mean word vector of each article's tokens: walk, article_id, matched, vector.

    Each number of the vectors has a sum of its own, so a task holds one row
    of sums per article and no word with its vector is ever kept or sorted.  With ``lexicon`` (walk, term) only tokens whose stem is a
    single-word lexicon term are kept, giving one vector per walk, or whatever ``keys`` of the lexicon name.
    Articles with no matched token have no row.
    """
    if mode not in EMBEDDING_MODES:
        raise ValueError(f"unknown embedding mode {mode!r}; use one of {EMBEDDING_MODES}")
    vectors = broadcast_vectors(model_vectors(word_vectors, MODE_MODEL[mode]))
    first = vectors.select(F.size("vector")).first()
    if lexicon is None:
        words = tokens.select("article_id", F.explode("tokens").alias("term")).withColumn("walk", F.lit(None).cast("int"))
    else:
        pairs = tokens.select("article_id", F.inline(F.arrays_zip(F.col("tokens").alias("term"), stem_tokens(F.col("tokens")).alias("stem"))))
        chosen = lexicon.filter(~F.col("term").contains(" ")).select(*keys, F.col("term").alias("stem")).distinct()
        words = pairs.join(chosen, "stem")
    sums = [F.sum(F.col("vector")[i]).alias(f"_{i}") for i in range(first[0] if first else 0)]
    totals = words.join(vectors, "term").groupBy(*keys, "article_id").agg(F.count("*").alias("matched"), *sums)
    mean = F.array(*[F.col(f"_{i}") / F.col("matched") for i in range(len(sums))]).cast("array<double>")
    return totals.select(*keys, "article_id", "matched", mean.alias("vector"))


# --- clustering ----------------------------------------------------------------------

def _assign(x: np.ndarray, c: np.ndarray, cosine: bool) -> np.ndarray:
    if cosine:
        return np.argmax(x @ c.T, axis=1)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return np.argmin(d, axis=1)


def _unit(m: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(m, axis=-1, keepdims=True)
    return np.divide(m, n, out=np.zeros_like(m), where=n > 0)


def cluster_vectors(x: np.ndarray, k: int, max_iter: int = 100, algorithm: str = "skmeans") -> tuple[np.ndarray, np.ndarray]:
    """Cluster the rows of ``x`` into k' = min(k, distinct rows) groups.

    ``skmeans`` uses unit vectors and unit centroids with cosine assignment;
    ``kmeans_cosine`` cosine assignment with plain means; ``kmeans`` the
    Euclidean version.  Seeding is deterministic (first row, then the row
    farthest from the chosen centroids), empty clusters are re-seeded with
    the row farthest from its centroid, and iteration stops when the
    assignment no longer changes.  Returns (labels, centroids).
    """
    cosine = algorithm in ("skmeans", "kmeans_cosine")
    data = _unit(x) if cosine else x
    distinct = np.unique(data, axis=0)
    kk = max(1, min(k, len(distinct)))
    centroids = [data[0]]
    for _ in range(1, kk):
        c = np.array(centroids)
        dist = (1 - data @ _unit(c).T).min(axis=1) if cosine else ((data[:, None] - c[None]) ** 2).sum(2).min(1)
        centroids.append(data[int(np.argmax(dist))])
    c = np.array(centroids, dtype=float)
    labels = _assign(data, _unit(c) if cosine else c, cosine)
    for _ in range(max_iter):
        new_c = np.zeros_like(c)
        for j in range(kk):
            members = data[labels == j]
            if len(members) == 0:
                score = (data * (_unit(c)[labels])).sum(1) if cosine else -((data - c[labels]) ** 2).sum(1)
                members = data[[int(np.argmin(score))]]
            new_c[j] = members.mean(axis=0)
        if algorithm == "skmeans":
            new_c = _unit(new_c)
        new_labels = _assign(data, _unit(new_c) if cosine else new_c, cosine)
        c = new_c
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    for j in range(kk):
        members = data[labels == j]
        if len(members):
            c[j] = members.mean(axis=0)
    if algorithm == "skmeans":
        c = _unit(c)
    return labels, c


def large_groups(rows: DataFrame, keys: list[str], most: int = MOST_TASK_VECTORS) -> DataFrame:
    """Keys of the groups with more than ``most`` rows; the rows need no vectors yet."""
    return rows.groupBy(*keys).count().where(F.col("count") > most).select(*keys)


def recent_vectors(news: DataFrame, samples: DataFrame, group: list[str], look_back: int) -> DataFrame:
    """Vectors of the articles in the ``look_back`` days before each sample: group, stretch, sample_date, article_id, vector.

    ``news`` has the group's columns, news_date, article_id and vector, ``samples`` the group's and sample_date.  Days are cut into stretches
    as long as the look-back.  A vector is shuffled to the two that it reaches, and copied to sample dates only where it then lies.
    """
    first, last = F.date_add("news_date", 1), F.date_add("news_date", look_back)

    def stretch(day: Column) -> Column:
        return F.floor(F.unix_date(day) / F.lit(look_back))

    dates = samples.groupBy(*group, stretch(F.col("sample_date")).alias("stretch")).agg(F.collect_set("sample_date").alias("dates"))
    reached = news.select(*group, "news_date", "article_id", "vector", F.explode(F.sequence(stretch(first), stretch(last))).alias("stretch"))
    rows = dealt_by(reached, *group, "stretch").join(dates.hint("merge"), [*group, "stretch"])
    return rows.select(*group, "stretch", F.explode(F.filter("dates", lambda day: day.between(first, last))).alias("sample_date"), "article_id", "vector")


def cluster_news(vectors: DataFrame, keys: list[str], k: int = 3, max_iter: int = 100,
                 algorithm: str = "skmeans", large: DataFrame | None = None) -> DataFrame:
    """Cluster the article vectors of each group (say, a ticker and a sample date).

    A group of at most ``k`` articles (and, for the cosine algorithms, no
    zero vector) has one cluster per distinct vector, each
    its own centroid: that is the fixed point the iteration reaches, so
    those groups - most company-days - are resolved in the JVM with a
    window rank.  Larger groups stay where that window gathered them, are sorted by key and
    run ``cluster_vectors`` group after group inside ``mapInPandas``, which
    avoids a Python call per group; a group holds the articles of one
    company in one look-back window.  Groups named in ``large`` (all or some of the
    keys, see ``large_groups``) are clustered by many tasks instead
    (``large_clusters``).  Columns: keys, article_id, cluster, centroid.
    """
    if algorithm not in CLUSTER_ALGORITHMS:
        raise ValueError(f"unknown clustering algorithm {algorithm!r}; use one of {CLUSTER_ALGORITHMS}")
    if large is not None and large.take(1):
        spread = cluster_across_tasks(vectors.join(large, large.columns, "left_semi"), keys, k, max_iter, algorithm)
        return cluster_news(vectors.join(large, large.columns, "left_anti"), keys, k, max_iter, algorithm).unionByName(spread)
    key_fields = [vectors.schema[c] for c in keys]
    schema = T.StructType(key_fields + [T.StructField("article_id", T.StringType()),
                                        T.StructField("cluster", T.IntegerType()),
                                        T.StructField("centroid", T.ArrayType(T.DoubleType()))])

    def cluster_groups(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, group in pdf.groupby(keys, sort=False):
            x = np.vstack(group["vector"].to_numpy()).astype(float)
            labels, centroids = cluster_vectors(x, k, max_iter, algorithm)
            out = group[keys + ["article_id"]].copy()
            out["cluster"] = labels.astype("int32")
            out["centroid"] = [centroids[j].tolist() for j in labels]
            parts.append(out)
        return pd.concat(parts, ignore_index=True) if parts else pdf[keys + ["article_id"]].assign(
            cluster=pd.Series(dtype="int32"), centroid=pd.Series(dtype=object))

    def run(batches):
        # Rows arrive sorted by group; a group cut by a batch boundary is
        # carried over to the next batch.
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf[keys].iloc[-1]
            tail = np.logical_and.reduce([(pdf[c] == last[c]).to_numpy() for c in keys])
            carry = pdf[tail]
            if (~tail).any():
                yield cluster_groups(pdf[~tail])
        if carry is not None and not carry.empty:
            yield cluster_groups(carry)

    cosine = algorithm in ("skmeans", "kmeans_cosine")
    vec = F.transform("vector", lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, v: acc + v * v))
    data = F.transform(vec, lambda v: F.try_divide(v, norm)) if cosine else vec
    group = Window.partitionBy(*keys)
    rows = (vectors.select(*keys, "article_id", "vector")
            .withColumn("_data", data)
            .withColumn("_zero", F.max((norm == 0).cast("int")).over(group) if cosine else F.lit(0))
            .withColumn("_n", F.count("*").over(group)))
    simple = (F.col("_n") <= k) & (F.col("_zero") == 0)
    small = rows.filter(simple).select(
        *keys, "article_id",
        (F.dense_rank().over(group.orderBy("_data")) - 1).cast("int").alias("cluster"),
        F.col("_data").alias("centroid"))
    large = (rows.filter(~simple).select(*keys, "article_id", "vector")
             .sortWithinPartitions(*keys, "article_id")
             .mapInPandas(run, schema))
    return small.unionByName(large)


def build_samples(clusters: DataFrame, samples: DataFrame, keys: list[str], k: int = 3, dim: int = 32) -> DataFrame:
    """One model input per group: ordered, zero-padded centroids, members, return and label.

    Clusters are ordered by size (largest first), ties by their smallest
    member article_id.  Columns: keys, centroids, members, ret, label,
    features (the flattened centroids).
    """
    per_cluster = clusters.groupBy(*keys, "cluster").agg(
        F.count("*").alias("size"), F.min("article_id").alias("first_id"),
        F.first("centroid").alias("centroid"), F.array_sort(F.collect_list("article_id")).alias("members"))
    ordered = per_cluster.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct((-F.col("size")).alias("neg_size"), "first_id", "centroid", "members"))).alias("_c"))
    zero = F.array_repeat(F.lit(0.0), dim)
    centroids = F.transform("_c", lambda s: s["centroid"])
    padded = F.concat(centroids, F.array_repeat(zero, F.greatest(F.lit(k) - F.size("_c"), F.lit(0))))
    members = F.map_from_arrays(F.sequence(F.lit(0), F.size("_c") - 1), F.transform("_c", lambda s: s["members"]))
    out = ordered.select(*keys, padded.alias("centroids"), members.alias("members"))
    out = out.join(samples, keys)
    return out.withColumn("features", F.flatten("centroids"))
