"""K-means for groups too large for one task.

Every step is one grouped sum: rows are compared with their group's few centres
wherever they lie, and only sums per cluster are shuffled.  All groups take their
steps together.  Seeds, empty clusters and ties are treated as in
``features.cluster_vectors``, so both give the same clusters.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _unit(v: Column) -> Column:
    """``v`` at length 1; a zero vector stays as it is."""
    return F.transform(F.array(F.sqrt(_dot(v, v))), lambda n: F.when(n > 0, F.transform(v, lambda x: x / n)).otherwise(v))[0]


def _misfits(data: Column, centres: Column, cosine: bool) -> Column:
    """How badly ``data`` fits each centre; the smallest is its cluster."""
    if cosine:
        return F.transform(centres, lambda c: -_dot(data, c))
    return F.transform(centres, lambda c: F.aggregate(F.zip_with(data, c, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))


def _cluster(misfits: Column) -> Column:
    return (F.array_position(misfits, F.array_min(misfits)) - 1).cast("int")


def _seeds(rows: DataFrame, keys: list[str], k: int, cosine: bool) -> DataFrame:
    """Up to ``k`` different rows per group: the first article's, then whichever is farthest from those chosen."""
    seeds = rows.groupBy(*keys).agg(F.array(F.min_by("data", "article_id")).alias("aim")).checkpoint()
    for _ in range(1, k):
        others = rows.join(seeds, keys).where(~F.array_contains("aim", F.col("data")))
        far = others.groupBy(*keys).agg(F.min_by("data", F.struct(
            -F.array_min(_misfits(F.col("data"), F.col("aim"), cosine)), "article_id")).alias("far"))
        seeds = seeds.join(far, keys, "left").select(
            *keys, F.when(F.col("far").isNull(), F.col("aim")).otherwise(F.concat("aim", F.array("far"))).alias("aim")).checkpoint()
    return seeds


def _step(rows: DataFrame, state: DataFrame, keys: list[str], cosine: bool, unit_centres: bool) -> DataFrame:
    """New centres of the clusters around ``aim``, and how many rows ``moved`` since the clusters around ``was``."""
    data = F.col("data")
    placed = (rows.join(state, keys).withColumn("misfits", _misfits(data, F.col("aim"), cosine))
              .withColumn("cluster", _cluster(F.col("misfits"))))
    moved = F.col("was").isNull() | (F.col("cluster") != _cluster(_misfits(data, F.col("was"), cosine)))
    sums = placed.groupBy(*keys, "cluster").agg(
        Summarizer.mean(array_to_vector("data")).alias("mean"), F.first("aim").alias("aim"), F.count_if(moved).alias("moved"),
        F.min(F.struct((-F.array_min("misfits")).alias("fit"), "article_id", "data")).alias("worst"))
    groups = sums.withColumn("mean", vector_to_array("mean")).groupBy(*keys).agg(
        F.first("aim").alias("aim"), F.sum("moved").alias("moved"), F.min("worst").alias("worst"),
        F.map_from_entries(F.collect_list(F.struct("cluster", "mean"))).alias("means"))
    centres = F.transform(F.sequence(F.lit(0), F.size("aim") - 1), lambda n: F.coalesce(F.try_element_at("means", n), F.col("worst.data")))
    return groups.select(*keys, "aim", "moved", (F.transform(centres, _unit) if unit_centres else centres).alias("centres"))


def cluster_across_tasks(vectors: DataFrame, keys: list[str], k: int = 3, max_iter: int = 100, algorithm: str = "skmeans") -> DataFrame:
    """Clusters of each group's article vectors: keys, article_id, cluster, centroid.

    Runs until no row changes its cluster, ``max_iter`` times at most.  The vectors are
    written to the checkpoint folder once; the steps read them from there.
    """
    work_dir(vectors.sparkSession)
    cosine = algorithm != "kmeans"
    data = F.col("vector").cast("array<double>")
    rows = vectors.select(*keys, "article_id", (_unit(data) if cosine else data).alias("data")).checkpoint()
    state = _seeds(rows, keys, k, cosine).withColumn("was", F.lit(None).cast("array<array<double>>"))
    for _ in range(max_iter + 1):
        done = _step(rows, state, keys, cosine, algorithm == "skmeans").checkpoint()
        if not done.where("moved > 0").take(1):
            break
        aim = F.transform("centres", _unit) if cosine else F.col("centres")
        state = done.select(*keys, F.col("aim").alias("was"), aim.alias("aim"))
    return (rows.join(done, keys).withColumn("cluster", _cluster(_misfits(F.col("data"), F.col("aim"), cosine)))
            .select(*keys, "article_id", "cluster", F.get("centres", F.col("cluster")).alias("centroid")))
