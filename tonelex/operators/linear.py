"""Linear models of many groups at once, from sums that add up over tasks.

A least-squares fit and a linear discriminant both need no more than the sums of all
products of two inputs.  Each task adds them up over its own rows, group by group (say,
per walk), one grouped sum joins the tasks, and one small system of equations is solved
per group.  Training rows are read once and never gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .models import CLASS_ORDER, decode_outputs

# Groups whose sums one task holds before it hands them on.
GROUPS_AT_ONCE = 256


def product_sums(rows: DataFrame, keys: list[str], features: str, targets: Column, weight: Column) -> DataFrame:
    """Per group, the weighted sums of all products of two of: 1, the features, the targets (as a flat matrix, ``sums``)."""
    inputs = rows.select(*keys, F.col(features).alias("x"), targets.alias("y"), weight.cast("double").alias("w"))
    schema = inputs.select(*keys, F.lit(None).cast("array<double>").alias("sums")).schema

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple, np.ndarray] = {}

        def packed() -> pd.DataFrame:
            return pd.DataFrame([(*key, total.ravel()) for key, total in held.items()], columns=schema.names)

        for batch in batches:
            for key, group in batch.groupby(keys):
                row = np.column_stack([np.ones(len(group)), np.stack(group["x"]), np.stack(group["y"])])
                held[key] = held.get(key, 0) + row.T @ (row * group["w"].to_numpy()[:, None])
            if len(held) >= GROUPS_AT_ONCE:
                yield packed()
                held.clear()
        yield packed()

    return (inputs.mapInPandas(add_up, schema).groupBy(*keys)
            .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")))


def solve_each(sums: DataFrame, keys: list[str], solve: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """One model per group: ``weights`` as a list of rows, each an intercept and a weight per feature."""
    schema = sums.select(*keys, F.lit(None).cast("array<array<double>>").alias("weights")).schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = [int(len(s) ** 0.5) for s in batch["sums"]]
            solved = [solve(np.asarray(s).reshape(n, n)) for s, n in zip(batch["sums"], size, strict=True)]
            yield batch[keys].assign(weights=[[None if np.isnan(row).any() else list(row) for row in w] for w in solved])

    return sums.mapInPandas(run, schema)


def damped(spread: np.ndarray, ridge: float) -> np.ndarray:
    """A spread matrix whose diagonal is raised by the share ``ridge``; features that never vary get no weight."""
    own = np.diag(spread)
    return spread + np.diag(np.where(own > 1e-12, ridge * own, 1.0))


def fit_least_squares(train: DataFrame, keys: list[str], target: str = "ret", features: str = "features", ridge: float = 1e-3) -> DataFrame:
    """Per group, the linear function of the features that comes closest to ``target`` (see ``solve_each``).

    ``ridge`` is the share by which each feature's spread counts more, which steadies groups with few rows.
    Rows without a target are left out.
    """
    def solve(sums: np.ndarray) -> np.ndarray:
        n, x, y = sums[0, 0], sums[0, 1:-1], sums[0, -1]
        slope = np.linalg.solve(damped(sums[1:-1, 1:-1] - np.outer(x, x) / n, ridge), sums[1:-1, -1] - x * y / n)
        return np.concatenate([[(y - slope @ x) / n], slope])[None, :]

    known = train.where(F.col(target).isNotNull())
    return solve_each(product_sums(known, keys, features, F.array(F.col(target)), F.lit(1.0)), keys, solve)


def equal_class_weights(train: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    """Labelled rows with ``weight``, which gives every class of a group the same total."""
    sizes = train.where(F.col(label).isNotNull()).groupBy(*keys, label).count()
    groups = sizes.groupBy(*keys).agg(F.sum("count").alias("_all"), F.count("*").alias("_classes"))
    weights = sizes.join(groups, keys).select(*keys, label, (F.col("_all") / (F.col("_classes") * F.col("count"))).alias("weight"))
    return train.join(F.broadcast(weights), [*keys, label])      # one row per group and class


def fit_discriminant(train: DataFrame, keys: list[str], features: str = "features", label: str = "label", ridge: float = 0.1) -> DataFrame:
    """Per group, a linear score for each class of ``CLASS_ORDER``, all classes weighing the same.

    Classes are taken to spread alike around their own means; the scores are the logarithms of
    their densities, but for a common term.  A class without rows gets no weights.
    """
    def solve(sums: np.ndarray) -> np.ndarray:
        classes = len(CLASS_ORDER)
        count, x = sums[0, -classes:], sums[1:-classes, -classes:]
        means = x / np.maximum(count, 1e-12)
        spread = (sums[1:-classes, 1:-classes] - (means * count) @ means.T) / sums[0, 0]
        slopes = np.linalg.solve(damped(spread, ridge), means)
        rows = np.column_stack([-0.5 * (means * slopes).sum(axis=0), slopes.T])
        return np.where(count[:, None] > 0, rows, np.nan)

    member = F.array(*[(F.col(label) == c).cast("double") for c in CLASS_ORDER])
    weighted = equal_class_weights(train, keys, label)
    return solve_each(product_sums(weighted, keys, features, member, F.col("weight")), keys, solve)


def linear_value(features: Column, weights: Column) -> Column:
    """Intercept plus the sum of features times their weights."""
    products = F.zip_with(features, F.slice(weights, 2, F.size(features)), lambda x, w: x * w)
    return weights[0] + F.aggregate(products, F.lit(0.0), lambda total, p: total + p)


def predict_value(test: DataFrame, model: DataFrame, keys: list[str], features: str = "features", name: str = "predicted_ret") -> DataFrame:
    """``test`` with the value that its group's least-squares model gives."""
    return (test.join(F.broadcast(model), keys)                  # one row per group
            .withColumn(name, linear_value(F.col(features), F.col("weights")[0])).drop("weights"))


def predict_class(test: DataFrame, model: DataFrame, keys: list[str], features: str = "features") -> DataFrame:
    """``test`` with ``outputs``, the probabilities of the classes in ``CLASS_ORDER``, and ``predicted_label``."""
    scores = F.transform("weights", lambda w: F.coalesce(linear_value(F.col(features), w), F.lit(float("-inf"))))
    scored = test.join(F.broadcast(model), keys).withColumn("_scores", scores)                   # one row per group
    scored = scored.withColumn("_powers", F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores"))))
    total = F.aggregate("_powers", F.lit(0.0), lambda a, p: a + p)
    return (scored.withColumn("outputs", F.transform("_powers", lambda p: p / total))
            .withColumn("predicted_label", decode_outputs(F.col("outputs"))).drop("weights", "_scores", "_powers"))
