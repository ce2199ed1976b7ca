"""A neural network per walk, trained in mini-batches with dropout and early stopping.

A walk's training rows are dealt into parts of bounded size.  In each round every part trains on
from the same network: a few passes over its own rows in small batches with Adam.  The networks that the
parts reach are then averaged, weighted by their rows, and the next round starts from the average.  A walk that
fits into one part is thereby trained as on a single machine, and a larger one by as many tasks as it needs.
Only networks pass through the driver, never rows.

Inputs are standardised per walk; hidden layers are ReLU, and the output is a softmax over the classes 0, 1 and -1.
Each round first measures the loss on the validation rows.  A walk stops once that has not improved for ``patience``
epochs and keeps its best network.  The state of training is saved after every round, so a restarted run resumes there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .models import CLASS_ORDER, decode_outputs
from .util import bounded_collect

STATE_SCHEMA = ("walk int, epoch int, bad_epochs int, best_loss double, stopped boolean, state array<double>, best array<double>, "
                "mean array<double>, scale array<double>")
# Walks whose networks the driver holds at once.
MAX_WALKS = 2_000


@dataclass(frozen=True)
class NetParams:
    """Size and training schedule of the per-walk network."""

    layers: tuple[int, ...] = (264, 64, 16)
    dropout: float = 0.3
    learning_rate: float = 0.001
    batch_size: int = 32
    max_epochs: int = 300
    patience: int = 50
    epochs_per_round: int = 10
    rows_per_part: int = 20_000
    seed: int = 7

    def validate(self) -> "NetParams":
        if not self.layers or min(self.layers) < 1 or not 0 <= self.dropout < 1 or self.learning_rate <= 0:
            raise ValueError("layers must be >= 1, dropout in [0, 1), learning_rate > 0")
        if min(self.batch_size, self.max_epochs, self.patience, self.epochs_per_round, self.rows_per_part) < 1:
            raise ValueError("batch_size, max_epochs, patience, epochs_per_round and rows_per_part must be >= 1")
        return self

    def sizes(self, inputs: int) -> list[int]:
        return [inputs, *self.layers, len(CLASS_ORDER)]


def unpack(flat: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights and offsets of each layer, as views of one flat array."""
    out, at = [], 0
    for n, m in pairwise(sizes):
        out.append((flat[at:at + n * m].reshape(n, m), flat[at + n * m:at + n * m + m]))
        at += n * m + m
    return out


def new_network(sizes: list[int], seed: int) -> np.ndarray:
    """Random weights scaled to the inputs of their layer, and offsets of zero."""
    rng = np.random.default_rng(seed)
    return np.concatenate([np.append(rng.normal(0, (2 / n) ** 0.5, n * m), np.zeros(m)) for n, m in pairwise(sizes)])


def forward(x: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], keep: list[np.ndarray] | None = None) -> list[np.ndarray]:
    """Outputs of every layer, the inputs first and class probabilities last.  ``keep`` scales hidden outputs, 0 dropping them."""
    values = [x]
    for i, (w, b) in enumerate(layers[:-1]):
        hidden = np.maximum(values[-1] @ w + b, 0)
        values.append(hidden * keep[i] if keep else hidden)
    scores = values[-1] @ layers[-1][0] + layers[-1][1]
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return [*values, powers / powers.sum(axis=1, keepdims=True)]


def total_loss(p: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    """Weighted cross-entropy of class probabilities, summed over rows."""
    return float(-(weight * np.log(np.maximum(p[np.arange(len(y)), y], 1e-12))).sum())


def gradient(x: np.ndarray, y: np.ndarray, weight: np.ndarray, flat: np.ndarray, sizes: list[int], keep: list[np.ndarray] | None = None) -> np.ndarray:
    """Gradient of ``total_loss`` with respect to the network."""
    layers = unpack(flat, sizes)
    values = forward(x, layers, keep)
    error = values[-1].copy()
    error[np.arange(len(y)), y] -= 1
    error *= weight[:, None]
    parts = []
    for i in range(len(layers) - 1, -1, -1):
        parts[:0] = [(values[i].T @ error).ravel(), error.sum(axis=0)]
        if i:
            error = (error @ layers[i][0].T) * (values[i] > 0)
            if keep:
                error *= keep[i - 1]
    return np.concatenate(parts)


def train_part(x: np.ndarray, y: np.ndarray, weight: np.ndarray, state: np.ndarray, sizes: list[int], net: NetParams, epochs: int, first: int, seed: list[int]) -> np.ndarray:
    """Train on from ``state`` (the network, then both moments of Adam) for some epochs, ``first`` being those before."""
    network, mean, square = np.split(state.astype(np.float32), 3)
    rng = np.random.default_rng(seed)
    step = first * -(-len(y) // net.batch_size)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), net.batch_size):
            rows = order[at:at + net.batch_size]
            keep = ([(rng.random((len(rows), n), np.float32) >= net.dropout).astype(np.float32) / (1 - net.dropout) for n in net.layers]
                    if net.dropout else None)
            slope = gradient(x[rows], y[rows], weight[rows], network, sizes, keep) / len(rows)
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            network -= net.learning_rate / (1 - 0.9 ** step) * mean / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
    return np.concatenate([network, mean, square])


def deal_rows(train: DataFrame, rows_per_part: int) -> DataFrame:
    """One row per part of a walk with its training rows as packed arrays; checkpointed, as every round reads it."""
    work_dir(train.sparkSession)
    classes = F.array_position(F.array(*map(F.lit, CLASS_ORDER)), F.col("label")) - 1
    rows = train.where("label is not null").select(F.col("walk").cast("int"), "features", classes.cast("int").alias("y"), F.col("weight").cast("double"), "is_validation")
    parts = rows.groupBy("walk").agg(F.ceil(F.count("*") / rows_per_part).alias("parts"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        columns = {"x": np.stack(rows["features"]).astype("f4"), "y": rows["y"].astype("i4"), "weight": rows["weight"].astype("f4"), "held": rows["is_validation"].astype("i1")}
        return pd.DataFrame([{"walk": rows["walk"].iloc[0], "part": rows["part"].iloc[0], **{k: np.asarray(v).tobytes() for k, v in columns.items()}}])

    dealt = rows.join(F.broadcast(parts), "walk").withColumn("part", F.pmod(F.xxhash64("features", "y"), "parts").cast("int")).drop("parts")
    packed = dealt.groupBy("walk", "part").applyInPandas(pack, "walk int, part int, x binary, y binary, weight binary, held binary")
    return packed.checkpoint()


def run_round(packed: DataFrame, states: dict[int, dict], net: NetParams, epoch: int, epochs: int) -> list:
    """Per walk that still trains: the validation loss of the network it had, and the average of what its parts trained on to."""
    spark = packed.sparkSession
    shared = spark.sparkContext.broadcast({w: {k: s[k] for k in ("state", "mean", "scale")} for w, s in states.items() if not s["stopped"]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                if (s := shared.value.get(r.walk)) is None:
                    continue
                y, weight, held = np.frombuffer(r.y, "i4"), np.frombuffer(r.weight, "f4"), np.frombuffer(r.held, "i1") > 0
                x = ((np.frombuffer(r.x, "f4").reshape(len(y), -1) - s["mean"]) / s["scale"]).astype("f4")
                sizes = net.sizes(x.shape[1])
                network = s["state"][:len(s["state"]) // 3]
                checked = held if held.any() else ~held
                loss = total_loss(forward(x[checked], unpack(network, sizes))[-1], y[checked], weight[checked])
                state = train_part(x[~held], y[~held], weight[~held], s["state"], sizes, net, epochs, epoch, [net.seed, epoch, r.walk, r.part])
                yield pd.DataFrame([{"walk": r.walk, "loss": loss, "checked": float(weight[checked].sum()), "rows": float((~held).sum()), "state": state.astype(float)}])

    trained = packed.repartition(spark.sparkContext.defaultParallelism).mapInPandas(run, "walk int, loss double, checked double, rows double, state array<double>")
    found = (trained.groupBy("walk").agg(F.sum("loss").alias("loss"), F.sum("checked").alias("checked"),
                                         vector_to_array(Summarizer.mean(array_to_vector("state"), F.col("rows") + 1e-9)).alias("state")).collect())
    shared.unpersist()
    return found


def _standardisation(train: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    stats = (train.filter(~F.col("is_validation") & F.col("label").isNotNull()).groupBy("walk")
             .agg(Summarizer.metrics("mean", "std").summary(array_to_vector("features")).alias("s"))
             .select("walk", vector_to_array("s.mean").alias("mean"), vector_to_array("s.std").alias("std")))
    return {r.walk: (np.array(r["mean"]), np.where(np.array(r["std"]) > 1e-9, r["std"], 1.0)) for r in bounded_collect(stats, MAX_WALKS)}


def _load_state(spark: SparkSession, path: str | None) -> dict[int, dict]:
    if not path:
        return {}
    try:
        rows = spark.read.schema(STATE_SCHEMA).parquet(path).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return {}
    latest = max((r.epoch for r in rows), default=0)
    return {r.walk: {k: np.array(v) if isinstance(v, list) else v for k, v in r.asDict().items()} for r in rows if r.epoch == latest}


def _save_state(spark: SparkSession, path: str | None, states: dict[int, dict]) -> None:
    """Add the state to those saved; readers take the latest epoch, so a write that breaks off does no harm."""
    if path:
        names = [part.split()[0] for part in STATE_SCHEMA.split(", ")]
        rows = [tuple(v.tolist() if isinstance(v := s[n], np.ndarray) else v for n in names) for s in states.values()]
        spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def fit_networks(train: DataFrame, net: NetParams | None = None, checkpoint: str | None = None) -> dict[int, dict]:
    """Train one network per walk; returns each walk's best network and the scale of its inputs.

    ``train`` has walk, features (arrays of one length), label (0, 1 or -1), weight and is_validation.  Rows with a
    null label are ignored.  ``checkpoint`` is a folder for the state of training (resumed if present).
    """
    net = (net or NetParams()).validate()
    spark = train.sparkSession
    states = _load_state(spark, checkpoint)
    if not states:
        for walk, (mean, scale) in _standardisation(train).items():
            network = new_network(net.sizes(len(mean)), net.seed + walk)
            states[walk] = {"walk": walk, "epoch": 0, "bad_epochs": 0, "best_loss": float("inf"), "stopped": False, "best": network,
                            "state": np.concatenate([network, np.zeros(2 * len(network))]), "mean": mean, "scale": scale}
    if any(not s["stopped"] for s in states.values()):
        packed = deal_rows(train, net.rows_per_part)
    while any(not s["stopped"] for s in states.values()):
        epoch = max(s["epoch"] for s in states.values())
        epochs = min(net.epochs_per_round, net.max_epochs - epoch)
        for r in run_round(packed, states, net, epoch, epochs):
            s = states[r.walk]
            loss = r.loss / max(r.checked, 1e-12)
            if loss < s["best_loss"] - 1e-9:
                s |= {"best_loss": loss, "best": s["state"][:len(s["best"])], "bad_epochs": 0}
            else:
                s["bad_epochs"] += epochs
            s |= {"state": np.array(r.state), "stopped": s["bad_epochs"] >= net.patience or not epochs}
        for s in states.values():
            s["epoch"] = epoch + max(epochs, 1)
        _save_state(spark, checkpoint, states)
    return {walk: {k: s[k] for k in ("best", "mean", "scale")} for walk, s in states.items()}


def predict_networks(test: DataFrame, models: dict[int, dict], net: NetParams | None = None) -> DataFrame:
    """Adds ``outputs`` (probabilities of classes 0, 1, -1) and ``predicted_label``.

    Test rows of a walk without a network get no prediction.
    """
    net = (net or NetParams()).validate()
    shared = test.sparkSession.sparkContext.broadcast(models)
    schema = test.select("*", F.lit(None).cast("array<double>").alias("outputs")).schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for walk, rows in batch.groupby("walk"):
                if model := shared.value.get(int(walk)):
                    x = (np.stack(rows["features"]) - model["mean"]) / model["scale"]
                    yield rows.assign(outputs=list(forward(x, unpack(model["best"], net.sizes(x.shape[1])))[-1]))

    return test.mapInPandas(run, schema).withColumn("predicted_label", decode_outputs(F.col("outputs")))
