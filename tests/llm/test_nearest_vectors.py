import numpy as np
from pyspark.sql import functions as F

from tonelex.llm.nearest_vectors import hilbert_order, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string"


def by_hand(rows, k):
    good = [(i, np.array(v, float)) for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, v in good:
        if i % 20 == 0:
            others = sorted((-float(np.float32(v).astype(float) @ np.float32(w).astype(float)), j) for j, w in good if j != i)
            out[i] = [(j, -s) for s, j in others[:k]]
    return out


def test_hilbert_neighbours_touch():
    grid = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    order = hilbert_order(grid, 3)
    assert sorted(order) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(order)], axis=0)).sum(axis=1) == 1).all()


def test_recall_against_comparing_everything(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    vectors *= rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    out, expected = {}, by_hand(rows, 20)
    for r in nearest_vectors(docs, F.col("id") % 20 == 0, range_rows=200, task_queries=60).collect():
        out.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = sum(i in out[q] for q, near in expected.items() for i, _ in near)
    assert hits >= 0.9 * 20 * len(expected) and set(out) == set(expected)
    assert all(abs(out[q][i] - s) < 1e-9 for q, near in expected.items() for i, s in near if i in out[q])


def test_ties_odd_rows_and_few_candidates(spark):
    same = [1.0, 0.0]
    rows = [(i, same) for i in range(100, 160)] + [(0, same), (20, [0.0, 0.0]), (40, None), (60, [1.0, None]), (80, [float("nan"), 1.0]),
                                                   (None, same), (1, [2.0, 1.0]), (2, [-1.0, 0.0]), (3, [float("inf"), 1.0])]
    docs = spark.createDataFrame([(*r, None) for r in rows] + [(1, [2.0, 1.0], None)], SCHEMA)
    for k in (20, 500):
        out = {}
        for r in sorted(nearest_vectors(docs, F.col("id") % 20 == 0, k=k).collect(), key=lambda r: (r.query_id, r.rank)):
            out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert out == by_hand(rows, k)


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("id") % 20 == 0).count() == 0
