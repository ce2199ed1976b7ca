import datetime as dt

import pytest
from pyspark.sql import functions as F

from tonelex.operators import models as md
from tonelex.operators import walks as wk


def calendar(spark, n):
    return spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=i), i + 1) for i in range(n)],
                                 "news_date date, date_index int")


@pytest.mark.parametrize("n,size,sizes", [(11, 3, [4, 4, 3]), (10, 2, [2, 2, 2, 2, 2]), (6, 2, [2, 2, 2])])
def test_fold_sizes(spark, n, size, sizes):
    folds = wk.date_folds(calendar(spark, n), size)
    got = [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert got == sizes


def test_too_few_dates(spark):
    with pytest.raises(ValueError):
        wk.date_folds(calendar(spark, 1), 2)


@pytest.mark.parametrize("n,size,m,walks", [
    (11, 3, 2, [(1, 8, 9, 11)]),
    (10, 2, 3, [(1, 6, 7, 8), (3, 8, 9, 10)]),
    (6, 2, 3, []),
])
def test_walks(spark, n, size, m, walks):
    out = wk.walk_splits(wk.date_folds(calendar(spark, n), size), m).orderBy("walk").collect()
    day = lambda d: (d - dt.date(2024, 1, 1)).days + 1
    assert [(day(r.train_start), day(r.train_end), day(r.test_start), day(r.test_end)) for r in out] == walks
    assert all(r.train_end < r.test_start for r in out)


def test_too_few_folds(spark):
    with pytest.raises(ValueError):
        wk.walk_splits(wk.date_folds(calendar(spark, 5), 2), 3)


def test_decode_outputs(spark):
    df = spark.createDataFrame([([0.1, 0.2, 0.7],), ([0.1, 0.8, 0.1],), ([0.4, 0.4, 0.2],)], "o array<double>")
    assert [r.p for r in df.select(md.decode_outputs(F.col("o")).alias("p")).collect()] == [-1, 1, 0]


def test_validation_split_positions(spark):
    rows = [(1, t, dt.date(2024, 1, d)) for d in range(1, 5) for t in ("B", "A")]
    df = spark.createDataFrame(rows, "walk int, ticker string, sample_date date")
    out = sorted((r.sample_date.day, r.ticker, r.is_validation) for r in wk.validation_split(df, 0.3).collect())
    # 8 samples: positions 5, 6 and 7 (from floor(8 * 0.7) = 5) are validation.
    assert [v for *_, v in out] == [False] * 5 + [True] * 3
    assert out[5][:2] == (3, "B")


def test_oversampling_balances_classes(spark):
    rows = [(1, f"T{i}", dt.date(2024, 1, i + 1), 0) for i in range(5)] + [(1, "U", dt.date(2024, 1, 1), 1),
                                                                        (1, "V", dt.date(2024, 1, 2), 1)]
    df = spark.createDataFrame(rows, "walk int, ticker string, sample_date date, label int")
    out = wk.balance_classes(df, "oversample")
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {0: 5, 1: 5}
    u = sorted(r.copy for r in out.filter("ticker = 'U'").collect())
    assert u == [0, 1, 2]


def test_class_weights(spark):
    rows = [(1, f"T{i}", dt.date(2024, 1, 1), 0) for i in range(3)] + [(1, "U", dt.date(2024, 1, 1), 1)]
    df = spark.createDataFrame(rows, "walk int, ticker string, sample_date date, label int")
    w = {r.label: r.weight for r in wk.balance_classes(df, "weight", 2.0).collect()}
    assert w[0] == pytest.approx(4 / 6) and w[1] == pytest.approx(2 * 4 / 2)


def test_cluster_vectors_fixed_point():
    import numpy as np

    from tonelex.operators.features import cluster_vectors

    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal([5, 0, 0], 0.1, (20, 3)), rng.normal([0, 5, 0], 0.1, (20, 3)), rng.normal([0, 0, 5], 0.1, (20, 3))])
    labels, c = cluster_vectors(x, 3, 100, "skmeans")
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert len(set(labels)) == 3
    assert (np.argmax(u @ c.T, axis=1) == labels).all()
    assert cluster_vectors(np.ones((4, 3)), 3)[1].shape[0] == 1


def test_cluster_news_groups_reach_a_fixed_point(spark):
    """Made-up vectors: tiny groups, repeated vectors, a zero vector and larger groups."""
    import numpy as np

    from tonelex.operators.features import cluster_news

    rng = np.random.default_rng(5)
    rows = []
    sizes = {"A": 1, "B": 2, "C": 3, "D": 7, "E": 40}
    for ticker, n in sizes.items():
        for i in range(n):
            rows.append((ticker, f"{ticker}{i:03d}", [float(v) for v in rng.normal(size=4)]))
    rows.append(("B", "B999", rows[1][2]))
    rows.append(("F", "F000", [0.0, 0.0, 0.0, 0.0]))
    rows.append(("F", "F001", [1.0, 0.0, 0.0, 0.0]))
    df = spark.createDataFrame(rows, "ticker string, article_id string, vector array<double>")
    got = cluster_news(df, ["ticker"], k=3).collect()
    assert sorted(r.article_id for r in got) == sorted(r[1] for r in rows)
    by_group = {}
    for r in got:
        by_group.setdefault(r.ticker, []).append(r)
    vectors = {r[1]: np.array(r[2]) for r in rows}
    for ticker, members in by_group.items():
        cents = {r.cluster: np.array(r.centroid) for r in members}
        assert sorted(cents) == list(range(len(cents))) and len(cents) <= 3
        for r in members:
            v = vectors[r.article_id]
            u = v / np.linalg.norm(v) if np.linalg.norm(v) > 0 else v
            own = u @ cents[r.cluster]
            assert all(own >= u @ c - 1e-9 for c in cents.values())
        for c, cent in cents.items():
            units = [vectors[r.article_id] / max(np.linalg.norm(vectors[r.article_id]), 1e-300)
                     for r in members if r.cluster == c]
            mean = np.mean(units, axis=0)
            if np.linalg.norm(mean) > 0:
                assert np.allclose(cent, mean / np.linalg.norm(mean), atol=1e-9)
    assert len({r.cluster for r in by_group["B"]}) == 2
