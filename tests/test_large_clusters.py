"""Clusters found by steps over many tasks equal those found in one task."""

import numpy as np
import pytest

from tonelex.operators.features import cluster_news, cluster_vectors, large_groups

SCHEMA = "ticker string, article_id string, vector array<double>"


def made_up_rows():
    """Vectors around three directions in two groups, with a repeated and a zero vector, and a group of equal ones."""
    rng = np.random.default_rng(8)
    rows = []
    for ticker, n in (("A", 60), ("B", 25)):
        centres = rng.normal(size=(3, 4)) * 3
        x = centres[rng.integers(3, size=n)] + rng.normal(size=(n, 4))
        x[5], x[7] = x[4], 0
        rows += [(ticker, f"{ticker}{i:03d}", v.tolist()) for i, v in enumerate(x)]
    return rows + [("C", f"C{i}", [1.0, 2.0, 2.0, 0.0]) for i in range(5)]


@pytest.mark.parametrize("algorithm", ["skmeans", "kmeans"])
def test_equals_clustering_in_one_task(spark, algorithm):
    rows = made_up_rows()
    small = [("D", "D0", [0.0, 1.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows + small, SCHEMA)
    large = large_groups(df, ["ticker"], 4)
    assert {r.ticker for r in large.collect()} == {"A", "B", "C"}
    got = {r.article_id: (r.cluster, r.centroid) for r in cluster_news(df, ["ticker"], 3, algorithm=algorithm, large=large).collect()}
    assert len(got) == len(rows) + 1
    for ticker in "ABC":
        own = [r for r in rows if r[0] == ticker]
        labels, centres = cluster_vectors(np.array([r[2] for r in own]), 3, algorithm=algorithm)
        assert [got[r[1]][0] for r in own] == labels.tolist()
        assert np.allclose([got[r[1]][1] for r in own], centres[labels])
