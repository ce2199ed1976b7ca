"""The per-walk neural classifier: exact gradients and learning a separable problem."""

import numpy as np
import pytest

from tonelex.operators import neural as nn


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    sizes = [4, 5, 3, 3]
    network = nn.new_network(sizes, 1) + 0.1
    x, y, w = rng.normal(size=(6, 4)), rng.integers(0, 3, 6), rng.uniform(0.5, 2.0, 6)
    keep = [rng.integers(0, 2, (6, n)) * 2.0 for n in sizes[1:-1]]
    grad = nn.gradient(x, y, w, network, sizes, keep)
    step = 1e-6

    def loss(at, change):
        moved = network.copy()
        moved[at] += change
        return nn.total_loss(nn.forward(x, nn.unpack(moved, sizes), keep)[-1], y, w)

    assert len(grad) == len(network) == 4 * 5 + 5 + 5 * 3 + 3 + 3 * 3 + 3
    for i in range(len(network)):
        assert grad[i] == pytest.approx((loss(i, step) - loss(i, -step)) / (2 * step), rel=1e-4, abs=1e-6)


@pytest.mark.parametrize("rows_per_part", [20_000, 60])          # one part per walk, and several that are averaged
def test_networks_learn_each_walk(spark, tmp_path, rows_per_part):
    # Made-up samples: the class is the sign pattern of the first feature,
    # reversed in walk 2, so each walk needs its own model.
    rng = np.random.default_rng(3)
    rows = []
    for walk in (1, 2):
        for i in range(240):
            label = [0, 1, -1][i % 3]
            centre = {0: 0.0, 1: 3.0, -1: -3.0}[label] * (1 if walk == 1 else -1)
            features = [float(centre + rng.normal(scale=0.5))] + [float(v) for v in rng.normal(size=3)]
            rows.append((walk, features, label, 1.0, i % 5 == 0))
    train = spark.createDataFrame(rows, "walk int, features array<double>, label int, weight double, "
                                        "is_validation boolean")
    net = nn.NetParams(layers=(16, 8), dropout=0.1, learning_rate=0.01, max_epochs=40, patience=10, epochs_per_round=5, rows_per_part=rows_per_part)
    models = nn.fit_networks(train, net, str(tmp_path / "state"))
    assert set(models) == {1, 2}
    test = train.select("walk", "features", "label")
    preds = nn.predict_networks(test, models, net).collect()
    accuracy = np.mean([r.label == r.predicted_label for r in preds])
    assert accuracy > 0.9
    assert all(abs(sum(r.outputs) - 1) < 1e-6 for r in preds)
    # A second fit resumes from the saved state and returns the same models.
    again = nn.fit_networks(train, net, str(tmp_path / "state"))
    assert np.allclose(again[1]["best"], models[1]["best"])
