"""Linear models fitted for several groups at once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonelex.operators import linear


def test_least_squares_recovers_each_groups_coefficients(spark):
    rng = np.random.default_rng(0)
    true = {("a", 1): [0.5, 2.0, -1.0, 0.0], ("a", 2): [-3.0, 0.0, 0.25, 0.0], ("b", 1): [1.0, 1.0, 1.0, 0.0]}
    rows = []
    for (industry, walk), w in true.items():
        for x in rng.normal(5, 2, (200, 2)):
            rows.append((industry, walk, [float(x[0]), float(x[1]), 7.0], float(w[0] + w[1] * x[0] + w[2] * x[1])))
    schema = "industry string, walk int, features array<double>, ret double"
    train = spark.createDataFrame([*rows, ("a", 1, [9.0, 9.0, 9.0], None)], schema).repartition(5)
    model = linear.fit_least_squares(train, ["industry", "walk"], ridge=0)
    assert {(r.industry, r.walk): pytest.approx(r.weights[0], abs=1e-8) for r in model.collect()} == true
    worst = linear.predict_value(train.where("ret is not null"), model, ["industry", "walk"]).agg(F.max(F.abs(F.col("ret") - F.col("predicted_ret")))).first()[0]
    assert worst < 1e-8


def test_classes_weigh_equally(spark):
    """Nine in ten rows are flat, yet the border lies midway between the classes, wherever a group has them."""
    rng = np.random.default_rng(1)
    rows = [(walk, [float(rng.normal(centre * side, 1))], label)
            for walk, side in ((1, 1), (2, -1)) for label, centre, n in ((0, 0, 9000), (1, 3, 500), (-1, -3, 500)) for _ in range(n)]
    rows += [(3, [float(x)], int(x > 0)) for x in rng.normal(0, 3, 500)]
    train = spark.createDataFrame(rows, "walk int, features array<double>, label int")
    model = linear.fit_discriminant(train, ["walk"], ridge=0)
    test = spark.createDataFrame([(w, [x / 10]) for w in (1, 2, 3) for x in range(-40, 41)], "walk int, features array<double>")
    got = {(r.walk, r.features[0]): r for r in linear.predict_class(test, model, ["walk"]).collect()}
    assert all(sum(r.outputs) == pytest.approx(1) for r in got.values())
    assert [min(x for (w, x), r in got.items() if w == walk and r.predicted_label == up) for walk, up in ((1, 1), (2, -1))] == pytest.approx([1.5, 1.5], abs=0.15)
    assert {r.predicted_label for (w, _), r in got.items() if w == 3} == {0, 1} and got[3, 4.0].outputs[2] == 0
