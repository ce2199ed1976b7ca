import random

import numpy as np
import pyarrow as pa

from tonelex.llm.quality_classifier import FactorisationMachine, score_quality, text_features, train_quality_classifier


def test_interactions_equal_summing_all_pairs():
    rng = np.random.default_rng(1)
    texts = pa.array(["one two two THREE", "", None, "x" * 100, "é # 12\nline"])
    rows, features, values = text_features(texts)
    size = features.max() + 1
    machine = FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, 3)))
    for i, margin in enumerate(machine.margins(rows, features, values, len(texts))):
        f, x = features[rows == i], values[rows == i]
        pairs = sum(machine.factors[f[a]] @ machine.factors[f[b]] * x[a] * x[b] for a in range(len(f)) for b in range(a))
        assert abs(margin - (0.3 + machine.weights[f] @ x + pairs)) < 1e-9


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(500)]

    def text(good):
        chosen = rng.choices(words, k=rng.randrange(5, 200))
        return " ".join(chosen) if good else " ".join(w.upper() + "!!" for w in chosen)

    labels = [(i, int(rng.random() < 0.7)) for i in range(800)]
    docs = spark.createDataFrame([(i, text(y), "clash") for i, y in labels] + [(900, None, None), (901, "", None), (None, "no key", None)],
                                 "doc_id long, text string, score string")
    train = spark.createDataFrame([*labels[:500], (3, None), (None, 1), (12345, 0), labels[0]], "doc_id long, quality int")
    out = {r.doc_id: r.score for r in score_quality(docs, train_quality_classifier(docs, train)).collect()}
    assert len(out) == 803 and all(0 <= s <= 1 for s in out.values()) and out[900] == out[901]
    assert np.mean([(out[i] >= 0.5) == y for i, y in labels[500:]]) > 0.97


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    machine = train_quality_classifier(docs, none)
    assert abs(score_quality(docs, machine).first().score - 0.5) < 0.05
    assert score_quality(docs.limit(0), machine).count() == 0
