import math
import random
from collections import Counter, defaultdict

import pytest

from tonelex.llm.language_model import discounts, train_language_model


def tokens_of(text):
    return [*(text or "").lower().split(), "</s>"]


class PlainModel:
    """The textbook formulas over dictionaries."""

    def __init__(self, texts):
        self.pairs, self.counts = Counter(), Counter()
        for t in texts:
            words = tokens_of(t)
            self.counts.update(words)
            self.pairs.update(zip(["<s>", *words], words))
        self.before, after = Counter(w for _, w in self.pairs), defaultdict(list)
        for (v, _), c in self.pairs.items():
            after[v].append(c)
        self.after = after
        self.d = discounts([sum(c == k for c in self.pairs.values()) for k in (1, 2, 3, 4)])
        self.e = discounts([sum(c == k for c in self.before.values()) for k in (1, 2, 3, 4)])

    def probability(self, before, word):
        spread = sum(self.e[min(c, 3)] for c in self.before.values()) / (len(self.counts) + 1)
        c = self.before[word]
        lower = (c - self.e[min(c, 3)] + spread) / len(self.pairs) if self.pairs else 1 / (len(self.counts) + 1)
        if before not in self.after:
            return lower
        c, total = self.pairs[before, word], sum(self.after[before])
        return (c - self.d[min(c, 3)] + sum(self.d[min(x, 3)] for x in self.after[before]) * lower) / total


def test_equals_plain_counting(spark):
    rng = random.Random(2)
    words = ["the", "The", "é", "cat", *(f"w{i}" for i in range(40))]
    train = [" ".join(rng.choices(words, weights=[9, 3, 2, 2] + [1] * 40, k=rng.randrange(60))) for _ in range(80)]
    train += ["", None, "one", "the the the"] + [train[0]] * 5
    test = [*train[:5], "never seen words", "", None, "the unseen cat", "x" * 5000]
    model = train_language_model(spark.createDataFrame([(t,) for t in train], "text string").repartition(3))
    rows = {r.doc_id: r for r in model.score(
        spark.createDataFrame([(i, t, "clash") for i, t in enumerate(test)], "doc_id long, text string, score string")).collect()}
    plain = PlainModel(train)
    total, kinds = sum(plain.counts.values()), len(plain.counts)
    for i, t in enumerate(test):
        words = tokens_of(t)
        expected = sum(math.log10(plain.probability(a, b)) for a, b in zip(["<s>", *words], words))
        assert rows[i].score == pytest.approx(expected, rel=1e-9)
        assert rows[i].base_score == pytest.approx(
            sum(math.log10((plain.counts[w] + 1) / (total + kinds + 1)) for w in words), rel=1e-9)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (
            len(words), sum(plain.counts[w] > 0 for w in words), total)


def test_probabilities_sum_to_one():
    plain = PlainModel(["a b a c", "b a", "a a a b"])
    for before in ("<s>", "a", "b", "unseen"):
        assert sum(plain.probability(before, w) for w in [*plain.counts, "other"]) == pytest.approx(1)


def test_empty_corpus(spark):
    empty = spark.createDataFrame([], "text string")
    model = train_language_model(empty)
    assert model.score(empty).count() == 0
    row = model.score(spark.createDataFrame([("a b",)], "text string")).first()
    assert row.n_tokens == 3 and row.score == 0


def test_counts_do_not_wrap_round(spark, tmp_path):
    """Two tasks that each saw a pair almost as often as 32 bits can count."""
    import numpy as np

    from tonelex.llm.hash_tables import BLOCK, build_table

    block = [(0, np.array([5, 9], "u8").tobytes(), np.array([4_000_000_000, 1], "u4").tobytes())] * 2
    for stored, value in ((None, 2 ** 32 - 1), ("float32", 8e9)):
        table, summary = build_table(spark.createDataFrame(block, BLOCK), f"{tmp_path}/{stored}", 1, "uint32", stored=stored)
        assert summary.first()[0] == 2
        assert table.lookup(np.array([5, 9, 7], "u8"))[:, 0].tolist() == [value, 2, 0]
