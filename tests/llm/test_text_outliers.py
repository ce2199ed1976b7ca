import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tonelex.llm.text_outliers import apply_quality_rules, squared_distance, text_counts


def counts_by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_counting(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["a", "b", "é#", "x|y", "\n", "longer"], k=rng.randrange(80))) for _ in range(200)]
    texts += [None, "", " \n\t", "a", "a a a", "a a a a", "same line\nsame line\n\n\nsame line ", "𝒳 *" * 40, "w " * 30_000, "non breaking\x1cword"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    out = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_counts(docs).collect()}
    assert [out[i] for i in range(len(texts))] == [counts_by_hand(t) for t in texts]


def test_distance_equals_matrix_inverse(spark):
    rng = np.random.default_rng(0)
    half = rng.normal(size=(4, 4))
    cov, x, mean = half @ half.T + np.eye(4), rng.normal(size=4), rng.normal(size=4)
    column = squared_distance([F.lit(float(v)) for v in x], [F.lit(float(v)) for v in mean],
                              {(i, j): F.lit(float(cov[i, j])) for i in range(4) for j in range(i + 1)})
    assert abs(spark.range(1).select(column).first()[0] - (x - mean) @ np.linalg.inv(cov) @ (x - mean)) < 1e-9


def test_rejects_what_differs_in_kind(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    rows = [(i, prose(rng.randrange(50, 400)), "en", rng.choice(["a", None])) for i in range(300)]
    odd = [(1000, " ".join(w + "###" for w in prose(200).split()), "en", "a"), (1001, "x" * 5000 + " " + prose(60), "en", None)]
    failing = [(2000, None, "en", "a"), (2001, "too short", None, None), (2002, "again and again " * 50, "en", "a")]
    docs = spark.createDataFrame(rows + odd + failing + [rows[0]], "doc_id long, text string, lang string, source string")
    out = apply_quality_rules(docs).collect()
    assert len(out) == 306
    assert {r.doc_id for r in out if not r.kept} == {1000, 1001, 2000, 2001, 2002}
    assert {r.doc_id for r in out if r.base_failed} == {2000, 2001, 2002}


def test_rejects_many_repeated_words_alone(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(3000)]

    def text(share, end):
        line = " ".join(rng.choices(words, k=15)) + end
        return " ".join(rng.choices(words, k=round(600 * (1 - share)))) + "\n" + line * round(600 * share / 15)

    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(50, 400)))) for i in range(300)]
    rows += [(1000 + 10 * share + n, text(share / 100, end)) for share in (20, 30, 40, 45, 49) for n, end in enumerate((" ", "\n"))]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id long, text string, lang string, source string")
    out = apply_quality_rules(docs).collect()
    assert not any(r.base_failed for r in out)
    assert {r.doc_id for r in out if not r.kept} == {1000 + 10 * share + n for share in (40, 45, 49) for n in (0, 1)}


def test_empty_table(spark):
    assert apply_quality_rules(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
