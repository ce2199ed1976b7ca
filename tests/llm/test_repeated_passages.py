import hashlib
import random
from collections import Counter

from tonelex.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def by_hand(texts, length):
    """Every window compared with every other one."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {k for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for k in range(i, i + length)}
        kept = [x for k, x in enumerate(w) if k not in gone]
        out.append((len(w), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return out


def make_texts(rng):
    vocabulary = [f"wörd{i}" for i in range(60)] + ["x" * 40, "a", "B", " "]
    passage = " ".join(rng.choices(vocabulary, k=50))
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(120))) for _ in range(60)]
    texts += [f"{a} {passage}\n{b}" for a, b in zip(texts[:20], texts[20:40])]
    texts += ["same " * 36, "same " * 35, "", None, " \n\t", "one", texts[3], texts[3], passage, "lone " * 35 + "end",
              " ".join(rng.choices(vocabulary, k=5000))]
    return texts


def test_equals_comparing_all_windows(spark):
    texts = make_texts(random.Random(5))
    for length in (35, 9, 1):
        docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)
        rows = {r.doc_id: r for r in remove_repeated_passages(docs, length).collect()}
        assert [(rows[i].n_words, rows[i].n_removed, rows[i].kept_sha256) for i in range(len(texts))] == by_hand(texts, length)


def test_text_keeps_its_other_words(spark):
    passage = " ".join(f"p{i}" for i in range(35))
    rows = [(1, f"first\nline {passage} tail  end", None), (2, passage, None), (3, "un touched\n", None), (None, None, None)]
    out = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: "first\nline tail  end", 2: "", 3: "un touched\n", None: None}


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
