import math
import random
import re
from collections import Counter

import pytest

from tonelex.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, queries, k=20):
    held = [(key, Counter(terms(text))) for key, text in docs]
    n_docs, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    out = set()
    for name, query in queries:
        found = []
        for key, c in held:
            m = 75 + 25 * c.total() * n_docs // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(query))
            if score > 0:
                found.append((-score, key))
        out |= {(name, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:k], 1)}
    return out


def make_docs(rng, n):
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 80)))) for i in range(n)]
    copies = [(n + i, docs[7][1]) for i in range(60)]                            # more equal scores than results
    return docs + copies + [(n + 60, None), (n + 61, " -\t"), (n + 62, "Ünder_SCORE w3`w399"), (n + 63, "w390 " * 20_000)]


@pytest.mark.parametrize("sample", [16, 4096])
def test_equals_scoring_every_document(spark, monkeypatch, sample):
    monkeypatch.setattr(lexical_search, "SAMPLE", sample)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 20)
    rng = random.Random(1)
    docs = make_docs(rng, 1500)
    queries = [(i, docs[rng.randrange(1500)][1]) for i in range(30)]
    queries += [(90, docs[7][1]), (91, "w390 w391 w390"), (92, "ünder Ünder score"), (93, "unknown"), (94, ""), (95, None), (96, "w0 w1")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    result = lexical_search.search(frame, spark.createDataFrame(queries, "item_id long, text string"))
    assert {tuple(r) for r in result.collect()} == by_hand(docs, queries)


def test_batches_with_a_bound_find_the_same(monkeypatch):
    """One task that reads many small batches skips blocks from the second one on."""
    import numpy as np
    import pyarrow as pa

    rng = random.Random(2)
    docs = make_docs(rng, 3000)
    queries = [(i, docs[rng.randrange(3000)][1]) for i in range(40)]
    words = [Counter(t.encode() for t in terms(q)) for _, q in queries]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*words)))}
    asked = [lexical_search.Query(np.array([vocabulary[w] for w in c]), np.array(list(c.values()))) for c in words]
    held = [set(terms(t)) for _, t in docs]
    n_docs = sum(map(bool, held))
    frequency = Counter(t.encode() for h in held for t in h)
    scoring = lexical_search.Scoring(n_docs, sum(len(terms(t)) for _, t in docs),
                                     np.array([lexical_search.term_weight(n_docs, frequency[w]) for w in vocabulary]))
    best, skipped = [lexical_search.Best(20, 0) for _ in asked], 0
    for at in range(0, len(docs), 300):
        part = docs[at:at + 300]
        lengths, owner, found, counts = lexical_search.count_terms(pa.array([t for _, t in part], pa.string()), vocabulary)
        index = lexical_search.BatchIndex(owner, found, scoring.gains(found, counts, lengths[owner]), len(part), len(vocabulary))
        lexical_search.best_in_batch(index, np.array([i for i, _ in part]), asked, best)
        if at:
            needed = index.needed_terms(asked[0], best[0].least)
            index.build_blocks(np.sort(needed))
            repeats = np.zeros(len(vocabulary), np.int64)
            repeats[asked[0].terms] = asked[0].repeats
            skipped += len(part) - len(index.candidates(asked[0], needed, best[0].least, repeats)[0])
    assert {(queries[q][0], r, int(k), int(s)) for q, b in enumerate(best) for r, (k, s) in enumerate(zip(b.keys, b.scores), 1)} == by_hand(docs, queries)
    assert skipped > 500


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c"), (3, "d")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.search(docs, none).count() == 0
    queries = spark.createDataFrame([(None, "a"), (None, "a"), (5, "c"), (5, "d")], "item_id long, text string")
    found = sorted(((r.item_id or 0, r["rank"], r.doc_id) for r in lexical_search.search(docs, queries).collect()))
    assert found == [(0, 1, 1), (0, 2, 1), (5, 1, 2), (5, 2, 3)]
    assert lexical_search.search(docs.where("false"), queries).count() == 0
