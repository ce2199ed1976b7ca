import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tonelex.llm.importance_sampling import draw_by_importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def by_hand(docs, target, percent=5):
    raw = Counter(b for _, t in docs for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    s, t = raw.total(), wanted.total()
    out = {}
    for key, text in docs:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((raw[b] + 1) * (t + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n]
    drawn = sorted((-row[2], key) for key, row in out.items() if row[4] >= 20)
    for rank, (_, key) in enumerate(drawn[:len(drawn) * percent // 100], 1):
        out[key][3] = rank
    return {key: tuple(row[:4]) for key, row in out.items()}


def test_equals_a_plain_loop(spark):
    rng = random.Random(3)
    words = ["The", "cat's", "naïve", "ÉCOLE", "x1", "A_b", "日本", "don`t", "{z}", "2024"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)]
    docs += [(400, ""), (401, None), (402, "one"), (403, "İ K \x85 \xa0 a\tb"), (404, "big " * 50_000), (405, docs[0][1])]
    target = ["The cat's naïve école", "日本 2024", None, "The cat's naïve école"]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, weight int").repartition(7)
    result = draw_by_importance(frame, spark.createDataFrame([(t,) for t in target], "text string"), 30)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in result.collect()} == by_hand(docs, target, 30)


def test_empty_tables_and_repeated_rows(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert draw_by_importance(none, target).count() == 0
    rows = spark.createDataFrame([(1, "word " * 30)] * 40 + [(None, "word " * 30)], "doc_id long, text string")
    result = draw_by_importance(rows, none, 100).collect()
    assert sorted(r["rank"] for r in result) == list(range(1, 42)) and {r.doc_id for r in result} == {1, None}
