import random
from collections import defaultdict

import pytest

from tonelex.llm.source_mix import mix_sources, schedule, source_targets, take_mix

SCHEMA = "doc_id long, text string, source string, size string"


def targets_by_hand(sizes, weights=(3, 1, 2)):
    """Share out again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not above:
            return {**out, **share}
        for s in above:
            out[s] = 2 * sizes[s]
            left -= out[s]
        open_ -= above
    return out


def make_docs(rng):
    rows = []
    for i in range(300):
        n = rng.choice([0, 1, 5, 40, 200, 900])
        rows.append((i, "\n".join(f"w{i}_{k}" for k in range(n)), rng.choice(["a", "a", "a", "é", "Z", "b", None]), "x"))
    return rows + [(5, "again and again", "b", None), (5, "again and again", "b", None), (None, "no key", "tiny", None),
                   (6, None, None, None), (7, "", "only empty", None)]


def test_targets_are_shared_by_weight_up_to_the_limit(spark):
    for sizes in ({"a": 100, "b": 1000, "c": 10, None: 50}, {"x": 7}, {"a": 0, "b": 9}, {str(i): i * i for i in range(20)}):
        out = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        assert {r.source: r.target for r in out} == pytest.approx(targets_by_hand(sizes))


def test_schedule_spreads_sources_evenly(spark):
    turns = {1: 600, 2: 300, 3: 99, 4: 1, 5: 0}
    slots = sorted(schedule(spark.createDataFrame(list(turns.items()), "source_no int, turns long")).collect())
    by_source = defaultdict(list)
    for r in slots:
        by_source[r.source_no].append(r.turn)
    assert {s: len(t) for s, t in by_source.items()} == {s: n for s, n in turns.items() if n}
    assert all(t == list(range(len(t))) for t in by_source.values())
    for at in range(100, 1000, 100):
        assert abs(sum(r.source_no == 1 for r in slots[:at]) - 0.6 * at) < 6


def test_every_source_meets_its_target(spark):
    rows = make_docs(random.Random(4))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    sized, pieces = mix_sources(docs, block_words=64)
    sized, pieces = {r.row: r for r in sized.collect()}, pieces.collect()
    assert len(sized) == len(rows)
    taken, covered = defaultdict(int), defaultdict(set)
    for p in pieces:
        taken[p.row] += p.length
        words = {(p.round, k) for k in range(p.start, p.start + p.length)}
        assert not words & covered[p.row] and 0 <= p.start and p.start + p.length <= sized[p.row].size
        covered[p.row] |= words
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    by_target = defaultdict(int)
    for r in sized.values():
        by_target[r.target] += taken[r.row]
        assert taken[r.row] <= 2 * r.size
    for target, words in by_target.items():
        same = sum(abs(t - target) < 1e-6 for t in targets_by_hand(sizes).values())
        assert abs(words - same * target) <= same
    again = {(r.slot, r.round, r.start, r.length) for r in mix_sources(docs.repartition(7), block_words=64)[1].collect()}
    assert again == {(r.slot, r.round, r.start, r.length) for r in pieces}


def test_taken_documents_keep_their_text(spark):
    rows = make_docs(random.Random(8))
    texts = {(r[0], *(r[1] or "").split()[:1]): r[1] for r in rows}
    mixed = take_mix(spark.createDataFrame(rows, SCHEMA), block_words=64)
    assert mixed.columns == ["doc_id", "text", "source", "size"]
    out = mixed.collect()
    whole = [texts[r.doc_id, r.text.split()[0]] for r in out]
    cut = [(r.text.split(), w.split()) for r, w in zip(out, whole) if r.text != w]
    assert len(cut) <= 7 and all(w[:len(t)] == t for t, w in cut)
    total = sum(len((r[1] or "").split()) for r in rows)
    assert abs(sum(len(r.text.split()) for r in out) - 1.5 * total) < 10


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    rows, pieces = mix_sources(empty)
    assert rows.count() == pieces.count() == take_mix(empty).count() == 0
