import random

import numpy as np
import xxhash

from tonelex.llm.components import connected_components
from tonelex.llm.near_duplicates import (
    group_near_duplicates,
    keep_one_per_group,
    link_fingerprints,
    link_groups,
    simhash,
)


def roots_by_hand(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_simhash_counts_every_shingle():
    words = "The cat sat. the CAT sat. the é".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash("The cat sat.\tthe CAT\n sat. the é") % 2**64 == expected
    assert simhash("One two") % 2**64 == xxhash.xxh64_intdigest("one two", 42)
    assert simhash("") == simhash(None) == simhash(" \n") == 0


def test_bit_sliced_links_equal_comparing_all_pairs():
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(12)]
    for sizes in ([1, 2, 3, 64, 1, 7], [65, 2, 300]):
        keys, prints = [], []
        for key, size in enumerate(sizes):
            for _ in range(size):
                flips = sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
                prints.append(rng.choice(centres) ^ flips)
                keys.append(key)
        member, root = link_groups(np.array(keys, np.uint64), np.array(prints, np.uint64), 3)
        where = {(k, p) for k, p in zip(keys, prints)}
        near = [(a, b) for a in where for b in where if a[0] == b[0] and (a[1] ^ b[1]).bit_count() <= 3]
        expected = roots_by_hand(where, near)
        # Links carry no group, so both sides are compared over all groups together.
        found = roots_by_hand({p for _, p in where}, zip(member.tolist(), root.tolist()))
        merged = roots_by_hand({p for _, p in where}, [(a[1], b[1]) for a, b in expected.items()])
        assert found == merged


def test_crowded_keys_are_split_without_losing_links(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for _ in range(600)}
    prints |= {rng.getrandbits(64) for _ in range(100)}
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    signed = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    for most_together in (100, 1 << 15):
        links = [(r.node % 2**64, r.other % 2**64) for r in link_fingerprints(signed, 3, most_together).collect()]
        assert all((a in prints) and (b in prints) for a, b in links)
        assert roots_by_hand(prints, links) == roots_by_hand(prints, near)


def test_components_of_paths_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(61, 62), (62, 63), (63, 61), (5, 5)]
    nodes = {n for pair in links for n in pair if pair[0] != pair[1]}
    out = connected_components(spark.createDataFrame(links, "node long, other long"))
    assert {r.node: r.root for r in out.collect()} == roots_by_hand(nodes, links[:-1])


def test_groups_equal_comparing_all_documents(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(20)]
    for t in texts[:8]:
        for _ in range(6):
            w = t.split()
            w[rng.randrange(400)] = "edit"
            texts.append(" ".join(w))
    texts += [texts[0]] * 30 + ["", None, " ", "a", "A"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[1], 2), (3, texts[3], 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    prints = {i: simhash(t) % 2**64 for i, t in enumerate(texts)}
    near = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = roots_by_hand(list(prints), near)
    out = group_near_duplicates(docs).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: r.component_id for r in out if r.doc_id is not None} == expected
    assert [r.component_id for r in out if r.doc_id is None] == [expected[1]]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_different_texts_stay_whatever_their_keys(spark):
    texts = [" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "green", "blue", "grey")]
    rows = [*zip([None, None, 7, 7], texts, strict=True), (None, texts[0]), (7, texts[3])]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_empty_table(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
