import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tonelex.llm.packing import best_fit, empty_bins, pack_documents, pack_lengths
from tonelex.llm.token_ids import WordEncoder, context_limits, length_histogram, tokenizer_path

TEXTS = ["", None, "Don't stop... ok, é.è", "<|endoftext|> <|ENDOFTEXT|>a<|endoftext|>", "ΣΑΣ İ á Á. Ⅻ.", "a,b,. x' 12.",
         "tab\tand\x0bvertical wide", "well-known " * 3000, "x" * 3000, "same", "same"]


def ids_of(text):
    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_word_memory_gives_the_tokenizers_ids():
    for most in (1_000_000, 5):
        encoder = WordEncoder(tokenizer_path(), most)
        for _ in range(2):
            assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(TEXTS)] == [ids_of(t) for t in TEXTS]


@pytest.mark.parametrize("low,high,slack", [(1, 101, 1.02), (30, 37, 1.02), (25, 62, 1.02), (51, 52, 2.01)])
def test_bins_are_few_and_never_too_full(low, high, slack):
    lengths = np.random.default_rng(1).integers(low, high, 2000)
    bins = pack_lengths(lengths, 100)
    assert np.bincount(bins, lengths).max() <= 100
    assert len(set(bins)) <= len(set(best_fit(lengths, 100)))
    assert len(set(bins)) <= slack * lengths.sum() / 100 + 1


@pytest.mark.parametrize("seed,low,high,count", [(27, 15, 58, 30), (37, 18, 59, 60), (88, 27, 40, 200)])
def test_search_goes_on_until_no_exchange_is_left(seed, low, high, count):
    lengths = np.random.default_rng(seed).integers(low, high, count)
    bins = pack_lengths(lengths, 100)
    assert empty_bins(lengths, bins, 100).tolist() == bins.tolist()


def test_packed_sequences_hold_every_document_once(spark):
    rng = random.Random(6)
    texts = TEXTS + [" ".join(rng.choices(["the", "cat", "sat,", "zxqv"], k=rng.randrange(60))) for _ in range(200)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no key", None), (2, texts[2], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    out = pack_documents(docs, tokenizer_path(), size=64, group_pieces=100).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        ids = [*ids_of(t), 1]
        copies = 2 if i == 2 else 1
        expected = [(n, a, len(ids[a:a + 64]), zlib.crc32(np.array(ids[a:a + 64], "<u4").tobytes()))
                    for n, a in enumerate(range(0, len(ids), 64))] * copies
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[i]) == sorted(expected)
    assert len(pieces[None]) == 1
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 64


def test_context_limits_follow_from_the_histogram(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    lengths = [len(ids_of(t)) for t in TEXTS]
    histogram = length_histogram(docs, tokenizer_path())
    assert {r.tokens for r in context_limits(histogram).collect()} == set(lengths)
    limits = [2048, 4096, 10**6, lengths[2]]
    rows = context_limits(histogram, limits).collect()
    assert sorted(r.tokens for r in rows) == sorted({*lengths, *limits})
    for r in rows:
        assert r.documents == lengths.count(r.tokens)
        assert r.longer == sum(n > r.tokens for n in lengths)
        assert r.total_tokens == sum(lengths)
        assert r.truncated_tokens == sum(min(n, r.tokens) for n in lengths)
        assert r.share == sum(n <= r.tokens for n in lengths) / len(lengths)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, tokenizer_path()).count() == 0
    assert context_limits(length_histogram(empty, tokenizer_path())).count() == 0
    row = context_limits(length_histogram(empty, tokenizer_path()), [2048]).first()
    assert (row.tokens, row.documents, row.truncated_tokens, row.share) == (2048, 0, 0, None)
