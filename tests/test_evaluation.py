"""Metrics, event reports and lexicon coverage on small rows whose results are worked out by hand."""

import datetime as dt
import hashlib

import pytest
from tonelex.operators.walks import coverage_ratio, lexicon_coverage, sample_by_return, walk_summary


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_samples_before_large_and_small_moves_have_one_size(spark):
    returns = {"a1": 2.0, "a2": -0.7, "a3": 0.6, "a4": 0.1, "a5": -0.2, "a6": -150.0, "a7": 0.0, "a8": 0.4, "a9": None}
    mentions = spark.createDataFrame([(1, a, 0, r) for a, r in returns.items()],
                                     "walk int, article_id string, mention_pos int, ret double")
    calm = sorted(["a4", "a5", "a8"], key=lambda a: hashlib.md5(f"{a}#0".encode()).hexdigest())
    got = {(r.band, r.article_id) for r in sample_by_return(mentions).collect()}
    assert got == {("volatile", "a1"), ("volatile", "a2"), ("calm", calm[0]), ("calm", calm[1])}
    assert sorted(r.band for r in sample_by_return(mentions, size=1).collect()) == ["calm", "volatile"]
    assert {r.article_id for r in sample_by_return(mentions, horizon=2).collect()} == {"a1", calm[0]}


def test_coverage_counts_single_words_of_the_walks_own_lexicon(spark):
    samples = spark.createDataFrame([(1, "volatile", "a1"), (1, "volatile", "a1"), (1, "calm", "a2"), (2, "calm", "a3")],
                                    "walk int, band string, article_id string")
    tokens = spark.createDataFrame([("a1", ["gain", "gain", "x"]), ("a2", ["loss", "y", "y", "y"]), ("a3", [])],
                                   "article_id string, tokens array<string>")
    lexicon = spark.createDataFrame([(1, "gain"), (1, "gain x"), (2, "loss")], "walk int, term string")
    got = {(r.walk, r.band): (r.hits, r.tokens, r.coverage) for r in lexicon_coverage(samples, tokens, lexicon).collect()}
    assert got == {(1, "volatile"): (4, 6, pytest.approx(200 / 3)), (1, "calm"): (0, 4, 0), (2, "calm"): (0, 0, None)}


def test_ratio_leaves_out_walks_without_calm_coverage(spark):
    coverage = spark.createDataFrame([(1, "volatile", 6.0), (1, "calm", 3.0), (2, "volatile", 4.0), (2, "calm", 0.0),
                                      (3, "volatile", 8.0), (3, "calm", 2.0)], "walk int, band string, coverage double")
    got = {r.walk: tuple(r)[2:] for r in coverage_ratio(coverage).collect()}
    assert got == {1: (6, 3, 2, 0), 3: (8, 2, 4, 0), None: (7, 2.5, 3, 1)}


def test_walk_summary_counts_each_role(spark):
    split = spark.createDataFrame([(1, False, day(2), 1), (1, False, day(3), -1), (1, True, day(4), 0)],
                                  "walk int, is_validation boolean, sample_date date, label int")
    test = spark.createDataFrame([(1, day(5), 1), (1, day(6), None)], "walk int, sample_date date, label int")
    got = {r.role: tuple(r)[2:] for r in walk_summary(split, test).collect()}
    assert got == {"train": (2, day(2), day(3), 1, 0, 1), "validation": (1, day(4), day(4), 0, 1, 0),
                   "test": (2, day(5), day(6), 0, 0, 1)}
