"""Tf-idf weights of windows, on small rows made up for the tests."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from lexicon_example import plan
from test_shuffles import plan_of
from tonelex.operators import scoring as sc
from tonelex.operators import window_weights as ww
from tonelex.operators.windows import window_sizes


def test_daily_weights_equal_those_of_copied_rows(spark):
    days = plan(spark, mode="tfidf_x_delta", look_back=3)
    days.first, days.last = "2024-01-03", "2024-01-12"
    key = ["lexicon_date", "article_id", "mention_pos", "term"]
    copied = sc.tfidf_weights(days.windowed_terms, days.document_frequency, ["lexicon_date"])
    expected = {tuple(r[:4]): tuple(r[4:]) for r in copied.select(*key, "x", "r").collect()}
    found = {tuple(r[:4]): tuple(r[4:]) for r in days.tfidf_rows().select(*key, "x", "r").collect()}
    assert found.keys() == expected.keys()
    assert len({k[0] for k in found}) == 5
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def test_terms_are_shuffled_before_they_are_copied_to_days(spark):
    rows = plan(spark, mode="only_tfidf").tfidf_rows("term").groupBy("lexicon_date", "term").agg(F.sum("x"))
    assert not re.search(r"hashpartitioning\(lexicon_date#\d+, term", plan_of(rows))


def test_walk_scores_equal_those_of_copied_rows(spark, monkeypatch):
    """Two industries with different walks, one article in both and one with two mentions; all made up."""
    def day(n: int) -> dt.date:
        return dt.date(2024, 1, n)

    mentions = spark.createDataFrame(
        [(i, a, pos, day(d), ret, day(d + 1)) for i, a, pos, d, ret in
         [("Banks", "a", 0, 1, 2.0), ("Banks", "a", 1, 1, -1.0), ("Banks", "b", 0, 2, 3.0), ("Banks", "c", 0, 3, 5.0), ("Oil", "b", 0, 2, 4.0), ("Oil", "d", 0, 3, 0.0)]],
        "industry string, article_id string, mention_pos int, news_date date, ret double, end_date date")
    terms = spark.createDataFrame([("a", "up", 2), ("a", "bank", 1), ("b", "up", 1), ("b", "oil", 3), ("c", "bank", 1), ("d", "oil", 1), ("d", "up", 1)],
                                  "article_id string, term string, tf long")
    days = spark.createDataFrame([(i, w, day(d), day(last + 1)) for i, w, first, last in [("Banks", 1, 1, 2), ("Banks", 2, 2, 3), ("Oil", 1, 2, 3)]
                                  for d in range(first, last + 1)], "industry string, walk int, news_date date, test_start date")
    sizes = window_sizes(mentions.join(days, ["industry", "news_date"]), ["industry", "walk"], 1, 1.0)
    counted = sc.counted_return(F.col("ret"), F.col("end_date"), F.col("test_start"), include_cutoff=False)

    def scores() -> dict:
        rows = ww.walk_scores(mentions, terms, days, sizes, counted, "tfidf_x_delta", 1, ["industry"])
        return {(r.industry, r.walk, r.term): (r.score, r.nonzero) for r in rows.collect()}

    found = scores()
    monkeypatch.setattr(ww, "MOST_SLOTS", 0)
    assert found == scores()
    assert {k[:2] for k in found} == {("Banks", 1), ("Banks", 2), ("Oil", 1)}
