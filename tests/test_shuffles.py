"""Terms far outnumber articles, so they are shuffled once at most, and no task keeps a vector per word."""

import datetime as dt
import re

import pytest

from tonelex.operators import scoring as sc
from tonelex.operators.features import cluster_news, embed_articles, recent_vectors
from tonelex.operators.mentions import counted_terms, extract_terms, mention_terms, term_lists
from tonelex.operators.window_terms import SPAN, window_terms


def plan_of(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


def test_terms_are_counted_within_their_article(spark):
    tokens = spark.createDataFrame([("a", ["new", "york", "new", "york"]), ("b", []), ("c", ["x"])], "article_id string, tokens array<string>")
    terms = extract_terms(tokens, (1, 2))
    assert sorted(map(tuple, terms.collect())) == [("a", "new", 2), ("a", "new york", 2), ("a", "york", 2), ("a", "york new", 1)]
    assert "Exchange" not in plan_of(terms)
    news = spark.createDataFrame([("a", 0), ("a", 1), ("b", 0)], "article_id string, mention_pos int")
    lists = term_lists(tokens, (1, 2))
    assert sorted(map(tuple, mention_terms(news, lists).collect())) == sorted(map(tuple, mention_terms(news, terms).collect()))


def test_window_totals_shuffle_terms_once(spark):
    rows = spark.createDataFrame([], "term string, news_date date, return_date date, ret double")
    stats = sc.preaggregated_window_stats(sc.preaggregate(rows, "only_delta", 10), "2024-01-01", "2024-03-01", 28, min_df=10)
    executed = stats._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("most", [1, 2, 1000])
def test_daily_windows_shuffle_articles_not_terms(spark, most):
    first, last, day = "2024-01-05", "2024-02-20", dt.date(2024, 1, 1)
    mentions = spark.createDataFrame([(f"a{i % 20}", day + dt.timedelta(i % 20 * 3), day + dt.timedelta(i % 20 * 3 + i % 4) if i % 5 else None, float(i) if i % 5 else None)
                                      for i in range(40)], "article_id string, news_date date, return_date date, ret double")
    words = spark.createDataFrame([(f"a{i}", ["shares", f"w{i % 3}", "rise", "shares"]) for i in range(20)], "article_id string, words array<string>")
    placed = sc.preaggregate(window_terms(mentions, words, first, last, 28, (1, 2), most=most), "only_delta", 2, ["place"], SPAN, dealt=True)
    stats = sc.preaggregated_window_stats(placed, first, last, 28, group=["place"], valid=SPAN, min_df=2).drop("place")
    plain = sc.preaggregate(mention_terms(mentions, counted_terms(words, (1, 2))), "only_delta", 2)
    expected = sc.preaggregated_window_stats(plain, first, last, 28, min_df=2)
    assert sorted(map(tuple, stats.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    assert not re.search(r"Exchange hashpartitioning\(.*term#", plan_of(stats))


def test_article_vectors_are_plain_sums(spark):
    tokens = spark.createDataFrame([("a", ["up"])], "article_id string, tokens array<string>")
    vectors = spark.createDataFrame([("sentiment", "up", [3.0, 0.0])], "model string, term string, vector array<double>")
    assert "ObjectHashAggregate" not in plan_of(embed_articles(tokens, vectors))


def test_vectors_are_copied_to_sample_dates_after_their_shuffle(spark):
    start = dt.date(2024, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    news = spark.createDataFrame([("AAA", day(n), f"a{n}", [1.0, float(n)]) for n in range(0, 70, 7)], "ticker string, news_date date, article_id string, vector array<double>")
    samples = spark.createDataFrame([("AAA", day(n)) for n in range(0, 110, 3)] + [("BBB", day(5))], "ticker string, sample_date date")
    rows = recent_vectors(news, samples, ["ticker"], 30)
    expected = {(s.sample_date, n.article_id) for s in samples.where("ticker = 'AAA'").collect() for n in news.collect() if 1 <= (s.sample_date - n.news_date).days <= 30}
    got = [(r.sample_date, r.article_id) for r in rows.collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert not re.search(r"Exchange hashpartitioning\(.*sample_date#", plan_of(cluster_news(rows, ["ticker", "sample_date", "stretch"])))
