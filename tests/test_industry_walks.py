"""Walks of several industries in one plan, on the market that serves model training."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tonelex.operators.mentions import stop_word_list
from tonelex.sources.companies import company_map
from tonelex.sources.news import article_index, article_versions, current_articles

SMALL = {"split_size": 20, "n_training": 5, "look_back": 7, "last_date": "2017-08-31"}


@pytest.fixture(scope="module")
def market(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
    news, prices, companies = (read(f"wire_{name}") for name in ("news", "prices", "companies"))
    return {"articles": current_articles(news, revisions=False), "index": article_index(news), "prices": prices,
            "company_map": company_map(companies)[0].cache(), "word_vectors": read("word_vectors"), "stop_words": stop_word_list(read("stop_terms"))}


def rows(preds, industry):
    kept = preds.where(F.col("industry") == industry).select("walk", "ticker", "sample_date", "ret", "label", "outputs").collect()
    return {(r.walk, r.ticker, r.sample_date): (r.ret, r.label, *r.outputs) for r in kept}


def test_article_versions_hold_from_the_day_after_delivery(spark):
    at = lambda d, h: dt.datetime(2024, 1, d, h)
    feed = [("a", at(1, 9), "2024-01-01 08:00:00", "first"), ("a", at(1, 9), "2024-01-01 08:00:00", "first"), ("a", at(1, 12), "2024-01-01 08:00:00", "same day"),
            ("a", at(5, 0), "N/A", "unreadable"), ("a", at(7, 0), "2024-01-01 08:00:00", "last")]
    news = spark.createDataFrame([(a, "I", t, p, w, None, None, "x") for a, t, p, w in feed],
                                 "article_id string, industry string, ingested_at timestamp, published string, title string, snippet string, body string, codes_about string")
    got = sorted((r.title, r.valid_from.day, r.valid_to and r.valid_to.day) for r in article_versions(news).collect())
    assert got == [("last", 8, None), ("same day", 2, 5)]
