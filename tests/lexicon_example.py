"""A small hand-made market: two companies, eight articles, a week of prices.

All names, codes and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tonelex.operators.market import price_returns
from tonelex.params import LexiconParams
from tonelex.plans.lexicons import DailyLexiconPlan
from tonelex.sources.companies import company_universe
from tonelex.sources.news import current_articles
from tonelex.sources.tables import COMPANIES_SCHEMA, NEWS_SCHEMA, PRICES_SCHEMA

LEXICON_DAY = "2024-01-08"

COMPANIES = [("AAA", "Acme", "ACME,ACMEX", "Financial"), ("BBB", "Bolt", "BOLT", "Financial")]

# ticker, day of January 2024, open, adj_close
PRICES = [("AAA", 2, 99.0, 100.0), ("AAA", 3, 101.0, 102.0), ("AAA", 4, 102.0, 102.0), ("AAA", 5, 100.0, 96.9),
          ("AAA", 8, 97.0, 106.59), ("BBB", 2, 50.0, 50.0), ("BBB", 3, 50.0, 48.0), ("BBB", 10, 49.0, 60.0)]

# article, day, about list, relevance list, body
ARTICLES = [("n1", 2, ",acme,", ",acme,", "profit growth"),
            ("n2", 2, ",acme,bolt,", ",acme,bolt,", "merger profit profit"),
            ("n3", 3, ",acme,", ",acme,", "profit flat"),
            ("n4", 4, ",acmex,", ",acmex,", "fraud loss"),
            ("n5", 4, ",bolt,", ",bolt,", "loss halt"),
            ("n6", 5, ",acme,", ",acme,", "growth merger"),
            ("n7", 5, ",other,", ",acme,", "fraud"),
            ("n8", 8, ",acme,", ",acme,", "profit")]


def tables(spark):
    companies = spark.createDataFrame(COMPANIES, COMPANIES_SCHEMA)
    prices = spark.createDataFrame(
        [(t, dt.date(2024, 1, d), o, None, None, None, a, 1000) for t, d, o, a in PRICES], PRICES_SCHEMA)
    news = spark.createDataFrame(
        [(a, "Financial", "wire", None, None, body, f"2024-01-{d:02d} 10:00:00", dt.datetime(2024, 1, d, 11), about, rel)
         for a, d, about, rel, body in ARTICLES], NEWS_SCHEMA)
    return companies, prices, news


def plan(spark, **changes) -> DailyLexiconPlan:
    companies, prices, news = tables(spark)
    params = LexiconParams(look_back=7, min_df=1, max_df=0.9, ngram_range=(1, 1), stemming=False,
                           stop_list=None).with_(**changes)
    return DailyLexiconPlan(spark, current_articles(news), price_returns(prices), company_universe(companies, "Financial"),
                            None, params, LEXICON_DAY, LEXICON_DAY)
