"""Shared set-up of the ready-to-run jobs.

A job reads the five input tables of one folder, cleans them, and runs one
plan with the defaults below.  The lexicon day range spans the whole news
history of the industry: from the day after its first mention to the day
after its last one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.market import price_returns
from ..operators.mentions import explode_mentions, stop_word_list
from ..operators.util import bounded_collect
from ..params import LexiconParams
from ..plans.lexicons import DailyLexiconPlan
from ..session import job_dir
from ..sources.companies import company_map, company_universe
from ..sources.news import article_index, current_articles, latest_rows
from ..sources.tables import Tables

# Largest company map held as a local table (it is a small dimension table).
MAX_MAP_ROWS = 1_000_000
# The industry the single-industry jobs study: the one with the most news.
DEFAULT_INDUSTRY = "Information Technology"


def local_copy(df: DataFrame) -> DataFrame:
    """A small table computed once and kept as local rows, so later plans do not recompute it."""
    return df.sparkSession.createDataFrame(bounded_collect(df, MAX_MAP_ROWS), df.schema)


@dataclass
class Context:
    """Clean inputs of one data folder."""

    spark: SparkSession
    data_dir: str
    industry: str = DEFAULT_INDUSTRY

    @cached_property
    def tables(self) -> Tables:
        return Tables(self.spark, self.data_dir)

    @cached_property
    def articles(self) -> DataFrame:
        return current_articles(self.tables.news, revisions=False)

    @cached_property
    def index(self) -> DataFrame:
        """The clean articles without text (``sources.news.article_index``)."""
        return article_index(self.tables.news)

    @cached_property
    def latest(self) -> DataFrame:
        """The latest feed row of every article, whatever its publication time."""
        return latest_rows(self.tables.news)

    @cached_property
    def companies(self) -> DataFrame:
        return self.tables.companies

    @cached_property
    def company_map(self) -> DataFrame:
        return local_copy(company_map(self.companies)[0])

    @cached_property
    def universe(self) -> DataFrame:
        return local_copy(company_universe(self.companies, self.industry))

    @cached_property
    def returns(self) -> DataFrame:
        return price_returns(self.tables.prices)

    @cached_property
    def stop_words(self) -> list[str]:
        return stop_word_list(self.tables.stop_terms, "compact")

    @cached_property
    def mentions(self) -> DataFrame:
        return explode_mentions(self.index, self.universe)

    def news_span(self, mentions: DataFrame | None = None) -> tuple[str, str]:
        """Lexicon days covering the whole history of ``mentions``."""
        row = (mentions if mentions is not None else self.mentions).agg(
            F.date_add(F.min("news_date"), 1).alias("first"), F.date_add(F.max("news_date"), 1).alias("last")).first()
        if row is None or row["first"] is None:
            raise ValueError(f"no article matches the companies of {self.industry!r}")
        return row["first"].isoformat(), row["last"].isoformat()

    def for_industry(self, industry: str) -> "Context":
        """A context for another industry that reuses this one's cleaned tables."""
        other = Context(self.spark, self.data_dir, industry)
        for name in ("tables", "articles", "index", "companies", "company_map", "returns"):
            if name in self.__dict__:
                setattr(other, name, getattr(self, name))
        return other

    def with_articles(self, articles: DataFrame) -> "Context":
        """A context over other clean articles (say, a streamed state) that reuses the other inputs."""
        other = Context(self.spark, self.data_dir, self.industry)
        for name in ("tables", "companies", "company_map", "universe", "returns", "stop_words"):
            if name in self.__dict__:
                setattr(other, name, getattr(self, name))
        other.articles = articles
        other.index = articles
        return other

    def lexicon_plan(self, params: LexiconParams | None = None, first: str | None = None, last: str | None = None,
                     days: DataFrame | None = None, articles: DataFrame | None = None,
                     terms: DataFrame | None = None) -> DailyLexiconPlan:
        params = (params or LexiconParams()).validate()
        if first is None or last is None:
            span = self.news_span()
            first, last = first or span[0], last or span[1]
        stops = stop_word_list(self.tables.stop_terms, params.stop_list) if params.stop_list else None
        default = params.return_kind == LexiconParams.return_kind
        returns = self.returns if default else price_returns(self.tables.prices, params.return_kind)
        plan = DailyLexiconPlan(self.spark, articles if articles is not None else self.articles, returns,
                                self.universe, stops, params, first, last, days, terms,
                                articles if articles is not None else self.index)
        return plan

    def out(self, name: str, fresh: bool = False) -> str:
        return job_dir(self.spark, name, fresh)
