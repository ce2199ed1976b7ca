"""Jobs over the news feed, the company map and the text stages.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs
that write (the ingest jobs) write into the session's work folder and
return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import code_list
from ..functions.dates import month_start, published_date, published_instant
from ..operators import mentions as mn
from ..operators.util import global_position, require_rows
from ..sources import companies as co
from ..sources import news as nw
from ..sources import prices as pr
from .common import Context


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean article table (one current row per article) written by industry and day.

    Rows with a null or unreadable publication time go to a quarantine
    table with the reason.  Rerunning replaces the table.
    """
    ctx = Context(spark, data_dir)
    clean, quarantine = nw.ingest_news(ctx.tables.news)
    out = ctx.out("ingest_news")
    nw.write_clean_news(clean, f"{out}/articles")
    nw.write_quarantine(quarantine, f"{out}/quarantine")
    return nw.read_clean_news(spark, f"{out}/articles")


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean prices, one row per ticker and trading day, written by ticker; bad rows quarantined."""
    ctx = Context(spark, data_dir)
    clean, quarantine = pr.ingest_prices(ctx.tables.prices)
    out = ctx.out("ingest_prices")
    pr.write_clean_prices(clean, f"{out}/prices")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    # With a schema, tickers made of digits stay text.
    return spark.read.schema(clean.schema).parquet(f"{out}/prices").select(*pr.PRICE_COLUMNS)


def ingest_company_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per industry and code with its ticker; ambiguous codes reported apart."""
    ctx = Context(spark, data_dir)
    mapped, rejected = co.company_map(ctx.companies)
    out = ctx.out("ingest_company_map")
    co.write_company_map(mapped, f"{out}/map")
    rejected.coalesce(1).write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/map").select("industry", "code", "ticker")


def company_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the default industry with the ticker each one uses."""
    return Context(spark, data_dir).universe


def filter_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles about the default industry's companies (about list)."""
    ctx = Context(spark, data_dir)
    return mn.filter_by_company(ctx.index, ctx.universe, "about")


def explode_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company mention of the default industry."""
    return Context(spark, data_dir).mentions


def resolve_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """About-list items of every article, dated or not, matched to every industry's company map."""
    ctx = Context(spark, data_dir)
    return mn.resolve_tickers(ctx.latest.withColumn("codes_about", code_list(F.col("codes_about"))), ctx.company_map)


def restrict_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and distinct articles per ticker and day for the default industry."""
    return mn.restrict_mentions(Context(spark, data_dir).mentions)


def parse_news_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publication day of every distinct feed row, with unreadable times marked invalid."""
    return nw.parse_news_dates(Context(spark, data_dir).tables.news)


def assemble_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's lower-cased title, snippet and body."""
    return mn.article_text(Context(spark, data_dir).latest)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's text without abbreviation dots and punctuation."""
    return mn.normalized_text(Context(spark, data_dir).latest)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's tokens without the compact stop words."""
    ctx = Context(spark, data_dir)
    return mn.article_tokens(ctx.latest, ctx.stop_words, stemming=False)


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's stop-word-free tokens reduced to Porter stems."""
    ctx = Context(spark, data_dir)
    return mn.article_tokens(ctx.latest, ctx.stop_words, stemming=True)


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """1- to 3-grams of each article's stemmed tokens with their counts."""
    ctx = Context(spark, data_dir)
    return mn.article_terms(ctx.latest, ctx.stop_words, True, (1, 3)).select(
        "article_id", "term", F.col("tf").cast("long").alias("tf"))


def mention_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mention of the default industry with all its article's terms."""
    ctx = Context(spark, data_dir)
    wanted = ctx.articles.join(ctx.mentions.select("article_id").distinct(), "article_id", "left_semi")
    terms = mn.article_term_lists(wanted, ctx.stop_words, True, (1, 3))
    return mn.mention_terms(ctx.mentions, terms).select(
        "article_id", "mention_pos", "ticker", "news_date", "term", F.col("tf").cast("long").alias("tf"))


def news_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default industry's articles over its whole history in delivery order.

    The day range is the first to the last news date of the industry with a
    28-day look-back; ``position`` numbers articles by ingestion time, ties
    by id, computed without a single-task window.
    """
    ctx = Context(spark, data_dir)
    selected = mn.filter_by_company(ctx.index, ctx.universe, "about")
    require_rows(selected, "no article matches the industry's companies")
    first_last = selected.agg(F.min("news_date").alias("first"), F.max("news_date").alias("last")).first()
    in_range = selected.filter(F.col("news_date").between(F.date_sub(F.lit(first_last["first"]), 28),
                                                          F.lit(first_last["last"])))
    return global_position(in_range, ["ingested_at", "article_id"]).select("article_id", "news_date", "position")


def news_calendar(spark: SparkSession, data_dir: str, warm_up: int = 30) -> DataFrame:
    """Distinct news dates of the default industry after a warm-up of 30 dates."""
    from ..operators.walks import news_calendar as calendar

    ctx = Context(spark, data_dir)
    return calendar(mn.filter_by_company(ctx.index, ctx.universe, "about"), warm_up)


def news_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-deliveries, revisions and late arrivals per industry and month of the raw feed.

    The month is that of the publication time of an article's first-ingested
    row (null when that time is unreadable).  Articles are reduced first, so
    the final grouping reads one row per article.
    """
    news = Context(spark, data_dir).tables.news
    first = F.min_by(F.struct("published", "industry"), "ingested_at")
    per_article = news.groupBy("article_id").agg(
        first.alias("_first"), F.min("ingested_at").alias("first_ingested"),
        F.count("*").alias("rows"), F.count_distinct("ingested_at").alias("times"))
    published = F.col("_first.published")
    late = F.col("first_ingested") > published_instant(published) + F.expr("INTERVAL 1 DAY")
    per_article = per_article.select(
        F.col("_first.industry").alias("industry"), month_start(published_date(published)).alias("month"),
        "rows", "times", F.coalesce(late, F.lit(False)).alias("late"))
    return per_article.groupBy("industry", "month").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("articles"),
        F.sum(F.col("rows") - F.col("times")).alias("redeliveries"),
        F.count_if(F.col("times") >= 2).alias("revised"), F.count_if("late").alias("late"))
