"""Company mentions of articles, and the terms every lexicon starts from.

A *mention* is one item of an article's ``codes_about`` list that belongs to
the industry's universe.  It is the document of every count: an article
about two companies counts twice.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as tx
from ..functions.porter import stem_tokens
from .util import bounded_collect, checked_broadcast

RELEVANCE_MODES = ("about", "relevant", "both")
# Largest stop list accepted; stop lists are small fixed tables.
MAX_STOP_WORDS = 100_000


def filter_by_company(articles: DataFrame, universe: DataFrame, mode: str = "about") -> DataFrame:
    """Articles with some universe code as a whole item of the chosen list(s).

    ``mode`` is ``about`` (codes_about), ``relevant`` (codes_relevance) or
    ``both`` (either).  ``articles`` are clean articles with array code lists.
    One row per kept article: article_id, news_date, ingested_at.
    """
    if mode not in RELEVANCE_MODES:
        raise ValueError(f"unknown relevance mode {mode!r}; use one of {RELEVANCE_MODES}")
    lists = {"about": F.col("codes_about"), "relevant": F.col("codes_relevance"),
             "both": F.concat(F.col("codes_about"), F.col("codes_relevance"))}[mode]
    codes = checked_broadcast(universe.select("code").distinct())
    hits = (articles.select("article_id", F.explode(F.array_distinct(lists)).alias("code"))
            .join(codes, "code", "left_semi").select("article_id").distinct())
    return articles.join(hits, "article_id", "left_semi").select("article_id", "news_date", "ingested_at")


def explode_mentions(articles: DataFrame, universe: DataFrame) -> DataFrame:
    """One row per about-list item of an article that is a universe code.

    ``mention_pos`` is the 0-based position among the list's non-empty items;
    repeated codes give separate mentions.  Columns: article_id, mention_pos,
    code, ticker, news_date.
    """
    uni = checked_broadcast(universe.select("code", "ticker"))
    items = articles.select("article_id", "news_date",
                            F.posexplode("codes_about").alias("mention_pos", "code"))
    return (items.join(uni, "code")
            .select("article_id", F.col("mention_pos").cast("int").alias("mention_pos"), "code", "ticker",
                    "news_date"))


def resolve_tickers(articles: DataFrame, company_map: DataFrame) -> DataFrame:
    """About-list items matched to the company map of every industry.

    One row per article, position and industry whose map has the code.
    Columns: article_id, mention_pos, industry, code, ticker.
    """
    cmap = checked_broadcast(company_map.select("industry", "code", "ticker"))
    items = articles.select("article_id", F.posexplode("codes_about").alias("mention_pos", "code"))
    return (items.join(cmap, "code")
            .select("article_id", F.col("mention_pos").cast("int").alias("mention_pos"), "industry", "code",
                    "ticker"))


def industry_mentions(articles: DataFrame, company_map: DataFrame, *kept: str) -> DataFrame:
    """Mentions of every industry's companies; a company of two industries has its mentions in both.

    Columns: industry, article_id, mention_pos, code, ticker, news_date, and those of ``kept``.
    """
    cmap = checked_broadcast(company_map.select("industry", "code", "ticker"))
    items = articles.select("article_id", "news_date", *kept, F.posexplode("codes_about").alias("mention_pos", "code"))
    return items.join(cmap, "code").select("industry", "article_id", F.col("mention_pos").cast("int"), "code", "ticker", "news_date", *kept)


def restrict_mentions(mentions: DataFrame) -> DataFrame:
    """Mention and distinct-article counts per ticker and news date."""
    return (mentions.groupBy("ticker", "news_date")
            .agg(F.count("*").alias("mentions"), F.count_distinct("article_id").alias("articles")))


# --- text stages ---------------------------------------------------------------------

def article_text(articles: DataFrame) -> DataFrame:
    """article_id and its searchable text: title, snippet and body, lower-cased."""
    return articles.select("article_id", tx.assemble_text(F.col("title"), F.col("snippet"), F.col("body")).alias("text"))


def normalized_text(articles: DataFrame, legacy: bool = False) -> DataFrame:
    """article_id and its text with abbreviation dots and punctuation removed."""
    return article_text(articles).select("article_id", tx.normalize_text(F.col("text"), legacy).alias("text"))


def stop_word_list(stop_terms: DataFrame, list_name: str = "compact") -> list[str]:
    """Terms of one stop list, checked to be a small table."""
    rows = bounded_collect(stop_terms.filter(F.col("list_name") == list_name).select("term").distinct(),
                           MAX_STOP_WORDS)
    if not rows:
        raise ValueError(f"stop list {list_name!r} is empty or unknown")
    return sorted(r.term for r in rows)


def remove_stopwords(tokens: DataFrame, stop_words: list[str] | None, column: str = "tokens") -> DataFrame:
    """Tokens equal to a stop word dropped; order and repeats kept."""
    if not stop_words:
        return tokens
    remover = StopWordsRemover(inputCol=column, outputCol="_kept", stopWords=list(stop_words),
                               caseSensitive=True)
    return remover.transform(tokens).drop(column).withColumnRenamed("_kept", column)


def article_tokens(articles: DataFrame, stop_words: list[str] | None = None, stemming: bool = False,
                   legacy: bool = False) -> DataFrame:
    """article_id and tokens: normalised text split on white space, stop words
    removed, and stemmed when ``stemming`` is on."""
    toks = normalized_text(articles, legacy).select("article_id", tx.split_tokens(F.col("text")).alias("tokens"))
    toks = remove_stopwords(toks, stop_words)
    if stemming:
        toks = toks.select("article_id", stem_tokens(F.col("tokens")).alias("tokens"))
    return toks


def word_lists(tokens: DataFrame) -> DataFrame:
    """article_id and words: maximal runs of two or more letters, digits or underscores of the tokens joined by spaces."""
    return tokens.select("article_id", tx.words(F.array_join(F.col("tokens"), " ")).alias("words"))


def term_lists(tokens: DataFrame, ngram_range: tuple[int, int] = (1, 3)) -> DataFrame:
    """Word n-grams of each article with their counts, in one array per article: article_id, terms (of term and tf).

    N-grams are made of ``word_lists`` and span sentence and field boundaries.
    ``tokens`` has one row per article.  Equal n-grams stand together once an
    article's are sorted, so they are counted within the row and no task
    gathers the terms of many articles.  An article without terms has null.
    """
    return counted_terms(word_lists(tokens), ngram_range)


def counted_terms(words: DataFrame, ngram_range: tuple[int, int] = (1, 3)) -> DataFrame:
    """``term_lists`` of articles whose ``word_lists`` are known."""
    low, high = ngram_range
    # Each list is a column of its own: expressions inside the lambdas are
    # evaluated per element, so they must only read columns.
    grams = words.select("article_id", F.sort_array(tx.ngram_range(F.col("words"), low, high)).alias("_grams"))
    starts = grams.select("article_id", "_grams", F.filter(
        F.when(F.size("_grams") > 0, F.sequence(F.lit(0), F.size("_grams") - 1)),
        lambda i: ~F.get("_grams", i).eqNullSafe(F.get("_grams", i - 1))).alias("_starts"))
    return starts.select("article_id", F.transform("_starts", lambda start, k: F.struct(
        F.get("_grams", start).alias("term"),
        (F.coalesce(F.get("_starts", k + 1), F.size("_grams")) - start).cast("long").alias("tf"))).alias("terms"))


def unfolded_terms(rows: DataFrame) -> DataFrame:
    """Rows with ``terms`` (see ``term_lists``) copied to each term, with its ``term`` and ``tf``.

    The coalesce keeps the test for empty lists here: on the bare column, Spark would move it
    below the text stages and run those once more for every word.
    """
    return rows.select(*[c for c in rows.columns if c != "terms"], F.inline(F.coalesce("terms", F.array().cast("array<struct<term:string,tf:bigint>>"))))


def extract_terms(tokens: DataFrame, ngram_range: tuple[int, int] = (1, 3)) -> DataFrame:
    """``term_lists`` with a row per article and term: article_id, term, tf."""
    return unfolded_terms(term_lists(tokens, ngram_range))


def article_terms(articles: DataFrame, stop_words: list[str] | None, stemming: bool = True,
                  ngram_range: tuple[int, int] = (1, 3)) -> DataFrame:
    """Terms of each article with their counts, from the full text stages."""
    return extract_terms(article_tokens(articles, stop_words, stemming), ngram_range)


def article_term_lists(articles: DataFrame, stop_words: list[str] | None, stemming: bool = True,
                       ngram_range: tuple[int, int] = (1, 3)) -> DataFrame:
    """``article_terms`` with one row per article: article_id, terms (see ``term_lists``)."""
    return term_lists(article_tokens(articles, stop_words, stemming), ngram_range)


def mention_terms(mentions: DataFrame, terms: DataFrame) -> DataFrame:
    """Each mention with all of its article's terms: the document-term table.

    ``terms`` has a row per article and term, or one per article
    (``term_lists``): then the join moves articles and the terms are only
    unfolded after it.  Columns: article_id, mention_pos, ticker, news_date,
    term, tf, plus any other mention columns.
    """
    joined = mentions.join(terms, "article_id")
    return unfolded_terms(joined) if "terms" in terms.columns else joined
