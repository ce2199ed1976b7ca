"""Terms of the news in daily windows, unfolded where the news of a stretch of days lies.

An article has several times as many n-grams as words, and most n-grams occur only once.  So articles are shuffled, not
terms: each goes, as its words, to the one or two stretches of days that have it in a window, and its terms are counted there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import ngram_range
from .windows import window_span

# First and last lexicon day of a row within its stretch.
SPAN = ("counts_from", "counts_to")
# Mentions of a group's stretch whose terms are counted in one task; more are shared by several, which each read all words.
MOST_TASK_MENTIONS = 60_000


def window_terms(mention_returns: DataFrame, words: DataFrame, first, last, look_back: int, grams: tuple[int, int] = (1, 3),
                 group: Sequence[str] = (), valid: Sequence[str] = (), most: int = MOST_TASK_MENTIONS) -> DataFrame:
    """A row per mention, term and place: group keys, place, counts_from, counts_to, news_date, return_date, ret, term.

    A place is a stretch of ``look_back`` lexicon days of a group, or, if more than ``most`` mentions reach it, one of several
    that share its terms.  All rows of a group and place lie in one task, and each window's rows are whole
    in the place of its day.  ``words`` has article_id and words (``mentions.word_lists``); ``valid`` is that of ``windows.window_span``.
    """
    def stretch(day: Column) -> Column:
        return F.floor(F.unix_date(day) / F.lit(look_back)).cast("int")

    start, end = window_span(F.col("news_date"), first, last, look_back, valid)
    reaching = (mention_returns.select(*group, "article_id", "news_date", "return_date", "ret", start.alias("counts_from"), end.alias("counts_to"))
                .where("counts_from <= counts_to"))
    stretches = F.explode(F.sequence(stretch(F.col("counts_from")), stretch(F.col("counts_to")))).alias("stretch")
    total, largest = reaching.select(*group, stretches).groupBy(*group, "stretch").count().agg(F.sum("count"), F.max("count")).first()
    shares = -(-(largest or 1) // most)
    tasks = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), 6 * (total or 0) // most)

    articles = reaching.groupBy(*group, "article_id", "news_date", *SPAN).agg(F.collect_list(F.struct("return_date", "ret")).alias("moves"))
    places = F.sequence(stretch(F.col("counts_from")) * shares, stretch(F.col("counts_to")) * shares + (shares - 1))
    placed = articles.join(words, "article_id").select(*group, F.explode(places).alias("place"), "news_date", *SPAN, "moves", "words").repartition(tasks, *group, "place")
    terms = placed.select(*group, "place", "news_date", *SPAN, "moves", F.explode(F.array_distinct(ngram_range(F.col("words"), *grams))).alias("term"))
    if shares > 1:
        terms = terms.where(F.pmod(F.xxhash64("term"), F.lit(shares)) == F.pmod("place", F.lit(shares)))
    day = F.floor(F.col("place") / F.lit(shares)).cast("int") * look_back
    return terms.select(*group, "place", "news_date", F.greatest("counts_from", F.date_from_unix_date(day)).alias("counts_from"),
                        F.least("counts_to", F.date_from_unix_date(day + (look_back - 1))).alias("counts_to"), "term", F.inline("moves"))
