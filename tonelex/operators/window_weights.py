"""Tf-idf weights of look-back windows, without a row per window until the last step.

A term's weight differs from window to window, but only through how many mentions of the window hold
the term.  So each article and term stays one row with an array of its windows, numbered by ``slot``:
the rows are dealt by term once to count, and by article once for the norms.

``windows`` has a row for each kept window of a news date: group keys, news_date, slot, the keys that name the
window, mentions, df_low and df_high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..params import TFIDF_MODES, is_count
from . import scoring as sc
from .mentions import mention_terms

# Most walks that a row keeps in an array; a history with more of them has short ones, and rows are copied to those.
MOST_SLOTS = 128

LIMITS = ("mentions", "df_low", "df_high")


def daily_windows(sizes: DataFrame, look_back: int) -> DataFrame:
    """Windows of each news date: slot 0 is the window of the next day."""
    slots = F.explode(F.sequence(F.lit(0), F.lit(look_back - 1))).alias("slot")
    return (sizes.where("kept").select("lexicon_date", *LIMITS, slots)
            .withColumn("news_date", F.date_sub("lexicon_date", F.col("slot") + 1)))


def daily_frequencies(look_back: int, by_term: Window) -> list[Column]:
    """Mentions with the term in each daily window of a row, as differences of running totals."""
    def until(day: int) -> Column:
        return F.coalesce(F.sum("n").over(by_term.rangeBetween(Window.unboundedPreceding, day)), F.lit(0))
    return [until(slot) - until(slot - look_back) for slot in range(look_back)]


def slot_frequencies(slots: int, by_term: Window) -> list[Column]:
    """Mentions with the term in each of a few windows that any date may belong to (``first_slot`` to ``last_slot``)."""
    whole = by_term.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return [F.sum(F.when(F.lit(slot).between(F.col("first_slot"), F.col("last_slot")), F.col("n"))).over(whole) for slot in range(slots)]


def tfidf_by_window(mentions: DataFrame, terms: DataFrame, windows: DataFrame, slots: int, daily: bool = False, min_df=None,
                    group: Sequence[str] = ()) -> DataFrame:
    """Smoothed, unit-length tf-idf of each article's terms: group keys, article_id, news_date, term, x (by slot; null if not kept).

    The weights are those of ``scoring.tfidf_weights``; an article's mentions share them.  With ``daily``, ``windows``
    come from ``daily_windows`` and ``slots`` is the look-back.
    """
    dated = [*group, "news_date"]
    limits = F.broadcast(windows.groupBy(*dated).agg(
        F.array(*[F.max(F.when(F.col("slot") == i, F.struct(*LIMITS))) for i in range(slots)]).alias("limits")))
    articles = mentions.groupBy(*dated, "article_id").agg(F.count("*").alias("n"))
    if not daily:
        spans = windows.groupBy(*dated).agg(F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"))
        articles = articles.join(F.broadcast(spans), dated)
    rows = mention_terms(articles, terms).withColumn("day", F.unix_date("news_date"))
    by_term = Window.partitionBy(*group, "term").orderBy("day")
    if min_df is not None and is_count(min_df) and min_df > 1:
        total = F.sum("n").over(by_term.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        rows = rows.withColumn("total", total).where(F.col("total") >= min_df)
    counts = daily_frequencies(slots, by_term) if daily else slot_frequencies(slots, by_term)
    kept = F.zip_with("df", "limits", lambda df, w: F.when((df >= w.df_low) & (df <= w.df_high), df.cast("int")))
    rows = (rows.select(*dated, "article_id", "term", "tf", F.array(*counts).alias("df")).join(limits, dated)
            .select(*dated, "article_id", "term", "tf", kept.alias("df")).where(F.exists("df", lambda df: df.isNotNull())))
    smoothed = F.zip_with("df", "limits", lambda df, w: F.col("tf") * (F.log((F.lit(1.0) + w.mentions) / (F.lit(1.0) + df)) + F.lit(1.0)))
    rows = rows.repartition(*group, "article_id").join(limits, dated).select(*dated, "article_id", "term", smoothed.alias("v"))
    article = Window.partitionBy(*group, "article_id")
    norms = F.array(*[F.sqrt(F.sum(F.get("v", F.lit(i)) * F.get("v", F.lit(i))).over(article)) for i in range(slots)])
    return (rows.withColumn("norm", norms)
            .select(*dated, "article_id", "term", F.zip_with("v", "norm", lambda v, norm: v / norm).alias("x")))


def unfolded_windows(rows: DataFrame, windows: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Rows of ``tfidf_by_window`` copied to each window that keeps their term, with the window's columns and its ``x``."""
    copied = rows.select(*[c for c in rows.columns if c != "x"], F.posexplode("x").alias("slot", "x")).where("x is not null")
    return copied.join(F.broadcast(windows.drop(*LIMITS)), [*group, "news_date", "slot"])


def walk_scores(mentions: DataFrame, terms: DataFrame, days: DataFrame, sizes: DataFrame, counted: Column, mode: str, min_df=None,
                group: Sequence[str] = ()) -> DataFrame:
    """Scores (``scoring.score_terms``) of each walk's terms: group keys, walk, term, score, nonzero.

    ``mentions`` have ret and end_date, ``days`` a row per walk and news_date with the walk's test_start, and ``counted``
    is the return that counts, by these columns.
    """
    keys = [*group, "walk"]
    slots = days.agg(F.max("walk")).first()[0] or 1
    if mode in TFIDF_MODES and slots <= MOST_SLOTS:
        windows = days.join(F.broadcast(sizes.where("kept").select(*keys, *LIMITS)), keys).withColumn("slot", F.col("walk") - 1)
        weights = tfidf_by_window(mentions, terms, windows, slots, min_df=min_df, group=group)
        rows = weights.join(mentions.select(*group, "article_id", "ret", "end_date"), [*group, "article_id"]).repartition(*group, "term")
        rows = unfolded_windows(rows, windows, group).withColumn("r", counted)
        return sc.score_terms(rows.select(*keys, "term", sc.weight_column(mode).alias("weight")), keys)
    rows = mention_terms(mentions, terms)
    if min_df is not None and is_count(min_df) and min_df > 1:
        common = rows.groupBy(*group, "term").count().where(F.col("count") >= min_df).select(*group, "term")
        rows = rows.join(common, [*group, "term"], "left_semi")
    rows = rows.join(days, [*group, "news_date"]).withColumn("r", counted)
    kept = sc.kept_terms(sc.document_frequency(rows, keys), sizes, keys)
    return sc.score_terms(sc.weight_terms(rows, kept, keys, mode), keys)
