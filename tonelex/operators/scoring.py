"""Term statistics and scores of look-back windows.

Functions take ``keys``, the columns that name a window (``lexicon_date``
for daily lexicons, ``walk`` for walk-forward lexicons), so days, walks and
industries share one implementation.

Two plans compute scores:

* the *mention plan* keeps one row per window, mention and term, which the
  tf-idf modes need for their per-mention normalisation;
* the *pre-aggregated plan* (modes without tf-idf) first reduces rows to
  ``(term, news_date, return_date)`` and drops terms too rare for any window.
  Document frequency, the sum of returns and the non-zero count all add up
  across days, so a term's totals are carried from day to day: news is added
  when it enters the window and taken off when it leaves.  Both plans give
  the same scores; the second moves far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..params import TFIDF_MODES, WEIGHT_MODES, is_count
from .windows import assign_windows, running_sums, window_span

# Scores are rounded to this many decimals so that equal scores reached by
# different summation orders stay equal at the percentile bounds.
SCORE_DECIMALS = 9


def counted_return(ret: Column, return_date: Column, cutoff: Column, include_cutoff: bool = True) -> Column:
    """The return when it is known by the cutoff, else 0."""
    known = (return_date <= cutoff) if include_cutoff else (return_date < cutoff)
    return F.when(ret.isNotNull() & known, ret).otherwise(F.lit(0.0))


def document_frequency(windowed_terms: DataFrame, keys: list[str]) -> DataFrame:
    """Mentions containing each term per window: keys, term, df."""
    return windowed_terms.groupBy(*keys, "term").agg(F.count("*").alias("df"))


def within_limits(rows: DataFrame, sizes: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of kept windows whose ``df`` is within the window's limits, with the window's ``mentions``.

    ``sizes`` comes from ``windows.window_sizes``; it has one row per window
    and is joined by broadcast.
    """
    limits = F.broadcast(sizes.filter("kept").select(*keys, "mentions", "df_low", "df_high"))
    return (rows.join(limits, keys)
            .filter((F.col("df") >= F.col("df_low")) & (F.col("df") <= F.col("df_high"))))


def kept_terms(doc_freq: DataFrame, sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Terms within the window's document-frequency limits, in kept windows: keys, term, df, mentions."""
    return within_limits(doc_freq, sizes, keys).select(*keys, "term", "df", "mentions")


def tfidf_weights(windowed_terms: DataFrame, kept: DataFrame, keys: list[str]) -> DataFrame:
    """Smoothed, unit-length tf-idf of each kept term of each mention of a window.

    v = tf * (ln((1 + N) / (1 + df)) + 1), divided by the L2 norm of the
    mention's v over its kept terms.  Adds ``x`` to the windowed rows.
    """
    joined = windowed_terms.join(kept, [*keys, "term"])
    v = F.col("tf") * (F.log((F.lit(1.0) + F.col("mentions")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0))
    norm = F.sqrt(F.sum(F.col("_v") * F.col("_v")).over(Window.partitionBy(*keys, "article_id", "mention_pos")))
    return joined.withColumn("_v", v).withColumn("x", F.col("_v") / norm).drop("_v")


def weight_column(mode: str, ret: Column | None = None) -> Column:
    """Weight of a mention and term under one of the five modes, from x and r, or ``ret`` in its place."""
    if mode not in WEIGHT_MODES:
        raise ValueError(f"unknown weighting mode {mode!r}; use one of {WEIGHT_MODES}")
    r, x = F.col("r") if ret is None else ret, F.col("x")
    return {
        "only_tfidf": x,
        "only_delta": r,
        "only_abs_delta": F.abs(r),
        "tfidf_x_delta": x * r,
        "tfidf_x_abs_delta": x * F.abs(r),
    }[mode]


def weight_terms(windowed_terms: DataFrame, kept: DataFrame, keys: list[str], mode: str) -> DataFrame:
    """One row per window, mention and kept term with its weight (zeros included).

    ``windowed_terms`` carries ``r``, the mention's counted return.
    """
    if mode in TFIDF_MODES:
        rows = tfidf_weights(windowed_terms, kept, keys)
    else:
        rows = windowed_terms.join(kept.select(*keys, "term"), [*keys, "term"], "left_semi")
    if mode not in WEIGHT_MODES:
        raise ValueError(f"unknown weighting mode {mode!r}")
    return rows.select(*keys, "article_id", "mention_pos", "term", weight_column(mode).alias("weight"))


def score_terms(weights: DataFrame, keys: list[str]) -> DataFrame:
    """Mean of a term's non-zero weights per window: keys, term, score, nonzero.

    Zero weights do not dilute the mean; a term with no non-zero weight is absent.
    """
    agg = weights.groupBy(*keys, "term").agg(
        F.sum("weight").alias("_sum"), F.count_if(F.col("weight") != 0).alias("nonzero"))
    return (agg.filter("nonzero > 0")
            .select(*keys, "term", F.round(F.col("_sum") / F.col("nonzero"), SCORE_DECIMALS).alias("score"),
                    "nonzero"))


def all_mode_scores(tfidf_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Scores under all five weighting modes from one pass over the tf-idf rows.

    ``tfidf_rows`` come from ``tfidf_weights`` (kept terms only, with ``x``
    and the counted return ``r``).  Each mode's score is the mean of its
    non-zero weights, as in ``score_terms``; a mode with no non-zero weight
    for a term is null, and terms null in every mode are absent.  Columns:
    keys, term, one column per mode.
    """
    aggs = []
    for mode in WEIGHT_MODES:
        w = weight_column(mode)
        aggs += [F.sum(w).alias(f"_s_{mode}"), F.count_if(w != 0).alias(f"_n_{mode}")]
    agg = tfidf_rows.groupBy(*keys, "term").agg(*aggs)
    scores = [F.when(F.col(f"_n_{m}") > 0, F.round(F.col(f"_s_{m}") / F.col(f"_n_{m}"), SCORE_DECIMALS)).alias(m)
              for m in WEIGHT_MODES]
    any_score = F.greatest(*[F.col(f"_n_{m}") for m in WEIGHT_MODES]) > 0
    return agg.filter(any_score).select(*keys, "term", *scores)


# --- pre-aggregated plan -------------------------------------------------------------

def preaggregate(mention_returns_terms: DataFrame, mode: str, min_df=None, group: list[str] | None = None,
                 valid: Sequence[str] = (), dealt: bool = False) -> DataFrame:
    """Reduce mention-term rows to ``(term, news_date, return_date)`` groups.

    Columns: term, news_date, return_date, cnt, wsum, nz, where wsum and nz
    are the sum and non-zero count of the weight (r or |r|) of mentions that
    have a return.  Rows are dealt by term once, so neither these groups nor
    the window totals made of them are shuffled again.  With an integer ``min_df``, terms found in fewer mentions
    over all dates are dropped: they cannot reach ``min_df`` in any window.
    ``group`` adds keys (say, industry) that stay separate throughout, ``valid`` the two
    columns of ``windows.window_days``.  ``dealt`` says that all rows of a group lie in one task already (``window_terms``).
    """
    group = list(group or [])
    if mode not in ("only_delta", "only_abs_delta"):
        raise ValueError("pre-aggregation applies to only_delta and only_abs_delta")
    w = F.col("ret") if mode == "only_delta" else F.abs(F.col("ret"))
    rows = mention_returns_terms if dealt else mention_returns_terms.repartition(*group, "term")
    pre = rows.groupBy(*group, *valid, "term", "news_date", "return_date").agg(
        F.count("*").alias("cnt"), F.sum(w).alias("wsum"), F.count_if(w != 0).alias("nz"))
    if min_df is not None and is_count(min_df) and min_df > 1:
        total = F.sum("cnt").over(Window.partitionBy(*group, "term"))
        pre = pre.withColumn("_total", total).filter(F.col("_total") >= min_df).drop("_total")
    return pre


def preaggregated_window_stats(pre: DataFrame, first, last, look_back: int, include_cutoff: bool = True,
                               days: DataFrame | None = None, group: list[str] | None = None, valid: Sequence[str] = (),
                               min_df=None) -> DataFrame:
    """Window totals of pre-aggregated groups, without copying them to their days.

    A group counts in ``df`` from the day it enters the window, and in ``wsum`` and ``nz``
    once its return is known too; on the day it leaves, all is taken off again.
    Only then is there a row per term and day, and with an integer ``min_df`` only for
    terms that reach it.  Sums are exact decimals, so they don't depend on the days
    before.  Columns: group keys, lexicon_date, term, df, wsum, nz.
    """
    keys, sums = [*(group or []), "term"], ["df", "wsum", "nz"]
    start, end = window_span(F.col("news_date"), first, last, look_back, valid)
    known = F.greatest("start", F.col("return_date") if include_cutoff else F.date_add("return_date", 1))
    rows = (pre.select(*keys, "return_date", "cnt", F.col("wsum").cast("decimal(38,15)").alias("wsum"), "nz", start.alias("start"), end.alias("end"))
            .where("start <= end").withColumn("known", F.when(F.col("return_date").isNotNull() & (known <= F.col("end")), known)))

    def change(day: Column, cnt: Column, wsum: Column, nz: Column) -> Column:
        return F.struct(day.alias("day"), cnt.alias("df"), wsum.cast("decimal(38,15)").alias("wsum"), nz.cast("long").alias("nz"))

    counted, zero = F.col("known").isNotNull(), F.lit(0)
    changes = F.array(change(F.col("start"), F.col("cnt"), zero, zero),
                      change(F.col("known"), zero.cast("long"), F.col("wsum"), F.col("nz")),
                      change(F.date_add("end", 1), -F.col("cnt"), F.when(counted, -F.col("wsum")).otherwise(zero),
                             F.when(counted, -F.col("nz")).otherwise(zero)))
    totals = running_sums(rows.select(*keys, F.inline(changes)).where("day is not null"), keys, sums)
    least = max(min_df, 1) if min_df is not None and is_count(min_df) else 1
    out = (totals.where(F.col("df") >= least)
           .select(*keys, F.explode(F.sequence("since", "until")).alias("lexicon_date"), "df", F.col("wsum").cast("double").alias("wsum"), "nz"))
    return out if days is None else out.join(F.broadcast(days.select("lexicon_date").distinct()), "lexicon_date", "left_semi")


def discounted_window_stats(pre: DataFrame, first, last, look_back: int, half_life: float, include_cutoff: bool = True,
                            days: DataFrame | None = None, group: Sequence[str] = (), valid: Sequence[str] = ()) -> DataFrame:
    """``preaggregated_window_stats`` with each return multiplied by 0.5 ** (age / half_life).

    Age is the whole days from the news date to the lexicon day.  It differs on each
    day, so groups are copied to their days here.
    """
    rows = assign_windows(pre, first, last, look_back, days=days, valid=valid)
    cutoff = F.col("lexicon_date")
    known = (F.col("return_date") <= cutoff) if include_cutoff else (F.col("return_date") < cutoff)
    known = F.col("return_date").isNotNull() & known
    wsum = F.col("wsum") * F.pow(F.lit(0.5), F.datediff(cutoff, F.col("news_date")) / F.lit(float(half_life)))
    return rows.groupBy(*group, "lexicon_date", "term").agg(
        F.sum("cnt").alias("df"),
        F.sum(F.when(known, wsum)).alias("wsum"),
        F.sum(F.when(known, F.col("nz")).otherwise(F.lit(0))).alias("nz"))


def preaggregated_scores(stats: DataFrame, sizes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Scores from pre-aggregated window statistics: keys, term, score, nonzero.

    ``keys`` name a window (default: lexicon_date alone).
    """
    keys = list(keys or ["lexicon_date"])
    return (within_limits(stats.filter("nz > 0"), sizes, keys)
            .select(*keys, "term", F.round(F.col("wsum") / F.col("nz"), SCORE_DECIMALS).alias("score"),
                    F.col("nz").alias("nonzero")))


# --- percentiles, selection and ranking ----------------------------------------------

def _band_percentiles(positive_band, negative_band) -> Column:
    """Aggregate of the scores at the four ends of the bands (any value for a side that is off)."""
    return F.percentile(F.col("score"), [end / 100.0 for band in (negative_band, positive_band) for end in band or (0, 0)])


def _band_bounds(positive_band, negative_band) -> list[Column]:
    """The bounds by name from column ``_p``, the result of ``_band_percentiles``."""
    sides = [("neg_low", negative_band), ("neg_high", negative_band), ("pos_low", positive_band), ("pos_high", positive_band)]
    return [(F.lit(None).cast("double") if band is None else F.col("_p")[i]).alias(name)
            for i, (name, band) in enumerate(sides)]


def score_percentiles(scores: DataFrame, keys: list[str], positive_band=(90, 100),
                      negative_band=(0, 10)) -> DataFrame:
    """Exact, linearly interpolated percentile bounds of each window's scores.

    Columns: keys, neg_low, neg_high, pos_low, pos_high (null for a side
    that is turned off).  Percentile q sits at 0-based position (n-1)q/100.
    """
    agg = scores.groupBy(*keys).agg(_band_percentiles(positive_band, negative_band).alias("_p"))
    return agg.select(*keys, *_band_bounds(positive_band, negative_band))


def lexicon_by_bands(scores: DataFrame, keys: list[str], positive_band=(90, 100), negative_band=(0, 10)) -> DataFrame:
    """``select_lexicon`` with the bounds of ``score_percentiles``, reading the scores only once."""
    bounds = _band_percentiles(positive_band, negative_band).over(Window.partitionBy(*keys))
    bounded = scores.withColumn("_p", bounds).select(*keys, "term", "score", *_band_bounds(positive_band, negative_band))
    return _within_bands(bounded, keys)


def select_lexicon(scores: DataFrame, bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Positive and negative terms by percentile bands: keys, term, polarity, score.

    Positive: score > 0 and pos_low <= score <= pos_high; negative:
    score <= 0 and neg_low <= score <= neg_high.  ``bounds`` has one row per
    window and is broadcast.
    """
    return _within_bands(scores.join(F.broadcast(bounds), keys), keys)


def _within_bands(bounded: DataFrame, keys: list[str]) -> DataFrame:
    s = F.col("score")
    pos = (s > 0) & (s >= F.col("pos_low")) & (s <= F.col("pos_high"))
    neg = (s <= 0) & (s >= F.col("neg_low")) & (s <= F.col("neg_high"))
    polarity = F.when(pos, F.lit("positive")).when(neg, F.lit("negative"))
    return (bounded.withColumn("polarity", polarity).filter(F.col("polarity").isNotNull())
            .select(*keys, "term", "polarity", "score"))


def rank_terms(scores: DataFrame, keys: list[str]) -> DataFrame:
    """Rank by descending score within the window, ties by term: keys, term, score, rank."""
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("term").asc())
    return scores.select(*keys, "term", "score", F.row_number().over(w).alias("rank"))
