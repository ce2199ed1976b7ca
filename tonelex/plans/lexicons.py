"""Daily lexicons: for each day, the terms whose mentions in the past
``look_back`` days preceded the largest price rises and falls.

All days are one logical plan.  Sums per term are carried from day to day as
news enters and leaves the window; the tf-idf modes, which need a norm per
mention and window, keep a row's days in an array until its weights are known.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import mentions as mn
from ..operators import scoring as sc
from ..operators import window_weights as ww
from ..functions.porter import stem_tokens
from ..operators.market import attach_next_return
from ..operators.util import require_rows
from ..operators.window_terms import SPAN, window_terms
from ..operators.windows import assign_windows, window_sizes
from ..params import TFIDF_MODES, LexiconParams, is_count

KEYS = ["lexicon_date"]


@dataclass
class DailyLexiconPlan:
    """Lazily built stages of a daily lexicon run for one industry.

    ``articles`` are clean articles (``sources.news.current_articles``),
    ``returns`` come from ``operators.market.price_returns`` and
    ``universe`` from ``sources.companies.company_universe``.  ``days``
    optionally restricts the lexicon days to a table of ``lexicon_date``;
    ``shared_terms`` is a precomputed ``article_id, term, tf`` table that
    several plans (say, one per industry) read.  ``article_index`` holds
    the same articles without text (``sources.news.article_index``); when
    given, mentions are found from it and text is read only for terms.
    """

    spark: SparkSession
    articles: DataFrame
    returns: DataFrame
    universe: DataFrame
    stop_words: list[str] | None
    params: LexiconParams
    first: str
    last: str
    days: DataFrame | None = None
    shared_terms: DataFrame | None = None
    article_index: DataFrame | None = None

    def __post_init__(self):
        self.params.validate()

    # --- mentions -------------------------------------------------------------------
    @property
    def index(self) -> DataFrame:
        return self.article_index if self.article_index is not None else self.articles

    @cached_property
    def matched_articles(self) -> DataFrame:
        return mn.filter_by_company(self.index, self.universe, "about")

    def require_news(self) -> None:
        require_rows(self.matched_articles, "no article matches the industry's companies")

    @cached_property
    def mentions(self) -> DataFrame:
        """Mentions dated inside some window of the requested days."""
        p = self.params
        lo = F.date_sub(F.lit(self.first).cast("date"), p.look_back)
        hi = F.date_sub(F.lit(self.last).cast("date"), 1)
        return mn.explode_mentions(self.index.filter(F.col("news_date").between(lo, hi)), self.universe)

    @cached_property
    def mention_returns(self) -> DataFrame:
        return attach_next_return(self.mentions, self.returns, self.params.tolerance)

    @cached_property
    def windowed_mentions(self) -> DataFrame:
        p = self.params
        w = assign_windows(self.mention_returns, self.first, self.last, p.look_back, days=self.days)
        return w.withColumn("r", sc.counted_return(F.col("ret"), F.col("return_date"), F.col("lexicon_date"),
                                                   p.include_cutoff_day))

    @cached_property
    def sizes(self) -> DataFrame:
        return window_sizes(self.windowed_mentions, KEYS, self.params.min_df, self.params.max_df)

    # --- terms ----------------------------------------------------------------------
    @cached_property
    def word_lists(self) -> DataFrame:
        """Words of the articles that have a mention in range, one row per article."""
        p = self.params
        wanted = self.articles.join(self.mentions.select("article_id").distinct(), "article_id", "left_semi")
        return mn.word_lists(mn.article_tokens(wanted, self.stop_words if p.stop_list else None, p.stemming))

    @cached_property
    def term_lists(self) -> DataFrame:
        """Terms of these articles, one row per article (or the shared term table)."""
        return self.shared_terms if self.shared_terms is not None else mn.counted_terms(self.word_lists, self.params.ngram_range)

    @cached_property
    def terms(self) -> DataFrame:
        """``term_lists`` with a row per article and term."""
        lists = self.term_lists
        return mn.unfolded_terms(lists) if "terms" in lists.columns else lists

    @cached_property
    def mention_terms(self) -> DataFrame:
        """Mention-term rows with the mention's return.

        The tf-idf modes copy these rows to windows, so rare terms are dropped
        first; the other modes drop them when they pre-aggregate.
        """
        mt = mn.mention_terms(self.mention_returns, self.term_lists)
        p = self.params
        if p.uses_tfidf and is_count(p.min_df) and p.min_df > 1:
            common = mt.groupBy("term").count().filter(F.col("count") >= p.min_df).select("term")
            mt = mt.join(common, "term", "left_semi")
        return mt

    @cached_property
    def windowed_terms(self) -> DataFrame:
        p = self.params
        w = assign_windows(self.mention_terms, self.first, self.last, p.look_back, days=self.days)
        return w.withColumn("r", sc.counted_return(F.col("ret"), F.col("return_date"), F.col("lexicon_date"),
                                                   p.include_cutoff_day))

    @cached_property
    def document_frequency(self) -> DataFrame:
        """Kept terms per kept day: lexicon_date, term, df, mentions."""
        stats = self._preaggregated_stats("only_delta")
        return sc.kept_terms(stats.select(*KEYS, "term", "df"), self.sizes, KEYS)

    def tfidf_rows(self, *dealt_by: str) -> DataFrame:
        """Every kept term of every mention of each day with its tf-idf ``x`` and the mention's counted return ``r``.

        ``dealt_by`` names columns to deal the rows by before they are copied to their days.
        """
        p = self.params
        windows = ww.daily_windows(self.sizes, p.look_back)
        weights = ww.tfidf_by_window(self.mentions, self.term_lists, windows, p.look_back, daily=True, min_df=p.min_df)
        rows = weights.join(self.mention_returns.select("article_id", "mention_pos", "return_date", "ret"), "article_id")
        rows = ww.unfolded_windows(rows.repartition(*dealt_by) if dealt_by else rows, windows)
        return rows.withColumn("r", sc.counted_return(F.col("ret"), F.col("return_date"), F.col("lexicon_date"), p.include_cutoff_day))

    def weights(self, mode: str | None = None, *dealt_by: str) -> DataFrame:
        """Mention-term weights under ``mode`` (default: the plan's mode)."""
        mode = mode or self.params.mode
        if mode in TFIDF_MODES:
            return self.tfidf_rows(*dealt_by).select(*KEYS, "article_id", "mention_pos", "term", sc.weight_column(mode).alias("weight"))
        return sc.weight_terms(self.windowed_terms, self.document_frequency, KEYS, mode)

    def tfidf(self) -> DataFrame:
        return self.weights("only_tfidf")

    # --- scores ---------------------------------------------------------------------
    def _preaggregated(self, mode: str, words: DataFrame | None = None, grams: tuple[int, int] | None = None, min_df=None) -> DataFrame:
        """Groups of the terms of ``words`` in each place of ``window_terms``."""
        p = self.params
        rows = window_terms(self.mention_returns, self.word_lists if words is None else words, self.first, self.last, p.look_back,
                            grams or p.ngram_range)
        return sc.preaggregate(rows, mode, min_df, ["place"], SPAN, dealt=True)

    def _window_stats(self, pre: DataFrame, min_df=None) -> DataFrame:
        p = self.params
        return sc.preaggregated_window_stats(pre, self.first, self.last, p.look_back, p.include_cutoff_day, self.days, ["place"], SPAN, min_df).drop("place")

    def _preaggregated_stats(self, mode: str) -> DataFrame:
        p = self.params
        if self.shared_terms is None:
            return self._window_stats(self._preaggregated(mode, min_df=p.min_df), p.min_df)
        pre = sc.preaggregate(self.mention_terms.select("term", "news_date", "return_date", "ret"), mode, p.min_df)
        return sc.preaggregated_window_stats(pre, self.first, self.last, p.look_back, p.include_cutoff_day, self.days, min_df=p.min_df)

    def scores(self, mode: str | None = None, preaggregated: bool = True) -> DataFrame:
        """lexicon_date, term, score, nonzero under ``mode``."""
        mode = mode or self.params.mode
        if preaggregated and mode in ("only_delta", "only_abs_delta"):
            return sc.preaggregated_scores(self._preaggregated_stats(mode), self.sizes)
        return sc.score_terms(self.weights(mode, "term"), KEYS)

    def discounted_scores(self, half_life: float = 7.0) -> DataFrame:
        """only_delta scores with each return halved per ``half_life`` days of age."""
        if half_life <= 0:
            raise ValueError("half_life must be > 0")
        p = self.params
        stats = sc.discounted_window_stats(self._preaggregated("only_delta", min_df=p.min_df), self.first, self.last, p.look_back, half_life,
                                           p.include_cutoff_day, self.days, ["place"], SPAN)
        return sc.preaggregated_scores(stats, self.sizes).select(*KEYS, "term", "score")

    @cached_property
    def score_table(self) -> DataFrame:
        return self.scores()

    def percentiles(self, scores: DataFrame | None = None) -> DataFrame:
        p = self.params
        return sc.score_percentiles(scores if scores is not None else self.score_table, KEYS,
                                    p.positive_band, p.negative_band)

    def lexicon(self) -> DataFrame:
        """lexicon_date, term, polarity, score."""
        return sc.lexicon_by_bands(self.score_table, KEYS, self.params.positive_band, self.params.negative_band)

    def ranking(self) -> DataFrame:
        """lexicon_date, term, score, rank of every scored term."""
        return sc.rank_terms(self.score_table, KEYS)

    # --- words a lexicon discards ---------------------------------------------------
    def excluded_vocabulary_scores(self) -> DataFrame:
        """only_delta scores of the single words a lexicon discards.

        Words are the unigrams of the window's mentions with stop words kept
        (and stop words left unstemmed, so they stay recognisable).  Excluded
        are the words that are not kept terms of the day, plus every stop
        word that occurs.  No pruning applies.
        """
        p = self.params
        stops = list(self.stop_words or [])
        wanted = self.articles.join(self.mentions.select("article_id").distinct(), "article_id", "left_semi")
        toks = mn.article_tokens(wanted, None, False)
        if p.stemming:
            stop_arr = F.array(*[F.lit(w) for w in stops]) if stops else F.array().cast("array<string>")
            toks = toks.withColumn("_stems", stem_tokens(F.col("tokens")))
            toks = toks.select("article_id", F.zip_with(
                "tokens", "_stems", lambda t, s: F.when(F.array_contains(stop_arr, t), t).otherwise(s)).alias("tokens"))
        stats = self._window_stats(self._preaggregated("only_delta", mn.word_lists(toks), (1, 1)))
        kept = self.document_frequency.select(*KEYS, "term")
        stop_df = self.spark.createDataFrame([(w,) for w in stops], "term string") if stops else None
        candidates = stats.join(kept, [*KEYS, "term"], "left_anti")
        if stop_df is not None:
            stop_rows = stats.join(F.broadcast(stop_df), "term", "left_semi")
            candidates = candidates.unionByName(stop_rows).distinct()
        windows = F.broadcast(self.sizes.filter("kept").select(*KEYS))
        return (candidates.join(windows, KEYS, "left_semi").filter("nz > 0")
                .select(*KEYS, "term", F.round(F.col("wsum") / F.col("nz"), sc.SCORE_DECIMALS).alias("score")))


def industry_lexicons(spark: SparkSession, articles: DataFrame, article_index: DataFrame, returns: DataFrame,
                      company_map: DataFrame, stop_words: list[str] | None, params: LexiconParams, first: str,
                      last: str, words: DataFrame | None = None, valid: Sequence[str] = ()) -> DataFrame:
    """Daily lexicons of every industry of ``company_map`` as one plan.

    Mentions carry their industry (a code counts for each industry whose
    map has it), and every window statistic is keyed by industry and day,
    so all industries share one pass over the terms and one set of
    shuffles.  ``words`` are the articles' words if they are known (``mentions.word_lists``).  Only the pre-aggregated modes (``only_delta``,
    ``only_abs_delta``) are supported.  ``valid`` may name two columns of ``article_index`` with
    the first and last lexicon day on which an article counts.  Columns: industry, lexicon_date,
    term, polarity, score.
    """
    params.validate()
    if params.mode not in ("only_delta", "only_abs_delta"):
        raise ValueError("industry_lexicons supports only_delta and only_abs_delta")
    keys = ["industry", "lexicon_date"]
    lo = F.date_sub(F.lit(first).cast("date"), params.look_back)
    hi = F.date_sub(F.lit(last).cast("date"), 1)
    mentions = mn.industry_mentions(article_index.filter(F.col("news_date").between(lo, hi)), company_map, *valid)
    mention_returns = attach_next_return(mentions, returns, params.tolerance)
    windowed = assign_windows(mention_returns, first, last, params.look_back, valid=valid)
    sizes = window_sizes(windowed, keys, params.min_df, params.max_df)
    if words is None:
        wanted = articles.join(mentions.select("article_id").distinct(), "article_id", "left_semi")
        words = mn.word_lists(mn.article_tokens(wanted, stop_words if params.stop_list else None, params.stemming))
    rows = window_terms(mention_returns, words, first, last, params.look_back, params.ngram_range, ["industry"], valid)
    pre = sc.preaggregate(rows, params.mode, params.min_df, ["industry", "place"], SPAN, dealt=True)
    stats = sc.preaggregated_window_stats(pre, first, last, params.look_back, params.include_cutoff_day,
                                          group=["industry", "place"], valid=SPAN, min_df=params.min_df)
    scores = sc.preaggregated_scores(stats, sizes, keys)
    return sc.lexicon_by_bands(scores, keys, params.positive_band, params.negative_band)
