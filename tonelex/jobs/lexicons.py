"""Jobs that build, save and inspect daily lexicons.

Each function takes ``(spark, data_dir)``, reads the tables of
``data_dir`` and returns a DataFrame.  Defaults: the industry
``common.DEFAULT_INDUSTRY``, its whole news history as the day range, a
28-day look-back, 1- to 3-grams, Porter stemming, the compact stop list,
``min_df`` 10, ``max_df`` 0.9, mode ``only_delta`` and bands 90-100 and 0-10.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import daily_window_sizes
from ..params import LexiconParams
from ..sources import lexicon_store as store
from .common import Context


def industry_folder(ctx: Context, params: LexiconParams, out_dir: str) -> str:
    """The part of an output folder that belongs to one industry and one choice of bands."""
    bands = [f"{band[0]:g}-{band[1]:g}" if band else "off" for band in (params.positive_band, params.negative_band)]
    return f"{out_dir}/{'-'.join(ctx.industry.split())}_{'_'.join(bands)}"


def build_daily_lexicons(ctx: Context, params: LexiconParams, out_dir: str, first=None, last=None,
                         days: DataFrame | None = None) -> DataFrame:
    """Build lexicons, save the rankings and the lexicons, return the saved lexicons.

    Below a folder per industry and bands, rankings go to ``rankings`` as headerless term,score files per
    config and day; lexicons to ``lexicons`` as Parquet.  Rerunning
    replaces only the days written.
    """
    from pyspark import StorageLevel

    plan = ctx.lexicon_plan(params, first, last, days)
    plan.require_news()
    config, out_dir = params.config_name(), industry_folder(ctx, params, out_dir)
    # Both outputs read the day scores; keep them instead of computing them twice.
    scores = plan.score_table.persist(StorageLevel.MEMORY_AND_DISK)
    plan.__dict__["score_table"] = scores
    store.write_term_rankings(plan.ranking(), f"{out_dir}/rankings", config)
    store.write_lexicons(plan.lexicon(), f"{out_dir}/lexicons", config)
    scores.unpersist()
    saved = store.read_lexicons_table(ctx.spark, f"{out_dir}/lexicons", config)
    if first is not None:
        saved = saved.filter(F.col("lexicon_date") >= F.lit(plan.first).cast("date"))
    if last is not None:
        saved = saved.filter(F.col("lexicon_date") <= F.lit(plan.last).cast("date"))
    return saved


# Days written per step of an incremental run; a restart redoes at most one step.
CHUNK_DAYS = 183
# Longest day range an incremental run lists on the driver (about 270 years).
MAX_RANGE_DAYS = 100_000


def extend_daily_lexicons(ctx: Context, params: LexiconParams, out_dir: str, first: str, last: str,
                          chunk_days: int = CHUNK_DAYS, max_chunks: int | None = None) -> DataFrame:
    """Add the lexicons of the days of ``[first, last]`` not saved yet.

    Saved days are those listed in the manifest ``days_done`` of the industry and bands for
    the parameter set; they are never recomputed or rewritten.  Missing days
    are built in steps of ``chunk_days`` consecutive days: each step writes
    its rankings and lexicons with dynamic partition overwrite (so a day
    half written by a stopped run is replaced, not appended to) and only
    then records its days in the manifest.  ``max_chunks`` bounds the steps
    of one run; the next run continues where it stopped.  Returns the saved
    lexicons of ``[first, last]``.
    """
    from pyspark import StorageLevel

    from ..operators.util import bounded_collect, day_range

    spark = ctx.spark
    config, out_dir = params.config_name(), industry_folder(ctx, params, out_dir)
    manifest = f"{out_dir}/days_done"
    missing = (day_range(spark, first, last)
               .join(store.days_done(spark, manifest, config), "lexicon_date", "left_anti"))
    days = sorted(r.lexicon_date for r in bounded_collect(missing, MAX_RANGE_DAYS))
    steps = [days[i:i + chunk_days] for i in range(0, len(days), chunk_days)]
    if steps:
        ctx.lexicon_plan(params, first, last).require_news()
    for step in steps[:max_chunks]:
        step_days = spark.createDataFrame([(d,) for d in step], "lexicon_date date")
        plan = ctx.lexicon_plan(params, step[0].isoformat(), step[-1].isoformat(), step_days)
        scores = plan.score_table.persist(StorageLevel.MEMORY_AND_DISK)
        plan.__dict__["score_table"] = scores
        store.write_term_rankings(plan.ranking(), f"{out_dir}/rankings", config)
        store.write_lexicons(plan.lexicon(), f"{out_dir}/lexicons", config)
        scores.unpersist()
        store.mark_days_done(spark, step_days, manifest, config)
    saved = store.read_lexicons_table(spark, f"{out_dir}/lexicons", config)
    return saved.filter(F.col("lexicon_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def daily_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative lexicons of every day: lexicon_date, term, polarity, score."""
    ctx = Context(spark, data_dir)
    return build_daily_lexicons(ctx, LexiconParams(), ctx.out("daily_lexicons", fresh=True))


def daily_lexicons_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same lexicons as ``daily_lexicons`` without writing anything."""
    ctx = Context(spark, data_dir)
    plan = ctx.lexicon_plan(LexiconParams())
    plan.require_news()
    return plan.lexicon()


def lexicon_no_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicons that count only returns dated strictly before the lexicon day."""
    ctx = Context(spark, data_dir)
    return ctx.lexicon_plan(LexiconParams(include_cutoff_day=False)).lexicon()


def daily_term_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved full rankings: config, lexicon_date, term, score, rank."""
    ctx = Context(spark, data_dir)
    params = LexiconParams()
    out = ctx.out("daily_term_rankings", fresh=True)
    plan = ctx.lexicon_plan(params)
    plan.require_news()
    store.write_term_rankings(plan.ranking(), f"{out}/rankings", params.config_name())
    return store.read_term_rankings(spark, f"{out}/rankings", params.config_name())


def window_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per daily window and whether it is large enough: lexicon_date, mentions, kept."""
    ctx = Context(spark, data_dir)
    first, last = ctx.news_span()
    return daily_window_sizes(spark, ctx.mentions, first, last)


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept terms of each kept day: lexicon_date, term, df, mentions."""
    plan = Context(spark, data_dir).lexicon_plan(LexiconParams())
    return plan.document_frequency.select("lexicon_date", "term", F.col("df").cast("long").alias("df"),
                                          F.col("mentions").cast("long").alias("mentions"))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length tf-idf of every kept term of every mention of each day."""
    plan = Context(spark, data_dir).lexicon_plan(LexiconParams(mode="only_tfidf"))
    return plan.tfidf()


def weight_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention-term weights of each day under tfidf_x_delta (x times the counted return)."""
    plan = Context(spark, data_dir).lexicon_plan(LexiconParams(mode="tfidf_x_delta"))
    return plan.weights()


def score_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term scores per day under only_delta: lexicon_date, term, score, nonzero."""
    return Context(spark, data_dir).lexicon_plan(LexiconParams()).score_table


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile bounds of each day's scores."""
    return Context(spark, data_dir).lexicon_plan(LexiconParams()).percentiles()


def select_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon terms of each day chosen by the default bands."""
    return Context(spark, data_dir).lexicon_plan(LexiconParams()).lexicon()


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's scored terms ranked by descending score."""
    return Context(spark, data_dir).lexicon_plan(LexiconParams()).ranking()


def excluded_vocabulary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """only_delta scores of the single words and stop words a lexicon discards."""
    return Context(spark, data_dir).lexicon_plan(LexiconParams()).excluded_vocabulary_scores()


def discount_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """only_delta scores with returns halved every 7 days of age."""
    return Context(spark, data_dir).lexicon_plan(LexiconParams()).discounted_scores(7.0)


def lexicon_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's term scores under all five weighting modes side by side.

    The tf-idf rows (kept terms of every window mention, with the
    mention's counted return) hold every mode's weight, so one grouped
    aggregation scores all five modes.
    """
    from ..operators import scoring as sc

    plan = Context(spark, data_dir).lexicon_plan(LexiconParams(mode="only_tfidf"))
    return sc.all_mode_scores(plan.tfidf_rows("term"), ["lexicon_date"])


def multi_industry_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lexicons of every industry, each built from its own mentions only.

    All industries are one plan keyed by industry and day
    (``plans.lexicons.industry_lexicons``), over the day range spanning
    the whole news history.
    """
    from ..plans.lexicons import industry_lexicons

    ctx = Context(spark, data_dir)
    params = LexiconParams()
    first_all, last_all = ctx.news_span(ctx.index.select("news_date"))
    return industry_lexicons(spark, ctx.articles, ctx.index, ctx.returns, ctx.company_map, ctx.stop_words, params,
                             first_all, last_all)


def read_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rankings of one parameter set re-selected with bands 80-100 and 0-20.

    Rankings are saved for two parameter sets (only_delta and
    only_abs_delta); the result reads only the only_delta set.
    """
    ctx = Context(spark, data_dir)
    out = ctx.out("read_lexicons", fresh=True)
    chosen = LexiconParams()
    for params in (chosen, LexiconParams(mode="only_abs_delta")):
        plan = ctx.lexicon_plan(params)
        store.write_term_rankings(plan.ranking(), f"{out}/rankings", params.config_name())
    saved = store.read_term_rankings(spark, f"{out}/rankings", chosen.config_name())
    return select_saved(saved, (80, 100), (0, 20))


def select_saved(saved: DataFrame, positive_band, negative_band) -> DataFrame:
    """Lexicons from saved scores with new bands: lexicon_date, term, polarity, score."""
    from ..operators import scoring as sc

    scores = saved.select("lexicon_date", "term", "score")
    bounds = sc.score_percentiles(scores, ["lexicon_date"], positive_band, negative_band)
    return sc.select_lexicon(scores, bounds, ["lexicon_date"])
