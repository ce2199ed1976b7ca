"""Walk-forward jobs: splits, samples, walk lexicons, models and their reports.

The jobs study the default industry with 10 training folds, a 30-day
look-back, 3 skmeans clusters of sentiment word vectors and next-day
classes cut at -0.5 and 0.5.  Folds hold 50 news dates.  A history of no more
folds than a training period has no walks, and these jobs then return no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluation as ev
from ..operators import features as ft
from ..operators import mentions as mn
from ..operators import models as md
from ..operators import walks as wk
from ..operators.market import attach_next_return, label_returns
from ..plans.walk_forward import WalkForwardPlan, WalkParams
from ..sources import reports as rp
from .common import Context


def walk_plan(spark: SparkSession, data_dir: str, **changes) -> WalkForwardPlan:
    ctx = Context(spark, data_dir)
    params = WalkParams(**changes)
    return WalkForwardPlan(spark, ctx.articles, ctx.tables.prices, ctx.universe, ctx.tables.word_vectors,
                           ctx.stop_words, params, ctx.index)


def news_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct news dates of the default industry after a 30-date warm-up."""
    return walk_plan(spark, data_dir).calendar


def date_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar cut into contiguous folds."""
    return walk_plan(spark, data_dir).folds


def walk_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test date ranges of every walk."""
    return walk_plan(spark, data_dir).walks


def assign_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles of each walk's train and test roles, with 30 days of look-back padding."""
    plan = walk_plan(spark, data_dir)
    selected = plan.selected
    return wk.assign_walks(selected, plan.walks, plan.params.look_back)


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent 30% of each walk's training samples marked for validation."""
    return walk_plan(spark, data_dir).validation.select("walk", "ticker", "sample_date", "is_validation")


def roll_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sets rolled from the previous walk's training and test samples."""
    plan = walk_plan(spark, data_dir)
    return wk.roll_training_set(plan.tagged, plan.walks)


def walk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per walk and role: sample count, date span and class counts."""
    plan = walk_plan(spark, data_dir)
    return wk.walk_summary(plan.validation, plan.test)


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights for each walk's training rows (validation rows excluded)."""
    plan = walk_plan(spark, data_dir)
    train = plan.validation.filter(~F.col("is_validation"))
    return wk.balance_classes(train, "weight")


def sample_by_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-sized samples of test-period mentions before volatile and calm moves."""
    plan = walk_plan(spark, data_dir)
    return _return_samples(plan)


def _return_samples(plan: WalkForwardPlan) -> DataFrame:
    roles = wk.assign_walks(plan.selected, plan.walks, plan.params.look_back).filter(F.col("role") == "test")
    mr = attach_next_return(plan.mentions, plan.returns, plan.params.tolerance).filter(F.col("ret").isNotNull())
    test_mentions = mr.join(roles.select("walk", "article_id"), "article_id")
    return wk.sample_by_return(test_mentions, 100, plan.params.horizon)


def walk_lexicons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative lexicon of each walk's training period (tfidf_x_delta, 80th percentile).

    Fewer folds than a training period has are an error; exactly as many give no walks and no rows.
    """
    plan = walk_plan(spark, data_dir)
    lexicon = plan.walk_lexicons()
    ctx = Context(spark, data_dir)
    out = ctx.out("walk_lexicons", fresh=True)
    lexicon.write.partitionBy("walk").parquet(out)
    return spark.read.schema(lexicon.schema).parquet(out).select("walk", "term", "polarity", "score")


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sampled test tokens that are walk lexicon words, per walk and band."""
    plan = walk_plan(spark, data_dir)
    return _coverage(plan)


def _coverage(plan: WalkForwardPlan) -> DataFrame:
    samples = _return_samples(plan)
    tokens = mn.article_tokens(plan.articles.join(samples.select("article_id").distinct(), "article_id", "left_semi"),
                               plan.stop_words, stemming=True)
    return wk.lexicon_coverage(samples, tokens, plan.walk_lexicons())


def coverage_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatile over calm lexicon coverage per walk and overall."""
    return wk.coverage_ratio(_coverage(walk_plan(spark, data_dir)))


def embed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment word vector of every article, whatever its industry or publication date."""
    ctx = Context(spark, data_dir)
    tokens = mn.article_tokens(ctx.latest, ctx.stop_words, stemming=False)
    return ft.embed_articles(tokens, ctx.tables.word_vectors, "sentiment_we")


def cluster_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """skmeans clusters of each company's news in the 30 days before each sample date."""
    return walk_plan(spark, data_dir).clusters()


def build_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs: ordered centroids, member articles, next return and class."""
    return walk_plan(spark, data_dir).built_samples().select(
        "ticker", "sample_date", "centroids", "members", "ret", "label")


def fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-walk classifier predictions of each test sample's class."""
    preds = walk_plan(spark, data_dir).predictions()
    return preds.select("walk", "ticker", "sample_date", "label", "predicted_label", "outputs")


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels decoded from the class probabilities of the per-walk model."""
    preds = walk_plan(spark, data_dir).predictions()
    return preds.select("walk", "ticker", "sample_date", md.decode_outputs(F.col("outputs")).alias("predicted_label"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and per-class precision, recall and F1 per walk and pooled."""
    return ev.classification_metrics(walk_plan(spark, data_dir).predictions())


def event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted non-flat moves with their news and whether such a move came within a day."""
    plan = walk_plan(spark, data_dir)
    labels = label_returns(plan.returns, plan.params.intervals)
    return ev.event_report(plan.predictions(), plan.built_samples(), labels, delay=1)


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions saved as text rows per walk and read back."""
    plan = walk_plan(spark, data_dir)
    out = Context(spark, data_dir).out("predictions", fresh=True)
    rp.write_predictions(plan.predictions(), out)
    return rp.read_predictions(spark, out)


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling out-of-sample predictions of the next-day class, with saved metrics and report."""
    plan = walk_plan(spark, data_dir)
    preds = plan.predictions()
    out = Context(spark, data_dir).out("walk_forward", fresh=True)
    rp.write_predictions(preds, f"{out}/predictions")
    saved = rp.read_predictions(spark, f"{out}/predictions")
    metrics = ev.classification_metrics(saved)
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    summary = wk.walk_summary(plan.validation, plan.test)
    rp.write_run_report(spark, "walk_forward_evaluation", plan.params.as_text(), summary, metrics, None,
                        f"{out}/report")
    return preds.select("walk", F.col("ticker").alias("code"), "sample_date", "ret", "label", "predicted_label",
                        "outputs")


def walk_forward_live_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward predictions with embeddings restricted to each walk's own lexicon."""
    plan = walk_plan(spark, data_dir, embedding="live_specialized_we")
    preds = plan.predictions(live_lexicon=True)
    return preds.select("walk", F.col("ticker").alias("code"), "sample_date", "ret", "label", "predicted_label",
                        "outputs")


def walk_forward_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward predictions of a per-walk neural network with dropout and early stopping."""
    plan = walk_plan(spark, data_dir)
    preds = plan.neural_predictions(work=Context(spark, data_dir).out("walk_forward_neural", fresh=True))
    return preds.select("walk", F.col("ticker").alias("code"), "sample_date", "ret", "label", "predicted_label",
                        "outputs")


def walk_forward_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward predicted next returns and the classes they imply."""
    plan = walk_plan(spark, data_dir)
    preds = plan.return_predictions()
    return preds.select("walk", F.col("ticker").alias("code"), "sample_date", "ret", "label", "predicted_ret",
                        md.decode_regression(F.col("predicted_ret"), plan.params.intervals).alias("predicted_label"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters, set sizes, metrics and coverage of one run, saved by run_id."""
    plan = walk_plan(spark, data_dir)
    preds = plan.predictions()
    metrics = ev.classification_metrics(preds)
    summary = wk.walk_summary(plan.validation, plan.test)
    coverage = wk.coverage_ratio(_coverage(plan))
    out = Context(spark, data_dir).out("run_report")
    rp.write_run_report(spark, "walk_forward_default", plan.params.as_text(), summary, metrics, coverage, out)
    return rp.read_run_report(spark, out)
