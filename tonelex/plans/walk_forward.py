"""Walk-forward evaluation: does clustered news predict the next price class?

The news calendar of an industry is cut into folds and rolling walks.  For
every walk at once the plan builds samples (a company and a date with news
in the 30 days before it), embeds and clusters their news, fits a model on
each walk's training samples only and predicts its test samples.  A walk
lexicon can be learned from each walk's training news and used to restrict
the embeddings.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.classes import ReturnClasses
from ..operators import features as ft
from ..operators import linear
from ..operators import mentions as mn
from ..operators import scoring as sc
from ..operators import walks as wk
from ..operators import window_weights as ww
from ..operators.market import attach_next_return, price_returns
from ..operators.util import checked_broadcast
from ..operators.windows import window_sizes
from ..params import WEIGHT_MODES

KEYS = ["walk"]


@dataclass
class WalkParams:
    """Parameters of a walk-forward run (defaults follow the original study).

    ``first_date`` and ``last_date`` (ISO dates, inclusive) limit the news of the
    run; without them it covers the whole history.  Walk lexicons learn from
    returns ``lexicon_horizon`` days ahead; with ``lexicon_half_life`` a return
    counts half for every so many days between its news and the test period.
    """

    split_size: int = 50
    n_training: int = 10
    look_back: int = 30
    relevance_mode: str = "about"
    embedding: str = "sentiment_we"
    n_clusters: int = 3
    cluster_max_iter: int = 100
    cluster_algorithm: str = "skmeans"
    horizon: int = 1
    return_kind: str = "delta_percentage_previous_day"
    intervals: dict = field(default_factory=lambda: {(-100.0, -0.5): -1, (-0.5, 0.5): 0, (0.5, 100.0): 1})
    lexicon_mode: str = "tfidf_x_delta"
    lexicon_percentile: float = 80
    min_df: float = 10
    max_df: float = 0.9
    ngram_range: tuple[int, int] = (1, 3)
    validation_fraction: float = 0.3
    tolerance: int = 4
    first_date: str | None = None
    last_date: str | None = None
    lexicon_horizon: int = 0
    lexicon_half_life: float | None = None

    def validate(self) -> "WalkParams":
        if self.relevance_mode not in mn.RELEVANCE_MODES:
            raise ValueError(f"unknown relevance mode {self.relevance_mode!r}")
        if self.embedding not in ft.EMBEDDING_MODES:
            raise ValueError(f"unknown embedding {self.embedding!r}")
        if self.cluster_algorithm not in ft.CLUSTER_ALGORITHMS:
            raise ValueError(f"unknown clustering algorithm {self.cluster_algorithm!r}")
        if self.lexicon_mode not in WEIGHT_MODES:
            raise ValueError(f"unknown lexicon mode {self.lexicon_mode!r}")
        if self.horizon < 1:
            raise ValueError("horizon must be >= 1 (1 is next-day prediction)")
        if self.lexicon_half_life is not None and self.lexicon_half_life <= 0:
            raise ValueError("lexicon_half_life must be > 0")
        ReturnClasses.of(self.intervals)
        return self

    def as_text(self) -> dict[str, str]:
        return {k: str(v) for k, v in self.__dict__.items()}


@dataclass
class WalkForwardPlan:
    """Lazily built stages of a walk-forward run for one industry."""

    spark: SparkSession
    articles: DataFrame
    prices: DataFrame
    universe: DataFrame
    word_vectors: DataFrame
    stop_words: list[str]
    params: WalkParams
    article_index: DataFrame | None = None

    def __post_init__(self):
        self.params.validate()

    @property
    def index(self) -> DataFrame:
        """Articles of the date range, without text when ``article_index`` is given, for selection and mentions."""
        rows = self.article_index if self.article_index is not None else self.articles
        if self.params.first_date:
            rows = rows.filter(F.col("news_date") >= F.lit(self.params.first_date).cast("date"))
        if self.params.last_date:
            rows = rows.filter(F.col("news_date") <= F.lit(self.params.last_date).cast("date"))
        return rows

    # --- calendar and walks ---------------------------------------------------------
    @cached_property
    def selected(self) -> DataFrame:
        return mn.filter_by_company(self.index, self.universe, self.params.relevance_mode)

    @cached_property
    def calendar(self) -> DataFrame:
        return wk.news_calendar(self.selected, self.params.look_back)

    @cached_property
    def folds(self) -> DataFrame:
        return wk.date_folds(self.calendar, self.params.split_size)

    @cached_property
    def walks(self) -> DataFrame:
        """The walk table, small (one row per walk), brought to the driver once."""
        walks = wk.walk_splits(self.folds, self.params.n_training, min_walks=0)
        rows = walks.orderBy("walk").collect()
        return self.spark.createDataFrame(rows, walks.schema)

    # --- samples --------------------------------------------------------------------
    @cached_property
    def returns(self) -> DataFrame:
        return price_returns(self.prices, self.params.return_kind, self.params.horizon - 1)

    @cached_property
    def mentions(self) -> DataFrame:
        return mn.explode_mentions(self.index, self.universe)

    @cached_property
    def samples(self) -> DataFrame:
        p = self.params
        return wk.company_samples(self.mentions, self.returns, self.folds, p.look_back, p.tolerance, p.intervals)

    @cached_property
    def tagged(self) -> DataFrame:
        return wk.walk_samples(self.samples, self.walks)

    @cached_property
    def training(self) -> DataFrame:
        """Training samples whose returns are known before the walk's test period."""
        return self.tagged.filter((F.col("role") == "train") & (F.col("end_date") < F.col("test_start")))

    @cached_property
    def test(self) -> DataFrame:
        return self.tagged.filter(F.col("role") == "test")

    @cached_property
    def validation(self) -> DataFrame:
        all_train = self.tagged.filter(F.col("role") == "train")
        return wk.validation_split(all_train, self.params.validation_fraction)

    # --- walk lexicons --------------------------------------------------------------
    @cached_property
    def walk_terms(self) -> DataFrame:
        wanted = self.articles.join(self.mentions.select("article_id").distinct(), "article_id", "left_semi")
        return mn.article_term_lists(wanted, self.stop_words, True, self.params.ngram_range)

    def walk_lexicons(self) -> DataFrame:
        """walk, term, polarity, score from each walk's training news and earlier returns."""
        p = self.params
        days = checked_broadcast(wk.walk_days(self.walks, p.look_back).filter(F.col("role") == "train")
                                 .select("walk", F.col("day").alias("news_date"), "test_start"))
        mr = attach_next_return(self.mentions, price_returns(self.prices, p.return_kind, p.lexicon_horizon), p.tolerance, with_end=True)
        r = sc.counted_return(F.col("ret"), F.col("end_date"), F.col("test_start"), include_cutoff=False)
        if p.lexicon_half_life:
            age = F.datediff("test_start", "news_date")
            r = r * F.pow(F.lit(0.5), age / F.lit(float(p.lexicon_half_life)))
        sizes = window_sizes(mr.join(days, "news_date"), KEYS, p.min_df, p.max_df)
        scores = ww.walk_scores(mr, self.walk_terms, days, sizes, r, p.lexicon_mode, p.min_df)
        q = p.lexicon_percentile
        return sc.lexicon_by_bands(scores, KEYS, (q, 100), (0, 100 - q))

    # --- features -------------------------------------------------------------------
    @cached_property
    def tokens(self) -> DataFrame:
        wanted = self.articles.join(self.mentions.select("article_id").distinct(), "article_id", "left_semi")
        return mn.article_tokens(wanted, self.stop_words, stemming=False)

    @cached_property
    def dim(self) -> int:
        row = ft.model_vectors(self.word_vectors, ft.MODE_MODEL[self.params.embedding]).select(F.size("vector")).first()
        if row is None:
            raise ValueError("the word-vector table has no row for the chosen model")
        return int(row[0])

    def embeddings(self, lexicon: DataFrame | None = None) -> DataFrame:
        return ft.embed_articles(self.tokens, self.word_vectors, self.params.embedding, lexicon)

    @cached_property
    def company_news(self) -> DataFrame:
        """ticker, article_id and news_date, each once."""
        return self.mentions.select("ticker", "article_id", "news_date").distinct()

    def clusters(self, lexicon: DataFrame | None = None) -> DataFrame:
        """Clusters of each sample's company news in the look-back days before the sample date."""
        p = self.params
        if lexicon is None:
            group, vectors, samples = ["ticker"], self.embeddings().drop("walk"), self.samples
        else:
            group, vectors, samples = ["walk", "ticker"], self.embeddings(lexicon), self.tagged
        news = self.company_news.join(vectors, "article_id")
        days = F.explode(F.sequence(F.date_add("news_date", 1), F.date_add("news_date", p.look_back)))
        large = ft.large_groups(self.company_news.select("ticker", days.alias("sample_date")), ["ticker", "sample_date"])
        clusters = ft.cluster_news(ft.recent_vectors(news, samples, group, p.look_back), [*group, "sample_date", "stretch"], p.n_clusters,
                                   p.cluster_max_iter, p.cluster_algorithm, large)
        return clusters.drop("stretch")

    @cached_property
    def _shared_samples(self) -> DataFrame:
        """Samples of the shared embeddings, computed once and checkpointed.

        Training, test and reports all read them; the checkpoint (in the
        session's shared checkpoint folder) cuts the clustering out of every
        later plan.
        """
        from ..session import work_dir

        work_dir(self.spark)
        p = self.params
        built = ft.build_samples(self.clusters(), self.samples, ["ticker", "sample_date"], p.n_clusters, self.dim)
        return built.checkpoint(eager=True)

    def built_samples(self, lexicon: DataFrame | None = None) -> DataFrame:
        p = self.params
        if lexicon is None:
            return self._shared_samples
        keys = ["walk", "ticker", "sample_date"]
        base = self.tagged.select(*keys, "return_date", "ret", "label").distinct()
        return ft.build_samples(self.clusters(lexicon), base, keys, p.n_clusters, self.dim)

    # --- model ----------------------------------------------------------------------
    def predictions(self, live_lexicon: bool | None = None) -> DataFrame:
        """walk, ticker, sample_date, ret, label, outputs, predicted_label.

        Embeddings are restricted to each walk's own lexicon when the embedding
        mode is a specialised one, unless ``live_lexicon`` says otherwise.
        """
        if live_lexicon is None:
            live_lexicon = "specialized" in self.params.embedding
        if live_lexicon:
            built = self.built_samples(self.walk_lexicons()).select("walk", "ticker", "sample_date", "features")
            train = self.training.join(built, ["walk", "ticker", "sample_date"])
            test = self.test.join(built, ["walk", "ticker", "sample_date"])
        else:
            built = self.built_samples().select("ticker", "sample_date", "features")
            train = self.training.join(built, ["ticker", "sample_date"])
            test = self.test.join(built, ["ticker", "sample_date"])
        preds = linear.predict_class(test, linear.fit_discriminant(train, KEYS), KEYS)
        return preds.select("walk", "ticker", "sample_date", "ret", "label", "outputs", "predicted_label")

    def return_predictions(self) -> DataFrame:
        """walk, ticker, sample_date, ret, label, predicted_ret, by least squares on each walk's training samples."""
        built = self.built_samples().select("ticker", "sample_date", "features")
        model = linear.fit_least_squares(self.training.join(built, ["ticker", "sample_date"]), KEYS)
        preds = linear.predict_value(self.test.join(built, ["ticker", "sample_date"]), model, KEYS)
        return preds.select("walk", "ticker", "sample_date", "ret", "label", "predicted_ret")

    def neural_predictions(self, net=None, work: str | None = None, balanced: bool = True) -> DataFrame:
        """Predictions of a per-walk neural network (``operators.neural``).

        The network trains on the walk's training samples (class-weighted
        when ``balanced``) and stops early on the walk's validation rows.  Its inputs are
        written once to ``<work>/inputs`` so the epochs read a short plan;
        the training state is checkpointed in ``<work>/state``.
        """
        from ..operators import neural as nn

        keys = ["walk", "ticker", "sample_date"]
        built = self.built_samples().select("ticker", "sample_date", "features")
        weights = wk.balance_classes(self.training, "weight").select(*keys, "weight")
        if not balanced:
            weights = weights.withColumn("weight", F.lit(1.0))
        flags = self.validation.select(*keys, "is_validation")
        train = (self.training.select(*keys, "label").join(built, ["ticker", "sample_date"])
                 .join(flags, keys).join(weights, keys, "left")
                 .select("walk", "features", "label", F.coalesce("weight", F.lit(1.0)).alias("weight"),
                         "is_validation"))
        if work:
            train.write.mode("overwrite").parquet(f"{work}/inputs")
            train = self.spark.read.parquet(f"{work}/inputs")
        models = nn.fit_networks(train, net, f"{work}/state" if work else None)
        test = self.test.join(built, ["ticker", "sample_date"]).select(*keys, "ret", "label", "features")
        return nn.predict_networks(test, models, net)
