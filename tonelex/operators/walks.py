"""Walk-forward splits of the news calendar and the samples that use them.

A walk trains on ``m`` consecutive folds of news dates and tests on the next
fold.  Every walk is handled in the same plan: rows are tagged with the
walks (and roles) they belong to by an equi-join on the date against a
small walk-day table, never by looping over walks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.classes import class_of
from .market import next_return_lookup
from .util import checked_broadcast, require_rows

ROLES = ("train", "test")


def news_calendar(selected_articles: DataFrame, warm_up: int = 30) -> DataFrame:
    """Distinct news dates in order after dropping the first ``warm_up`` dates.

    Columns: news_date, date_index (from 1).  The window runs over the
    calendar only, at most one row per day.
    """
    require_rows(selected_articles, "no article matches the industry's companies")
    dates = selected_articles.select("news_date").distinct()
    rn = F.row_number().over(Window.orderBy("news_date"))
    return (dates.withColumn("_rn", rn).filter(F.col("_rn") > warm_up)
            .select("news_date", (F.col("_rn") - warm_up).cast("int").alias("date_index")))


def date_folds(calendar: DataFrame, split_size: int = 50) -> DataFrame:
    """Contiguous folds of the calendar: news_date, fold (1-based).

    With n dates, k = n // split_size folds; the first n % k folds take one
    extra date.  k = 0 is an error.
    """
    n = calendar.count()
    k = n // split_size
    if k == 0:
        raise ValueError(f"{n} news dates are too few for folds of {split_size}")
    q, r = divmod(n, k)
    j = F.col("date_index") - 1
    big = r * (q + 1)
    fold = F.when(j < big, j / F.lit(q + 1)).otherwise(F.lit(r) + (j - big) / F.lit(q))
    return calendar.select("news_date", (F.floor(fold) + 1).cast("int").alias("fold"))


def walk_splits(folds: DataFrame, n_training: int = 10, min_walks: int = 0) -> DataFrame:
    """Rolling walks: walk, train_start, train_end, test_start, test_end.

    Walk i trains on folds i .. i+m-1 and tests on fold i+m.  Fewer folds
    than ``n_training + min_walks`` is an error; k = m gives no walk.
    """
    bounds = folds.groupBy("fold").agg(F.min("news_date").alias("first"), F.max("news_date").alias("last"))
    k = bounds.count()
    if k < n_training + min_walks:
        raise ValueError(f"{k} folds are fewer than the {n_training + min_walks} needed")
    w = Window.orderBy("fold")
    walks = bounds.select(
        (F.col("fold") - n_training).cast("int").alias("walk"),
        F.lag("first", n_training).over(w).alias("train_start"),
        F.lag("last", 1).over(w).alias("train_end"),
        F.col("first").alias("test_start"), F.col("last").alias("test_end"))
    return walks.filter(F.col("walk") >= 1)


def walk_days(walks: DataFrame, look_back: int = 0, calendar: DataFrame | None = None) -> DataFrame:
    """One row per walk, role and day of that role's range, padded by ``look_back``.

    Train days run from train_start - look_back to train_end, test days from
    test_start - look_back to test_end.  With ``calendar`` only its dates
    are kept.  The table is small: walks times days per walk.
    """
    parts = []
    for role in ROLES:
        start, end = F.col(f"{role}_start"), F.col(f"{role}_end")
        parts.append(walks.select("walk", F.lit(role).alias("role"),
                                  F.explode(F.sequence(F.date_sub(start, look_back), end)).alias("day"),
                                  "train_start", "train_end", "test_start", "test_end"))
    days = parts[0].unionByName(parts[1])
    if calendar is not None:
        days = days.join(calendar.select(F.col("news_date").alias("day")), "day", "left_semi")
    return days


def assign_walks(articles: DataFrame, walks: DataFrame, look_back: int = 30) -> DataFrame:
    """Articles of each walk's train and test roles: walk, role, article_id, news_date."""
    days = checked_broadcast(walk_days(walks, look_back).select("walk", "role", F.col("day").alias("news_date")))
    return articles.join(days, "news_date").select("walk", "role", "article_id", "news_date")


def company_samples(mentions: DataFrame, returns: DataFrame, dates: DataFrame, look_back: int = 30,
                    tolerance: int = 4, intervals=None) -> DataFrame:
    """Samples: a ticker and a calendar date with a mention in the ``look_back`` days before it.

    Each sample gets the ticker's first return dated 1 to ``tolerance`` days
    after the date; samples without one are dropped.  Columns: ticker,
    sample_date, return_date, end_date, ret, label.
    """
    seen = mentions.select("ticker", "news_date").distinct()
    candidates = (seen.select("ticker", F.explode(F.sequence(F.date_add("news_date", 1),
                                                             F.date_add("news_date", look_back))).alias("sample_date"))
                  .join(F.broadcast(dates.select(F.col("news_date").alias("sample_date"))), "sample_date", "left_semi")
                  .distinct())
    lookup = next_return_lookup(returns, tolerance).withColumnRenamed("key_date", "sample_date")
    return (candidates.join(lookup, ["ticker", "sample_date"])
            .select("ticker", "sample_date", "return_date", "end_date", "ret", class_of(F.col("ret"), intervals).alias("label")))


def walk_samples(samples: DataFrame, walks: DataFrame) -> DataFrame:
    """Samples tagged with each walk and role whose date range holds them."""
    days = checked_broadcast(walk_days(walks, 0).select("walk", "role", F.col("day").alias("sample_date"),
                                                        "train_start", "test_start"))
    return samples.join(days, "sample_date")


def ordered_positions(df: DataFrame, group: list[str], date_col: str, tie_col: str, name: str = "position") -> DataFrame:
    """0-based position of each row within ``group`` ordered by date then ``tie_col``.

    Rows are counted per group and date first and the counts are summed
    over dates, so no window ever holds a whole group: the widest window
    holds one group's dates, or one date's rows.  Adds ``name`` and
    ``group_size``.
    """
    per_date = df.groupBy(*group, date_col).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*group).orderBy(date_col)
    starts = per_date.select(*group, date_col, (F.sum("_c").over(w) - F.col("_c")).alias("_start"),
                             F.sum("_c").over(Window.partitionBy(*group)).alias("group_size"))
    local = F.row_number().over(Window.partitionBy(*group, date_col).orderBy(tie_col)) - 1
    return (df.withColumn("_local", local).join(starts, [*group, date_col])
            .withColumn(name, (F.col("_start") + F.col("_local")).cast("long")).drop("_start", "_local"))


def validation_split(training: DataFrame, fraction: float = 0.3) -> DataFrame:
    """Mark the most recent ``fraction`` of each walk's training samples as validation.

    Samples are ordered by date then ticker; with n of them, 0-based
    positions from floor(n * (1 - fraction)) on are validation.
    """
    if not 0 <= fraction < 1:
        raise ValueError("fraction must be in [0, 1)")
    pos = ordered_positions(training, ["walk"], "sample_date", "ticker")
    cut = F.floor(F.col("group_size") * F.lit(1 - fraction))
    return pos.withColumn("is_validation", F.col("position") >= cut).drop("position", "group_size")


def roll_training_set(tagged: DataFrame, walks: DataFrame) -> DataFrame:
    """Training sets built by rolling: walk i keeps walk i-1's training rows from its own
    train_start on, plus walk i-1's test rows; walk 1 uses its own training rows.

    ``tagged`` comes from ``walk_samples``.  Columns: walk, ticker, sample_date.
    """
    starts = F.broadcast(walks.select("walk", "train_start"))
    first = tagged.filter((F.col("walk") == 1) & (F.col("role") == "train")).select("walk", "ticker", "sample_date")
    prev = tagged.select((F.col("walk") + 1).alias("walk"), "role", "ticker", "sample_date")
    carried = (prev.join(starts, "walk")
               .filter((F.col("role") == "test") | (F.col("sample_date") >= F.col("train_start")))
               .select("walk", "ticker", "sample_date"))
    return first.unionByName(carried)


def walk_summary(split: DataFrame, test: DataFrame) -> DataFrame:
    """Per walk and role (train, validation, test): size, date span and class counts."""
    train_like = split.select("walk", F.when(F.col("is_validation"), "validation").otherwise("train").alias("role"),
                              "sample_date", "label")
    rows = train_like.unionByName(test.select("walk", F.lit("test").alias("role"), "sample_date", "label"))
    return rows.groupBy("walk", "role").agg(
        F.count("*").alias("samples"), F.min("sample_date").alias("first_date"), F.max("sample_date").alias("last_date"),
        F.count_if(F.col("label") == -1).alias("down"), F.count_if(F.col("label") == 0).alias("flat"),
        F.count_if(F.col("label") == 1).alias("up"))


def balance_classes(training: DataFrame, method: str = "weight", minority_scale: float = 1.0) -> DataFrame:
    """Class weights or oversampled copies of each walk's training rows.

    ``weight``: weight n / (c * n_label), the rarest class times
    ``minority_scale``.  ``oversample``: each class repeated to the size of
    the largest, whole copies first, then the first rows by date and ticker.
    Columns: walk, ticker, sample_date, copy, label, weight.
    """
    rows = training.filter(F.col("label").isNotNull())
    sizes = rows.groupBy("walk", "label").agg(F.count("*").alias("_n"))
    per_walk = sizes.groupBy("walk").agg(F.sum("_n").alias("_total"), F.count("*").alias("_classes"),
                                         F.min("_n").alias("_rarest"), F.max("_n").alias("_largest"))
    stats = F.broadcast(sizes.join(per_walk, "walk"))
    joined = rows.join(stats, ["walk", "label"])
    if method == "weight":
        weight = F.col("_total") / (F.col("_classes") * F.col("_n"))
        weight = F.when(F.col("_n") == F.col("_rarest"), weight * F.lit(float(minority_scale))).otherwise(weight)
        return joined.select("walk", "ticker", "sample_date", F.lit(0).alias("copy"), "label", weight.alias("weight"))
    if method != "oversample":
        raise ValueError("method must be 'weight' or 'oversample'")
    pos = ordered_positions(joined, ["walk", "label"], "sample_date", "ticker")
    whole = (F.col("_largest") / F.col("_n")).cast("int")
    extra = F.col("_largest") - whole * F.col("_n")
    copies = F.when(F.col("position") < extra, whole + 1).otherwise(whole)
    return pos.select("walk", "ticker", "sample_date", F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"),
                      "label", F.lit(1.0).alias("weight"))


def sample_by_return(test_mentions: DataFrame, size: int = 100, horizon: int = 1) -> DataFrame:
    """Equal-sized samples of mentions before large and before small moves, per walk.

    ``test_mentions`` has walk, article_id, mention_pos and ret.  Volatile:
    0.6 < |r| < 100 (1 < |r| beyond a one-day horizon); calm: 0 < |r| < 0.5.
    Each band is ordered by the MD5 of ``article_id#mention_pos`` and cut to
    min(size, volatile count, calm count).  The per-band row_number limit is
    applied before the shuffle, so a band is never gathered whole.
    """
    a = F.abs(F.col("ret"))
    low = 0.6 if horizon == 1 else 1.0
    band = F.when((a > low) & (a < 100), "volatile").when((a > 0) & (a < 0.5), "calm")
    rows = test_mentions.withColumn("band", band).filter(F.col("band").isNotNull())
    key = F.md5(F.concat(F.col("article_id"), F.lit("#"), F.col("mention_pos").cast("string")))
    w = Window.partitionBy("walk", "band").orderBy(key)
    ranked = rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= size)
    counts = rows.groupBy("walk").agg(F.count_if(F.col("band") == "volatile").alias("_v"),
                                      F.count_if(F.col("band") == "calm").alias("_c"))
    keep = F.least(F.lit(size), F.col("_v"), F.col("_c"))
    return (ranked.join(F.broadcast(counts), "walk").filter(F.col("_rank") <= keep)
            .select("walk", "band", "article_id", "mention_pos", "ret"))


def lexicon_coverage(samples: DataFrame, tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Share of sampled mentions' tokens that are single-word lexicon terms, per walk and band.

    ``tokens`` holds article_id and its token array; ``lexicon`` walk and
    term.  Tokens are counted per article first.  Columns: walk, band, hits,
    tokens, coverage (100 * hits / tokens).
    """
    counts = tokens.select("article_id", F.explode("tokens").alias("term")).groupBy("article_id", "term").count()
    single = lexicon.filter(~F.col("term").contains(" ")).select("walk", "term").distinct().withColumn("_hit", F.lit(1))
    rows = samples.select("walk", "band", "article_id").join(counts, "article_id")
    rows = rows.join(single, ["walk", "term"], "left")
    agg = rows.groupBy("walk", "band").agg(F.sum(F.when(F.col("_hit") == 1, F.col("count")).otherwise(0)).alias("hits"),
                                           F.sum("count").alias("tokens"))
    full = samples.select("walk", "band").distinct().join(agg, ["walk", "band"], "left").fillna(0, ["hits", "tokens"])
    return full.select("walk", "band", F.col("hits").cast("long").alias("hits"), F.col("tokens").cast("long").alias("tokens"),
                       F.when(F.col("tokens") > 0, F.lit(100.0) * F.col("hits") / F.col("tokens")).alias("coverage"))


def coverage_ratio(coverage: DataFrame) -> DataFrame:
    """Volatile over calm coverage per walk, and the means over walks with calm coverage.

    Columns: scope ('walk' or 'all'), walk, volatile, calm, ratio, excluded_walks.
    """
    wide = coverage.groupBy("walk").pivot("band", ["volatile", "calm"]).agg(F.first("coverage"))
    both = wide.filter(F.col("volatile").isNotNull() | F.col("calm").isNotNull())
    included = both.filter(F.col("calm").isNotNull() & (F.col("calm") != 0) & F.col("volatile").isNotNull())
    per_walk = included.select(F.lit("walk").alias("scope"), "walk", "volatile", "calm",
                               (F.col("volatile") / F.col("calm")).alias("ratio"), F.lit(0).cast("long").alias("excluded_walks"))
    excluded = both.join(included.select("walk"), "walk", "left_anti").agg(F.count("*").alias("excluded_walks"))
    overall = per_walk.agg(F.avg("volatile").alias("volatile"), F.avg("calm").alias("calm"),
                           F.avg("ratio").alias("ratio")).crossJoin(excluded)
    overall = overall.select(F.lit("all").alias("scope"), F.lit(None).cast("int").alias("walk"), "volatile", "calm",
                             "ratio", F.col("excluded_walks").cast("long"))
    return per_walk.unionByName(overall)
