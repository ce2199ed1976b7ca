"""Rules for text quality: fixed limits, then robust multivariate outliers, in DataFrame operations only.

Texts of one language and source are alike in a few statistics.  The minimum
covariance determinant finds the centre and spread of the densest three quarters of
each group; texts that lie too far out by Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelex.session import work_dir

SPACE = r"[\x20\x09-\x0D]+"
STATISTICS = ("word_length", "symbols", "repeated_lines", "repeated_words")
# Spread that each statistic has at least, so that a group of near-equal texts rejects only what differs in kind.
LEAST_SPREAD = (0.5, 0.3, 0.3, 0.05)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts of its whole texts: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (replacing columns of those names).  Null text has no words.

    Repeated words are those inside three-word windows found twice or more in the
    text.  Windows are hashed and sorted within the row: equal neighbours mark the
    repeats, whose places then tell the words they cover.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(body, SPACE), lambda w: w != "")
    window = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                         lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")))
    repeats = F.filter("sorted", lambda x, n: (x.h == F.get("sorted", n - 1).h) | (x.h == F.get("sorted", n + 1).h))
    covered = F.aggregate(
        F.sort_array(F.transform("repeats", lambda x: x.i)), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, i: F.struct((a.n + F.least(i - a.last, F.lit(3))).alias("n"), i.alias("last")), lambda a: a.n)
    counted = (docs.select(F.struct(*[c for c in docs.columns if c not in names]).alias("doc"))
               .select("doc", words.alias("words"), F.length(F.regexp_replace(body, SPACE, "")).alias("word_chars"),
                       F.regexp_count(body, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                       (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))
               .withColumn("sorted", F.sort_array(window))
               .withColumn("repeats", F.coalesce(repeats, F.array()))
               .withColumn("n_repeat_words", covered).withColumn("n_words", F.size("words")))
    return counted.select("doc.*", *[F.col(n).cast("long").alias(n) for n in names])


def base_failed() -> Column:
    """The fixed limits: under 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def statistic_vector() -> list[Column]:
    """The statistics of a text, transformed so that ordinary texts spread evenly around their centre."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.col("word_chars") / words, F.log1p(100 * F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
            F.log1p(100 * F.col("n_dup_lines") / words), F.col("n_repeat_words") / words]


def squared_distance(values: list[Column], means: list[Column], covariance: dict[tuple[int, int], Column]) -> Column:
    """Squared Mahalanobis distance, by the Cholesky factors of a covariance matrix.

    The factors are built row by row as fields of nested lets, so each is computed once.
    """
    size = len(values)

    def step(row: int, factors: dict[tuple[int, int], Column], solved: list[Column]) -> Column:
        if row == size:
            return sum((z * z for z in solved[1:]), solved[0] * solved[0])
        own = dict(factors)
        for col in range(row):
            own[row, col] = (covariance[row, col] - sum((own[row, k] * own[col, k] for k in range(col)), F.lit(0.0))) / own[col, col]
        own[row, row] = F.sqrt(F.greatest(covariance[row, row] - sum((own[row, k] * own[row, k] for k in range(row)), F.lit(0.0)),
                                          F.lit(1e-9)))
        z = (values[row] - means[row] - sum((own[row, k] * solved[k] for k in range(row)), F.lit(0.0))) / own[row, row]
        keys = [(row, c) for c in range(row + 1)]
        held = F.array(F.array(*[own[k] for k in keys], z))
        return F.transform(held, lambda a: step(row + 1, {**factors, **{k: a[n] for n, k in enumerate(keys)}},
                                                [*solved, a[row + 1]]))[0]

    return step(0, {}, [])


def robust_distances(rows: DataFrame, groups: list[str], values: list[str], least_spread: tuple[float, ...] = LEAST_SPREAD,
                     core: float = 0.75, steps: int = 4) -> DataFrame:
    """``rows`` with ``distance``, the squared robust distance from the centre of the row's group.

    Starts from each group's medians and repeats concentration steps: means and
    covariances of the closest ``core`` of the group, then new distances.  Only group
    sums and quantile sketches are aggregated, so a group of any size is never in one
    task.  Null is a group value of its own.
    """
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    names = {(i, j): f"cov_{i}_{j}" for i, j in pairs}
    floor = [F.lit(s * s) for s in least_spread]

    def with_distance(params: DataFrame) -> DataFrame:
        other = params.select(*[F.col(g).alias(f"of_{g}") for g in groups], *[c for c in params.columns if c not in groups])
        matched = F.lit(True)
        for g in groups:
            matched = matched & F.col(g).eqNullSafe(F.col(f"of_{g}"))
        return rows.join(other, matched).withColumn("distance", squared_distance(
            [F.col(v) for v in values], [F.col(f"mean_{i}") for i in range(len(values))], {p: F.col(n) for p, n in names.items()}))

    params = rows.groupBy(*groups).agg(
        *[F.percentile_approx(v, 0.5).alias(f"mean_{i}") for i, v in enumerate(values)],
        *[(floor[i] if i == j else F.lit(0.0)).alias(n) for (i, j), n in names.items()]).checkpoint()
    for _ in range(steps):
        placed = with_distance(params)
        limits = placed.groupBy(*groups).agg(F.percentile_approx("distance", core).alias("limit")).select(
            *[F.col(g).alias(f"at_{g}") for g in groups], "limit")
        matched = F.col("distance") <= F.col("limit")
        for g in groups:
            matched = matched & F.col(g).eqNullSafe(F.col(f"at_{g}"))
        params = (placed.join(limits, matched).groupBy(*groups).agg(
            *[F.avg(v).alias(f"mean_{i}") for i, v in enumerate(values)],
            *[(F.covar_pop(values[i], values[j]) + (floor[i] if i == j else 0.0)).alias(n) for (i, j), n in names.items()])
            .checkpoint())
    return with_distance(params).select(*rows.columns, "distance")


def apply_quality_rules(docs: DataFrame, text: str = "text", groups: tuple[str, ...] = ("lang", "source"), cutoff: float = 60.0
                        ) -> DataFrame:
    """``docs`` without ``text`` but with its counts, ``base_failed`` and ``kept``.

    Texts that pass the fixed limits are compared with the others of their group, and
    kept up to a squared robust distance of ``cutoff``.  Null texts have no words and
    fail.  All rows are returned, repeated ones included.
    """
    work_dir(docs.sparkSession)
    statistics = [f"stat_{s}" for s in STATISTICS]
    counted = (text_counts(docs, text).drop(text).withColumn("base_failed", base_failed()))
    counted = counted.withColumns(dict(zip(statistics, statistic_vector(), strict=True))).checkpoint()
    judged = robust_distances(counted.where("not base_failed"), list(groups), statistics)
    return (judged.withColumn("kept", F.col("distance") <= cutoff)
            .unionByName(counted.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)}))
            .drop(*statistics))


def quality_rule_verdicts(spark, data_dir: str) -> DataFrame:
    """Counts of every document and whether the rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return apply_quality_rules(docs).drop("lang", "source")
