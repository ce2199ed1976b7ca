"""The news feed: current article rows, quarantine, clean table and upserts.

A feed row is an article as delivered.  Exact re-deliveries repeat a row; a
revision is a later row with the same ``article_id``.  The current form of
an article is its row with the latest ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import code_list
from ..functions.dates import published_date, published_valid
from .tables import NEWS_SCHEMA

CLEAN_COLUMNS = ["article_id", "industry", "source", "news_date", "ingested_at", "title", "snippet",
                 "body", "codes_about", "codes_relevance", "revision_count"]


def parse_news_dates(news: DataFrame) -> DataFrame:
    """Publication day of every distinct feed row, with unreadable times set apart.

    Columns: article_id, ingested_at, news_date (null when invalid), valid.
    """
    rows = news.select("article_id", "ingested_at", "published").distinct()
    return rows.select(
        "article_id", "ingested_at",
        published_date(F.col("published")).alias("news_date"),
        published_valid(F.col("published")).alias("valid"),
    ).dropDuplicates(["article_id", "ingested_at"])


def latest_rows(news: DataFrame) -> DataFrame:
    """The latest row of each article.

    One shuffle by ``article_id``; the row_number filter lets Spark cut each
    article to its top row before the exchange.
    """
    w = Window.partitionBy("article_id").orderBy(F.col("ingested_at").desc())
    return news.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def revision_counts(news: DataFrame) -> DataFrame:
    """How often each article was revised, its distinct delivery times less one: article_id, revision_count."""
    return (news.groupBy("article_id")
            .agg((F.count_distinct("ingested_at") - 1).cast("int").alias("revision_count")))


def current_articles(news: DataFrame, revisions: bool = True) -> DataFrame:
    """Clean articles: one current row per article whose publication time is valid.

    ``news_date`` is the date of ``published``; the code lists become arrays
    of trimmed, lower-cased, non-empty items with order and repeats kept.
    Text columns stay as delivered.  ``revisions`` adds ``revision_count``,
    which takes a second pass over the feed.
    """
    latest = latest_rows(news)
    clean = (latest.filter(published_valid(F.col("published")))
             .select("article_id", "industry", "source",
                     published_date(F.col("published")).alias("news_date"),
                     "ingested_at", "title", "snippet", "body",
                     code_list(F.col("codes_about")).alias("codes_about"),
                     code_list(F.col("codes_relevance")).alias("codes_relevance")))
    return clean.join(revision_counts(news), "article_id") if revisions else clean


def article_index(news: DataFrame) -> DataFrame:
    """The clean articles without their text: ids, dates and code lists.

    Same rows as ``current_articles``, but the latest row per article is
    picked from the few columns that mentions need, so finding mentions,
    date spans and calendars never shuffles article text.
    """
    slim = news.select("article_id", "industry", "published", "ingested_at", "codes_about", "codes_relevance")
    latest = latest_rows(slim)
    return (latest.filter(published_valid(F.col("published")))
            .select("article_id", "industry", published_date(F.col("published")).alias("news_date"),
                    "ingested_at", code_list(F.col("codes_about")).alias("codes_about"),
                    code_list(F.col("codes_relevance")).alias("codes_relevance")))


def article_versions(news: DataFrame) -> DataFrame:
    """Every form of every article with the days on which it was the latest one delivered.

    ``valid_from`` and ``valid_to`` are the first and last such day, a day counting what was delivered before it
    began (``valid_to`` is null for the current form).  ``article_id`` is unique per form.  Forms replaced within a day, and
    those without a readable publication time, have no row.  Other columns are those of ``current_articles``.
    """
    rows = news.dropDuplicates(["article_id", "ingested_at"])
    following = F.lead("ingested_at").over(Window.partitionBy("article_id").orderBy("ingested_at"))
    days = rows.withColumn("valid_from", F.date_add(F.to_date("ingested_at"), 1)).withColumn("valid_to", F.to_date(following))
    current = days.where(published_valid(F.col("published")) & (F.col("valid_to").isNull() | (F.col("valid_from") <= F.col("valid_to"))))
    return current.select(F.concat_ws("@", "article_id", F.unix_micros("ingested_at").cast("string")).alias("article_id"), "industry",
                          published_date(F.col("published")).alias("news_date"), "valid_from", "valid_to", "title", "snippet", "body",
                          code_list(F.col("codes_about")).alias("codes_about"))


def quarantined_rows(news: DataFrame) -> DataFrame:
    """Distinct feed rows whose publication time is null or unreadable, with the reason."""
    bad = news.filter(~published_valid(F.col("published")))
    reason = (F.when(F.col("published").isNull(), F.lit("null published"))
              .otherwise(F.lit("unparseable published")))
    return bad.select("article_id", "ingested_at", "published", reason.alias("reason")).distinct()


def ingest_news(news: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean article table and quarantine of a raw feed."""
    return current_articles(news), quarantined_rows(news)


def write_clean_news(clean: DataFrame, path: str) -> None:
    """Write the clean table partitioned by industry and news_date, replacing it.

    Rows are grouped by partition first so each partition folder gets one file.
    """
    (clean.select(*CLEAN_COLUMNS)
     .repartition("industry", "news_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("industry", "news_date").parquet(path))


def read_clean_news(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean article table written by this module."""
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    quarantine.write.mode("overwrite").parquet(path)


# --- upserts -------------------------------------------------------------------------

STATE_COLUMNS = CLEAN_COLUMNS + ["ingest_times", "published_ok"]


def _batch_state(batch: DataFrame) -> DataFrame:
    """Latest row and the set of delivery times per article of one batch.

    The latest row may have an invalid publication time; it is kept in the
    state (flag ``published_ok``) so a later, valid revision can replace it
    and so the article stays out of the clean output meanwhile.
    """
    times = batch.groupBy("article_id").agg(F.array_sort(F.collect_set("ingested_at")).alias("ingest_times"))
    w = Window.partitionBy("article_id").orderBy(F.col("ingested_at").desc())
    latest = batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return (latest.join(times, "article_id")
            .select("article_id", "industry", "source",
                    published_date(F.col("published")).alias("news_date"),
                    "ingested_at", "title", "snippet", "body",
                    code_list(F.col("codes_about")).alias("codes_about"),
                    code_list(F.col("codes_relevance")).alias("codes_relevance"),
                    (F.size("ingest_times") - 1).cast("int").alias("revision_count"),
                    "ingest_times",
                    published_valid(F.col("published")).alias("published_ok")))


def merge_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two article states by ``article_id``.

    The row with the later ``ingested_at`` wins, the delivery-time sets are
    united, so merging the same batch again changes nothing.
    """
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in STATE_COLUMNS])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in STATE_COLUMNS])
    joined = o.join(n, F.col("o_article_id") == F.col("n_article_id"), "full_outer")
    take_new = F.col("o_article_id").isNull() | (
        F.col("n_article_id").isNotNull() & (F.col("n_ingested_at") >= F.col("o_ingested_at")))
    times = F.array_sort(F.array_union(F.coalesce(F.col("o_ingest_times"), F.array()),
                                       F.coalesce(F.col("n_ingest_times"), F.array())))
    cols = []
    for c in STATE_COLUMNS:
        if c == "ingest_times":
            cols.append(times.alias(c))
        elif c == "revision_count":
            cols.append((F.size(times) - 1).cast("int").alias(c))
        else:
            cols.append(F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(f"o_{c}")).alias(c))
    return joined.select(*cols)


def state_to_clean(state: DataFrame) -> DataFrame:
    """The clean articles of a state table: current rows with a valid time."""
    return state.filter("published_ok").select(*CLEAN_COLUMNS)


def empty_state(spark: SparkSession) -> DataFrame:
    return _batch_state(spark.createDataFrame([], NEWS_SCHEMA))


def batch_state(batch: DataFrame) -> DataFrame:
    """Article state of a batch of raw feed rows."""
    return _batch_state(batch)


# --- lookups -------------------------------------------------------------------------

FETCH_COLUMNS = ["article_id", "title", "snippet", "body", "published", "ingested_at"]


def fetch_articles(news: DataFrame, ids: DataFrame) -> DataFrame:
    """Current text of the articles whose ``article_id`` is in ``ids``.

    A semi join keeps only the feed rows of wanted ids (ids given twice
    match once; absent ids match nothing) before the latest row per
    article is picked, so only wanted rows reach that shuffle.  Text is
    returned as stored, whatever its publication time.
    """
    wanted = news.join(ids.select("article_id").distinct(), "article_id", "left_semi")
    w = Window.partitionBy("article_id").orderBy(F.col("ingested_at").desc())
    return (wanted.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(*FETCH_COLUMNS))


def merge_batch(old: DataFrame | None, batch: DataFrame):
    """Merge raw feed rows into an article state.

    Returns ``(old_touched, new_touched, merged)``: the previous state of
    the articles the batch touches (None without a previous state), their
    merged state, and the whole new state.  Untouched articles are copied
    through unchanged; only the touched ones are merged, so the large
    state is never shuffled against itself.
    """
    from ..operators.util import checked_broadcast

    new_state = batch_state(batch)
    if old is None:
        return None, new_state, new_state
    ids = checked_broadcast(new_state.select("article_id"))
    old_touched = old.join(ids, "article_id", "left_semi")
    new_touched = merge_states(old_touched, new_state)
    merged = old.join(ids, "article_id", "left_anti").unionByName(new_touched)
    return old_touched, new_touched, merged


def cumulative_quarantine(old_bad: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Quarantined rows so far plus those of ``batch``, each once."""
    bad = quarantined_rows(batch)
    return bad if old_bad is None else old_bad.unionByName(bad).distinct()


def upsert_news(store, batch: DataFrame, batch_id: int = -1) -> int | None:
    """Merge a batch of raw feed rows into the article table of a snapshot store.

    ``store`` is a ``sources.snapshots.SnapshotStore``; its ``articles``
    table holds the article state (see ``merge_states``) and
    ``quarantine`` the rows with an unreadable publication time.  Merging
    a batch that was already merged changes nothing, and a stream batch
    whose ``batch_id`` is already committed is skipped.  Returns the
    committed version, or None when skipped.
    """
    if batch_id >= 0 and store.has_batch(batch_id):
        return None
    _, _, merged = merge_batch(store.read("articles"), batch)
    bad = cumulative_quarantine(store.read("quarantine"), batch)
    return store.commit({"articles": merged.select(*STATE_COLUMNS), "quarantine": bad}, batch_id)


def read_upserted_news(store) -> DataFrame:
    """The clean articles of a snapshot store written by ``upsert_news``."""
    state = store.read("articles")
    if state is None:
        return state_to_clean(empty_state(store.spark))
    return state_to_clean(state)


def read_news(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a news export (Parquet or JSON lines) with the fixed feed schema.

    Only the columns later steps select are read from columnar formats;
    the fixed schema keeps a JSON export from being scanned for inference.
    """
    if fmt not in ("parquet", "json"):
        raise ValueError("news exports are read as parquet or json")
    return spark.read.format(fmt).schema(NEWS_SCHEMA).load(path)
