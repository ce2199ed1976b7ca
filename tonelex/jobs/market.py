"""Jobs over prices and the returns that follow company mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..operators import market as mk
from ..operators.mentions import explode_mentions
from .common import Context

# Calendar-day horizon of the horizon_prices job: far enough to cross weekends.
HORIZON_DAYS = 3


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-day percentage move of every ticker and trading day (horizon 0)."""
    return mk.price_returns(Context(spark, data_dir).tables.prices)


def horizon_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """First trading day at least three calendar days after each trading day, per ticker."""
    return mk.horizon_prices(Context(spark, data_dir).tables.prices, HORIZON_DAYS)


def attach_next_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mention of the default industry with its company's next return (1 to 4 days on)."""
    ctx = Context(spark, data_dir)
    return mk.attach_next_return(ctx.mentions, ctx.returns).select(
        "article_id", "mention_pos", "ticker", "news_date", "return_date", "ret")


def label_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every return with its class under the default intervals."""
    return mk.label_returns(Context(spark, data_dir).returns)


def unpriced_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions without a return within four days, per industry and month, over every industry."""
    ctx = Context(spark, data_dir)
    cmap = ctx.company_map
    mentions = (ctx.index.select("article_id", "news_date", F.posexplode("codes_about").alias("mention_pos", "code"))
                .join(F.broadcast(cmap), "code"))
    priced = mk.attach_next_return(mentions, ctx.returns)
    return (priced.groupBy("industry", month_start(F.col("news_date")).alias("month"))
            .agg(F.count("*").alias("mentions"), F.count_if(F.col("ret").isNull()).alias("unpriced"),
                 F.count_if(F.col("ret") == 0).alias("zero_returns"))
            .withColumn("unpriced_share", F.col("unpriced") / F.col("mentions")))
