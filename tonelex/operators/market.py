"""Price moves: horizon targets, returns, next-return lookup and classes.

As-of joins are composed from public operations: a window over one ticker's
price series (bounded by its trading days) for the forward search of
``horizon_prices``, and a bounded explode plus equi-join for the 1-to-4-day
lookup of ``attach_next_return``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.classes import class_of

RETURN_KINDS = ("delta", "delta_percentage", "delta_percentage_previous_day")
# Columns each kind of return reads; rows with a null or non-positive value there are ignored.
KIND_COLUMNS = {
    "delta": ("open", "adj_close"),
    "delta_percentage": ("open", "adj_close"),
    "delta_percentage_previous_day": ("adj_close",),
}


def price_rows(prices: DataFrame, required=("adj_close",), positive: bool = True) -> DataFrame:
    """Distinct ``required`` values per ticker and day, where all are usable.

    A ticker and day with two different usable rows is dropped, as in the
    clean price table.  Columns that are not required cannot make rows differ.
    """
    rows = prices.select("ticker", "price_date", *required).distinct()
    for c in required:
        rows = rows.filter(F.col(c).isNotNull() & ((F.col(c) > 0) if positive else F.lit(True)))
    n = F.count("*").over(Window.partitionBy("ticker", "price_date"))
    return rows.withColumn("_n", n).filter("_n = 1").drop("_n")


def forward_target(rows: DataFrame, horizon: int, value_cols=("adj_close",)) -> DataFrame:
    """For each row, the ticker's first row dated on or after ``price_date + horizon``.

    Adds ``target_date`` and ``target_<col>`` for each of ``value_cols``;
    rows with no such later row are dropped.  Probe rows are unioned with
    the price rows and the last price row at or after each probe is carried
    down a descending window.  The window holds one ticker's series.
    """
    if horizon < 0:
        raise ValueError("horizon must be >= 0")
    if horizon == 0:
        out = rows.withColumn("target_date", F.col("price_date"))
        for c in value_cols:
            out = out.withColumn(f"target_{c}", F.col(c))
        return out
    target = F.struct(F.col("price_date").alias("d"), *[F.col(c).alias(c) for c in value_cols])
    prices = rows.select("ticker", F.col("price_date").alias("_key"), F.lit(0).alias("_probe"),
                         target.alias("_target"), F.lit(None).cast("date").alias("_origin"))
    probes = rows.select("ticker", F.date_add("price_date", horizon).alias("_key"), F.lit(1).alias("_probe"),
                         F.lit(None).cast(target_type(rows, value_cols)).alias("_target"),
                         F.col("price_date").alias("_origin"))
    w = (Window.partitionBy("ticker").orderBy(F.col("_key").desc(), F.col("_probe").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (prices.unionByName(probes)
             .withColumn("_hit", F.last("_target", ignorenulls=True).over(w))
             .filter((F.col("_probe") == 1) & F.col("_hit").isNotNull())
             .select("ticker", F.col("_origin").alias("price_date"), "_hit"))
    out = rows.join(found, ["ticker", "price_date"]).withColumn("target_date", F.col("_hit.d"))
    for c in value_cols:
        out = out.withColumn(f"target_{c}", F.col(f"_hit.{c}"))
    return out.drop("_hit")


def target_type(rows: DataFrame, value_cols) -> str:
    fields = ", ".join([f"{c}: {rows.schema[c].dataType.simpleString()}" for c in value_cols])
    return f"struct<d: date, {fields}>"


def horizon_prices(prices: DataFrame, horizon: int = 0) -> DataFrame:
    """ticker, price_date, target_date and its adj_close, for rows with a non-null adj_close."""
    rows = price_rows(prices, required=("adj_close",), positive=False)
    out = forward_target(rows, horizon)
    return out.select("ticker", "price_date", "target_date", F.col("target_adj_close").alias("adj_close"))


def price_returns(prices: DataFrame, kind: str = "delta_percentage_previous_day", horizon: int = 0) -> DataFrame:
    """Price move per ticker and trading day: ticker, price_date, end_date, ret.

    With ``j`` the first usable row on or after ``price_date + horizon`` and
    ``p`` the previous usable row: ``delta`` is adj_close[j] - open[i],
    ``delta_percentage`` is 100 * that / open[i] and
    ``delta_percentage_previous_day`` is 100 * (adj_close[j] - adj_close[p]) / adj_close[p].
    """
    if kind not in RETURN_KINDS:
        raise ValueError(f"unknown return kind {kind!r}; use one of {RETURN_KINDS}")
    if horizon < 0:
        raise ValueError("horizon must be >= 0")
    rows = price_rows(prices, required=KIND_COLUMNS[kind])
    if kind == "delta_percentage_previous_day":
        # The previous row is taken among all usable rows, before targets are searched.
        rows = rows.withColumn("_prev", F.lag("adj_close").over(Window.partitionBy("ticker").orderBy("price_date")))
    out = forward_target(rows, horizon)
    end = F.col("target_adj_close")
    if kind == "delta":
        ret = end - F.col("open")
    elif kind == "delta_percentage":
        ret = F.lit(100.0) * F.try_divide(end - F.col("open"), F.col("open"))
    else:
        ret = F.lit(100.0) * F.try_divide(end - F.col("_prev"), F.col("_prev"))
    return (out.withColumn("ret", ret).filter(F.col("ret").isNotNull())
            .select("ticker", "price_date", F.col("target_date").alias("end_date"), "ret"))


def next_return_lookup(returns: DataFrame, tolerance: int = 4) -> DataFrame:
    """For each ticker and calendar day, the first return dated 1 to ``tolerance`` days later.

    Columns: ticker, key_date, return_date, end_date (when the return is known),
    ret.  Each return row is copied
    to the ``tolerance`` days before it (a fixed fan-out) and the earliest
    is kept per day, so the result has at most one row per ticker and day.
    """
    if tolerance < 1:
        raise ValueError("tolerance must be >= 1")
    offsets = F.sequence(F.lit(1), F.lit(tolerance))
    fan = returns.select("ticker", F.col("price_date").alias("return_date"), "end_date", "ret",
                         F.explode(offsets).alias("_k"))
    fan = fan.withColumn("key_date", F.date_sub("return_date", F.col("_k")))
    best = fan.groupBy("ticker", "key_date").agg(F.min_by(F.struct("return_date", "end_date", "ret"), "return_date").alias("_r"))
    return best.select("ticker", "key_date", "_r.return_date", "_r.end_date", "_r.ret")


def attach_next_return(mentions: DataFrame, returns: DataFrame, tolerance: int = 4, with_end: bool = False) -> DataFrame:
    """Mentions with the company's first return dated 1 to ``tolerance`` days after the news.

    Left outer: a mention with no such return keeps nulls in return_date and ret.
    ``with_end`` adds the return's ``end_date``.
    """
    lookup = next_return_lookup(returns, tolerance)
    if not with_end:
        lookup = lookup.drop("end_date")
    return mentions.join(
        lookup.withColumnRenamed("key_date", "news_date"), ["ticker", "news_date"], "left")


def label_returns(returns: DataFrame, intervals=None) -> DataFrame:
    """ticker, price_date, ret and its class; null outside all intervals."""
    return returns.select("ticker", "price_date", "ret", class_of(F.col("ret"), intervals).alias("label"))
