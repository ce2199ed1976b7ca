"""Daily look-back windows.

The window of day ``D`` holds the rows dated ``D - look_back <= d < D``,
weekends included.  Catalyst has no range join, so a row that must stay a row
of its own is copied to the days whose window contains it: ``sequence(d + 1,
d + look_back)``, clipped to the requested days.  Where only sums are wanted,
``running_sums`` adds a row on the day it enters the window and takes it off
on the day it leaves, so nothing is copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..params import is_count
from .util import day_range


def window_span(date_col: Column, first, last, look_back: int, valid: Sequence[str] = ()) -> tuple[Column, Column]:
    """First and last day ``D`` in ``[first, last]`` whose window contains ``date_col``; the first is later if none does.

    ``valid`` may name two columns with the first and last day on which the row counts (null: no limit).
    """
    return (F.greatest(F.date_add(date_col, 1), F.lit(first).cast("date"), *valid[:1]),
            F.least(F.date_add(date_col, look_back), F.lit(last).cast("date"), *valid[1:]))


def window_days(date_col: Column, first, last, look_back: int, valid: Sequence[str] = ()) -> Column:
    """All days of ``window_span`` as an array."""
    start, end = window_span(date_col, first, last, look_back, valid)
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def running_sums(changes: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Totals of ``sums`` over time: one row per key and stretch of days without a change, with ``since`` and ``until``.

    ``changes`` holds what is added (or, if negative, taken off) from ``day`` on.
    Use whole numbers or decimals: doubles would not return to zero.  After a key's
    last change ``until`` is null.
    """
    by_day = changes.groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in sums])
    order = Window.partitionBy(*keys).orderBy("day")
    return by_day.select(*keys, F.col("day").alias("since"), F.date_sub(F.lead("day").over(order), 1).alias("until"),
                         *[F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in sums])


def assign_windows(df: DataFrame, first, last, look_back: int, date_col: str = "news_date",
                   days: DataFrame | None = None, valid: Sequence[str] = ()) -> DataFrame:
    """Copy each row to every day of ``[first, last]`` whose window holds it.

    Adds ``lexicon_date``.  ``days`` (a one-column table of ``lexicon_date``)
    restricts the result to those days.  Rows outside every window are
    filtered before the copy.
    """
    lo = F.date_sub(F.lit(first).cast("date"), look_back)
    hi = F.date_sub(F.lit(last).cast("date"), 1)
    near = df.filter(F.col(date_col).between(lo, hi))
    out = near.withColumn("lexicon_date", F.explode(window_days(F.col(date_col), first, last, look_back, valid)))
    if days is not None:
        out = out.join(F.broadcast(days.select("lexicon_date").distinct()), "lexicon_date", "left_semi")
    return out


def count_limits(n: Column, min_df, max_df) -> tuple[Column, Column]:
    """Lowest and highest document frequency kept in a window of ``n`` mentions."""
    low = F.lit(float(min_df)) if is_count(min_df) else n * F.lit(float(min_df))
    high = F.lit(float(max_df)) if is_count(max_df) else n * F.lit(float(max_df))
    return low, high


def window_sizes(windowed_mentions: DataFrame, keys: list[str], min_df, max_df,
                 all_keys: DataFrame | None = None) -> DataFrame:
    """Mentions per window and whether the window is large enough to keep.

    A window is kept when it has a mention and its highest kept document
    frequency is at least its lowest.  ``all_keys`` lists windows to report
    even when empty (``mentions`` 0).  Columns: keys, mentions, kept,
    df_low, df_high.
    """
    counts = windowed_mentions.groupBy(*keys).agg(F.count("*").alias("mentions"))
    if all_keys is not None:
        counts = all_keys.join(counts, keys, "left").fillna(0, ["mentions"])
    low, high = count_limits(F.col("mentions"), min_df, max_df)
    return (counts.withColumn("df_low", low).withColumn("df_high", high)
            .withColumn("kept", (F.col("mentions") >= 1) & (F.col("df_high") >= F.col("df_low"))))


def daily_window_sizes(spark, mentions: DataFrame, first, last, look_back: int = 28, min_df=10,
                       max_df=0.9) -> DataFrame:
    """One row per day from ``first`` to ``last``: lexicon_date, mentions, kept."""
    windowed = assign_windows(mentions, first, last, look_back)
    sizes = window_sizes(windowed, ["lexicon_date"], min_df, max_df, day_range(spark, first, last))
    return sizes.select("lexicon_date", F.col("mentions").cast("long").alias("mentions"), "kept")
