import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexicon_example import tables
from tonelex.functions.classes import ReturnClasses, class_of
from tonelex.operators import market as mk


def test_previous_day_returns(spark):
    _, prices, _ = tables(spark)
    got = {(r.ticker, r.price_date.day): r.ret for r in mk.price_returns(prices).collect()}
    assert got == pytest.approx({("AAA", 3): 2, ("AAA", 4): 0, ("AAA", 5): -5, ("AAA", 8): 10,
                                 ("BBB", 3): -4, ("BBB", 10): 25})


def test_delta_with_horizon_one(spark):
    _, prices, _ = tables(spark)
    got = {(r.ticker, r.price_date.day): r.ret for r in mk.price_returns(prices, "delta", 1).collect()}
    assert got == pytest.approx({("AAA", 2): 3, ("AAA", 3): 1, ("AAA", 4): -5.1, ("AAA", 5): 6.59,
                                 ("BBB", 2): -2, ("BBB", 3): 10})


def test_horizon_crosses_gaps(spark):
    _, prices, _ = tables(spark)
    got = {(r.ticker, r.price_date.day): r.target_date.day for r in mk.horizon_prices(prices, 2).collect()}
    assert got[("BBB", 3)] == 10 and got[("AAA", 5)] == 8 and ("AAA", 8) not in got


def test_next_return_lookup_tolerance(spark):
    _, prices, _ = tables(spark)
    returns = mk.price_returns(prices)
    mentions = spark.createDataFrame([("m", 0, "BBB", dt.date(2024, 1, 4)), ("m", 1, "AAA", dt.date(2024, 1, 5))],
                                     "article_id string, mention_pos int, ticker string, news_date date")
    got = {r.mention_pos: (r.return_date, r.ret) for r in mk.attach_next_return(mentions, returns).collect()}
    assert got[0] == (None, None)
    assert got[1][0] == dt.date(2024, 1, 8)


def test_a_column_the_return_does_not_use_cannot_make_rows_differ(spark):
    _, prices, _ = tables(spark)
    twice = prices.unionByName(prices.withColumn("open", F.col("open") + 1))
    assert sorted(mk.price_returns(twice).collect()) == sorted(mk.price_returns(prices).collect())
    assert mk.price_returns(twice, "delta").count() == 0


def test_unknown_kind_rejected(spark):
    _, prices, _ = tables(spark)
    with pytest.raises(ValueError):
        mk.price_returns(prices, "log_return")


def test_default_intervals(spark):
    df = spark.createDataFrame([(-100.0,), (-0.5,), (0.5,), (100.0,)], "r double")
    from pyspark.sql import functions as F

    assert [r.c for r in df.select(class_of(F.col("r")).alias("c")).collect()] == [-1, 0, 1, None]


@pytest.mark.parametrize("bad", [
    {(-100, 0): -1, (0.5, 100): 1},
    {(-100, 0.5): 0, (0, 100): 1},
    {(-100, 0): 0, (0, 50): 1},
    {(-100, 0): 2, (0, 100): 1},
])
def test_bad_intervals_rejected(bad):
    with pytest.raises(ValueError):
        ReturnClasses.of(bad)


def test_classes_from_cuts_and_spans_agree(spark):
    classes = ReturnClasses((-2.0, 0.0, 1.5), (3, 1, 1, 2))
    assert ReturnClasses.of({(0, 1.5): 1, (-100, -2): 3, (1.5, 100): 2, (-2, 0): 1}) == classes
    values = [-100.0, -2.0, -0.1, 0.0, 1.5, 99.9, 100.0, -100.1, float("nan"), None]
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(v,) for v in values], "r double")
    labels = [3, 1, 1, 1, 2, 2, None, None, None, None]
    assert [r.c for r in df.select(class_of(F.col("r"), classes).alias("c")).collect()] == labels
    assert [classes.label(v) for v in values[:-2]] == labels[:-2]
