"""Daily prices: cleaning with quarantine and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PRICE_COLUMNS = ["ticker", "price_date", "open", "high", "low", "close", "adj_close", "volume"]


def _valid(cols) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) > 0)
    return cond


def ingest_prices(prices: DataFrame, required=("open", "adj_close")) -> tuple[DataFrame, DataFrame]:
    """Clean prices and quarantine.

    Identical repeated rows count once.  A row is valid when every column of
    ``required`` is non-null and positive.  Two different valid rows for one
    ticker and day are both quarantined and the day is absent.  Returns
    ``(clean, quarantine)``; quarantine rows carry a ``reason``.
    """
    rows = prices.select(*PRICE_COLUMNS).distinct()
    valid = _valid(required)
    good = rows.filter(valid)
    # One shuffle by (ticker, price_date): count the distinct valid rows per day.
    per_day = good.withColumn("_n", F.count("*").over(Window.partitionBy("ticker", "price_date")))
    clean = per_day.filter("_n = 1").drop("_n")
    conflicts = per_day.filter("_n > 1").drop("_n").withColumn("reason", F.lit("conflicting rows for the day"))
    invalid = rows.filter(~valid).withColumn(
        "reason", F.concat(F.lit("null or non-positive "), F.concat_ws(
            "/", *[F.when(F.col(c).isNull() | (F.col(c) <= 0), F.lit(c)) for c in required])))
    return clean, invalid.unionByName(conflicts)


def clean_prices(prices: DataFrame, required=("open", "adj_close")) -> DataFrame:
    return ingest_prices(prices, required)[0]


def write_clean_prices(clean: DataFrame, path: str) -> None:
    """Write the clean table partitioned by ticker, replacing it."""
    (clean.repartition("ticker").sortWithinPartitions("ticker", "price_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("ticker").parquet(path))


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read daily price files, one CSV per ticker named after it (``AAA.csv``).

    Every file has the header ``Date,Open,High,Low,Close,Adj Close,Volume``;
    each file's header is checked against it, and a file with another layout
    fails the read rather than being read by position.  The ticker is the
    file name without its extension.  Returns the columns of the prices table.
    """
    schema = ("Date date, Open double, High double, Low double, Close double, `Adj Close` double, "
              "Volume long")
    raw = spark.read.option("header", True).option("enforceSchema", False).schema(schema).csv(path)
    ticker = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    return raw.select(ticker.alias("ticker"), F.col("Date").alias("price_date"), F.col("Open").alias("open"),
                      F.col("High").alias("high"), F.col("Low").alias("low"), F.col("Close").alias("close"),
                      F.col("`Adj Close`").alias("adj_close"), F.col("Volume").alias("volume"))
