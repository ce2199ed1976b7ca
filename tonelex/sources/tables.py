"""Fixed schemas of the input tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPANIES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("codes", T.StringType()),
    T.StructField("industry", T.StringType()),
])

PRICES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

NEWS_SCHEMA = T.StructType([
    T.StructField("article_id", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("snippet", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("published", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("codes_about", T.StringType()),
    T.StructField("codes_relevance", T.StringType()),
])

WORD_VECTORS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

STOP_TERMS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

SCHEMAS = {
    "companies": COMPANIES_SCHEMA,
    "prices": PRICES_SCHEMA,
    "news_articles": NEWS_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
    "stop_terms": STOP_TERMS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<data_dir>/<name>.<fmt>`` with the table's fixed schema."""
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    return spark.read.format(fmt).schema(SCHEMAS[name]).load(path)


class Tables:
    """Lazy access to the five input tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def news(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "news_articles")

    @property
    def prices(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "prices")

    @property
    def companies(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "companies")

    @property
    def word_vectors(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "word_vectors")

    @property
    def stop_terms(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "stop_terms")
