"""The company map: news codes per ticker and industry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import code_list


def _code_rows(companies: DataFrame) -> DataFrame:
    return (companies.select("industry", "ticker", F.explode(code_list(F.col("codes"))).alias("code"))
            .distinct())


def company_map(companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per industry and code with its single ticker, and the rejected codes.

    A ticker on several rows has the union of their codes.  A code listed
    under two or more tickers of one industry is ambiguous: it is left out
    of the map and reported with its tickers.  Returns ``(map, rejected)``.
    """
    per_code = (_code_rows(companies).groupBy("industry", "code")
                .agg(F.array_sort(F.collect_set("ticker")).alias("tickers")))
    mapped = per_code.filter(F.size("tickers") == 1).select("industry", "code", F.col("tickers")[0].alias("ticker"))
    rejected = per_code.filter(F.size("tickers") > 1)
    return mapped, rejected


def company_universe(companies: DataFrame, industry: str) -> DataFrame:
    """Codes of one industry (name matched exactly) with the ticker each one uses."""
    mapped, _ = company_map(companies.filter(F.col("industry") == F.lit(industry)))
    return mapped.select("code", "ticker")


def write_company_map(mapped: DataFrame, path: str) -> None:
    mapped.coalesce(1).write.mode("overwrite").parquet(path)


def read_company_map_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read company-map text files: tab-separated with a header, one file per industry.

    Field 2 is the ticker and field 3 the comma-separated codes; the industry
    is the file name without its extension.
    """
    raw = (spark.read.option("sep", "\t").option("header", True)
           .schema("unused string, ticker string, codes string").csv(path))
    name = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    industry = F.reflect(F.lit("java.net.URLDecoder"), F.lit("decode"), name, F.lit("UTF-8"))
    return raw.select(F.col("ticker"), F.lit(None).cast("string").alias("company_name"),
                      "codes", industry.alias("industry"))
