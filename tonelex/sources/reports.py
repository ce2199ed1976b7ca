"""Saved predictions and run reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

N_OUTPUTS = 3


def write_predictions(preds: DataFrame, path: str, keys: Sequence[str] = ("walk",)) -> None:
    """Save predictions as headerless text rows, one folder per walk, or per ``keys`` (replaced on rerun).

    Row layout: date, ticker, return, label, predicted label, then each
    output rounded to 2 decimals.
    """
    cols = [F.date_format("sample_date", "yyyy-MM-dd").alias("date"), "ticker", F.col("ret").cast("string").alias("ret"),
            F.col("label").cast("string").alias("label"), F.col("predicted_label").cast("string").alias("predicted"),
            *[F.format_number(F.round(F.col("outputs")[i], 2), 2).alias(f"o{i}") for i in range(N_OUTPUTS)], *keys]
    (preds.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", False)
     .partitionBy(*keys).csv(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read saved predictions of all walks: walk, ticker, sample_date, ret, label, predicted_label, outputs."""
    schema = ("date string, ticker string, ret double, label int, predicted int, "
              + ", ".join(f"o{i} double" for i in range(N_OUTPUTS)) + ", walk int")
    df = spark.read.schema(schema).option("header", False).csv(path)
    return df.select("walk", "ticker", F.to_date("date").alias("sample_date"), "ret", "label",
                     F.col("predicted").alias("predicted_label"),
                     F.array(*[F.col(f"o{i}") for i in range(N_OUTPUTS)]).alias("outputs"))


def write_run_report(spark: SparkSession, run_id: str, parameters: dict[str, str], summary: DataFrame,
                     metrics: DataFrame, coverage: DataFrame | None, path: str) -> None:
    """One row per run, section and name, partitioned by run_id; a rerun replaces only its run."""
    params = spark.createDataFrame([(k, v) for k, v in parameters.items()], "name string, value string")
    parts = [params.select(F.lit("parameters").alias("section"), "name", "value")]
    fields = ["samples", "first_date", "last_date", "down", "flat", "up"]
    parts.append(summary.select(F.lit("sizes").alias("section"), F.explode(F.array(*[
        F.struct(F.concat_ws(":", F.col("walk").cast("string"), "role", F.lit(f)).alias("name"),
                 F.col(f).cast("string").alias("value")) for f in fields])).alias("_r")).select("section", "_r.*"))
    parts.append(metrics.select(F.lit("metrics").alias("section"),
                                F.concat_ws(":", F.coalesce(F.col("walk").cast("string"), F.lit("all")),
                                            F.coalesce(F.col("label").cast("string"), F.lit("all")), "metric").alias("name"),
                                F.col("value").cast("string").alias("value")))
    if coverage is not None:
        cf = ["volatile", "calm", "ratio", "excluded_walks"]
        parts.append(coverage.select(F.lit("coverage").alias("section"), F.explode(F.array(*[
            F.struct(F.concat_ws(":", "scope", F.coalesce(F.col("walk").cast("string"), F.lit("all")), F.lit(f)).alias("name"),
                     F.col(f).cast("string").alias("value")) for f in cf])).alias("_r")).select("section", "_r.*"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    (report.withColumn("run_id", F.lit(run_id)).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))


def read_run_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("run_id", "section", "name", "value")
