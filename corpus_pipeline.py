"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept.  All stages but the
last return the columns of ``documents``; ``run`` writes what a stage returns to the
session's shared folder and reads it back for the next.

Documents may have further columns, of any name; they come through unchanged.  A null
text counts as empty, a null source is a source of its own, and documents without a key
are told apart by their texts.  Repeated rows are near duplicates of each other, so one
stays.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tonelex.llm.near_duplicates import keep_one_per_group
from tonelex.llm.packing import pack_documents
from tonelex.llm.quality_classifier import fit_on_folder, score_quality
from tonelex.llm.repeated_passages import remove_repeated_passages
from tonelex.llm.source_mix import take_mix
from tonelex.llm.token_ids import tokenizer_path
from tonelex.session import job_dir


def with_own_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that an operator returns, with the columns of ``docs`` alone.

    Columns that the operator does not read go through it under numbers, so none that it adds can replace them.
    """
    names = [c if c in ("doc_id", "text", "source") else f"column {i}" for i, c in enumerate(docs.columns)]
    return operator(docs.toDF(*names)).select(*[f"`{n}`" for n in names]).toDF(*docs.columns)


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier scores 0.7 or more."""
    machine = fit_on_folder(spark, data_dir)
    return with_own_columns(docs, lambda rows: score_quality(rows, machine).where("score >= 0.7"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that stand elsewhere too."""
    return with_own_columns(docs, remove_repeated_passages)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", accept_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("sequence packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = job_dir(spark, "corpus-pipeline", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
