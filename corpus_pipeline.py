"""From raw documents to packed training sequences.

Each stage is ``f(spark, docs, data_dir) -> DataFrame``.  All but the last return the
documents that stay, with their columns; :func:`run` writes the result of every stage as
Parquet and reads it again, so a lost executor or a failed stage repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.llm import contamination, near_duplicates, packing, quality, secrets
from slotflow.session import run_folder
from slotflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and documents without an id."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = contamination.benchmark_overlap(keyed.select(F.col("_row").alias("doc_id"), "text"),
                                            read_table(spark, data_dir, "benchmark"))
    leaks = found.where("contaminated").select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(leaks, "_row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by their kind."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all tokens into sequences, mixed by source."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the pieces of the packed sequences with their token ids."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
