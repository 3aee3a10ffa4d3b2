"""Ready-made jobs over the tables of a data folder, each ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.llm import contamination, near_duplicates, packing, passages, personal_data, phrases, quality, repeats, secrets
from slotflow.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of two words."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), near_duplicates.Signatures(shingle=2))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secret_spans(read_table(spark, data_dir, "documents"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_spans(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    return contamination.overlap_digest(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, and the SHA-256 of the words kept, after removing passages of 13 words that an earlier document has."""
    kept = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, and the SHA-256 of the bytes kept, after removing strings of 400 bytes that occur twice in the corpus."""
    kept = repeats.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, mixed by source, with the CRC-32 of each piece's ids.

    ``tokenizer`` is a byte-level BPE rank file, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"))


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, the documents that it alone removes, with their measures."""
    return quality.removed_alone(quality.ledger(read_table(spark, data_dir, "documents")))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two or three words of every language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))
