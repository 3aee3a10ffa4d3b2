"""Locating and reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, bytes_per_batch: int = 1 << 30) -> DataFrame:
    """Read table ``name`` as a stream of closed Parquet files.

    A batch takes all files that wait, up to ``bytes_per_batch`` but one at least.  Every batch of a
    stateful job touches each partition of its state, so many small batches cost far more than a few large ones.

    New files matching ``<name>.parquet`` (or a folder of that name's part
    files) are picked up once each; the file source records which files are
    done in the query's checkpoint, so a restart never reads a file twice.
    """
    schema = read_table(spark, base_dir, name).schema
    path = table_path(base_dir, name)
    if os.path.isdir(path):
        return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
                .parquet(path))
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .option("pathGlobFilter", os.path.basename(path))
            .parquet(os.path.dirname(path) or "."))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (default: the default parallelism).

    Only inputs that arrive in fewer splits than that (a small table, or one
    large unsplittable file) are redistributed round-robin; a large input with
    many splits is left as it is, so no shuffle is added where parallelism
    already exists.  Used before CPU-heavy per-row parsing.  ``df`` must be a
    plain scan: its splits are then known without running anything.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
