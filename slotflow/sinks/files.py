"""File sinks: delimited text and JSON lines, optionally one folder per key value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _flatten_for_text(df: DataFrame) -> DataFrame:
    """Render arrays, maps and structs as JSON text so a delimited writer can store them."""
    cols = []
    for name, dtype in df.dtypes:
        if dtype.startswith(("array", "map", "struct")):
            cols.append(F.to_json(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def _by_folder(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring the rows of a folder together, so that it gets few files; Spark splits the large ones."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df


def write_delimited(df: DataFrame, path: str, sep: str = "\t", partition_by: Sequence[str] = (),
                    mode: str = "errorifexists", header: bool = False) -> None:
    """Store rows as delimited text without quoting or white-space trimming.

    ``partition_by`` writes one folder per value (``<col>=<value>``), e.g. one
    folder per dataset; nested values are written as JSON text.
    """
    writer = (_by_folder(_flatten_for_text(df), partition_by).write.mode(mode)
              .option("sep", sep).option("quote", "").option("escape", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("header", header).option("nullValue", ""))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Store rows as JSON lines, null fields included."""
    writer = _by_folder(df, partition_by).write.mode(mode).option("ignoreNullFields", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_log_store(lines: DataFrame, path: str) -> None:
    """Store log lines (``file``, ``line``) as text, one file for each log, every line ended by a line feed.

    Each log has a folder of its own, ``log=<key>``, with a key that :func:`log_key` derives from its name, so any name is safe.
    """
    keyed = lines.select("line", log_key("file").alias("log"))
    keyed.repartition("log").write.partitionBy("log").mode("errorifexists").text(path)


def log_key(name: str) -> Column:
    """The folder key of a log: names that differ in anything, also in case or spaces, have different keys."""
    return F.concat(F.lit("sha256-"), F.sha2(F.col(name), 256))
