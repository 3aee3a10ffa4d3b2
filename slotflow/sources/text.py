"""Text sources: plain or bzip2 log lines, ragged delimited rows, typed delimited files,
wager logs listed in a manifest and hosted-syslog archives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.functions.text import null_if_empty, split_fields
from slotflow.operators.logs import syslog_rows
from slotflow.sinks.files import log_key
from slotflow.sources.wagers import normalize_manifest


def read_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """One row per line (``file``, ``line``) of plain or bzip2 files, chosen by suffix.

    ``.bz2`` files are decoded by the Hadoop codec and stay splittable.  A
    ``.bz`` suffix is not recognised by any codec and would be read as raw
    bytes, so it is refused with a hint to rename the file.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    bad = [p for p in paths if p.endswith(".bz")]
    if bad:
        raise ValueError(f"rename {bad[0]!r} to end in .bz2 so it is decompressed")
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))


def ragged_fields(lines: DataFrame, sep: str = ",", keep: Sequence[int] | None = None,
                  column: str = "line") -> DataFrame:
    """Schemaless rows: ``fields`` is the array of separated values, empty values null.

    ``keep`` selects 0-based positions (missing positions are null).
    """
    fields = F.transform(split_fields(column, sep), lambda x: null_if_empty(x))
    if keep is not None:
        fields = F.array(*[F.get(fields, i) for i in keep])
    return lines.withColumn("fields", fields)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "\t") -> DataFrame:
    """Typed delimited scan without quoting: empty, missing or uncastable fields become null."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", "")
            .option("mode", "PERMISSIVE").option("nullValue", "").csv(path))


def _full_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme and host, as the file system that holds it completes it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def read_wager_logs(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """All wager log files a manifest lists, read in one scan: line_id, file, line.

    The manifest is the only table brought to the driver (its file paths).
    ``line_id`` is unique within the read.
    """
    paths = [r["file"] for r in manifest.select("file").distinct().collect()]
    listed = spark.createDataFrame([(p, _full_path(spark, p)) for p in paths], "_listed string, _path string")
    # The metadata column holds an encoded address; a plus sign in it stands for itself.
    decoded = F.url_decode(F.replace(F.col("file"), F.lit("+"), F.lit("%2B")))
    lines = read_lines(spark, paths).withColumn("_path", F.regexp_replace(decoded, "^file:/+", "file:/"))
    return (lines.join(listed, "_path")
            .select(F.monotonically_increasing_id().alias("line_id"), F.col("_listed").alias("file"), "line"))


def read_syslog_archives(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Hosted-syslog archives (``.tsv`` or ``.tsv.bz2``) in their nine typed columns."""
    lines = read_lines(spark, paths).withColumnRenamed("file", "archive")
    return syslog_rows(lines.withColumn("line_id", F.monotonically_increasing_id()))


def listed_logs(manifest: DataFrame) -> DataFrame:
    """The logs that a manifest wants loaded, with the keys of their folders in a log store."""
    rows = normalize_manifest(manifest).where(~F.col("skipped"))
    return rows.select("file", "dataset", "time_format", log_key("file").alias("log")).distinct()


def read_listed_logs(spark: SparkSession, manifest: DataFrame, store: str) -> DataFrame:
    """Every line of the logs that the manifest lists, from a log store (see ``write_log_store``).

    Returns ``file``, ``dataset``, ``time_format`` and ``line``.  Only a line feed ends a line; nothing else is changed or left
    out.  Folders of other logs are not read.  A listed log that the store lacks gives no rows; see :func:`missing_logs`.
    """
    lines = spark.read.schema("line string, log string").option("lineSep", "\n").text(store)
    return lines.join(listed_logs(manifest), "log").select("file", "dataset", "time_format", "line")


def missing_logs(spark: SparkSession, manifest: DataFrame, store: str) -> DataFrame:
    """The listed logs (``file``, ``dataset``) that a log store lacks, found from its folders alone."""
    there = spark.read.format("binaryFile").load(store).select("log").distinct()
    return listed_logs(manifest).join(there, "log", "left_anti").select("file", "dataset")
