"""Jobs over flat spins: combinations, selections, load checks and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.operators import combos as K
from slotflow.operators import documents as D
from slotflow.operators import spins as S
from slotflow.plans import wagers as PW
from slotflow.session import use_utc
from slotflow.sources import wagers as W
from slotflow.sources.tables import read_table, spread


def _three(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.three_reel(PW.flat_spins(spark, data_dir))


def combo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dataset and reel combination over all parsed spins."""
    return K.combo_counts(PW.flat_spins(spark, data_dir))


def combo_counts_no_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-reel combination counts among spins that show no Blank."""
    return K.combo_counts(S.exclude_symbol(_three(spark, data_dir), "Blank"))


def combo_wagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each three-reel combination with each distinct wager, most frequent first."""
    return K.combo_wagers(_three(spark, data_dir))


def combo_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct payout of a three-reel combination with the combination's frequency."""
    return K.combo_payouts(_three(spark, data_dir))


def combo_value_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct balance x every distinct wager within each three-reel combination."""
    return K.combo_value_pairs(_three(spark, data_dir))


def combo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted wagers, wins and times of every spin of each three-reel combination."""
    return K.combo_history(_three(spark, data_dir))


def winning_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payouts of combinations that ever won, with the WIN outcome and their count."""
    return K.winning_combos(_three(spark, data_dir))


def combo_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct balances, wagers, wins and times of each three-reel combination, as text."""
    return K.combo_values(_three(spark, data_dir))


def spins_on_reel(spark: SparkSession, data_dir: str, reel: int = 2,
                  symbols=("Jackpot", "Cherry")) -> DataFrame:
    """Spins showing one of ``symbols`` on reel ``reel``."""
    return S.spins_on_reel(PW.flat_spins(spark, data_dir), reel, symbols)


def spins_in_datasets(spark: SparkSession, data_dir: str,
                      datasets: str = "hall-a-main,annex-p00-m0002, tower-p00-m0004") -> DataFrame:
    """Spins whose dataset is in a comma-separated list (exact, untrimmed)."""
    return S.filter_in_list(PW.flat_spins(spark, data_dir), "dataset", datasets)


def reel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reel symbols of each accepted line in the columns reel1..reel5."""
    return S.reel_columns(PW.flat_spins(spark, data_dir), 5)


def spin_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten parsed spins."""
    return S.preview(PW.flat_spins(spark, data_dir), 10)


def product_quotient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and quotient of each spin's win and wager."""
    return S.product_quotient(PW.flat_spins(spark, data_dir))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, accepted and rejected lines per log file, listed or not, in one scan of the logs.

    Lines are left-joined to the (broadcast) manifest; only lines of listed,
    non-skipped files are parsed, and one aggregation per file counts them.
    """
    use_utc(spark)
    manifest = W.normalize_manifest(read_table(spark, data_dir, "log_manifest"))
    lines = read_table(spark, data_dir, "wager_lines").select("line_id", "file", "line")
    listed = manifest.select("file", "dataset", "time_format", F.col("skipped").alias("skip"),
                             F.lit(True).alias("listed"))
    joined = spread(lines).join(listed, "file", "left")
    processed = F.col("listed").isNotNull() & ~F.coalesce(F.col("skip"), F.lit(True))
    # Lines of unlisted or skipped files are blanked before parsing, so the one
    # scan parses only what it must.
    marked = joined.withColumn("_proc", processed).withColumn("line", F.when(F.col("_proc"), F.col("line")))
    per_file = (W.parse_wager_lines(marked, keep=("_proc",)).groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_proc") & F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("_proc") & F.col("reason").isNotNull(), 1)).alias("rejected")))
    both = listed.drop("time_format").join(per_file, "file", "full_outer")
    done = F.col("listed").isNotNull() & ~F.coalesce(F.col("skip"), F.lit(True))
    return both.select(
        "file", F.coalesce("listed", F.lit(False)).alias("listed"), "dataset", "skip",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.when(done, F.coalesce("accepted", F.lit(0))).cast("bigint").alias("accepted"),
        F.when(done, F.coalesce("rejected", F.lit(0))).cast("bigint").alias("rejected"))


def wager_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-skipped dataset: files, lines, accepted, distinct, null times and time range.

    One scan and one shuffle: parsed lines are grouped by dataset, acceptance
    and spin key (rejected lines collapse into one group per dataset), and
    every figure is derived from those groups.
    """
    manifest = W.normalize_manifest(read_table(spark, data_dir, "log_manifest")).where(~F.col("skipped"))
    files = manifest.groupBy("dataset").agg(F.count_distinct("file").alias("files"))
    parsed = PW.parsed_lines(spark, data_dir)
    ok = F.col("reason").isNull()
    keys = [F.when(ok, F.col(c)).alias(c) for c in W.SPIN_KEY if c != "dataset"]
    groups = parsed.groupBy("dataset", ok.alias("_ok"), *keys).agg(F.count(F.lit(1)).alias("_copies"))
    acc = F.col("_ok")
    summary = groups.groupBy("dataset").agg(
        F.sum("_copies").alias("lines"),
        F.sum(F.when(acc, F.col("_copies"))).alias("accepted"),
        F.count(F.when(acc, 1)).alias("distinct"),
        F.sum(F.when(acc & F.col("ts").isNull(), F.col("_copies"))).alias("null_ts"),
        F.min(F.when(acc, F.col("ts"))).alias("first_ts"), F.max(F.when(acc, F.col("ts"))).alias("last_ts"))
    out = files.join(summary, "dataset", "left")
    return out.select("dataset", F.col("files").cast("bigint"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("lines", "accepted", "distinct", "null_ts")],
                      "first_ts", "last_ts")


def bars_documents(spark: SparkSession, data_dir: str, application_name: str = "slot-engine") -> DataFrame:
    """Distinct spins typed for the bars index mapping, with typing errors listed."""
    distinct = PW.distinct_spins(spark, data_dir)
    return distinct.select(
        "dataset", F.col("ts").alias("dt"),
        *[F.get("symbols", i).alias(f"reel{i}") for i in range(5)],
        F.lit(application_name).alias("application_name"),
        F.when(F.col("ts").isNull(), F.array(F.lit("dt"))).otherwise(F.array().cast("array<string>")).alias("errors"))


def spin_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-index documents of each dataset's distinct spins, with repeatable ids."""
    return D.spin_documents(PW.distinct_spins(spark, data_dir))


def index_bulk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-index request lines (action, body) of the spin documents."""
    return D.bulk_lines(spin_documents(spark, data_dir))


def rtp_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """RTP report rows as documents, one index per dataset, ids from dataset and code."""
    report = PW.rtp_report(spark, data_dir)
    body_cols = [c for c in report.columns if c != "dataset"]
    docs = D.rows_as_documents(report, F.concat(F.lit("rtp-sample-par-"), F.col("dataset")),
                               ["dataset", "code"], body_cols)
    return docs.select("index", "doc_id", "code", "body")
