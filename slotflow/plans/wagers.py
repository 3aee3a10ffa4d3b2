"""Wager-log jobs: parsing, de-duplication, symbol counts, PAR sheets and RTP reports.

Each job takes a session and the folder holding the input tables
(``wager_lines``, ``log_manifest``, ``paytable``, ``reel_counts``) and returns
a lazy DataFrame; the whole chain from raw lines to the report is one plan
whose only large shuffle is the spin de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotflow.operators import audit as A
from slotflow.operators import counts as C
from slotflow.operators import par as P
from slotflow.operators import spins as S
from slotflow.session import use_utc
from slotflow.sources import wagers as W
from slotflow.sources.tables import read_table, spread


def parsed_lines(spark: SparkSession, data_dir: str, money: bool = False) -> DataFrame:
    use_utc(spark)
    lines = read_table(spark, data_dir, "wager_lines")
    manifest = read_table(spark, data_dir, "log_manifest")
    return W.parse_wager_lines(W.select_wager_lines(spread(lines), manifest), money=money)


def flat_spins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flat spins of the listed, non-skipped wager logs, one per accepted line."""
    return W.flat_spins(parsed_lines(spark, data_dir))


def wager_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of listed, non-skipped logs that fail parsing or validation, with a reason."""
    return W.wager_line_rejects(parsed_lines(spark, data_dir))


def distinct_spins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated spins collapsed per dataset; ``copies`` counts the merged lines."""
    return S.distinct_spins(flat_spins(spark, data_dir))


def distinct_three_reel(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.three_reel(distinct_spins(spark, data_dir))


def _reel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.reel_symbol_counts(distinct_three_reel(spark, data_dir))


def symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the seven named symbols and Any bars per dataset and reel (classic sheet form)."""
    return C.named_symbol_counts(_reel_counts(spark, data_dir))


def symbol_counts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every symbol seen per dataset and reel, zeros filled, plus Any bars."""
    return C.exact_symbol_counts(_reel_counts(spark, data_dir)).select("dataset", "symbol", "reel", "n")


def reel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reel totals per dataset under the classic sheet formula and the exact one."""
    aligned = P.align_reels(_reel_counts(spark, data_dir))
    named = F.col("symbol").isin(C.NAMED_SYMBOLS) | C.class_row(aligned)
    on_all = named & F.col("n1").isNotNull() & F.col("n2").isNotNull() & F.col("n3").isNotNull() & (
        F.col("n1") > 0) & (F.col("n2") > 0) & (F.col("n3") > 0)
    real = ~C.class_row(aligned)
    per_dataset = aligned.groupBy("dataset").agg(
        *[F.sum(F.when(on_all, F.col(f"n{i}"))).cast("bigint").alias(f"t{i}") for i in (1, 2, 3)],
        F.sum(F.when(real, F.col("n1"))).cast("bigint").alias("spins"))
    rows = per_dataset.select("dataset", F.inline(F.array(*[
        F.struct(F.lit(i).alias("reel"), F.col(f"t{i}").alias("total_compat"), F.col("spins").alias("total_exact"))
        for i in (1, 2, 3)])))
    return rows.select("dataset", "reel", "total_compat", "total_exact")


def par_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """PAR sheet per dataset by the classic sheet formula."""
    return P.par_sheet(symbol_counts(spark, data_dir), read_table(spark, data_dir, "paytable"))


def rtp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per-dataset PAR sheet with total payout, cycles and RTP (classic sheet formula)."""
    return P.rtp_report(par_sheet(spark, data_dir), run_at=F.current_timestamp())


def rtp_report_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-dataset PAR sheet and RTP without the double count of bar symbols."""
    sheet = P.par_sheet_exact(_reel_counts(spark, data_dir), read_table(spark, data_dir, "paytable"))
    return P.rtp_report(sheet, run_at=F.current_timestamp())


def rtp_from_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """PAR sheet and RTP from counts saved by earlier runs (classic sheet formula)."""
    use_utc(spark)
    counts = C.saved_named_counts(read_table(spark, data_dir, "reel_counts"))
    sheet = P.par_sheet(counts, read_table(spark, data_dir, "paytable"))
    return P.rtp_report(sheet, run_at=F.current_timestamp())


def saved_counts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing symbol rows and inconsistent stored Any bars rows in saved counts."""
    return C.saved_counts_check(read_table(spark, data_dir, "reel_counts"))


def rtp_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports for every dataset: from logs unless the manifest skips it, else from saved counts."""
    manifest = W.normalize_manifest(read_table(spark, data_dir, "log_manifest"))
    from_logs = manifest.where(~F.col("skipped")).select("dataset").distinct()
    log_rows = rtp_report(spark, data_dir).withColumn("source", F.lit("log"))
    saved_rows = (rtp_from_saved_counts(spark, data_dir).join(from_logs, "dataset", "left_anti")
                  .withColumn("source", F.lit("saved")))
    return log_rows.unionByName(saved_rows)


def scaled_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paytable awards (and an unknown code) scaled by factors -2..3."""
    paytable = read_table(spark, data_dir, "paytable")
    codes = paytable.select("code").unionByName(spark.createDataFrame([("zzz",)], "code string"))
    return P.scaled_awards(paytable, codes, [-2, -1, 0, 1, 2, 3])


def scaled_par_sheet(spark: SparkSession, data_dir: str, factor: int = 2, divisor: int = 10) -> DataFrame:
    """PAR sheet and RTP from saved counts reduced ``divisor``-fold and awards scaled by ``factor``."""
    use_utc(spark)
    named = C.saved_counts(read_table(spark, data_dir, "reel_counts"))
    named = named.where(F.col("symbol").isin(C.NAMED_SYMBOLS))
    counts = C.with_any_bars(C.scale_counts(named, divisor))
    paytable = read_table(spark, data_dir, "paytable")
    paytable = paytable.withColumn("award", P.scaled_award(F.col("award"), factor))
    return P.rtp_report(P.par_sheet(counts, paytable), run_at=F.current_timestamp())


def rtp_mode_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """RTP per dataset under the classic and the exact formula, and their gap."""
    compat = P.rtp_summary(rtp_report(spark, data_dir)).select("dataset", F.col("rtp").alias("rtp_compat"))
    exact = rtp_report_exact(spark, data_dir).groupBy("dataset").agg(
        F.first("total1").alias("spins"), F.first("rtp").alias("rtp_exact"))
    both = compat.join(exact, "dataset", "full_outer")
    return both.select("dataset", F.coalesce(F.col("spins"), F.lit(0)).cast("bigint").alias("spins"),
                       "rtp_compat", "rtp_exact", (F.col("rtp_exact") - F.col("rtp_compat")).alias("gap"))


def rtp_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-mode RTP per dataset and UTC calendar day of play."""
    keys = ["dataset", "day"]
    spins = (distinct_three_reel(spark, data_dir).where(F.col("ts").isNotNull())
             .withColumn("day", F.to_date("ts")))
    sheet = P.par_sheet_exact(C.reel_symbol_counts(spins, keys), read_table(spark, data_dir, "paytable"), keys)
    report = P.rtp_report(sheet, keys)
    return (report.groupBy(*keys).agg(F.first("total1").alias("spins"), F.first("total_out").alias("total_out"),
                                      F.first("cycles").alias("cycles"), F.first("rtp").alias("rtp"))
            .select("dataset", "day", F.col("spins").cast("bigint").alias("spins"), "total_out", "cycles", "rtp"))


def observed_rtp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed payback and win rate per dataset next to the model RTP and hit frequency.

    Observed figures come from the distinct three-reel spins (credits won over
    credits wagered; share of spins logged as WIN).  The model figures assume
    independent reels and ignore actual wins (classic and exact RTP; exact hit
    frequency = winning combinations / cycles), so the two differ; a large gap
    on a big sample points at a paytable or reel-strip mismatch between the
    model and the game as played.
    """
    spins = distinct_three_reel(spark, data_dir).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("spins"), F.sum("credits_wagered").cast("bigint").alias("credits_wagered"),
        F.sum("credits_won").cast("bigint").alias("credits_won"),
        F.avg(F.col("outcome").eqNullSafe("WIN").cast("double")).alias("observed_win_rate"))
    compat = P.rtp_summary(rtp_report(spark, data_dir)).select(
        F.col("dataset").alias("_classic"), F.col("rtp").alias("rtp_compat"))
    exact = rtp_report_exact(spark, data_dir).groupBy(F.col("dataset").alias("_exact")).agg(
        F.first("rtp").alias("rtp_exact"),
        (F.sum("adj_hits").cast("double") / F.first("cycles").cast("double")).alias("hit_frequency_exact"))
    # A plain equality would push "dataset is not null" into one side only, and the logs would be read twice.
    out = (spins.join(compat, F.col("dataset").eqNullSafe(F.col("_classic")), "left")
           .join(exact, F.col("dataset").eqNullSafe(F.col("_exact")), "left"))
    return out.select(
        "dataset", F.col("spins").cast("bigint").alias("spins"), "credits_wagered", "credits_won",
        F.when(F.col("credits_wagered") > 0, F.lit(100.0) * F.col("credits_won") / F.col("credits_wagered"))
        .alias("observed_rtp"), "rtp_compat", "rtp_exact", "observed_win_rate", "hit_frequency_exact")


def reel_strip_estimates(spark: SparkSession, data_dir: str, z: float = 1.959964) -> DataFrame:
    """Estimated reel strips: each symbol's share of a reel per dataset, with a Wilson interval.

    From the exact counts (every symbol seen, zeros filled; ``Any bars`` left
    out): ``share = n / spins`` on each reel and the Wilson score interval at
    ``z`` (95% by default), to compare the strips observed in play with the
    game's design and to see how far small datasets can be trusted.
    """
    counts = C.exact_symbol_counts(_reel_counts(spark, data_dir)).where(F.col("symbol") != F.lit(C.ANY_BARS))
    per_reel = counts.withColumn("spins", F.sum("n").over(Window.partitionBy("dataset", "reel")))
    n, m = F.col("spins").cast("double"), F.col("n").cast("double")
    p = m / n
    z2 = F.lit(z * z)
    centre = (p + z2 / (2 * n)) / (1 + z2 / n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n)) / (1 + z2 / n)
    return per_reel.select("dataset", "reel", "symbol", "n", F.col("spins").cast("bigint").alias("spins"),
                           p.alias("share"),
                           F.when(m == 0, F.lit(0.0)).otherwise(F.greatest(centre - half, F.lit(0.0)))
                           .alias("share_low"),
                           F.when(m == n, F.lit(1.0)).otherwise(F.least(centre + half, F.lit(1.0)))
                           .alias("share_high"))


def rtp_confidence(spark: SparkSession, data_dir: str, most: float = 10.0) -> DataFrame:
    """95% confidence interval of each dataset's exact return to player; ``most`` is the widest margin that is enough."""
    return P.rtp_confidence(rtp_report_exact(spark, data_dir), most=most)


def _due_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.due_credits(distinct_three_reel(spark, data_dir), read_table(spark, data_dir, "paytable"))


def payout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits paid against credits due by the paytable, per dataset and pay line."""
    return A.payout_audit(_due_credits(spark, data_dir))


def disputed_spins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct spins that were paid another amount than their pay line awards."""
    spins = _due_credits(spark, data_dir).where(F.col("credits_won") != F.col("due"))
    return spins.drop("copies").withColumnRenamed("credits_won", "paid")


def gaming_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money wagered, won and kept per dataset and UTC day of play."""
    return A.gaming_revenue(parsed_lines(spark, data_dir, money=True).where(F.col("reason").isNull()))


def reel_strip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset's symbols on each reel, tested against those of all other datasets."""
    counts = _reel_counts(spark, data_dir)
    return A.reel_strip_outliers(counts.where(~C.class_row(counts)))


def reel_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each dataset's reels stop independently of each other, tested for each pair of reels."""
    return A.reel_dependence(distinct_three_reel(spark, data_dir))


def reel_strip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC day on which each dataset's reels most likely began to show another symbol mix."""
    spins = distinct_three_reel(spark, data_dir).where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    counts = C.reel_symbol_counts(spins, ["dataset", "day"])
    return A.reel_strip_changes(counts.where(~C.class_row(counts)))
