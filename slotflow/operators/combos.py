"""Reel-combination statistics over flat spins (repeats kept unless stated).

A combination is the whole symbols array in reel order.  Only a few hundred
combinations exist, so every combination key is hot: all operators here
aggregate with map-side partial aggregation first, and windows only ever run
over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotflow.functions.text import iso_utc_micros

COMBO = ["dataset", "symbols"]


def combo_counts(spins: DataFrame) -> DataFrame:
    """Rows per dataset and combination."""
    return spins.groupBy(*COMBO).agg(F.count(F.lit(1)).alias("n"))


def _value_with_combo_count(spins: DataFrame, column: str) -> DataFrame:
    per_value = spins.groupBy(*COMBO, column).agg(F.count(F.lit(1)).alias("_k"))
    return per_value.withColumn("n", F.sum("_k").over(Window.partitionBy(*COMBO)).cast("bigint"))


def combo_wagers(spins: DataFrame) -> DataFrame:
    """Each combination's frequency and each distinct wager seen with it, most frequent first."""
    rows = _value_with_combo_count(spins, "credits_wagered")
    return (rows.select(*COMBO, "n", "credits_wagered")
            .orderBy(F.desc("n"), "dataset", "symbols", "credits_wagered"))


def combo_payouts(spins: DataFrame) -> DataFrame:
    """Each distinct payout of a combination with the combination's total frequency."""
    return _value_with_combo_count(spins, "credits_won").select(*COMBO, "credits_won", "n")


def winning_combos(spins: DataFrame, outcome: str = "WIN") -> DataFrame:
    """For combinations that ever show ``outcome``: each distinct payout, the outcome and the count."""
    per_value = spins.groupBy(*COMBO, "credits_won").agg(
        F.count(F.lit(1)).alias("_k"),
        F.max((F.col("outcome") == F.lit(outcome)).cast("int")).alias("_won"))
    combo = Window.partitionBy(*COMBO)
    return (per_value.withColumn("n", F.sum("_k").over(combo).cast("bigint"))
            .withColumn("_ever", F.max("_won").over(combo))
            .where(F.col("_ever") == 1)
            .select(*COMBO, "credits_won", F.lit(outcome).alias("outcome"), "n"))


def combo_value_pairs(spins: DataFrame, a: str = "credits_total", b: str = "credits_wagered") -> DataFrame:
    """Every distinct ``a`` paired with every distinct ``b`` within a combination.

    One pass finds the distinct values of both columns.  The values of ``b`` must be few, as wagers are: they
    are collected per combination and set beside each ``a``, of which there can be any number.
    """
    side = lambda name: F.struct(F.lit(name).alias("_side"), *[(F.col(c) if c == name else F.lit(None)).alias(c) for c in (a, b)])
    values = spins.select(*COMBO, F.inline(F.array(side(a), side(b)))).distinct()
    few = values.where(F.col("_side") == b).groupBy(*COMBO).agg(F.collect_list(F.struct(b)).alias("_b"))
    return values.where(F.col("_side") == a).select(*COMBO, a).join(few, COMBO).select(*COMBO, a, F.inline("_b"))


def combo_values(spins: DataFrame, fields=("credits_total", "credits_wagered", "credits_won", "ts")) -> DataFrame:
    """Distinct values of each field per combination, as text (timestamps as ISO-8601 UTC)."""
    def as_text(name):
        return iso_utc_micros(name) if name == "ts" else F.col(name).cast("string")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), as_text(f).alias("value")) for f in fields])
    return spins.select(*COMBO, F.inline(pairs)).distinct()


def combo_history(spins: DataFrame) -> DataFrame:
    """Every spin's (ts, credits_wagered, credits_won) per combination, sorted.

    The history is assembled in two steps so no task sorts a whole hot
    combination: spins are first grouped per combination and minute of play
    and sorted there (parallel over minutes), then the sorted chunks are
    concatenated in time order.  The final row still holds the whole history,
    as required.
    """
    bucket = F.coalesce(F.floor(F.unix_seconds("ts") / 60), F.lit(-(2 ** 62)).cast("long"))
    chunks = (spins.groupBy(*COMBO, bucket.alias("_minute"))
              .agg(F.sort_array(F.collect_list(F.struct("ts", "credits_wagered", "credits_won"))).alias("_chunk"),
                   F.count(F.lit(1)).alias("_k")))
    return (chunks.groupBy(*COMBO)
            .agg(F.sum("_k").cast("bigint").alias("n"),
                 F.sort_array(F.collect_list(F.struct("_minute", "_chunk"))).alias("_chunks"))
            .select(*COMBO, "n", F.flatten(F.transform("_chunks", lambda c: c["_chunk"])).alias("history")))
