"""PAR sheets and return to player (RTP).

A pay line is a symbol, a run length ``k`` and an award: it pays when the
first ``k`` reels show the symbol (and, for k < reels, the next reel does
not).  With ``n[s,i]`` the count of symbol ``s`` on reel ``i`` and ``T[i]``
the reel total, ``r_i = n[s,i]`` for ``i <= k`` and ``T[i] - n[s,i]``
beyond; ``hits`` is the product of the ``r_i``.  The ``Any bars`` line
excludes the combinations already paid by the specific bar lines (``minus``).
``payout = (hits - minus) * award``; RTP is ``100 * sum(payout) / prod(T)``.

Two modes:

* classic (``compat``): counts of the seven named symbols plus ``Any bars``;
  a symbol missing on any reel is dropped and ``T[i]`` sums the kept rows,
  ``Any bars`` included, so bar symbols count twice.
* exact: every symbol seen, zeros filled, and ``T[i]`` is the number of
  distinct spins, so the reels are proper probability distributions.

All products are ``decimal(38,0)``: exact, without the 64-bit wrap.
The input counts are small (symbols x reels per group), so every window and
join here runs on a few dozen rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotflow.operators.counts import ANY_BARS, BAR_SYMBOLS, class_row

DEC = "decimal(38,0)"
PAR_COLUMNS = ["code", "s1", "s2", "s3", "r1", "r2", "r3", "total1", "total2", "total3",
               "hits", "minus", "adj_hits", "award", "payout"]
RTP_COLUMNS = PAR_COLUMNS + ["total_out", "cycles", "rtp"]


def align_reels(counts: DataFrame, keys: Sequence[str] = ("dataset",), reels: int = 3) -> DataFrame:
    """Counts side by side: keys, symbol, n1..nR (null where a reel has no row)."""
    keys = [*keys, "symbol", *(["of_class"] if "of_class" in counts.columns else [])]
    return counts.groupBy(*keys).agg(
        *[F.max(F.when(F.col("reel") == i, F.col("n"))).cast("bigint").alias(f"n{i}")
          for i in range(1, reels + 1)])


def scaled_award(award: Column, factor: int) -> Column:
    """Award scaled by the game's pricing rule.

    The multiplier is ``factor`` when ``factor >= 0`` and ``1/|factor|`` otherwise,
    and the product is truncated toward zero; the division form is computed
    exactly in integers.
    """
    if factor >= 0:
        return (award * F.lit(factor)).cast("bigint")
    return F.call_function("div", award.cast("bigint"), F.lit(abs(factor)))


def scaled_awards(paytable: DataFrame, codes: DataFrame, factors: Sequence[int]) -> DataFrame:
    """Scaled award of every code in ``codes`` and factor; an unknown code gives 1, unscaled."""
    factor_list = F.array(*[F.lit(int(f)) for f in factors])
    probes = codes.select("code").distinct().select("code", F.explode(factor_list).alias("factor"))
    joined = probes.join(paytable.select("code", "award"), "code", "left")
    scaled = F.lit(None).cast("bigint")
    for f in sorted(set(int(x) for x in factors)):
        scaled = F.when(F.col("factor") == f, scaled_award(F.col("award"), f)).otherwise(scaled)
    return joined.select("code", "factor",
                         F.when(F.col("award").isNull(), F.lit(1).cast("bigint")).otherwise(scaled).alias("scaled"))


def _sheet(lines: DataFrame, keys: list[str], reels: int) -> DataFrame:
    k = F.col("run_length")
    cols = []
    for i in range(1, reels + 1):
        cols.append(F.when(F.lit(i) <= k, F.col("symbol")).otherwise(F.lit("-")).alias(f"s{i}"))
    for i in range(1, reels + 1):
        cols.append(F.when(F.lit(i) <= k, F.col(f"n{i}"))
                    .otherwise(F.col(f"total{i}") - F.col(f"n{i}")).cast("bigint").alias(f"r{i}"))
    sheet = lines.select(*keys, "code", "symbol", "award", *[F.col(f"total{i}") for i in range(1, reels + 1)],
                         *cols)
    hits = F.lit(1).cast(DEC)
    for i in range(1, reels + 1):
        hits = (hits * F.col(f"r{i}").cast(DEC)).cast(DEC)
    sheet = sheet.withColumn("hits", hits)
    group = Window.partitionBy(*keys)
    bar_hits = F.sum(F.when(F.col("symbol").isin(BAR_SYMBOLS), F.col("hits"))).over(group)
    sheet = sheet.withColumn(
        "minus",
        F.when(F.col("symbol") == F.lit(ANY_BARS), F.coalesce(bar_hits, F.lit(0))).otherwise(F.lit(0)).cast(DEC))
    sheet = sheet.withColumn("adj_hits", (F.col("hits") - F.col("minus")).cast(DEC))
    sheet = sheet.withColumn("award", F.col("award").cast("bigint"))
    sheet = sheet.withColumn("payout", (F.col("adj_hits") * F.col("award").cast(DEC)).cast(DEC))
    return sheet.select(*keys, *PAR_COLUMNS)


def _paytable(paytable: DataFrame) -> DataFrame:
    return paytable.select("code", "symbol", "run_length", "award")


def _pay_lines(paytable: DataFrame):
    """All pay lines as one array, to attach every line to every group."""
    line = F.struct(F.col("code").cast("string").alias("code"), F.col("symbol").cast("string").alias("symbol"),
                    F.col("run_length").cast("int").alias("run_length"), F.col("award").cast("bigint").alias("award"))
    return paytable.agg(F.collect_list(line)).scalar()


def par_sheet(counts: DataFrame, paytable: DataFrame, keys: Sequence[str] = ("dataset",),
              reels: int = 3) -> DataFrame:
    """PAR sheet by the classic formula from named counts (with ``Any bars``).

    A symbol without a row on every reel is dropped; ``T[i]`` sums the kept
    symbols on reel ``i``, ``Any bars`` included (a window over the few
    aligned rows of each group).
    """
    keys = list(keys)
    aligned = align_reels(counts, keys, reels)
    kept = aligned.where(F.greatest(*[F.col(f"n{i}").isNull() for i in range(1, reels + 1)]) == F.lit(False))
    group = Window.partitionBy(*keys)
    for i in range(1, reels + 1):
        kept = kept.withColumn(f"total{i}", F.sum(f"n{i}").over(group).cast("bigint"))
    return _sheet(kept.join(_paytable(paytable), "symbol", "inner"), keys, reels)


def par_sheet_exact(counts: DataFrame, paytable: DataFrame, keys: Sequence[str] = ("dataset",),
                    reels: int = 3) -> DataFrame:
    """PAR sheet without the double count: every pay line, zeros filled, ``T[i]`` = distinct spins.

    ``T[i]`` sums the real symbols (not ``Any bars``) on reel ``i``; every spin
    shows one symbol per reel, so this is the number of distinct spins.

    ``counts`` are per-reel counts of every symbol (``reel_symbol_counts``).
    Each group's counts are folded into one small symbol map and every pay
    line is attached to it, so every line
    appears even for a symbol never seen.
    """
    keys = list(keys)
    aligned = align_reels(counts, keys, reels)
    real = ~class_row(aligned)
    count = F.struct("symbol", F.array(*[F.coalesce(F.col(f"n{i}"), F.lit(0)) for i in range(1, reels + 1)]))
    per_group = aligned.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(~real | (F.col("symbol") != ANY_BARS), count))).alias("_m"),
        *[F.sum(F.when(real, F.col(f"n{i}"))).cast("bigint").alias(f"total{i}") for i in range(1, reels + 1)])
    lines = per_group.withColumn("_lines", _pay_lines(paytable)).select(
        *keys, "_m", *[f"total{i}" for i in range(1, reels + 1)], F.inline("_lines"))
    lines = lines.select(*keys, "code", "symbol", "run_length", "award",
                         *[F.coalesce(F.get(F.try_element_at("_m", F.col("symbol")), i - 1),
                                      F.lit(0)).cast("bigint").alias(f"n{i}") for i in range(1, reels + 1)],
                         *[F.col(f"total{i}") for i in range(1, reels + 1)])
    return _sheet(lines, keys, reels)


def rtp_report(par: DataFrame, keys: Sequence[str] = ("dataset",), run_at: Column | None = None,
               reels: int = 3) -> DataFrame:
    """Add group-wide ``total_out``, ``cycles`` and ``rtp`` (and ``run_at`` when given)."""
    keys = list(keys)
    group = Window.partitionBy(*keys)
    cycles = F.lit(1).cast(DEC)
    for i in range(1, reels + 1):
        cycles = (cycles * F.col(f"total{i}").cast(DEC)).cast(DEC)
    out = (par.withColumn("total_out", F.sum("payout").over(group).cast(DEC))
           .withColumn("cycles", cycles))
    out = out.withColumn("rtp", F.when(F.col("cycles") != 0,
                                       F.lit(100.0) * (F.col("total_out").cast("double")
                                                      / F.col("cycles").cast("double"))))
    cols = [*keys, *RTP_COLUMNS]
    if run_at is not None:
        out = out.withColumn("run_at", run_at)
        cols.append("run_at")
    return out.select(*cols)


def rtp_summary(report: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """One row per group: total_out, cycles and rtp of a report."""
    keys = list(keys)
    return report.groupBy(*keys).agg(F.first("total_out").alias("total_out"),
                                     F.first("cycles").alias("cycles"), F.first("rtp").alias("rtp"))


def rtp_confidence(report: DataFrame, keys: Sequence[str] = ("dataset",), most: float = 10.0, z: float = 1.96) -> DataFrame:
    """A confidence interval for the return to player of an exact report, from its number of spins.

    ``variance`` is that of one spin's award under the sheet; with ``N`` spins the margin is ``z`` standard errors, in
    percentage points.  A sample is ``too_small`` if the margin exceeds ``most``, or is 0: awards that never vary tell nothing.
    """
    award = F.col("award").cast("double")
    square = F.col("adj_hits").cast("double") * award * award / F.col("cycles").cast("double")
    rows = report.groupBy(*keys).agg(F.first("total1").cast("bigint").alias("spins"), F.first("rtp").alias("rtp"),
                                     F.sum(square).alias("square"))
    variance = F.col("square") - F.pow(F.col("rtp") / 100, F.lit(2))
    rows = rows.withColumn("variance", F.when(variance < 1e-9, F.lit(0.0)).otherwise(variance))
    rows = rows.withColumn("margin", 100 * z * F.sqrt(F.col("variance") / F.col("spins")))
    return rows.select(*keys, "spins", "rtp", "variance", "margin", (F.col("rtp") - F.col("margin")).alias("low"),
                       (F.col("rtp") + F.col("margin")).alias("high"),
                       ((F.col("margin") > most) | (F.col("margin") == 0)).alias("too_small"))
