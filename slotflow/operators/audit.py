"""Checks of the games: payouts against the paytable, money by day, and reels against the rest of the floor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotflow.functions.stats import chi_square_p_value
from slotflow.operators.counts import ANY_BARS, BAR_SYMBOLS
from slotflow.sources.wagers import SPIN_KEY


def _run_length(shows: Column, reels: int) -> Column:
    """How many first reels show a symbol, given a flag for each reel; 0 if a later reel shows it again."""
    run = F.lit(0)
    for k in range(1, reels + 1):
        run = F.when(shows == F.array(*[F.lit(i < k) for i in range(reels)]), F.lit(k)).otherwise(run)
    return run


def due_credits(spins: DataFrame, paytable: DataFrame, reels: int = 3) -> DataFrame:
    """Distinct spins of ``reels`` reels with the ``code`` of the pay line they satisfy and the credits ``due``.

    A line pays when exactly its first ``run_length`` reels show its symbol.  The ``Any bars`` line takes any mix of bars, and
    only spins that satisfy no other line.  A spin without a line has a null code and 0 due credits.  Both joins are on
    equal values, so a paytable of any size works; of lines with the same symbol and length, the first code counts.
    """
    first = F.get("symbols", 0)
    lines = paytable.groupBy("symbol", F.col("run_length").cast("int").alias("run")).agg(F.min(F.struct("code", "award")).alias("line"))
    own = lines.where(F.col("symbol") != ANY_BARS).select(F.col("symbol").alias("_first"), F.col("run").alias("_run"), F.col("line").alias("own"))
    bars = lines.where(F.col("symbol") == ANY_BARS).select(F.col("run").alias("_bars"), F.col("line").alias("bars"))
    rows = (spins.withColumn("_first", first)
            .withColumn("_run", _run_length(F.transform("symbols", lambda s: s == first), reels))
            .withColumn("_bars", _run_length(F.transform("symbols", lambda s: s.isin(BAR_SYMBOLS)), reels)))
    rows = rows.join(own, ["_first", "_run"], "left").join(bars, "_bars", "left").withColumn("_line", F.coalesce("own", "bars"))
    due = F.coalesce(F.col("_line.award").cast("bigint") * F.col("credits_wagered"), F.lit(0))
    return rows.select(*spins.columns, F.col("_line.code").alias("code"), due.alias("due"))


def payout_audit(due: DataFrame) -> DataFrame:
    """Per dataset and pay line: spins, credits wagered, due and paid, and the spins paid another amount than due."""
    total = lambda c: F.sum(F.col(c).cast("bigint"))
    return due.groupBy("dataset", "code").agg(
        F.count(F.lit(1)).alias("spins"), total("credits_wagered").alias("wagered"), total("due").alias("due"),
        total("credits_won").alias("paid"), F.count_if(F.col("credits_won") != F.col("due")).alias("disputed"))


def gaming_revenue(flat: DataFrame) -> DataFrame:
    """Money wagered, won and kept per dataset and day, from accepted spins with their amounts in ``wagered`` and ``won``.

    Equal records are one spin.  Spins without an amount are counted as ``unpriced`` and left out of the sums.
    """
    spins = flat.groupBy(*SPIN_KEY, "wagered", "won").agg(F.lit(1).alias("one"))
    priced = F.col("wagered").isNotNull() & F.col("won").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(priced, F.col(c))), F.lit(0)).cast("decimal(38,2)").alias(c)
    days = spins.groupBy("dataset", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("spins"), F.count_if(~priced).alias("unpriced"), total("wagered"), total("won"))
    return days.withColumn("kept", (F.col("wagered") - F.col("won")).cast("decimal(38,2)"))


def _tiny(c: Column) -> Column:
    return F.when(c < 1e-9, F.lit(0.0)).otherwise(c)


def reel_strip_outliers(counts: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """A chi-square test of each group's symbols on a reel against those of all other groups together.

    ``counts`` has ``reel``, ``symbol`` and ``n`` per group.  ``chi2`` is Pearson's statistic of the two rows of counts, ``df`` the
    number of symbols less one and ``p_value`` its upper tail; values below 1e-9 are 0.  Both are null where there is
    only one symbol or no other group.
    """
    keys = list(keys)
    # The counts are a few rows per group, so these windows are small; the logs are read once.
    seen = Window.partitionBy("reel", "symbol")
    own = Window.partitionBy(*keys, "reel")
    rows = counts.select(*keys, "reel", "symbol", F.col("n").cast("double").alias("n"))
    rows = rows.withColumn("of_symbol", F.sum("n").over(seen)).withColumn("spins", F.sum("n").over(own))
    per_reel = (rows.groupBy("reel", "symbol").agg(F.sum("n").alias("n")).groupBy("reel")
                .agg(F.sum("n").alias("all"), (F.count(F.lit(1)) - 1).cast("int").alias("df")))
    rows = rows.join(per_reel, "reel")
    others = F.col("all") - F.col("spins")
    expected = F.col("of_symbol") * F.col("spins") / F.col("all")
    expected_others = F.col("of_symbol") * others / F.col("all")
    gap = F.col("n") - expected
    term = F.when(others > 0, gap * gap / expected + gap * gap / expected_others)
    tests = rows.groupBy(*keys, "reel").agg(
        F.first("spins").alias("spins"), F.first("all").alias("all"), F.first("df").alias("df"),
        F.sum(term).alias("shown"), F.sum("of_symbol").alias("known"))
    # Symbols that the group never shows add their expected counts, in both rows, at once.
    absent = (F.col("all") - F.col("known")) * F.col("spins") / F.when(others > 0, others)
    tests = tests.withColumn("chi2", F.when(F.col("df") > 0, _tiny(F.col("shown") + absent)))
    return tests.select(*keys, "reel", F.col("spins").cast("bigint").alias("spins"), "chi2", "df",
                        _tiny(chi_square_p_value("chi2", "df")).alias("p_value"))


def reel_dependence(spins: DataFrame, reels: int = 3, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """Pearson's chi-square test of independence for each group's pairs of reels.

    ``spins`` has ``symbols`` with one symbol for each of ``reels`` reels; a null symbol is a symbol of its own.  ``chi2`` and
    ``p_value`` are null where a reel shows one symbol only, and 0 below 1e-9.  The spins are reduced to counts of
    symbol pairs in one pass; differences from the expected counts are taken between whole numbers, so they are exact.
    """
    pair = [*keys, "reel_a", "reel_b"]
    pairs = F.array(*[F.struct(F.lit(a + 1).alias("reel_a"), F.lit(b + 1).alias("reel_b"), F.get("symbols", a).alias("a"),
                               F.get("symbols", b).alias("b")) for a in range(reels) for b in range(a + 1, reels)])
    cells = spins.select(*keys, F.inline(pairs)).groupBy(*pair, "a", "b").agg(F.count(F.lit(1)).cast("decimal(18,0)").alias("n"))
    total = lambda *by: F.sum("n").over(Window.partitionBy(*pair, *by)).cast("decimal(18,0)")
    cells = cells.withColumns({"of_a": total("a"), "of_b": total("b"), "spins": total()})
    product = F.col("of_a") * F.col("of_b")
    gap = (F.col("n") * F.col("spins") - product).cast("double")
    tests = cells.groupBy(*pair).agg(
        F.first("spins").alias("spins"), F.sum(gap * gap / product.cast("double")).alias("shown"), F.sum(product).alias("known"),
        ((F.count_distinct(F.struct("a")) - 1) * (F.count_distinct(F.struct("b")) - 1)).cast("int").alias("df"))
    # A pair of symbols that never meets adds its expected count.
    absent = (F.col("spins") * F.col("spins") - F.col("known")).cast("double")
    chi2 = F.when(F.col("df") > 0, _tiny((F.col("shown") + absent) / F.col("spins").cast("double")))
    return tests.withColumn("chi2", chi2).select(*pair, F.col("spins").cast("bigint").alias("spins"), "chi2", "df",
                                                 _tiny(chi_square_p_value("chi2", "df")).alias("p_value"))


def reel_strip_changes(counts: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """The day that best splits each reel's history into two different symbol mixes, with a likelihood-ratio test.

    ``counts`` has ``day``, ``reel``, ``symbol`` and ``n`` per group.  Every day but the first is tried as the first day of a new
    strip; ``g`` compares the symbols before it with those from it on, and the greatest ``g`` (then the earliest day) wins.
    ``p_value`` is multiplied by the number of days tried, since the best of many days looks unusual by chance.  Reels with
    one day or one symbol have no row.

    With f(x) = x ln x, ``g`` is a sum of f over cells less sums of f over totals.  A symbol's part changes only after days on
    which it was seen, so running sums of these changes give ``g`` for every day without a table of all symbols by all days.
    """
    reel = [*keys, "reel"]
    f = lambda x: F.when(x > 0, x * F.ln(x)).otherwise(0.0)
    split = lambda before, all_: f(before) + f(all_ - before) - f(all_)
    running = lambda c, by: F.sum(c).over(Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    before = lambda c, by: F.coalesce(running(c, by), F.lit(0.0))
    rows = counts.select(*reel, "day", "symbol", F.col("n").cast("double").alias("n"))
    rows = rows.withColumns({"before": before("n", [*reel, "symbol"]), "all": F.sum("n").over(Window.partitionBy(*reel, "symbol"))})
    change = split(F.col("before") + F.col("n"), F.col("all")) - split(F.col("before"), F.col("all"))
    days = rows.groupBy(*reel, "day").agg(F.sum("n").alias("n"), F.sum(change).alias("change"), F.count_if(F.col("before") == 0).alias("new"))
    whole = Window.partitionBy(*reel)
    days = days.withColumns({
        "before": before("n", reel), "cells": before("change", reel), "all": F.sum("n").over(whole),
        "df": (F.sum("new").over(whole) - 1).cast("int"), "tried": F.count(F.lit(1)).over(whole) - 1})
    g = F.greatest(F.round(2 * (F.col("cells") - split(F.col("before"), F.col("all"))), 6), F.lit(0.0))
    best = (days.where((F.col("before") > 0) & (F.col("df") > 0)).withColumn("g", g).groupBy(*reel)
            .agg(F.min(F.struct((-F.col("g")).alias("order"), "day", "g", "before", "all", "df", "tried")).alias("best")).select(*reel, "best.*"))
    p_value = F.least(chi_square_p_value("g", "df") * F.col("tried"), F.lit(1.0))
    return best.select(*reel, F.col("day").alias("change_day"), F.col("before").cast("bigint").alias("spins_before"),
                       (F.col("all") - F.col("before")).cast("bigint").alias("spins_after"), "g", "df", _tiny(p_value).alias("p_value"))
