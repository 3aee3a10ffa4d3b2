"""Symbol counts per reel: from distinct spins, from saved counts, and their checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The seven symbols of the game's reel strips, as written in the logs.
NAMED_SYMBOLS = ["Blank", "Cherry", "Single bar", "Double bars", "Triple bars", "Seven", "Jackpot"]
# The symbols that the "Any bars" class stands for.
BAR_SYMBOLS = ["Single bar", "Double bars", "Triple bars"]
ANY_BARS = "Any bars"


def reel_symbol_counts(spins: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """Number of spin rows showing each symbol on each reel: keys, reel, symbol, n.

    One aggregation over the exploded reels (a single scan, map-side partial
    counts).  Every reel also gets an ``Any bars`` row counting the spins with
    a bar symbol there (0 when none), computed in the same aggregation, so
    later steps never re-read the spins.  ``of_class`` marks these rows, since a log may also show a
    symbol with the name of the class, which is none of its members.
    """
    keys = list(keys)
    is_bar = F.col("_s").isin(BAR_SYMBOLS).cast("long")
    weighted = F.array(F.struct(F.col("_s").alias("symbol"), F.lit(False).alias("of_class"), F.lit(1).cast("long").alias("w")),
                       F.struct(F.lit(ANY_BARS).alias("symbol"), F.lit(True).alias("of_class"), is_bar.alias("w")))
    return (spins.select(*keys, F.posexplode("symbols").alias("_pos", "_s"))
            .select(*keys, (F.col("_pos") + 1).cast("int").alias("reel"), F.inline(weighted))
            .groupBy(*keys, "reel", "symbol", "of_class")
            .agg(F.sum("w").cast("bigint").alias("n")))


def class_row(counts: DataFrame) -> Column:
    """Whether a count row is that of the ``Any bars`` class; counts without ``of_class`` tell it by the symbol."""
    return F.col("of_class") if "of_class" in counts.columns else F.col("symbol") == F.lit(ANY_BARS)


def with_any_bars(counts: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """Replace any stored ``Any bars`` rows by the sum of the bar symbols' rows per reel.

    A reel with no bar row gets no ``Any bars`` row.  Meant for small count
    tables (saved counts), never for spins.
    """
    keys = list(keys)
    base = counts.where(F.col("symbol") != F.lit(ANY_BARS))
    bars = (base.where(F.col("symbol").isin(BAR_SYMBOLS))
            .groupBy(*keys, "reel").agg(F.sum("n").cast("bigint").alias("n"))
            .select(*keys, F.lit(ANY_BARS).alias("symbol"), "reel", "n"))
    return base.select(*keys, "symbol", "reel", "n").unionByName(bars)


def named_symbol_counts(spin_counts: DataFrame, keys: Sequence[str] = ("dataset",)) -> DataFrame:
    """Counts of the seven named symbols plus the ``Any bars`` class; zero counts have no row."""
    keys = list(keys)
    return (spin_counts.where((F.col("symbol").isin(NAMED_SYMBOLS) | class_row(spin_counts)) & (F.col("n") > 0))
            .select(*keys, "symbol", "reel", "n"))


def exact_symbol_counts(spin_counts: DataFrame, keys: Sequence[str] = ("dataset",),
                        reels: int = 3) -> DataFrame:
    """Counts of every symbol seen in a group on every reel, zeros filled in, plus ``Any bars``.

    Built from the small count table alone: a symbol seen on any reel gets a
    row on every reel.  ``Any bars`` always is the class.
    """
    keys = list(keys)
    spin_counts = spin_counts.where(class_row(spin_counts) | (F.col("symbol") != ANY_BARS))
    aligned = spin_counts.groupBy(*keys, "symbol").agg(
        F.array(*[F.coalesce(F.sum(F.when(F.col("reel") == i, F.col("n"))), F.lit(0)).cast("bigint")
                  for i in range(1, reels + 1)]).alias("_n"))
    return aligned.select(*keys, "symbol", F.posexplode("_n").alias("_pos", "n")).select(
        *keys, "symbol", (F.col("_pos") + 1).cast("int").alias("reel"), "n")


def saved_counts(reel_counts: DataFrame) -> DataFrame:
    """Saved counts as dataset, symbol, reel, n with repeated copies of a row merged."""
    return (reel_counts.groupBy("dataset", "symbol", "reel")
            .agg(F.max("total").cast("bigint").alias("n")))


def saved_named_counts(reel_counts: DataFrame) -> DataFrame:
    """Saved counts of the seven named symbols with ``Any bars`` recomputed from the bar rows."""
    named = saved_counts(reel_counts).where(F.col("symbol").isin(NAMED_SYMBOLS))
    return with_any_bars(named)


def scale_counts(counts: DataFrame, divisor: int = 10) -> DataFrame:
    """Integer-divide every count, keeping the original where the quotient is 0."""
    q = F.call_function("div", F.col("n"), F.lit(divisor))
    return counts.withColumn("n", F.when(q == 0, F.col("n")).otherwise(q))


def saved_counts_check(reel_counts: DataFrame, reels: int = 3) -> DataFrame:
    """Per dataset and reel: missing named symbols and the stored vs summed ``Any bars``."""
    counts = saved_counts(reel_counts)
    per_reel = counts.groupBy("dataset", "reel").agg(
        F.count_distinct(F.when(F.col("symbol").isin(NAMED_SYMBOLS), F.col("symbol"))).alias("_present"),
        F.max(F.when(F.col("symbol") == ANY_BARS, F.col("n"))).alias("any_bars_stored"),
        F.sum(F.when(F.col("symbol").isin(BAR_SYMBOLS), F.col("n"))).cast("bigint").alias("any_bars_sum"),
    )
    grid = counts.select("dataset").distinct().withColumn("reel", F.explode(F.sequence(F.lit(1), F.lit(reels))))
    stored, summed = F.col("any_bars_stored"), F.col("any_bars_sum")
    return (grid.join(per_reel, ["dataset", "reel"], "left")
            .select("dataset", "reel",
                    (F.lit(len(NAMED_SYMBOLS)) - F.coalesce("_present", F.lit(0))).cast("int").alias("missing"),
                    stored.cast("bigint").alias("any_bars_stored"), summed.alias("any_bars_sum"),
                    F.when(stored.isNotNull() & summed.isNotNull(), stored != summed)
                    .otherwise(stored.isNotNull() != summed.isNotNull()).alias("mismatch")))
