"""Operators on flat spins: de-duplication, projections and filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.sources.wagers import SPIN_KEY


def three_reel(spins: DataFrame, reels: int = 3) -> DataFrame:
    """Spins showing exactly ``reels`` symbols."""
    return spins.where(F.size("symbols") == reels)


def distinct_spins(spins: DataFrame, keys: Iterable[str] = SPIN_KEY) -> DataFrame:
    """Collapse repeated spins within a dataset; ``copies`` counts the merged rows.

    The key is the whole flat record (line id, file and reel offsets play no
    part), so real repeats within one timestamp collapse too.  Null values
    group together.  One shuffle on the spin key with map-side partial counts.
    """
    keys = list(keys)
    return spins.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def reel_columns(spins: DataFrame, n: int = 5, prefix: str = "reel", first_index: int = 1,
                 keep: Iterable[str] = ("line_id",)) -> DataFrame:
    """One column per reel position; null where the spin has fewer reels."""
    return spins.select(*keep, *[F.get("symbols", i).alias(f"{prefix}{i + first_index}") for i in range(n)])


def spins_on_reel(spins: DataFrame, reel: int, symbols: Iterable[str]) -> DataFrame:
    """Spins whose symbol at 1-based position ``reel`` equals one of ``symbols`` exactly."""
    return spins.where(F.coalesce(F.get("symbols", reel - 1).isin(list(symbols)), F.lit(False)))


def exclude_symbol(spins: DataFrame, symbol: str) -> DataFrame:
    """Spins that show ``symbol`` on no reel."""
    return spins.where(~F.array_contains("symbols", symbol))


def filter_in_list(df: DataFrame, column: str, csv_text: str) -> DataFrame:
    """Rows whose ``column`` equals an element of a comma-separated list.

    The list is split on commas without trimming and compared case-sensitively;
    a null value never matches.
    """
    values = csv_text.split(",")
    return df.where(F.coalesce(F.col(column).isin(values), F.lit(False)))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows for a quick look."""
    return df.limit(n)


def product_quotient(spins: DataFrame, a: str = "credits_won", b: str = "credits_wagered",
                     key: str = "line_id") -> DataFrame:
    """Two rows per spin: ``a * b`` and ``a / b`` as doubles (null for a zero or null divisor)."""
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    return spins.select(
        key,
        F.inline(F.array(
            F.struct(F.lit("product").alias("kind"), (x * y).alias("value")),
            F.struct(F.lit("quotient").alias("kind"), F.when(y != 0, x / y).alias("value")),
        )),
    )
