"""Probabilities that Spark has no function for."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def chi_square_tail(x: float, df: int) -> float:
    """The probability that a chi-square variable with ``df`` degrees of freedom exceeds ``x``.

    For whole degrees of freedom this is a finite sum, with an error function for odd ones.
    """
    y = x / 2
    if y <= 0:
        return 1.0
    half = df % 2 / 2
    terms = (math.exp((i + half) * math.log(y) - y - math.lgamma(i + half + 1)) for i in range(df // 2))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(y)) if half else 0.0))


@F.pandas_udf(DoubleType())
def chi_square_p_value(x: pd.Series, df: pd.Series) -> pd.Series:
    """:func:`chi_square_tail` for columns; null where either is null."""
    return pd.Series([None if pd.isna(a) or pd.isna(b) else chi_square_tail(a, int(b)) for a, b in zip(x, df)], dtype="float64")
