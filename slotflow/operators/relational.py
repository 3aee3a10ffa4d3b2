"""General relational helpers: tagged unions, routing, run stamps and mapping conformance."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.functions.times import parse_log_time


def union_tagged(frames: Mapping[str, DataFrame], tag: str = "tag") -> DataFrame:
    """N-way union keeping duplicates, each row marked with its input's name."""
    tagged = [df.withColumn(tag, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def route_rows(df: DataFrame, branches: Mapping[str, Column], column: str = "branch") -> DataFrame:
    """Send each row to every branch whose predicate holds (possibly none), one row per branch."""
    names = F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in branches.items()]))
    return df.withColumn(column, F.explode(names))


def stamp_run(df: DataFrame, at=None, column: str = "run_at") -> DataFrame:
    """Add the run time: one value for the whole query (``current_timestamp``) unless given."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def conform_to_mapping(df: DataFrame, mapping: Mapping[str, Mapping[str, object]]) -> DataFrame:
    """Type the fields of an index mapping and list, per row, the fields that could not be typed.

    ``mapping`` maps a field to ``{"type": "string" | "date" | "long" | "double" | "boolean",
    "format": [patterns...], "source": column, "required": bool}``.  Dates accept any of the
    given patterns (ISO-8601 when none).  ``errors`` names, in field order,
    the fields whose source value is present but could not be typed, and required fields without a value.
    """
    typed = []
    failed = []
    for name, spec in mapping.items():
        src = F.col(str(spec.get("source", name)))
        kind = str(spec.get("type", "string"))
        if kind == "date":
            formats = spec.get("format") or []
            if isinstance(formats, str):
                formats = [formats]
            raw = src.cast("string")
            tries = [parse_log_time(raw, F.lit(f)) for f in formats] or [raw.try_cast("timestamp")]
            value = src if dict(df.dtypes).get(str(spec.get("source", name))) == "timestamp" else F.coalesce(*tries)
        elif kind == "string":
            value = src.cast("string")
        else:
            value = src.try_cast(kind)
        typed.append(value.alias(name))
        expected = F.lit(True) if spec.get("required") else src.isNotNull()
        failed.append(F.when(expected & value.isNull(), F.lit(name)))
    others = [c for c in df.columns if c not in mapping]
    return df.select(*others, *typed, F.array_compact(F.array(*failed)).alias("errors"))


def filter_matches(df: DataFrame, column: str, regex: str) -> DataFrame:
    """Rows whose ``column`` matches ``regex`` as a whole (``rlike`` alone matches substrings)."""
    return df.where(F.coalesce(F.col(column).rlike(f"\\A(?:{regex})\\z"), F.lit(False)))
