"""Search-index documents: repeatable ids, JSON bodies and bulk request lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.functions.text import iso_utc_micros

JSON_OPTIONS = {"ignoreNullFields": "false"}


def doc_id(*cols: Column) -> Column:
    """A repeatable document id: SHA-256 of the JSON text of the given values."""
    return F.sha2(F.to_json(F.struct(*cols), JSON_OPTIONS), 256)


def merge_json_objects(first: Column, second: Column) -> Column:
    """Concatenate two JSON object texts into one object (keys of both, in order)."""
    inner_first = first.substr(F.lit(2), F.length(first) - 2)
    inner_second = second.substr(F.lit(2), F.length(second) - 2)
    return F.when(F.length(inner_first) == 0, second).when(F.length(inner_second) == 0, first).otherwise(
        F.concat(F.lit("{"), inner_first, F.lit(","), inner_second, F.lit("}")))


def spin_documents(distinct: DataFrame, index_prefix: str = "spins-") -> DataFrame:
    """One document per distinct spin: index, repeatable doc_id and JSON body.

    The body holds reel1..reelN, the credits, the outcome and '@timestamp'
    (ISO-8601 UTC or null).
    """
    symbols = F.col("symbols")
    reel_keys = F.transform(symbols, lambda s, i: F.concat(F.lit("reel"), (i + 1).cast("string")))
    reels_json = F.to_json(F.map_from_arrays(reel_keys, symbols))
    ts_text = iso_utc_micros("ts")
    rest_json = F.to_json(F.struct(
        F.col("credits_total"), F.col("credits_wagered"), F.col("credits_won"), F.col("outcome"),
        ts_text.alias("@timestamp")), JSON_OPTIONS)
    return distinct.select(
        F.concat(F.lit(index_prefix), F.col("dataset")).alias("index"),
        doc_id(F.col("dataset"), symbols, F.col("credits_total"), F.col("credits_wagered"),
               F.col("credits_won"), F.col("outcome"), ts_text.alias("ts")).alias("doc_id"),
        merge_json_objects(reels_json, rest_json).alias("body"),
    )


def rows_as_documents(df: DataFrame, index: Column, id_cols: list[str], body_cols: list[str],
                      rename: dict[str, str] | None = None) -> DataFrame:
    """Documents with a templated index, an id from ``id_cols`` and a JSON body of ``body_cols``.

    ``rename`` maps column names to body field names (e.g. ``{"date": "@timestamp"}``);
    timestamps are written as ISO-8601 UTC text.
    """
    rename = rename or {}
    body = []
    for name in body_cols:
        dtype = dict(df.dtypes)[name]
        value = iso_utc_micros(name) if dtype == "timestamp" else F.col(name)
        body.append(value.alias(rename.get(name, name)))
    return df.select(index.alias("index"), doc_id(*[F.col(c) for c in id_cols]).alias("doc_id"),
                     *[F.col(c) for c in id_cols if c not in ("index", "doc_id")],
                     F.to_json(F.struct(*body), JSON_OPTIONS).alias("body"))


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Two lines per document: the bulk action line (seq 1) and the body (seq 2)."""
    action = F.to_json(F.struct(F.struct(F.col("index").alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return docs.select("doc_id", F.inline(F.array(
        F.struct(F.lit(1).alias("seq"), action.alias("line")),
        F.struct(F.lit(2).alias("seq"), F.col("body").alias("line")))))
