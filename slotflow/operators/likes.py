"""Likes: ragged ``uid,item[,item...]`` rows into user-item pairs and item popularity.

Popular items are liked everywhere, so item keys are heavily skewed; every
count here is a two-phase aggregation (partial counts per task, then a
shuffle of one row per item and task), never a collection of a hot group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotflow.functions.text import null_if_empty, split_fields


def _fields(rows: DataFrame) -> DataFrame:
    fields = F.transform(split_fields("line", ","), lambda x: null_if_empty(x))
    return rows.select("row_id", fields.alias("_f"), split_fields("line", ",").alias("_raw"))


def like_pairs(rows: DataFrame) -> DataFrame:
    """One (row_id, uid, item) per distinct non-null item of a row (fields 2 onward)."""
    f = F.col("_f")
    items = F.array_distinct(F.filter(F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0))), lambda x: x.isNotNull()))
    return (_fields(rows).select("row_id", F.get(f, 0).alias("uid"), F.explode(items).alias("item")))


def like_pairs_compat(rows: DataFrame) -> DataFrame:
    """Pairs in the legacy layout: (uid, field 2) for every row, plus for wide rows
    one pair per distinct value of fields 2 onward (null included once).

    A row is wide when field 3 exists and is longer than one byte, so a wide
    row's first item appears twice; ``copy`` numbers equal pairs of a row.
    """
    f, raw = F.col("_f"), F.col("_raw")
    wide = F.coalesce(F.octet_length(F.get(raw, 2)) > 1, F.lit(False))
    first = F.get(f, 1)
    rest = F.array_distinct(F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(1))))
    pairs = F.concat(
        F.array(F.struct(first.alias("item"), F.lit(1).alias("copy"))),
        F.when(wide, F.transform(rest, lambda x: F.struct(
            x.alias("item"), F.when(x.eqNullSafe(first), F.lit(2)).otherwise(F.lit(1)).alias("copy"))))
        .otherwise(F.array().cast("array<struct<item:string,copy:int>>")))
    return _fields(rows).select("row_id", F.get(f, 0).alias("uid"), F.inline(pairs))


def like_counts(pairs: DataFrame) -> DataFrame:
    """Pairs with a non-null uid per non-null item, most liked first, then item (binary order)."""
    return (pairs.where(F.col("item").isNotNull()).groupBy("item")
            .agg(F.count("uid").alias("n")).orderBy(F.desc("n"), F.asc("item")))


def frequent_likes(counts: DataFrame, min_count: int = 50) -> DataFrame:
    return counts.where(F.col("n") >= min_count).orderBy(F.desc("n"), F.asc("item"))


def distinct_likers(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per item, with a relative error of about ``rsd``.

    The sketches start small and grow with what they hold, so an item with one like costs a few bytes.
    """
    size = max(4, min(21, math.ceil(2 * math.log2(1.04 / rsd))))
    return (pairs.where(F.col("uid").isNotNull() & F.col("item").isNotNull()).groupBy("item")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", size)).cast("double").alias("users_est")))


def similar_items(pairs: DataFrame, min_count: int = 50, top: int = 10, block: int = 1000) -> DataFrame:
    """For each item liked ``min_count`` times, the ``top`` items whose likers overlap most with its own.

    ``common`` is the number of shared likers and ``similarity`` their share of all who like either item; equal ones
    are ordered by ``other_item``.  Every pair of items that a user likes counts once.  The items of a user who likes
    more than ``block`` are dealt into blocks, and each two blocks meet in a group of their own, so
    no task sees more than two blocks of a user.
    """
    known = pairs.where(F.col("uid").isNotNull() & F.col("item").isNotNull()).select("uid", "item")
    popular = known.groupBy("item").agg(F.count(F.lit(1)).alias("likes")).where(F.col("likes") >= min_count).select("item")
    likes = known.join(popular, "item").distinct()
    heavy = likes.groupBy("uid").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = likes.join(heavy, "uid", "left").select("uid", "item", blocks.alias("blocks"),
                                                    F.pmod(F.xxhash64("item"), blocks).cast("int").alias("own"))
    one = dealt.select("uid", "item", F.col("own").alias("low"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"))
    other = dealt.select("uid", F.col("item").alias("other"), F.explode(F.sequence(F.lit(0), "own")).alias("low"),
                         F.col("own").alias("high"))
    met = one.join(other, ["uid", "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("item") < F.col("other")))
    shared = (met.select(F.least("item", "other").alias("a"), F.greatest("item", "other").alias("b"))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")))
    likers = likes.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    of = lambda name, n: likers.select(F.col("item").alias(name), F.col("n").alias(n))
    sized = shared.join(of("a", "n_a"), "a").join(of("b", "n_b"), "b")
    pair = lambda item, other: F.struct(F.col(item).alias("item"), F.col(other).alias("other_item"))
    both = sized.select("common", (F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("similarity"),
                        F.inline(F.array(pair("a", "b"), pair("b", "a"))))
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "other_item")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item", "rank", "other_item", "common", "similarity"))


def item_recommendations(pairs: DataFrame, similar: DataFrame, top: int = 10) -> DataFrame:
    """Up to ``top`` items for each user, from those similar (see :func:`similar_items`) to the items they like.

    ``score`` sums the similarities, rounded to nine decimals, and ``reasons`` counts them.  Items that the user
    likes already are left out; users without another item have no rows.
    """
    likes = pairs.where(F.col("uid").isNotNull() & F.col("item").isNotNull()).select("uid", "item").distinct()
    exact = F.col("similarity").cast("decimal(28,18)")  # a sum of these does not depend on their order
    offered = (likes.join(similar.select("item", "other_item", exact.alias("similarity")), "item")
               .groupBy("uid", F.col("other_item").alias("item"))
               .agg(F.round(F.sum("similarity"), 9).cast("double").alias("score"), F.count(F.lit(1)).alias("reasons")))
    order = Window.partitionBy("uid").orderBy(F.desc("score"), "item")
    return (offered.join(likes, ["uid", "item"], "left_anti").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top).select("uid", "rank", "item", "score", "reasons"))
