"""Priced items in clusters: nearest prices, cluster members, price bands and price clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotflow.session import state_root


def _level_positions(levels: DataFrame) -> DataFrame:
    """Give every price level a global position in (group, price) order.

    Levels are range-partitioned and sorted, written once to the shared
    checkpoint folder (so positions are stable if tasks are retried), and
    numbered by per-partition offsets: a hot group spreads over as many range
    partitions as its size needs instead of sitting in one task.
    """
    spark = levels.sparkSession
    state_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (levels.repartitionByRange(parts, "_g", "_p").sortWithinPartitions("_g", "_p")
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    # One row per partition: bounded by the partition count.
    return (ordered.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
            .select("_g", "_p", "_ids", (F.col("_off") + F.col("_mid") - F.col("_first")).alias("_gi")))


def nearest_by_price(items: DataFrame, k: int = 5, id_col: str = "trim_id", group_col: str = "cluster",
                     price_col: str = "msrp") -> DataFrame:
    """For each item, the ``k`` other items of its group with the closest price.

    Ranked by absolute difference, then other id.  No quadratic join and no
    task holding a whole group: items collapse into price levels (distinct
    prices keeping their k+1 smallest ids, a per-group top-k that runs before
    the shuffle); each level gets a global position in price order; the k
    levels on either side are fetched by equi-joins on that unique position;
    each level keeps its k+1 best candidates and each item drops itself.
    Work per item is O(k^2) whatever the group size; equal prices are exact
    because candidates within a level are ordered by id.
    """
    priced = items.where(F.col(price_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(group_col).alias("_g"), F.col(price_col).cast("double").alias("_p"))
    ranked = priced.withColumn("_rn", F.row_number().over(Window.partitionBy("_g", "_p").orderBy("_id")))
    levels = (ranked.where(F.col("_rn") <= k + 1).groupBy("_g", "_p")
              .agg(F.sort_array(F.collect_list("_id")).alias("_ids")))
    pos = _level_positions(levels)
    wanted = pos.select("_g", "_p", F.explode(F.sequence(F.col("_gi") - k, F.col("_gi") + k)).alias("_t"))
    near = pos.select(F.col("_gi").alias("_t"), F.col("_g").alias("_g2"), F.col("_p").alias("_p2"), "_ids")
    cands = (wanted.join(near, "_t").where(F.col("_g") == F.col("_g2"))
             .select("_g", "_p", F.abs(F.col("_p2") - F.col("_p")).alias("diff"),
                     F.explode("_ids").alias("other_id")))
    per_level = Window.partitionBy("_g", "_p").orderBy("diff", "other_id")
    best = (cands.withColumn("_r", F.row_number().over(per_level)).where(F.col("_r") <= k + 1)
            .groupBy("_g", "_p").agg(F.sort_array(F.collect_list(F.struct("diff", "other_id"))).alias("_best")))
    joined = priced.join(best, ["_g", "_p"], "inner")
    mine = F.slice(F.filter("_best", lambda c: c["other_id"] != F.col("_id")), 1, k)
    return (joined.select("_id", F.posexplode(mine).alias("_pos", "_c"))
            .select(F.col("_id").alias(id_col), (F.col("_pos") + 1).cast("int").alias("rank"),
                    F.col("_c.other_id").alias("other_id"), F.col("_c.diff").alias("diff")))


def cluster_members(items: DataFrame, probe_ids: Sequence[int], id_col: str = "trim_id",
                    group_col: str = "cluster") -> DataFrame:
    """Every item in the group of each probe (the probe included); absent probes give nothing."""
    spark = items.sparkSession
    probes = spark.createDataFrame([(int(p),) for p in probe_ids], "probe_id long")
    probe_groups = (items.select(F.col(id_col).alias("probe_id"), F.col(group_col).alias("_g"))
                    .join(F.broadcast(probes), "probe_id", "inner"))
    probe_groups = probe_groups.withColumnRenamed("_g", group_col)
    return (items.join(probe_groups, group_col, "inner")
            .select("probe_id", *items.columns))


def price_bands(items: DataFrame, cut: float = 50000.0, price_col: str = "msrp",
                keep: Sequence[str] = ("trim_id", "msrp")) -> DataFrame:
    """'low' below ``cut``, 'high' at or above it, null without a price."""
    p = F.col(price_col)
    return items.select(*keep, F.when(p < cut, F.lit("low")).when(p >= cut, F.lit("high")).alias("band"))


def normalize_body_type(c) -> "F.Column":
    """Lower-cased body type with runs of white space collapsed; 'unknown' when missing."""
    text = F.regexp_replace(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), r"\s+", " ")
    return F.when(F.coalesce(F.length(text), F.lit(0)) > 0, text).otherwise(F.lit("unknown"))


def price_clusters(items: DataFrame, ratio: float = 1.2, id_col: str = "trim_id",
                   price_col: str = "msrp", body_col: str = "body_type") -> DataFrame:
    """Cluster items by normalized body type and a geometric price band of width ``ratio``.

    Band b covers [ratio^b, ratio^(b+1)); items without a positive price form
    the band null of their body type.  The cluster id is a stable 64-bit hash
    of (body type, band); ``members`` is the cluster size.
    """
    body = normalize_body_type(F.col(body_col))
    p = F.col(price_col)
    near = F.floor(F.log(float(ratio), p)).cast("int")
    # The logarithm of a price on an edge can fall just beside it; the edges decide.
    band = F.when(p > 0, F.when(p < F.pow(F.lit(ratio), near), near - 1)
                  .when(p >= F.pow(F.lit(ratio), near + 1), near + 1).otherwise(near)).cast("int")
    tagged = items.select(F.col(id_col), p.alias(price_col), body.alias("body_type_norm"), band.alias("price_band"))
    tagged = tagged.withColumn("price_cluster", F.xxhash64("body_type_norm", "price_band"))
    sizes = tagged.groupBy("price_cluster").agg(F.count(F.lit(1)).alias("members"))
    return (tagged.join(sizes, "price_cluster", "inner")
            .select(id_col, price_col, "body_type_norm", "price_band",
                    F.pow(F.lit(ratio), F.col("price_band")).alias("band_low"),
                    F.pow(F.lit(ratio), F.col("price_band") + 1).alias("band_high"),
                    "price_cluster", "members"))
