"""Jobs over likes, word lists, titles and cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.operators import cars as CA
from slotflow.operators import heavy_hitters as HH
from slotflow.operators import likes as L
from slotflow.operators import text as T
from slotflow.sources.tables import read_table


def like_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One user-item pair per distinct item liked on a row."""
    return L.like_pairs(read_table(spark, data_dir, "like_rows"))


def like_pairs_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like pairs in the legacy layout, first item of wide rows counted twice."""
    return L.like_pairs_compat(read_table(spark, data_dir, "like_rows"))


def like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items by popularity: pairs with a user per item."""
    return L.like_counts(like_pairs(spark, data_dir))


def like_counts_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item popularity from the legacy pairs, double count included."""
    return L.like_counts(like_pairs_compat(spark, data_dir))


def frequent_likes(spark: SparkSession, data_dir: str, min_count: int = 50) -> DataFrame:
    """Items liked at least ``min_count`` times."""
    return L.frequent_likes(like_counts(spark, data_dir), min_count)


def similar_items(spark: SparkSession, data_dir: str, min_count: int = 50, top: int = 10) -> DataFrame:
    """For each frequently liked item, the ``top`` items whose likers overlap most with its own."""
    return L.similar_items(like_pairs(spark, data_dir), min_count, top)


def item_recommendations(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Up to ``top`` new items for each user, from those most similar to the items they like."""
    return L.item_recommendations(like_pairs(spark, data_dir), similar_items(spark, data_dir), top)


def approx_like_counts(spark: SparkSession, data_dir: str, support: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Most liked items with counts over-estimated by at most ``eps`` of all pairs, in one pass."""
    pairs = like_pairs(spark, data_dir).where(F.col("uid").isNotNull())
    return HH.frequent_items(pairs, support, eps)


def approx_distinct_likers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per item."""
    return L.distinct_likers(like_pairs(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words."""
    return T.top_words(read_table(spark, data_dir, "word_freqs"), k).select("word", "freq", "rank")


def title_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word bigrams of lower-cased listing titles."""
    return T.title_ngrams(read_table(spark, data_dir, "titles"), 2).select("oid", "pos", "bigram")


def bigram_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each bigram among the title bigrams starting with each top word."""
    words = T.top_words(read_table(spark, data_dir, "word_freqs"), 100)
    return T.bigram_shares(T.title_ngrams(read_table(spark, data_dir, "titles"), 2), words)


def nearest_by_price(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` cars of the same cluster with the closest price, for each car."""
    return CA.nearest_by_price(read_table(spark, data_dir, "cars"), k)


def cluster_members(spark: SparkSession, data_dir: str, probes=(0, 1, 2)) -> DataFrame:
    """Every car in the cluster of each probe car."""
    return CA.cluster_members(read_table(spark, data_dir, "cars"), probes).select(
        "probe_id", "trim_id", "cluster", "msrp", "body_type")


def price_bands(spark: SparkSession, data_dir: str, cut: float = 50000.0) -> DataFrame:
    """Car prices split below and at-or-above ``cut``."""
    return CA.price_bands(read_table(spark, data_dir, "cars"), cut)


def car_price_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars grouped by normalized body type and geometric price band."""
    return CA.price_clusters(read_table(spark, data_dir, "cars"))
