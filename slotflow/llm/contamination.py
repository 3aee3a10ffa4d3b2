"""Benchmark passages in documents, by a prefix-filtered set join in SQL functions.

Every item is cut into windows of consecutive words.  A document can only hold a
window if it holds the window's rarest word, so that one word is the window's prefix:
documents are joined on it alone.  The place of the prefix word fixes where the window
would have to lie; windows that would not fit into the document are dropped, and the
others are compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.session import run_folder

# Everything in ASCII that is neither a digit nor a lower-case letter separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """Words of a text after A-Z became a-z; null has none."""
    text = F.coalesce(F.col(text), F.lit(""))
    ascii_lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(ascii_lower, BETWEEN_WORDS), "")


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where it is used inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """``item_id`` and every ``window`` of ``size`` words of it; a shorter item with words is one window."""
    def windows(words: Column) -> Column:
        last = F.greatest(F.size(words) - size, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(words, k + 1, F.lit(size)))

    return (items.select(F.col("item_id").cast("string").alias("item_id"),
                         F.explode(once(words_of("text"), windows)).alias("window"))
            .where(F.size("window") > 0).distinct())


def benchmark_overlap(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document (``doc_id``, ``text``) consists of benchmark windows.

    Returns for each input row ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    window of an item), ``items`` (the sorted ids of those items) and ``contaminated``.
    Null texts have no words; items with a null id or without words match nothing.
    """
    spark = documents.sparkSession
    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    owned = item_windows(items.where(F.col("item_id").isNotNull()), size)
    rarity = source.select(F.explode(words_of("text")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))

    # The rarest word of each window; a window with a word that no document has is dropped.
    placed = owned.select("window").distinct().select("window", F.posexplode("window").alias("offset", "word"))
    prefixes = (placed.join(rarity, "word", "left").groupBy("window")
                .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word")).alias("rarest"))
                .where("rarest.n > 0")
                .select(F.xxhash64("rarest.word").alias("key"), "rarest.offset", "window"))
    folder = run_folder(spark, "benchmark-prefixes")
    prefixes.write.parquet(folder)  # its size is then known when the join with the documents is planned
    prefixes = spark.read.parquet(folder)

    words = source.select("doc_id", words_of("text").alias("words")).select(
        "doc_id", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word"))
    probes = (words.select("doc_id", "n_words", "place", F.xxhash64("word").alias("key"))
              .join(prefixes.select("key").distinct(), "key", "left_semi"))
    start = F.col("place") - F.col("offset")
    fits = (start >= 0) & (start + F.size("window") <= F.col("n_words"))
    candidates = (probes.join(prefixes, "key").where(fits).select("doc_id", start.alias("start"), "window")
                  .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "window"))).alias("candidates")))

    def verified(found: Column) -> Column:
        same = lambda c: F.slice(found["words"], c["start"] + 1, F.size(c["window"])) == c["window"]
        return F.struct(F.size(found["words"]).cast("bigint").alias("n_words"),
                        F.filter(found["candidates"], same).alias("hits"))

    ids = candidates.select(F.col("doc_id").alias("id"), "candidates")
    checked = (source.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left")
               .select("doc_id", once(F.struct(words_of("text").alias("words"),
                                               F.coalesce("candidates", F.array()).alias("candidates")), verified).alias("v"))
               .select("doc_id", "v.n_words", "v.hits"))
    return _with_items(checked, owned)


def _with_items(checked: DataFrame, owned: DataFrame) -> DataFrame:
    """Count the words that the hits cover, and name the items behind them."""
    def cover(done: Column, hit: Column) -> Column:
        end = hit["start"] + F.size(hit["window"])
        return F.struct(F.greatest(done["end"], end).alias("end"),
                        (done["n"] + F.greatest(end - F.greatest(done["end"], hit["start"]), F.lit(0))).alias("n"))

    n_hit = F.aggregate("hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), cover)["n"].cast("bigint")
    # The windows of a document stand for its set of items, which copies of a document share.
    counted = checked.select("doc_id", "n_words", n_hit.alias("n_hit"),
                             F.array_sort(F.array_distinct(F.transform("hits", lambda h: F.xxhash64(h["window"])))).alias("set"))
    # Written, because both sides of the last join read it and the texts should be split once.
    folder = run_folder(checked.sparkSession, "benchmark-hits")
    counted.write.parquet(folder)
    counted = checked.sparkSession.read.parquet(folder)
    named = (counted.where("n_hit > 0").select("set").distinct().select("set", F.explode("set").alias("key"))
             .join(owned.select(F.xxhash64("window").alias("key"), "item_id"), "key")
             .groupBy("set").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (counted.join(named, "set", "left")
            .select("doc_id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def overlap_digest(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Overlap of every document with the benchmark, the items as a count and a digest."""
    return benchmark_overlap(documents, items, size).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
