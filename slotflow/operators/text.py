"""Word lists and title n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotflow.functions.text import strip_chars


def top_words(freqs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (ties by binary word order), ranked 1..k.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its own k
    best rows, so only k rows per task reach the final ranking.
    """
    best = freqs.orderBy(F.desc("freq"), F.asc("word")).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("freq"), F.asc("word"))).cast("int"))


def title_ngrams(titles: DataFrame, n: int = 2, id_col: str = "oid", text_col: str = "title") -> DataFrame:
    """Word n-grams of lower-cased titles split on runs of spaces and tabs.

    Output: id, pos (1-based position of the first word), bigram (words joined
    by one space), first (the first word).
    """
    words = F.split(strip_chars(F.lower(F.col(text_col)), " \t"), "[ \t]+")
    words = F.when(F.length(strip_chars(F.col(text_col), " \t")) > 0, words)
    count = F.size("_w") - (n - 1)
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))

    def gram(i):
        return F.array_join(F.slice(F.col("_w"), i, n), " ")

    return (titles.where(F.col(text_col).isNotNull()).select(F.col(id_col), words.alias("_w"))
            .where(F.col("_w").isNotNull())
            .select(id_col, F.explode(F.transform(starts, lambda i: F.struct(
                i.cast("int").alias("pos"), gram(i).alias("bigram"), F.get(F.col("_w"), i - 1).alias("first"))))
                .alias("_g"))
            .select(id_col, "_g.pos", "_g.bigram", "_g.first"))


def bigram_shares(bigrams: DataFrame, words: DataFrame) -> DataFrame:
    """For each word, each bigram starting with it: occurrences and percentage of the word's bigrams.

    ``words`` is a short list (a top-k), broadcast to the bigram scan.
    """
    counts = (bigrams.join(F.broadcast(words.select(F.col("word").alias("first"))), "first", "inner")
              .groupBy("first", "bigram").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("first").agg(F.sum("n").alias("_all"))
    share = F.lit(100.0) * F.col("n") / F.col("_all")
    return counts.join(totals, "first").select(F.col("first").alias("word"), "bigram", share.alias("pct"), F.col("n").cast("bigint"))
