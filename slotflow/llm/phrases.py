"""Phrase collocation mining: fixed phrases of two or three words, per language.

Every word starts exactly one window: the word and the two words after it, padded at the
end of a piece of text.  Only these longest windows are counted.  The count of a shorter
phrase is the sum over all windows that start with it, so a ROLLUP over the window columns
gives the pairs, the words and the total of a language from the same counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotflow.llm.batches import slices, text_buffers
from slotflow.session import run_folder

WIDE = "decimal(15,0)"  # a count; its square times a million still fits 38 digits
SPREAD = 16
SLICE_BYTES = 8 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CUT = np.zeros(256, bool)   # ends a piece of text
_CUT[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _CUT.copy()         # stands between words
_APART[[0x20, 0x09]] = True


def _slice_windows(texts: pa.Array) -> pa.RecordBatch | None:
    """The windows of texts in one language, counted: one row for each first word and part of its second words.

    ``after`` has the second and third words, separated by a space and, between windows, by tabs; ``n`` their counts.
    """
    data, offsets = text_buffers(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_APART[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins
    edge[offsets] = True
    begins = inside[1:] & (~inside[:-1] | edge)
    ends = inside[:-1] & (~inside[1:] | edge)
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    if not len(starts):
        return None
    lengths = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(lengths), pa.py_buffer(data[inside[1:-1]])).dictionary_encode()
    known = pa.concat_arrays([pa.array([""]), words.dictionary])
    ids = words.indices.to_numpy().astype(np.int64) + 1
    pieces = np.cumsum(np.concatenate([[0], _CUT[data]]) + edge)[starts]
    following = []
    for k in (1, 2):
        there = np.zeros(len(ids), np.int64)
        there[:-k] = np.where(pieces[k:] == pieces[:-k], ids[k:], 0)
        following.append(there)
    _, at = text_buffers(known)
    sums = np.concatenate([[0], np.cumsum(text_buffers(known)[0], dtype=np.int64)])
    part = (sums[at[1:]] - sums[at[:-1]]) % SPREAD
    bits = int(len(known)).bit_length()
    if 3 * bits + 4 > 63:
        raise ValueError("a slice has too many different words")
    key, n = np.unique(((ids << 4 | part[following[0]]) << bits | following[0]) << bits | following[1], return_counts=True)
    mask = (1 << bits) - 1
    second, third, owner = key >> bits & mask, key & mask, key >> 2 * bits
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1, [len(key)]])
    pairs = pc.binary_join_element_wise(known.take(pa.array(second)), known.take(pa.array(third)), " ")
    lists = pa.array(cuts.astype(np.int32))
    first = owner[cuts[:-1]]
    return pa.RecordBatch.from_arrays(
        [known.take(pa.array(first >> 4)), pa.array((first & 15).astype(np.int32)),
         pc.binary_join(pa.ListArray.from_arrays(lists, pairs), "\t"), pa.ListArray.from_arrays(lists, pa.array(n.astype(np.int64)))],
        names=["first", "part", "after", "n"])


def window_counts(documents: DataFrame) -> DataFrame:
    """How often each window occurs: ``head``, ``after`` and ``n``.

    ``head`` has the first word, a number that follows from the second word and spreads a frequent first word over
    several tasks, and the language (null: ``und``), separated by tabs.  ``after`` has the second and the third word, either
    empty where the piece of text ends.  A-Z are lower-cased.  Windows are counted in slices of the texts before
    they are moved, packed by head.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            for lang in batch.column("lang").unique():
                found = _slice_windows(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                if found:
                    first, part, *packed = found.columns
                    head = pc.binary_join_element_wise(first, part.cast(pa.string()), lang, "\t")
                    yield pa.RecordBatch.from_arrays([head, *packed], names=["head", "after", "n"])

    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    packed = texts.mapInArrow(run, "head string, after string, n array<bigint>")
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (packed.repartition(partitions, "head")
            .select("head", F.inline(F.arrays_zip(F.split("after", "\t").alias("after"), "n")))
            .groupBy("head", "after").agg(F.sum("n").alias("n")))


def phrase_counts(documents: DataFrame, min_count: int) -> DataFrame:
    """Phrases that occur ``min_count`` times: ``lang``, ``words`` (their number), ``phrase`` and ``n``.

    The row with no words has the number of all words of the language.
    """
    second, third = (F.substring_index("after", " ", k) for k in (1, -1))
    nothing = F.lit(0).cast("bigint")
    row = lambda word, pair, triple: F.struct(word.alias("third"), pair.alias("n"), triple.alias("triple"))
    as_pair = row(F.lit(""), F.col("n"), nothing)
    frequent = (F.col("n") >= min_count) & (third != "")
    # A rare window only counts for its first two words from here on, and a rare pair for its first word.
    pairs = (window_counts(documents)
             .select("head", second.alias("second"), F.inline(F.when(frequent, F.array(as_pair, row(third, nothing, F.col("n"))))
                                                              .otherwise(F.array(as_pair))))
             .groupBy("head", "second", "third").agg(F.sum("n").alias("n"), F.sum("triple").alias("triple")))
    rare = (F.col("third") == "") & (F.col("n") < min_count)
    head = F.split("head", "\t", 3)
    windows = pairs.select(head[2].alias("lang"), head[0].alias("first"), F.when(rare, "").otherwise(F.col("second")).alias("second"),
                           "third", "n", "triple")
    level = F.grouping_id()  # 0: triples, 1: pairs, 3: words, 7: languages, 15: the whole corpus
    sums = windows.rollup("lang", "first", "second", "third").agg(
        F.sum("n").alias("n"), F.sum("triple").alias("triple"), level.alias("level"))
    words = F.when(F.col("level") == 0, 3).when(F.col("level") == 1, 2).when(F.col("level") == 3, 1).otherwise(0)
    last = F.when(words == 3, F.col("third")).when(words == 2, F.col("second")).otherwise("x")
    return (sums.select("lang", words.alias("words"), F.concat_ws(" ", "first", "second", "third").alias("phrase"),
                        F.when(words == 3, F.col("triple")).otherwise(F.col("n")).alias("n"), last.alias("last"))
            .where((F.col("lang").isNotNull()) & (F.col("last") != "") & ((F.col("words") == 0) | (F.col("n") >= min_count)))
            .drop("last"))


def _score(a: str, left: str, right: str) -> Column:
    exact = lambda c: f"cast({c} as {WIDE})"
    return F.expr(f"({exact(a)} * {exact(a)} * 1000000) div ({exact(left)} * {exact(right)})")


def collocations(documents: DataFrame, min_count: int = 10, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The strongest phrases of two or three words of each language.

    ``documents`` has ``lang`` and ``text``; null texts are empty, a null language is ``und``.  Repeated rows
    count in full.  A phrase that occurs ``a`` times is cut after each of its first words; the parts occur ``l`` and ``r``
    times, and the cut with the lowest ``a * a / (l * r)``, in millionths, is its ``score`` (of equal cuts, the first).
    A phrase is dropped if a longer one that holds it occurs at least ``covered_percent`` in a hundred times as
    often.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``;
    equal scores are ordered by ``a``, then by the bytes of the phrase.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "phrases")
    # The frequent phrases are few; they are written once because every part below looks some of them up.
    phrase_counts(documents, min_count).write.parquet(folder)
    counts = spark.read.parquet(folder)

    candidates = counts.where("words > 1").withColumn("word", F.split("phrase", " "))
    cuts = candidates.select("lang", "phrase", "words", F.col("n").alias("a"), "word", F.explode(
        F.when(F.col("words") == 2, F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(2)))).alias("k"))
    part = lambda start, length: F.array_join(F.slice("word", start, length), " ")
    cuts = cuts.withColumn("left", part(F.lit(1), F.col("k"))).withColumn("right", part(F.col("k") + 1, F.col("words") - F.col("k")))
    known = lambda phrase, n: counts.where("words in (1, 2)").select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    scored = (cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "words", "a")
              .agg(F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score"))

    longer = candidates.where("words = 3").select("lang", F.col("n").alias("longest"), F.explode(
        F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longest").alias("longest"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        (F.col("words") == 3) | F.col("longest").isNull() | (100 * F.col("longest") < covered_percent * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r",
                                              F.col("total").alias("n"), "score")
