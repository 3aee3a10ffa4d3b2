"""Removing passages that an earlier document already has.

Each document is also a row of blocks: the windows of seven words at every seventh
word.  Whatever thirteen words two documents share holds one whole block of the earlier
document, so the blocks are the index and every window of seven words of every document
is looked up in it.  Around the hits, on both sides, the match is extended to whole
thirteen-word windows, which are compared in turn; overlapping windows make up the
maximal repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.llm.batches import Words, covered, map_slices, without_bytes, words_of
from slotflow.llm.exchange import (PACKED, Found, answers, bucket_count, bucket_of, pack, target_count, target_of,
                                   with_answers)

RESULT = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def _short(codes: np.ndarray) -> np.ndarray:
    """31 bits of a code: enough to find candidates within a bucket."""
    return (codes & np.uint64(0x7FFFFFFF)).astype(np.uint32)


def _in_blocks(ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Windows that equal a block of an earlier document, and blocks that a later document holds."""
    if not len(codes):
        return np.zeros(0, bool)
    order = np.argsort(codes >> 1, kind="stable")
    ids_, block = ids[order], (codes[order] & 1).astype(bool)
    value = codes[order] >> 1
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    first = np.minimum.reduceat(np.where(block, ids_, np.iinfo(np.int64).max), starts)[group]
    last = np.maximum.reduceat(ids_, starts)[group]
    out = np.zeros(len(codes), bool)
    out[order] = (first < ids_) | (block & (last > ids_))
    return out


def _in_earlier(ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Codes that a document with a smaller id also has."""
    if not len(codes):
        return np.zeros(0, bool)
    order = np.lexsort((ids, codes))
    value, own = codes[order], ids[order]
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    out = np.zeros(len(codes), bool)
    out[order] = own > own[np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def remove_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word inside a ``window`` of words that also starts in a document with a smaller id.

    Words are runs without spaces and the controls 0x09 to 0x0D.  Returns for each row of
    ``documents`` (``doc_id``, ``text``) the number of words and of removed words, and the
    ``text`` that is left: removed words go with the space after them, all else stays as it was.
    A null text has no words and stays null.  Rows without an id lose nothing and take nothing
    from others; rows with equal ids are one document.
    """
    block = (window + 1) // 2
    buckets = bucket_count(documents.sparkSession)
    targets = target_count(buckets)
    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").withColumn(
        "target", target_of("doc_id", targets))

    def windows(batch: pa.RecordBatch, size: int) -> tuple[Words, np.ndarray, np.ndarray]:
        words = words_of(batch.column("text"))
        codes, at = words.window_codes(words.codes(), size)
        return words, codes, at

    def probe(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, codes, at = windows(batch, block)
        doc = words.doc[at]
        aligned = (at - words.first[doc]) % block == 0
        return pack(batch.column("doc_id").to_numpy()[doc], bucket_of(codes, buckets),
                    _short(codes) << np.uint32(1) | aligned.astype(np.uint32))

    def extend(batch: pa.RecordBatch, found: Found) -> pa.RecordBatch:
        words, codes, at = windows(batch, block)
        ids = batch.column("doc_id")
        hit = at[found.has(ids, words.doc[at], bucket_of(codes, buckets), _short(codes))]
        codes, at = words.window_codes(words.codes(), window)
        before = window - block
        near = covered(np.maximum(hit - before, 0), hit - np.maximum(hit - before, 0) + 1, len(words.starts) + 1)
        codes, at = codes[near[at]], at[near[at]]
        return pack(ids.fill_null(0).to_numpy()[words.doc[at]], bucket_of(codes, buckets), codes)

    def cut(batch: pa.RecordBatch, found: Found) -> pa.RecordBatch:
        words, codes, at = windows(batch, window)
        hit = at[found.has(batch.column("doc_id"), words.doc[at], bucket_of(codes, buckets), codes)]
        gone = covered(hit, np.full(len(hit), window), len(words.starts) + window)[:len(words.starts)]
        after = np.minimum(np.append(words.starts[1:], len(words.data)), words.offsets[1:][words.doc])
        cuts = covered(words.starts[gone], (after - words.starts)[gone], len(words.data))
        removed = np.bincount(words.doc[gone], minlength=batch.num_rows)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts, pa.int64()),
                                           pa.array(removed, pa.int64()),
                                           without_bytes(batch.column("text"), cuts, pa.string())],
                                          names=["doc_id", "n_words", "n_removed", "text"])

    named = source.where(F.col("doc_id").isNotNull())
    near = answers(map_slices(named, probe, PACKED), np.uint32, _in_blocks, targets, lambda codes: codes >> 1)
    # Both steps group the same columns of the documents by target, so Spark moves the texts once.
    regions = with_answers(source, near, lambda back: Found(back, np.uint32), PACKED, extend)
    return with_answers(source, answers(regions, np.uint64, _in_earlier, targets), lambda back: Found(back, np.uint64),
                        RESULT, cut)
