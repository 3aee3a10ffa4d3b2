"""Removing long byte strings that occur more than once in a corpus.

A suffix array of a whole corpus does not fit into a task, and need not: equal strings
of 400 bytes also agree on their anchor, the smallest hash of the 256-byte strings
inside them.  Strings whose anchor occurs once are unique.  The others are brought
together by anchor, and one suffix array for each bucket of anchors tells which of
them are repeated.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.llm.batches import BASE, BYTE_CODES, covered, map_slices, mix, powers_of, text_buffers, without_bytes
from slotflow.llm.exchange import (PACKED, Found, answers, bucket_count, bucket_of, pack, target_count, target_of,
                                   with_answers)
from slotflow.llm.suffixes import repeated_starts

RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


@dataclass
class Runs:
    """Runs of consecutive places whose strings have the same anchor."""

    doc: np.ndarray
    start: np.ndarray    # first place, in the bytes of the slice
    places: np.ndarray
    anchor: np.ndarray
    inside: np.ndarray   # whether the anchor has more than one place in the run's own bytes; empty unless asked for


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, inner: int, inside: bool = False) -> Runs:
    """Cut the places at which ``length`` bytes of one text start into runs by anchor."""
    n, sizes = len(data), np.diff(offsets)
    count = n - length + 1
    fits = np.maximum(sizes - length + 1, 0)
    if not fits.any():
        return Runs(*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64), np.zeros(0, bool))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers_of(BASE, n))])
    inner_codes = low = mix((sums[inner:] - sums[:-inner]) * powers_of(_INVERSE, n - inner + 1))
    width, wanted = 1, length - inner + 1
    while width * 2 <= wanted:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if wanted > width:
        low = np.minimum(low[:len(low) - (wanted - width)], low[wanted - width:])
    # Whether a string of full length starts at a place; the last places of each text keep the runs of texts apart.
    whole = np.repeat(np.tile([True, False], len(sizes)), np.column_stack([fits, sizes - fits]).ravel())[:count]
    low = low[:count]
    new = np.ones(count, bool)
    new[1:] = (low[1:] != low[:-1]) | (whole[1:] != whole[:-1])
    new[offsets[:-1][offsets[:-1] < count]] = True
    starts = np.flatnonzero(new)
    places = np.diff(np.append(starts, count))
    kept = whole[starts]
    starts, places = starts[kept], places[kept]
    anchor, doc = low[starts], np.searchsorted(offsets, starts, side="right") - 1
    if not inside:
        return Runs(doc, starts, places, anchor, np.zeros(0, bool))
    views = np.lib.stride_tricks.sliding_window_view(inner_codes, wanted)
    first = starts + (views[starts] == anchor[:, None]).argmax(axis=1)
    end = starts + places - 1
    last = end + wanted - 1 - (views[end] == anchor[:, None])[:, ::-1].argmax(axis=1)
    return Runs(doc, starts, places, anchor, first != last)


def _twice(ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Codes that occur more than once, in any documents."""
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    out = np.zeros(len(codes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _short(codes: np.ndarray) -> np.ndarray:
    return (codes & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def remove_repeated_bytes(documents: DataFrame, length: int = 400, inner: int = 256) -> DataFrame:
    """Remove every byte inside a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 (null: empty), strings never cross documents, and an overlapping or
    second place in the same document counts.  Returns for each row of ``documents``
    (``doc_id``, ``text``) the number of bytes, of removed bytes and of removed runs, and the
    ``kept`` bytes (null for a null text), which can begin or end inside a character.  Every row
    counts as a text of its own, also where ids are null or repeated.  A longer ``inner`` string makes fewer false candidates and more anchors.
    """
    buckets = bucket_count(documents.sparkSession)
    targets = target_count(buckets)
    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                              F.xxhash64("doc_id", "text").alias("row")).withColumn("target", target_of("row", targets))

    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs = anchored_runs(*text_buffers(batch.column("text")), length, inner, inside=True)
        doc, anchor = (np.repeat(x, 1 + runs.inside) for x in (runs.doc, runs.anchor))
        return pack(batch.column("row").to_numpy()[doc], bucket_of(anchor, buckets), _short(anchor))

    def candidates(batch: pa.RecordBatch, found: Found) -> pa.RecordBatch:
        data, offsets = text_buffers(batch.column("text"))
        runs = anchored_runs(data, offsets, length, inner)
        bucket = bucket_of(runs.anchor, buckets)
        kept = found.has(batch.column("row"), runs.doc, bucket, _short(runs.anchor))
        doc, start = runs.doc[kept], runs.start[kept]
        raw = data.tobytes()
        strings = [raw[a:a + n + length - 1] for a, n in zip(start.tolist(), runs.places[kept].tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(batch.column("row").to_numpy()[doc]), pa.array(start - offsets[doc], pa.int64()),
             pa.array(bucket[kept], pa.int32()), pa.array(runs.anchor[kept].view(np.int64)),
             pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in strings], pa.binary()),
             pa.array(strings, pa.binary())], names=["id", "at", "bucket", "anchor", "digest", "string"])

    def compare(table: pa.Table) -> pa.Table:
        # Where all strings of an anchor are copies of one, there is nothing to tell apart.
        _, group, count = np.unique(table.column("anchor").to_numpy(), return_inverse=True, return_counts=True)
        copied = table.column("n").to_numpy() > 1
        alike = (count[group] == 1) & copied
        sizes = pa.compute.binary_length(table.column("string")).to_numpy()
        table, copied, same = table.filter(pa.array(~alike)), copied[~alike], table.column("digest").filter(pa.array(alike))
        text = np.frombuffer(b"".join(table.column("string").to_pylist()), np.uint8)
        ends = np.cumsum(sizes[~alike])
        starts = ends - sizes[~alike]
        usable = np.repeat(ends, ends - starts) - np.arange(len(text)) >= length
        found = repeated_starts(text, usable, length) | (usable & np.repeat(copied, ends - starts))
        edge = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        own = np.searchsorted(ends, first, side="right")
        whole = sizes[alike] - length + 1
        return pa.table({"digest": pa.chunked_array([*table.column("digest").take(pa.array(own)).chunks, *same.chunks], pa.binary()),
                         "first": pa.array(np.concatenate([first - starts[own], np.zeros(len(whole), np.int64)]), pa.int64()),
                         "places": pa.array(np.concatenate([last - first, whole]), pa.int64())})

    def by_id(back: pa.Table) -> list[np.ndarray]:
        columns = [back.column(c).to_numpy() for c in ("id", "start", "size")]
        return [c[np.argsort(columns[0], kind="stable")] for c in columns]

    def cut(batch: pa.RecordBatch, spans: list[np.ndarray]) -> pa.RecordBatch:
        data, offsets = text_buffers(batch.column("text"))
        ids, start, size = spans
        own = batch.column("row").to_numpy()
        first = np.searchsorted(ids, own)
        many = np.searchsorted(ids, own, side="right") - first
        at = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        gone = covered(start[at] + np.repeat(offsets[:-1], many), size[at], len(data))
        before = np.concatenate([[False], gone[:-1]])[:len(data)]
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (np.diff(offsets), total(gone), total(gone & ~before))],
             without_bytes(batch.column("text"), gone, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    shared = answers(map_slices(source, anchors, PACKED), np.uint32, _twice, targets)
    strings = with_answers(source, shared, lambda back: Found(back, np.uint32),
                           "id bigint, at bigint, bucket int, anchor bigint, digest binary, string binary", candidates)
    # Copies of a string are one string with a count before any of them are compared.
    distinct = strings.groupBy("digest").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("bucket", "anchor", "string")])
    found = distinct.groupBy("bucket").applyInArrow(compare, "digest binary, first bigint, places bigint")
    spans = (strings.select("id", "at", "digest").distinct().join(found, "digest")
             .select(target_of("id", targets).alias("bucket"), "id", (F.col("at") + F.col("first")).alias("start"),
                     (F.col("places") + length - 1).alias("size")))
    return with_answers(source, spans, by_id, RESULT, cut)
