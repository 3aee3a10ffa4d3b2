"""Packing tokens into fixed windows with a controlled mixture of sources.

Documents are dealt into parts by a hash of their id.  In a part, each source is a
queue of tokens, and windows are filled by deficit round-robin: the source that is
furthest behind its target share is served next, a quantum at a time.  What a source
is owed at the end of a window is carried into the next one, and what it is owed at
the end of a part into the next part, from the byte counts of the parts before.
"""

from __future__ import annotations

import base64
import functools
import heapq
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How the vocabulary's byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A text that the vocabulary has as one token, numbered after all others.
END_OF_TEXT = "<|endoftext|>"
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, source string")


class Encoder:
    """Token ids of texts, remembered by word.

    The vocabulary's pattern always starts a new token at a single space between two
    other characters, so a text is encoded piece by piece at those places.
    """

    def __init__(self, path: str, most: int = 250_000):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._model = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                        special_tokens={END_OF_TEXT: max(ranks.values()) + 1})
        self._most = most
        self._known: dict[str, bytes] = {}  # ids of pieces that follow a space

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", self._model.encode(text, allowed_special="all") if END_OF_TEXT in text
                      else self._model.encode_ordinary(text)).tobytes() for text in texts]

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [SINGLE_SPACE.split(text) if "  " in text else text.split(" ") for text in texts]
        firsts = self._encode([pieces.pop(0) for pieces in split])
        new = list(set().union(*split).difference(self._known))
        if len(self._known) + len(new) > self._most:
            self._known.clear()
            new = list(set().union(*split))
        self._known.update(zip(new, self._encode([" " + piece for piece in new])))
        return [first + b"".join(map(self._known.__getitem__, pieces)) for first, pieces in zip(firsts, split)]


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(path)


def deal(lengths: list[int], shares: list[float], owed: list[float], window: int, quantum: int) -> np.ndarray:
    """Serve queues of ``lengths`` tokens into windows until all are empty.

    A queue's place in the order is the moment at which its share of all tokens served
    covers what it has had; ``owed`` is what each queue is behind at the start.
    Returns rows of queue, place in the queue, length, window and offset.
    """
    order = [(-owed[q] / shares[q], q) for q, n in enumerate(lengths) if n]
    heapq.heapify(order)
    served, turns = [0] * len(lengths), []
    at = 0
    while order:
        due, q = order[0]
        take = min(quantum, lengths[q] - served[q], window - at % window)
        if turns and turns[-1][0] == q and at % window:
            turns[-1][2] += take
        else:
            turns.append([q, served[q], take, at // window, at % window])
        at += take
        served[q] += take
        if served[q] < lengths[q]:
            heapq.heapreplace(order, (due + take / shares[q], q))
        else:
            heapq.heappop(order)
    return np.array(turns, np.int64).reshape(-1, 5)


def _pack(tokenizer: str, window: int, quantum: int):
    def run(docs: pa.Table, debts: pa.Table) -> pa.Table:
        docs = docs.take(pa.compute.sort_indices(docs, [("source", "ascending"), ("doc_id", "ascending")]))
        encode, end, texts, parts = encoder(tokenizer).ids, bytes(4), docs.column("text"), []
        for k in range(0, len(texts), 500):
            parts += [ids + end for ids in encode([text or "" for text in texts[k:k + 500].to_pylist()])]
        sizes = np.array([len(p) // 4 for p in parts], np.int64)
        doc_at = np.cumsum(sizes) - sizes
        sources = docs.column("source").to_pylist()
        new = [k for k in range(len(sources)) if not k or sources[k] != sources[k - 1]]
        queue_at = doc_at[new]
        lengths = np.diff(np.append(queue_at, sizes.sum()))
        known = {r["source"]: r for r in debts.to_pylist()}
        rows = [known[sources[k]] for k in new]
        per_byte = sizes.sum() / max(1, sum(r["bytes"] for r in rows))
        turns = deal(lengths.tolist(), [r["share"] for r in rows], [r["owed"] * per_byte for r in rows], window, quantum)
        place = queue_at[turns[:, 0]] + turns[:, 1]
        order = np.argsort(place)
        turns, place = turns[order], place[order]
        starts = np.union1d(place, doc_at)
        length = np.diff(np.append(starts, sizes.sum()))
        turn = np.searchsorted(place, starts, side="right") - 1
        doc = np.searchsorted(doc_at, starts, side="right") - 1
        # The pieces lie end to end, so they share one buffer.
        ends = pa.py_buffer((4 * np.append(starts, sizes.sum())).astype(np.int32))
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(b"".join(parts))])
        part = docs.column("part")[0].as_py()
        number = lambda column: pa.array(column, pa.int64())
        return pa.table({
            "doc_id": docs.column("doc_id").take(pa.array(doc)), "start": number(starts - doc_at[doc]),
            "length": number(length), "ids": pieces, "doc_tokens": number(sizes[doc]),
            "sequence_id": number(turns[turn, 3] + (part << 32)), "offset": number(turns[turn, 4] + starts - place[turn]),
            "source": docs.column("source").take(pa.array(doc))})

    return run


def pack(documents: DataFrame, tokenizer: str, window: int = 1024, quantum: int = 128,
         weights: dict[str, float] | None = None, part_bytes: int = 2 << 20) -> DataFrame:
    """Pack every token of ``documents`` (``doc_id``, ``text``, ``source``) into windows.

    ``tokenizer`` is the path of a byte-level BPE rank file that all executors can read.  A document is its ids
    and a closing id 0; a null text is the closing id alone.  The target share of a source is its share
    of the corpus, or its part of ``weights`` (sources without a weight share what the smallest one
    gets); a source that runs out leaves its room to the others.  Only the last window of a part can
    be short.  Returns one row for each piece: where it lies in its document and in its sequence, its
    ``ids`` as little-endian unsigned 32-bit numbers, the document's number of tokens and its source.
    The pieces of a sequence, joined by ``offset``, are its tokens.
    """
    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                              F.col("source").cast("string").alias("source"))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")
    total = source.agg(F.sum(size)).first()[0] or 0
    parts = total // part_bytes + 1
    dealt = source.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("bigint"))
    sizes = dealt.groupBy("part", "source").agg(F.sum(size).alias("bytes"))
    shares = sizes.groupBy(F.col("source").alias("name")).agg((F.sum("bytes") / F.lit(float(max(total, 1)))).alias("share"))
    if weights:
        least = min(weights.values())
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        shares = shares.withColumn("share", F.coalesce(F.try_element_at(named, F.coalesce("name", F.lit(""))), F.lit(least))
                                   / F.lit(float(sum(weights.values()))))
    earlier = lambda *by: Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.groupBy("part").agg(F.sum("bytes").alias("all")).select(
        "part", F.coalesce(F.sum("all").over(earlier(F.lit(0))), F.lit(0)).alias("before"))
    owed = F.col("share") * F.col("before") - F.coalesce(F.sum("bytes").over(earlier("source")), F.lit(0))
    debts = (sizes.join(before, "part").join(shares, F.col("source").eqNullSafe(F.col("name")))
             .select(F.col("part").alias("part"), F.col("source").alias("source"), "bytes", "share",
                     owed.cast("double").alias("owed")))
    return (dealt.groupBy("part").cogroup(debts.groupBy("part"))
            .applyInArrow(_pack(tokenizer, window, quantum), PIECES))
