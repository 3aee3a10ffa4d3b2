"""Running functions over Arrow batches of texts, and vectorised word codes.

Every operator that reads whole texts works on slices of a few megabytes, so a
task's memory follows the slice (or one text, when a text is longer), never the
partition.  Words, lines and their codes are found for a whole slice at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

# Odd multiplier of the polynomial codes, and a fixed random value per byte.
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about ``limit`` bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType,
               column: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to slices of ``df`` (see :func:`slices`); ``None`` results are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, column, limit):
            out = function(piece)
            if out is not None and out.num_rows:
                yield out

    return df.mapInArrow(run, schema)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string or binary array; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32,
                            count=len(texts) + 1, offset=texts.offset * (8 if wide else 4)).astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def without_bytes(texts: pa.Array, gone: np.ndarray, kind: pa.DataType) -> pa.Array:
    """What is left of every text without the bytes marked in ``gone``, as ``kind`` (string or binary); null stays null."""
    data, offsets = text_buffers(texts)
    ends = offsets - np.concatenate([[0], np.cumsum(gone)])[offsets]
    left = pa.Array.from_buffers(kind, len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[~gone])])
    return pa.compute.if_else(texts.is_valid(), left, pa.scalar(None, kind)) if texts.null_count else left


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes over the whole range (a bijection)."""
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    codes = codes ^ (codes >> np.uint64(32))
    codes = codes * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(32))


def powers_of(base: np.uint64, count: int) -> np.ndarray:
    """The first powers of an odd number, modulo 2**64."""
    out = np.full(max(count, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def run_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit codes of the byte runs ``[starts, ends)``, which are ordered and disjoint and not empty."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    total = int(lengths.sum())
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(total) - np.repeat(firsts, lengths)
    terms = BYTE_CODES[data[place + np.repeat(starts, lengths)]] * powers_of(BASE, int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, firsts))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of a slice of texts: maximal runs without space or the controls 0x09 to 0x0D."""

    data: np.ndarray      # UTF-8 bytes of all texts
    offsets: np.ndarray   # first byte of each text, and the end of the last
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # end of each word
    doc: np.ndarray       # index of the text that holds the word
    first: np.ndarray     # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def codes(self) -> np.ndarray:
        return run_codes(self.data, self.starts, self.ends)

    def window_codes(self, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of ``size`` consecutive words of one text, and the index of each window's first word."""
        if len(codes) < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.doc[:len(codes) - size + 1] == self.doc[size - 1:])
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total = total * BASE + codes[at + k]
        return mix(total), at


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of every text; ``lower`` replaces A-Z by a-z first."""
    data, offsets = text_buffers(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(starts, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, starts, ends, doc, first)


def covered(starts: np.ndarray, lengths: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in any of the runs of ``lengths`` from ``starts``."""
    edge = np.zeros(total + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + lengths, -1)
    return np.cumsum(edge[:-1]) > 0
