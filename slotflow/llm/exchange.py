"""Moving very many small codes between documents and the tasks that compare them.

One row per code would cost several times its eight bytes.  Here a row holds all codes
of a slice of documents that fall into one bucket, as packed arrays.  The answers go
back in the same form, packed by groups of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.llm.batches import mix, slices

PACKED = "bucket int, docs binary, counts binary, codes binary"


def bucket_count(spark: SparkSession) -> int:
    """One bucket for each shuffle partition, the setting that follows the size of the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(codes: np.ndarray, buckets: int) -> np.ndarray:
    return ((codes >> np.uint64(33)) % np.uint64(buckets)).astype(np.int32)


def _blobs(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary values of the runs of ``values`` between consecutive ``cuts``."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [
        None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _cuts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins, and the end."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.append(np.flatnonzero(new), len(new))


def pack(ids: np.ndarray, bucket: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
    """Rows of :data:`PACKED` for parallel arrays of document ids, buckets and codes."""
    order = np.lexsort((ids, bucket))
    ids, bucket, codes = ids[order], bucket[order], codes[order]
    docs, rows = _cuts(bucket, ids), _cuts(bucket)
    own = np.searchsorted(docs[:-1], rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[rows[:-1]], pa.int32()), _blobs(ids[docs[:-1]], own),
         _blobs(np.diff(docs).astype(np.int32), own), _blobs(codes, rows)], names=["bucket", "docs", "counts", "codes"])


def answers(packed: DataFrame, kind: type, decide: Callable[[np.ndarray, np.ndarray], np.ndarray],
            targets: int, clean: Callable[[np.ndarray], np.ndarray] = lambda codes: codes) -> DataFrame:
    """Compare all codes of a bucket, and pack those that ``decide(ids, codes)`` marks by target.

    A target is a group of documents (see :func:`target_of`), so the number of rows does not
    follow the number of documents.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, codes = _unpacked(table, kind)
        marked = decide(ids, codes)
        ids, codes = ids[marked], clean(codes[marked])
        out = pack(ids, ((ids ^ (ids >> 20)) % targets).astype(np.int32), codes)
        origin = pa.array(np.full(out.num_rows, table.column("bucket")[0].as_py()), pa.int32())
        return pa.Table.from_arrays([origin, *out.columns], names=["origin", *out.schema.names])

    return packed.groupBy("bucket").applyInArrow(run, f"origin int, {PACKED}")


def target_of(key: str, targets: int) -> Column:
    """The target of a document whose id is in column ``key``; null ids share one."""
    id_ = F.coalesce(F.col(key), F.lit(0))
    return F.pmod(id_.bitwiseXOR(F.shiftright(id_, 20)), F.lit(targets)).cast("int")


def target_count(buckets: int) -> int:
    """A prime number of targets, so that ids with a common factor are spread as well."""
    return next(n for n in range(max(buckets, 2), 3 * buckets + 3) if all(n % k for k in range(2, int(n**.5) + 1)))


def _unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    join = lambda name, of: np.frombuffer(b"".join(table.column(name).to_pylist()), of)
    return np.repeat(join("docs", np.int64), join("counts", np.int32)), join("codes", kind)


def _keys(ids: np.ndarray, origin: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + mix(ids.astype(np.uint64) + mix(origin.astype(np.uint64))))


class Found:
    """The codes that were sent back to the documents of a target."""

    def __init__(self, table: pa.Table, kind: type):
        ids, codes = _unpacked(table, kind)
        sizes = [len(x) // np.dtype(kind).itemsize for x in table.column("codes").to_pylist()]
        self._keys = np.unique(_keys(ids, np.repeat(table.column("origin").to_numpy(), sizes), codes))

    def has(self, ids: pa.Array, doc: np.ndarray, bucket: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Which codes of a slice were sent back; ``doc`` is the place of each code's document in ``ids``."""
        if not len(self._keys) or not len(codes):
            return np.zeros(len(codes), bool)
        keys = _keys(ids.fill_null(0).to_numpy()[doc], bucket, codes)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return (self._keys[at] == keys) & ids.is_valid().to_numpy(zero_copy_only=False)[doc]


def with_answers(documents: DataFrame, answered: DataFrame, read: Callable[[pa.Table], Any], schema: str,
                 function: Callable[[pa.RecordBatch, Any], pa.RecordBatch | None]) -> DataFrame:
    """Apply ``function`` to slices of ``documents`` (with a column ``target``) and what was sent back to them.

    The rows of ``answered`` name their target in ``bucket``; ``read`` prepares those of one target.
    """
    empty = pa.schema([(f.split()[0], {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}[
        f.split()[1]]) for f in schema.split(", ")]).empty_table()

    def run(docs: pa.Table, back: pa.Table) -> pa.Table:
        found = read(back)
        out = [function(piece, found) for piece in slices(docs.to_batches())]
        return pa.Table.from_batches([x for x in out if x is not None and x.num_rows], empty.schema) if out else empty

    return documents.groupBy("target").cogroup(answered.groupBy("bucket")).applyInArrow(run, schema)
