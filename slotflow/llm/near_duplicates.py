"""Near-duplicate texts by a multi-index join of min-hash signatures.

A text is the set of its word shingles.  Its signature is a row of codes of b bits,
one for each of many random orders of the shingles: the share of codes in which two
signatures differ estimates how much the sets differ.  The signature is split into
chunks.  If two signatures differ in at most ``chunks * (errors + 1) - 1`` codes, then
by the pigeonhole principle some chunk differs in at most ``errors`` codes.  So every
chunk is indexed once for each choice of ``errors`` codes to leave out, and two such
signatures always share an index key.

Texts that share keys form candidate groups, and links are confirmed on the full
sets within a group.  Texts with equal sets are one class from the start.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotflow.llm.batches import map_slices, mix, words_of
from slotflow.llm.components import components
from slotflow.session import run_folder


@dataclass(frozen=True)
class Signatures:
    """Shape of the signatures and of the index.

    With the default shape a pair whose sets are 0.8 alike has no common key once in
    three million times; signatures that differ in up to 27 of 84 codes always have one.
    """

    shingle: int = 5
    similarity: int = 80    # per cent of the union that two linked sets share at least
    chunks: int = 14
    codes: int = 6          # codes in a chunk
    errors: int = 1         # codes of a chunk that may differ
    bits: int = 16
    block: int = 300_000    # shingles of a candidate group that are compared at a time

    def keys(self) -> list[tuple[int, ...]]:
        """For every index key, the places of its codes."""
        return [tuple(chunk * self.codes + k for k in kept) for chunk in range(self.chunks)
                for kept in itertools.combinations(range(self.codes), self.codes - self.errors)]


_SLICE = 1 << 20


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the distinct ``size``-word shingles of each text, and their offsets.

    A-Z count as a-z.  A text of fewer words is one shingle; a text without words has none.
    """
    words = words_of(texts, lower=True)
    single = words.codes()
    codes, at = words.window_codes(single, size)
    doc, counts = words.doc[at], words.counts
    for k in np.flatnonzero((counts > 0) & (counts < size)):
        total = np.uint64(counts[k])
        for code in single[words.first[k]:words.first[k + 1]]:
            total = mix(np.array([total * np.uint64(31) + code]))[0]
        codes, doc = np.append(codes, total), np.append(doc, k)
    order = np.lexsort((codes, doc))
    codes, doc = codes[order], doc[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (doc[1:] != doc[:-1])
    return codes[new], np.searchsorted(doc[new], np.arange(len(texts) + 1))


def _sign(shape: Signatures):
    rng = np.random.default_rng(41)
    count = shape.chunks * shape.codes
    factors = rng.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, count, dtype=np.uint32)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        with np.errstate(over="ignore"):
            codes, offsets = shingle_sets(batch.column("text"), shape.shingle)
            sizes = np.diff(offsets)
            some = np.flatnonzero(sizes)
            starts = offsets[:-1][some]
            signed = np.zeros((len(sizes), count), np.uint32)
            narrow = (codes >> np.uint64(32)).astype(np.uint32)
            for k in range(count if len(some) else 0):
                signed[some, k] = np.minimum.reduceat(narrow * factors[k] + shifts[k], starts)
            # The low bits of a minimum are as good as random, its high bits are nearly always zero.
            signed = (mix(signed.astype(np.uint64)) & np.uint64((1 << shape.bits) - 1)).astype(np.uint16)
            sums = [np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)]
            if len(some):
                sums[0][some] = np.add.reduceat(codes, starts)
                sums[1][some] = np.add.reduceat(mix(codes + np.uint64(7)), starts)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), *[pa.array(s.view(np.int64)) for s in sums],
             pa.array([row.tobytes() for row in signed], pa.binary())],
            names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return run


def _index(shape: Signatures):
    places = np.array(shape.keys())

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
            signed = signed.reshape(batch.num_rows, -1).astype(np.uint64)
            with np.errstate(over="ignore"):
                keys = np.arange(1, len(places) + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
                for k in range(places.shape[1]):
                    keys = mix(keys + signed[:, places[:, k]])
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), len(places))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids, pa.int64())],
                                             names=["key", "doc_id"])

    return run


def _links(ids: np.ndarray, codes: np.ndarray, offsets: np.ndarray, similarity: int,
           left: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all texts of a block that are linked, directly or through others.

    The block is walked from text to text.  Each text is compared at once with all that
    have not been reached yet, by counting its shingles in an index of theirs, so a
    group of close copies is done after few comparisons.  ``left`` marks one side when
    only links between two sides are wanted.
    """
    n, sizes = len(ids), np.diff(offsets)
    doc = np.repeat(np.arange(n), sizes)
    order = np.argsort(codes, kind="stable")
    values, firsts = np.unique(codes[order], return_index=True)
    place = np.searchsorted(values, codes)

    def index(open_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kept = order[open_[doc[order]]]
        return doc[kept], np.searchsorted(place[kept], np.arange(len(values) + 1))

    waiting = np.ones(n, bool)
    posted, starts = index(waiting)
    indexed, found, queue = n, [], []
    for root in range(n):
        if not waiting[root]:
            continue
        waiting[root] = False
        queue.append(root)
        while queue:
            x = queue.pop()
            own = place[offsets[x]:offsets[x + 1]]
            lengths = starts[own + 1] - starts[own]
            total = int(lengths.sum())
            if not total:
                continue
            at = np.arange(total) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
            shared = np.bincount(posted[at], minlength=n)
            linked = waiting & (100 * shared >= similarity * (sizes + sizes[x] - shared)) & (shared > 0)
            if left is not None:
                linked &= left != left[x]
            for y in np.flatnonzero(linked).tolist():
                found.append((int(ids[x]), int(ids[y])))
                queue.append(y)
            waiting &= ~linked
            if 2 * (still := int(waiting.sum())) < indexed:
                posted, starts = index(waiting)
                indexed = max(still, 1)
    return found


def _confirm(shape: Signatures):
    def run(table: pa.Table) -> pa.Table:
        with np.errstate(over="ignore"):
            ids = table.column("doc_id").to_numpy()
            sets = [shingle_sets(piece, shape.shingle) for piece in table.column("text").chunks]
        codes = np.concatenate([s[0] for s in sets])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(s[1]) for s in sets]))])
        side, other = (table.column(c).to_numpy() for c in ("block", "other"))
        pair = (side != other).any()
        # In a task for two blocks, links within either block are another task's work.
        home = table.column("own").to_numpy() if pair else None
        found = _links(ids, codes, offsets, shape.similarity, home)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return run


def near_duplicates(documents: DataFrame, shape: Signatures = Signatures()) -> DataFrame:
    """The near-duplicate group of every document (columns ``doc_id`` and ``text``).

    Two documents are linked when their shingle sets share at least ``similarity`` per
    cent of their union.  Returns for each input row ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest id that the document reaches by links, itself
    included, and ``kept``, true for that document alone.  A text without words is
    linked with nothing.  Rows without an id take no part: their component is null and
    they are kept.  Rows with the same id are one node.
    """
    spark = documents.sparkSession
    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    folder = run_folder(spark, "near-duplicates")
    map_slices(source, _sign(shape), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary",
               limit=_SLICE).write.parquet(folder)
    signed = spark.read.parquet(folder)
    usable = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = usable.groupBy("set_a", "set_b").agg(
        F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("doc_id"))
    keys = classes.select("doc_id", "signature").mapInArrow(_index(shape), "key bigint, doc_id bigint")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    edges = (keys.join(shared.where("first < last").select("key", "first"), "key")
             .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct())
    groups = components(edges)
    members = groups.union(groups.select("root", "root").distinct()).toDF("doc_id", "group")
    links = components(_confirmed(source, members, signed, shape))

    roots = links.select(F.col("node").alias("first_id"), F.col("root").alias("linked"))
    firsts = (classes.select("set_a", "set_b", F.col("doc_id").alias("first_id")).join(roots, "first_id", "left")
              .select("set_a", "set_b", F.coalesce("linked", "first_id").alias("root")))
    # A text without words has a key of its own kind, so it meets no class.
    out = signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_a")).alias("set_a"), "set_b")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return (out.join(firsts, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def _confirmed(source: DataFrame, members: DataFrame, signed: DataFrame, shape: Signatures) -> DataFrame:
    """Links within each candidate group, confirmed on the full sets.

    A large group is cut into blocks of about ``shape.block`` shingles, and each pair of
    blocks is a task of its own.
    """
    sized = members.join(signed.groupBy("doc_id").agg(F.max("n_shingles").alias("size")), "doc_id")
    blocks = sized.groupBy("group").agg(F.ceil(F.sum("size") / shape.block).cast("int").alias("blocks"))
    placed = sized.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    every = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda k: F.struct(F.least("own", k).alias("block"), F.greatest("own", k).alias("other")))
    return (source.join(placed.select("doc_id", "group", "own", F.explode(every).alias("p")), "doc_id")
            .select("group", "p.block", "p.other", "own", "doc_id", "text")
            .groupBy("group", "block", "other").applyInArrow(_confirm(shape), "a bigint, b bigint"))
