"""Spans found in texts: one array of (kind, start, end, base) per document, in characters."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.llm.batches import map_slices, text_buffers

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])
SPANS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint,base:boolean>>"

Found = list[tuple[str, int, int, bool]]


def in_characters(raw: bytes, found: Found) -> Found:
    """Turn byte places of a UTF-8 text into character places."""
    if not found or raw.isascii():
        return found
    places = sorted({p for _, start, end, _ in found for p in (start, end)})
    at, chars, known = 0, 0, {}
    for place in places:
        chars += len(raw[at:place].decode("utf-8", "replace"))
        known[place], at = chars, place
    return [(kind, known[start], known[end], base) for kind, start, end, base in found]


def find_spans(documents: DataFrame, search: Callable[[bytes], Found], keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the ``spans`` that ``search`` finds in the UTF-8 bytes of ``text``.

    A null text is searched as an empty one.  One row is returned for each input row.
    """
    schema = documents.select("doc_id", *keep).schema

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_buffers(batch.column("text"))
        whole = data.tobytes()
        found = [search(whole[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        flat = [x for spans in found for x in spans]
        kind, start, end, base = zip(*flat) if flat else ((), (), (), ())
        items = pa.StructArray.from_arrays([pa.array(kind, pa.string()), pa.array(start, pa.int64()),
                                            pa.array(end, pa.int64()), pa.array(base, pa.bool_())], fields=list(SPAN))
        ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        columns = [batch.column(name) for name in schema.names]
        return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), items)],
                                          names=[*schema.names, "spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return map_slices(documents.select("doc_id", *keep, "text") if "text" not in keep
                      else documents.select("doc_id", *keep), run, f"{fields}, spans {SPANS_SCHEMA}")


def count_kind(spans: str, kind: str) -> Column:
    """Number of base spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("bigint")


def listed(spans: Column | str) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def span_digest(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Per document: base counts by kind, a digest of the base spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *[count_kind("spans", kind).alias(f"n_{kind}") for kind in kinds],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
