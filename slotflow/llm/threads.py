"""Rebuilding conversations from messages that quote each other.

Quoted lines start with ">" marks, one for each level.  What a message quotes at the
first level was written by the message that it answers, so each quoted passage is
hashed, without marks, case and line breaks, and looked up among the passages that
messages say themselves.  Where that does not name one message, lines and sentences are
looked up as well, each also together with the deeper quotes around it, which tell apart
messages that say the same.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.llm.batches import map_slices
from slotflow.session import run_folder

MARKS = re.compile(r"^(?:[ \t]{0,3}>)+ ?")
SENTENCE_END = re.compile(r"(?<=[.!?…])\s+|(?<=[。！？])")
INTRODUCTION = re.compile(r"^(?:On .{4,200} wrote|Am .{4,200} schrieb.*|Le .{4,200} a écrit|El .{4,200} escribió)\s*:\s*$")


def quote_levels(text: str) -> list[tuple[int, str]]:
    """The quote level and the content of every line."""
    out = []
    for line in text.split("\n"):
        marks = MARKS.match(line) if ">" in line else None
        out.append((marks[0].count(">"), line[marks.end():]) if marks else (0, line))
    return out


def passages(lines: list[tuple[int, str]]) -> list[tuple[int, list[str]]]:
    """Level and normalised lines of each passage: neighbouring lines of one level, up to a blank line."""
    out: list[tuple[int, list[str]]] = []
    new = True
    for level, line in lines:
        words = line.casefold().split()
        if not words:
            new = True
            continue
        if new or out[-1][0] != level:
            out.append((level, []))
        out[-1][1].append(" ".join(words))
        new = False
    return out


def without_quotes(lines: list[tuple[int, str]]) -> str:
    """What the message says itself, without quotes and the lines that introduce them."""
    own = [line for k, (level, line) in enumerate(lines)
           if not level and not (INTRODUCTION.match(line) and any(lv for lv, _ in lines[k + 1:k + 3]))]
    return "\n".join(own).strip("\n")


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


_PASSAGE = pa.list_(pa.struct([("hash", pa.int64()), ("size", pa.int64())]))
PARSED = "message_id bigint, sent bigint, said array<struct<hash:bigint,size:bigint>>, quoted array<struct<hash:bigint,size:bigint>>"


def _parse(batches):
    for batch in batches:
        said, quoted = [], []
        for text in batch.column("text").to_pylist():
            found = [(level, " ".join(own_lines)) for level, own_lines in passages(quote_levels(text or ""))]
            for level, into in ((0, said), (1, quoted)):
                into.append([{"hash": _hash(p), "size": len(p)} for lv, p in found if lv == level])
        yield pa.RecordBatch.from_arrays([batch.column("message_id"), batch.column("sent"), pa.array(said, _PASSAGE),
                                          pa.array(quoted, _PASSAGE)], names=["message_id", "sent", "said", "quoted"])


def _own_texts(batches):
    for batch in batches:
        own = [None if text is None else without_quotes(quote_levels(text)) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("message_id"), batch.column("sent"), pa.array(own, pa.string())],
                                         names=["message_id", "sent", "own_text"])


# What a key holds besides a piece of text, and its weight: each outweighs all before it together.
ALONE, WHOLE, AFTER, BEFORE, BELOW, DEEPER = 1, 2, 4, 8, 16, 32


def _mixed(*parts: int) -> int:
    """One signed 64-bit code for a sequence of codes."""
    code = 0
    for part in parts:
        code = (code + part) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF
    return code - ((code & 1 << 63) << 1)


def keys(found: list[tuple[int, list[str]]], levels: range) -> Iterator[tuple[int, int, int, int, int, int, int]]:
    """Keys of all pieces of the passages at ``levels``: whole passages, their lines and their sentences.

    A piece has a key alone, and one with each of: the next and the last passage quoted one level
    deeper, all that is quoted one level deeper, and all deeper quotes.  Yields level, number and size of
    the passage, kind of piece, weight, key and size of the piece.
    """
    texts = [(level, " ".join(lines)) for level, lines in found]
    hashes = [_hash(text) for _, text in texts]
    below: dict[int, list[int]] = {}
    for (level, _), code in zip(texts, hashes):
        below.setdefault(level, []).append(code)
    joined = {level: _mixed(*codes) for level, codes in below.items()}
    deeper: dict[int, int] = {}
    code = 0
    for level in sorted(joined, reverse=True):
        deeper[level] = code = _mixed(joined[level], code)
    after: list[int | None] = [None] * len(texts)
    before: list[int | None] = [None] * len(texts)
    for near, order in ((before, range(len(texts))), (after, range(len(texts) - 1, -1, -1))):
        last: dict[int, int] = {}
        for k in order:
            near[k] = last.get(texts[k][0] + 1)
            last[texts[k][0]] = hashes[k]
    for k, (level, text) in enumerate(texts):
        if level not in levels:
            continue
        around = [(AFTER, after[k]), (BEFORE, before[k]), (BELOW, joined.get(level + 1)), (DEEPER, deeper.get(level + 1))]
        around = [(weight, code) for weight, code in around if code is not None]
        for kind, pieces in enumerate(([text], found[k][1], [x for x in SENTENCE_END.split(text) if x])):
            if kind and len(pieces) == 1:
                continue
            for piece in pieces:
                own = hashes[k] if not kind else _hash(piece)
                yield level, k, len(text), kind, ALONE, own, len(piece)
                if not kind:
                    yield level, k, len(text), kind, WHOLE, _mixed(WHOLE, own), len(piece)
                for weight, code in around:
                    yield level, k, len(text), kind, weight, _mixed(weight, own, code), len(piece)


def _said_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    own = [list({key[5] for key in keys(passages(quote_levels(text or "")), range(1))}) for text in batch.column("text").to_pylist()]
    row = pa.array(np.repeat(np.arange(len(own)), [len(x) for x in own]), pa.int64())
    return pa.RecordBatch.from_arrays([batch.column("message_id").take(row), batch.column("sent").take(row),
                                       pa.array(itertools.chain.from_iterable(own), pa.int64())], names=["message_id", "sent", "hash"])


_QUOTED = ["level", "passage", "whole", "kind", "weight", "hash", "size"]


def _quoted_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [passages(quote_levels(text or "")) for text in batch.column("text").to_pylist()]
    rows = [list(keys(x, range(1, 1 + max((level for level, _ in x), default=0)))) for x in found]
    row = pa.array(np.repeat(np.arange(len(rows)), [len(x) for x in rows]), pa.int64())
    columns = list(zip(*itertools.chain.from_iterable(rows))) or [()] * len(_QUOTED)
    return pa.RecordBatch.from_arrays([batch.column("message_id").take(row), batch.column("sent").take(row),
                                       *[pa.array(c, pa.int64()) for c in columns]], names=["message_id", "sent", *_QUOTED])


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` from files, whose size tells Spark how to join them."""
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def replies(source: DataFrame, parsed: DataFrame, folder: str) -> DataFrame:
    """``message_id`` and ``reply_to`` of every message that quotes an earlier one.

    Most messages quote whole passages that one message alone says.  For the others every
    piece of their quotes is looked up.  A key belongs to the earliest message that has it, so a text
    sent many times does not multiply links; a message must say half of a quoted passage to count
    for it, and the one with most of the quoted text, by weight, is answered.  Deeper quotes name an
    ancestor, which is taken when the first level is not known.
    """
    moment = F.struct("sent", "message_id")
    origin = (parsed.select(moment.alias("origin"), F.explode(F.array_distinct("said.hash")).alias("hash"))
              .groupBy("hash").agg(F.min("origin").alias("origin"), F.count("*").alias("copies")))
    quotes = parsed.select("message_id", moment.alias("own"), F.explode("quoted.hash").alias("hash"))
    sure = (F.col("copies") == 1) & (F.col("origin") < F.col("own"))
    first = _stored(quotes.join(origin, "hash", "left").groupBy("message_id").agg(
        F.min("origin").alias("low"), F.max("origin").alias("high"), F.min(F.coalesce(sure, F.lit(False))).alias("sure"))
        .select("message_id", F.when(F.col("sure") & (F.col("low") == F.col("high")), F.col("low.message_id")).alias("reply_to")),
        f"{folder}/whole")
    settled = first.where("reply_to IS NOT NULL")
    quoting = source.where(F.col("text").rlike(r"(?m)^[ \t]{0,3}>"))
    open_ = quoting.join(settled, "message_id", "left_anti").select("message_id", "sent", "text")
    schema = ", ".join(f"{c} bigint" for c in ["message_id", "sent", *_QUOTED])
    wanted = _stored(map_slices(open_, _quoted_keys, schema), f"{folder}/pieces")
    said = map_slices(source, _said_keys, "message_id bigint, sent bigint, hash bigint")
    origin = (said.join(wanted.select("hash").distinct(), "hash", "left_semi")
              .groupBy("hash").agg(F.min(moment).alias("origin")))
    found = (wanted.withColumn("own", moment).join(origin, "hash").where(F.col("origin") < F.col("own"))
             .groupBy("message_id", "level", "passage", "whole", "kind", "weight", "origin").agg(F.sum("size").alias("size"))
             .where(F.col("size") * 2 >= F.col("whole"))
             .groupBy("message_id", "level", "origin").agg(F.sum(F.col("size") * F.col("weight")).alias("size"))
             .groupBy("message_id").agg(F.max(F.struct(-F.col("level"), "size", "origin")).alias("best"))
             .select("message_id", F.col("best.origin.message_id").alias("reply_to")))
    return settled.unionByName(found)


def conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order from ``message_id``, ``sent`` (any growing number) and ``text``.

    Returns for each message ``conversation_id`` (the message that began it), ``depth`` (the
    number of messages on the way from there), ``reply_to`` and ``text`` without quotes; sort a
    conversation by depth and ``sent``.  Answers are always later than what they
    quote, so there are no circles.  A message that quotes nothing known begins a conversation;
    null texts stay null, and rows without an id are left out.
    """
    folder = run_folder(messages.sparkSession, "threads")
    source = messages.select(F.col("message_id").cast("bigint").alias("message_id"),
                             F.coalesce(F.col("sent").cast("bigint"), F.lit(0)).alias("sent"), "text").where("message_id IS NOT NULL")
    parsed = _stored(source.mapInArrow(_parse, PARSED), f"{folder}/parsed")
    links = _stored(replies(source, parsed, folder), f"{folder}/links")
    # Each step doubles the way that a message has looked back; those that have reached the beginning take no further part.
    climbing = seen = links.select("message_id", F.col("reply_to").alias("top"), F.lit(1).cast("bigint").alias("depth"), F.lit(False).alias("done"))
    arrived = None
    while arrived is None or not climbing.isEmpty():
        above = seen.select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"), F.col("done").alias("ends"))
        step = climbing.drop("done").join(above, "top", "left").select(
            "message_id", F.coalesce("higher", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ends", F.lit(True)).alias("done")).checkpoint()
        arrived = step.where("done") if arrived is None else arrived.unionByName(step.where("done"))
        climbing = step.where("NOT done")
        seen = arrived.unionByName(climbing)
    seen = arrived.drop("done")
    own = source.mapInArrow(_own_texts, "message_id bigint, sent bigint, own_text string")
    return (own.join(seen, "message_id", "left").join(links, "message_id", "left")
            .select(F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    "sent", "message_id", "reply_to", F.col("own_text").alias("text")))
