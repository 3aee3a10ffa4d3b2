"""Quality rules as a ledger of failure bits.

:func:`ledger` measures every text once and sets one bit for each rule that it
fails.  Which rules count is a later decision: a :class:`Policy` is a named,
versioned mask over the bits, :func:`judge` applies it, and :func:`ablations`
tells from the bits alone what each rule of a policy costs, without reading a
text again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from slotflow.llm.batches import map_slices, mix, run_codes, words_of

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """A rule is failed where ``condition``, SQL over the measures, is true."""

    name: str
    condition: str


# The place of a rule is its bit: add new rules at the end, never reorder.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > 3 * n_words AND n_symbols > 10"),
    Rule("repeated_lines", "10 * n_dup_lines > 5 * n_lines AND n_dup_lines >= 3"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the decision: the names of the rules that remove a text."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        places = {rule.name: k for k, rule in enumerate(RULES)}
        return sum(1 << places[name] for name in self.rules)


LENGTH_AND_REPEATS = Policy("2", ("few_words", "repeated_phrases"))
STRICT = Policy("3", tuple(rule.name for rule in RULES))

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags between consecutive offsets."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeats(doc: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: is its code found twice or more in its text, and is it equal to an earlier one?"""
    keys = mix(codes + mix(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, found = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    found[order[1:]] |= same
    found[order[:-1]] |= same
    return found, again


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = words_of(batch.column("text"))
    counts, data = words.counts, words.data
    codes, at = words.window_codes(words.codes(), 3)
    repeated = np.zeros(len(words.starts) + 2, bool)
    found, _ = _repeats(words.doc[at], codes)
    for k in range(3):
        repeated[at[found] + k] = True
    # A character is counted at its first byte; spaces between words are single bytes.
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    per_word = chars[words.ends] - chars[words.starts]
    # Lines that hold a word: a line belongs to the first word on it.
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, words.offsets)
    line_of = np.searchsorted(breaks, words.starts, side="right") - 1
    new = np.ones(len(line_of), bool)
    new[1:] = line_of[1:] != line_of[:-1]
    lines, line_doc = line_of[new], words.doc[new]
    line_ends = breaks[lines + 1] if len(lines) else lines
    line_ends = line_ends - (data[line_ends - 1] == 10)
    _, again = _repeats(line_doc, run_codes(data, breaks[lines], line_ends))
    sums = lambda doc, what: np.bincount(doc, what, len(counts)).astype(np.int64)
    columns = [counts, sums(words.doc, per_word), _per_text(_SYMBOL[data], words.offsets),
               sums(line_doc, again), sums(line_doc, np.ones(len(lines))), sums(words.doc, repeated[:len(words.doc)])]
    carried = [name for name in batch.schema.names if name != "text"]
    return pa.RecordBatch.from_arrays([*map(batch.column, carried), *[pa.array(c, pa.int64()) for c in columns]],
                                      names=[*carried, *MEASURES])


def ledger(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measures and failure bits of every document (columns ``doc_id`` and ``text``).

    Returns ``doc_id``, the measures and ``failures``, whose bit k is set when the
    text fails ``rules[k]``.  Words are runs of characters other than spaces and
    the controls 0x09 to 0x0D; ``n_repeat_words`` counts words inside three-word
    windows that occur twice or more in the text, and ``n_dup_lines`` lines with
    a word that equal an earlier line.  A null or empty text has no words.  One
    row is returned for each input row, repeated ids and null ids included.
    """
    return _with_failures(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), rules)


def _with_failures(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The measures and failure bits beside all columns but ``text``."""
    carried = [field for field in texts.schema if field.name != "text"]
    measured = map_slices(texts, _measure, StructType([*carried, *[StructField(m, LongType()) for m in MEASURES]]))
    bits = F.lit(0).cast("bigint")
    for k, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint"))
    return measured.withColumn("failures", bits)


def fails(policy: Policy) -> Column:
    """Whether a row of a ledger breaks the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def judge(rows: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Add ``policy`` and ``kept`` to a ledger."""
    return rows.withColumn("policy", F.lit(policy.version)).withColumn("kept", ~fails(policy))


def ablations(rows: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """What each rule of a policy removes, from the failure bits alone.

    Returns for each rule: ``failed`` texts, those that it removes ``alone`` (they
    would stay if the rule were dropped), and ``with_all``, the bits of the other
    rules that every text failing this one also fails.  The ledger is first
    reduced to one row for each pattern of bits.
    """
    patterns = (rows.select(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failures"))
                .groupBy("failures").agg(F.count("*").alias("n")))
    places = {rule.name: 1 << k for k, rule in enumerate(RULES)}
    named = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(places[name]).cast("bigint").alias("bit"))
                                for name in policy.rules]))
    single = patterns.select("failures", "n", named.alias("r")).select("failures", "n", "r.*")
    hit = F.col("failures").bitwiseAND(F.col("bit")) != 0
    return single.groupBy("rule", "bit").agg(
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failures") == F.col("bit"), F.col("n")).otherwise(0)).alias("alone"),
        F.bit_and(F.when(hit, F.col("failures").bitwiseAND(F.bitwise_not("bit")))).alias("with_all"),
    ).drop("bit")


def removed_alone(rows: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The texts that one rule of a policy removes alone: they would stay if that rule were dropped.

    ``rows`` is a :func:`ledger`, whose bits and measures are all that is read.  Returns ``rule``, ``doc_id`` and the measures;
    a text that no rule or several rules remove is in no row.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    rule = F.coalesce(*[F.when(failed == 1 << k, F.lit(rule.name)) for k, rule in enumerate(RULES)])
    return rows.select(rule.alias("rule"), "doc_id", *MEASURES).where("rule IS NOT NULL")


def good_documents(documents: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """The documents that pass the policy, with all their columns."""
    rows = _with_failures(documents.select("text", F.struct("*").alias("document")), RULES)
    return rows.where(~fails(policy)).select("document.*")


def quality_verdicts(documents: DataFrame, policy: Policy = STRICT) -> DataFrame:
    """Measures, the fixed base test and the policy's verdict for every document.

    ``base_failed`` marks texts of fewer than 50 words or with more than half of
    their words in repeated phrases; ``kept`` is false for those and for texts that
    break the policy.
    """
    rows = judge(ledger(documents), policy).withColumn("base_failed", fails(LENGTH_AND_REPEATS))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       (F.col("kept") & ~F.col("base_failed")).alias("kept"), "failures", "policy")
