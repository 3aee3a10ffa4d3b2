"""Conversation structure repair: the cheapest edits that make the turns of a conversation alternate.

A sound conversation is empty, or an optional system message and then pairs of a user and an assistant
message.  Each message is deleted, kept or given another role, and empty messages can be inserted.  The
edits are found by iterative-deepening A*: a depth-first search tries the edits in alphabetical order
(delete, insert, keep, rerole) under a cost bound that grows by one, and remembers from which states it
failed with how much cost left.  The first path that arrives is the cheapest, and the first in the
alphabet among equals.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
BLOCK = 64

# What the conversation so far ends with.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
LEGAL_PAIRS = ("su", "ua", "au")

def _least_costs(codes: str) -> list[int]:
    """A lower bound for the edits of every suffix.

    A message that must go costs a deletion, and a truncated one at least its penalty.  Two neighbours that
    do not fit need an edit at one of them or between them, and no edit that costs less than 2 mends two places.
    """
    costs, after = [0], ""
    for code in reversed(codes):
        if code == "x":
            costs.append(costs[-1] + DELETE)
            continue
        role = code.lower()
        costs.append(costs[-1] + (TRUNCATED if code != role else 0) + (after != "" and role + after not in LEGAL_PAIRS))
        after = role
    return costs[::-1]


def search(codes: str, state: int, ends: Sequence[int | None]) -> tuple[int, str, int]:
    """The cheapest edits of ``codes`` from ``state``: total cost, edits and the state they end in.

    ``ends`` has the cost of all that follows for each such state, or none where the conversation cannot end.
    """
    least, n = _least_costs(codes), len(codes)
    rest = min(end for end in ends if end is not None)
    failed: dict[tuple[int, int], int] = {}

    def descend(at: int, state: int, left: int) -> tuple[str, int] | None:
        if at == n and ends[state] is not None:
            return ("", state) if ends[state] <= left else None
        if left < least[at] + rest or failed.get((at, state), -1) >= left:
            return None
        wanted, then = ("a", ASSISTANT) if state == USER else ("u", USER)
        steps = [(INSERT, at, then, wanted)]
        if at < n:
            code, role = codes[at], codes[at].lower()
            steps.insert(0, (DELETE, at + 1, state, "D"))
            if code != "x":
                extra = TRUNCATED if code != role else 0
                if role == wanted or role == "s" and state == EMPTY:
                    steps.append((extra, at + 1, SYSTEM if role == "s" else then, "K"))
                steps.append((REROLE + extra, at + 1, then, wanted.upper()))
        for cost, place, after, edit in steps:
            if cost <= left and (found := descend(place, after, left - cost)):
                return edit + found[0], found[1]
        failed[at, state] = left
        return None

    bound = least[0] + rest
    while not (found := descend(0, state, bound)):
        bound += 1
    return bound, *found


@functools.lru_cache(100_000)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """The cost and the edits of a conversation, one letter each.

    ``codes`` has a letter for each message: ``x`` if it must go, else its role (``s``, ``u``, ``a``, or ``o`` for any
    other), as a capital if the text is truncated.  In the result, ``D`` deletes and ``K`` keeps a message, ``U`` and
    ``A`` make it a user's or the assistant's, and ``u`` and ``a`` insert one.  A long conversation is searched in
    blocks from its end, where each block knows the cost of all that follows, so the result is the same.
    """
    ends: list[int | None] = [0, None, None, 0]
    later = []
    for at in range((len(codes) - 1) // BLOCK * BLOCK, 0, -BLOCK):
        later.append([search(codes[at:at + BLOCK], state, ends) for state in range(4)])
        ends = [found[0] for found in later[-1]]
    cost, edits, state = search(codes[:BLOCK], EMPTY, ends)
    parts = [edits]
    for block in reversed(later):
        _, edits, state = block[state]
        parts.append(edits)
    return cost, "".join(parts)


@F.pandas_udf(StructType([StructField("cost", LongType()), StructField("plan", StringType())]))
def _edits(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(c) for c in codes], columns=["cost", "plan"])


def ordered_messages(messages: DataFrame) -> DataFrame:
    """Messages with their ``place`` in the conversation, their first ``fault`` and what the search needs to know.

    Turns without a number come first; messages of one turn are ordered by role and text.  A message is
    ``blank``, else a ``duplicate`` of an earlier one with its role and text, else ``truncated`` if it does not end in
    ``.``, ``!`` or ``?``.  Null roles and texts count as empty.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    rows = messages.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    # Dealt out before the windows, the texts are moved once for all uses of the result.
    rows = rows.repartition("conv_id").select("*", F.row_number().over(order).alias("place"), F.lag("turn").over(order).alias("turn_before"),
                       F.lag(role).over(order).alias("role_before"))
    fault = (F.when(last == "", "blank").when(F.row_number().over(copies) > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return rows.withColumn("fault", fault).select(
        "conv_id", "place", "turn", "role", "text", "fault",
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("new_turn"),
        (F.col("role_before").isNotNull() & ~F.concat("role_before", role).isin(*LEGAL_PAIRS)).alias("illegal"),
        F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role))
        .otherwise(role).alias("code"))


def diagnose(ordered: DataFrame) -> DataFrame:
    """One row per conversation of :func:`ordered_messages`: its faults, and the cheapest edits with their ``cost``.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbours whose roles do not fit.  ``plan`` has the edits as
    :func:`cheapest_edits` gives them, ``audit`` only their initials.
    """
    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    found = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        fault("blank"), fault("duplicate"), fault("truncated"), F.count_if("illegal").alias("illegal"),
        F.expr("listagg(code, '') within group (order by place)").alias("codes")).withColumn("found", _edits("codes"))
    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "found.cost",
                        F.translate("found.plan", "UAua", "RRII").alias("audit"), "found.plan")


def repaired_messages(ordered: DataFrame, found: DataFrame) -> DataFrame:
    """The messages of :func:`ordered_messages` after the edits that :func:`diagnose` found.

    Returns ``conv_id``, ``place`` and ``part`` (which order the messages), ``turn``, ``role``, ``text`` and the ``edit``.  An
    inserted message has no turn and no text.  A conversation that is deleted as a whole has no rows.
    """
    # Each message takes the insertions before it; those at the end stand alone.
    steps = found.select("conv_id", F.posexplode(F.regexp_extract_all("plan", F.lit("([ua]*[DKUA]|[ua]+$)"))).alias("before", "edits"))
    steps = steps.select("conv_id", (F.col("before") + 1).alias("place"), "edits").where("edits <> 'D'")
    texts = ordered.select(F.col("conv_id").alias("_conv"), F.col("place").alias("_place"), "turn", "role", "text")
    rows = steps.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place") == F.col("_place")), "left")
    rows = rows.select("*", F.posexplode(F.split("edits", "")).alias("part", "edit")).where("edit not in ('D', '')")
    own = F.col("edit").isin("K", "U", "A")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    return rows.select("conv_id", "place", "part", F.when(own, F.col("turn")).alias("turn"), role.alias("role"),
                       F.when(own, F.col("text")).otherwise("").alias("text"), F.translate("edit", "UAua", "RRII").alias("edit"))
