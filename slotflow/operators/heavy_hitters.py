"""One-pass frequent items with a deterministic error bound (Misra-Gries summaries).

Each task counts its own items and keeps only the ``k`` largest counters
after subtracting the (k+1)-th largest count from all of them (the
Misra-Gries reduction).  The subtracted amount ``c_p`` bounds what the task
under-counts for any item, and ``c_p <= N_p / (k + 1)``.  Summing the reduced
counters over tasks and adding back ``sum(c_p)`` gives, for every item,

    n <= n_est <= n + N / (k + 1)

so with ``k + 1 >= 1 / eps`` the over-estimate is at most ``eps * N``.  Only
``k`` rows per task are shuffled, whatever the number of distinct items, and
the input is read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.session import ship_by_value, state_root

SUMMARY_SCHEMA = "item string, cnt long, slack long, total long"


def _reduce(counts: dict, k: int) -> tuple[dict, int]:
    """Misra-Gries reduction to at most ``k`` counters; returns (counters, subtracted amount)."""
    if len(counts) <= k:
        return counts, 0
    cut = sorted(counts.values(), reverse=True)[k]
    return {i: c - cut for i, c in counts.items() if c > cut}, cut


def _summarize(k: int):
    """Per-task summary: up to ``k`` (item, counter) rows plus one row with the slack and total."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        slack = 0
        for pdf in batches:
            values = pdf["item"].dropna()
            total += len(values)
            for item, c in values.value_counts().items():
                counts[item] = counts.get(item, 0) + int(c)
            if len(counts) > 8 * k:
                counts, cut = _reduce(counts, k)
                slack += cut
        counts, cut = _reduce(counts, k)
        slack += cut
        rows = [(item, c, 0, 0) for item, c in counts.items()]
        rows.append((None, 0, slack, total))
        yield pd.DataFrame(rows, columns=["item", "cnt", "slack", "total"])
    return run


def frequent_items(items: DataFrame, support: float, eps: float, column: str = "item") -> DataFrame:
    """Items whose estimated count reaches ``support * N``, with ``n_est`` in [n, n + eps*N].

    Every item with ``n >= support * N`` is returned, and none with
    ``n < (support - eps) * N``.
    """
    import sys
    ship_by_value(sys.modules[__name__])
    k = int(1.0 / eps) + 1
    state_root(items.sparkSession)
    summaries = items.select(F.col(column).alias("item")).mapInPandas(_summarize(k), SUMMARY_SCHEMA)
    # The summaries (at most k rows per task) are written once to the shared
    # checkpoint folder, so the data is read in a single pass even though both
    # the counters and the totals are derived from them.
    merged = summaries.checkpoint(eager=True).groupBy("item").agg(F.sum("cnt").alias("cnt"), F.sum("slack").alias("slack"),
                                           F.sum("total").alias("total"))
    totals = merged.where(F.col("item").isNull()).select("slack", "total").first()
    slack, total = (int(totals["slack"]), int(totals["total"])) if totals is not None else (0, 0)
    counters = merged.where(F.col("item").isNotNull()).select("item", "cnt")
    return (counters.select("item", (F.col("cnt") + F.lit(slack)).cast("bigint").alias("n_est"))
            .where(F.col("n_est") >= F.lit(support * total))
            .select("item", "n_est"))
