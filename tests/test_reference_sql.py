"""Each job equals its reference SQL (run in DuckDB over the same Parquet tables)."""

from __future__ import annotations

import pytest

from slotflow.plans import spins, wagers
from slotflow.plans.sql import load
from tests.conftest import duck_rows

WAGER_TABLES = ["wager_lines", "log_manifest", "paytable", "reel_counts"]
RTP_COLUMNS = ["dataset", "code", "s1", "s2", "s3", "r1", "r2", "r3", "total1", "total2", "total3", "hits", "minus",
      "adj_hits", "award", "payout", "total_out", "cycles", "rtp"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_partition_selected_lines(spark, scale):
    from tests.conftest import data_dir
    folder = data_dir(scale)
    rejects = wagers.wager_line_rejects(spark, folder)
    accepted = wagers.flat_spins(spark, folder)
    assert rejects.join(accepted, "line_id").count() == 0
    want = duck_rows(load("wager_line_rejects_count"), folder, WAGER_TABLES)
    assert rejects.count() == want[0][0]
