"""Values of reports that combine others, against SQL or the reports that they come from."""

import pytest

from slotflow.plans import log_jobs, spins, wagers
from tests.conftest import data_dir, duck_rows, norm_rows

TABLES = ["wager_lines", "log_manifest", "paytable", "reel_counts", "server_lines"]

BARS_DOCUMENTS = """
SELECT dataset, CAST(ts AS TIMESTAMP) AS dt, symbols[1] AS reel0, symbols[2] AS reel1, symbols[3] AS reel2, symbols[4] AS reel3,
       symbols[5] AS reel4, 'slot-engine' AS application_name, CASE WHEN ts IS NULL THEN ['dt'] ELSE [] END AS errors
FROM (SELECT DISTINCT dataset, symbols, credits_total, credits_wagered, credits_won, outcome, ts FROM {flat_spins} AS f)
"""
REEL_OFFSETS = """
SELECT line_id, try_cast(f[1] AS INTEGER) AS reel, nullif(f[2], '') AS symbol, try_cast(f[3] AS DOUBLE) AS yoffset
FROM (SELECT line_id, string_split(line, ',') AS f FROM server_lines WHERE file LIKE '%/r2.log')
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def sheet(df, *columns):
    return {(r.dataset, r.code): tuple(r[c] for c in columns) for r in df.collect()}


def test_bars_documents(spark, folder):
    from slotflow.plans.sql import _raw
    rows = spins.bars_documents(spark, folder)
    want = duck_rows(BARS_DOCUMENTS.replace("{flat_spins}", _raw("flat_spins_subquery")), folder, TABLES, rows.columns)
    assert norm_rows(rows.collect(), rows.columns) == want


def test_reel_offsets(spark, folder):
    columns = ["line_id", "reel", "symbol", "yoffset"]
    rows = log_jobs.reel_offsets(spark, folder).collect()
    assert norm_rows(rows, columns) == duck_rows(REEL_OFFSETS, folder, TABLES, columns)
    assert len({r.run_at for r in rows}) == 1


def test_spin_preview_shows_parsed_spins(spark, folder):
    shown = spins.spin_preview(spark, folder).collect()
    assert len(shown) == 10
    known = {r.line_id: r for r in wagers.flat_spins(spark, folder).where(f"line_id in ({','.join(str(r.line_id) for r in shown)})").collect()}
    assert all(known[r.line_id] == r for r in shown)


def test_reports_of_all_datasets(spark, folder):
    columns = ("hits", "payout", "total_out", "cycles", "rtp")
    logs = sheet(wagers.rtp_report(spark, folder), *columns)
    saved = sheet(wagers.rtp_from_saved_counts(spark, folder), *columns)
    listed = {r.dataset for r in spark.read.parquet(f"{folder}/log_manifest.parquet").collect() if (r.skip or "").strip().lower() != "true"}
    want = {k: (*v, "log") for k, v in logs.items()} | {k: (*v, "saved") for k, v in saved.items() if k[0] not in listed}
    assert sheet(wagers.rtp_all_datasets(spark, folder), *columns, "source") == want
    assert {v[-1] for v in want.values()} == {"log", "saved"}


def test_comparison_of_both_formulas(spark, folder):
    classic = {k[0]: v[0] for k, v in sheet(wagers.rtp_report(spark, folder), "rtp").items()}
    exact = {k[0]: v for k, v in sheet(wagers.rtp_report_exact(spark, folder), "total1", "rtp").items()}
    got = {r.dataset: r for r in wagers.rtp_mode_comparison(spark, folder).collect()}
    assert set(got) == set(classic) | set(exact)
    for dataset, row in got.items():
        assert (row.spins, row.rtp_exact) == exact[dataset] and row.rtp_compat == classic.get(dataset)
        assert row.gap is None if row.rtp_compat is None else abs(row.gap - (row.rtp_exact - row.rtp_compat)) < 1e-9
