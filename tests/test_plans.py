"""Plan shape: the report scans the wager log once, stays in the JVM, and pushes filters to the scan."""

from __future__ import annotations

from slotflow.plans import log_jobs, wagers


def _plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("\n+- == Initial Plan ==")[0]  # a subquery's plan has the same heading, further in


def test_report_scans_wager_lines_once_without_python(spark, medium):
    plan = _plan(wagers.rtp_report(spark, medium))
    assert plan.count("wager_lines.parquet") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_exact_report_and_counts_scan_once(spark, medium):
    assert _plan(wagers.rtp_report_exact(spark, medium)).count("wager_lines.parquet") == 1
    assert _plan(wagers.symbol_counts(spark, medium)).count("wager_lines.parquet") == 1


def test_file_filter_reaches_the_scan(spark, medium):
    df = log_jobs.outcome_sequences(spark, medium)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(file,/outcomes.log)" in text


def test_observed_rtp(spark, medium):
    rows = wagers.observed_rtp(spark, medium).collect()
    assert rows and all(r["observed_rtp"] is None or r["observed_rtp"] >= 0 for r in rows)
    assert all(r["spins"] > 0 for r in rows)
    assert all(0 <= r["hit_frequency_exact"] <= 1 and 0 <= r["observed_win_rate"] <= 1 for r in rows)
    assert _plan(wagers.observed_rtp(spark, medium)).count("wager_lines.parquet") == 1


def test_spread_only_splits_narrow_inputs(spark):
    from slotflow.sources.tables import spread
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(wide).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism * 2


def test_reel_strip_estimates(spark, medium):
    rows = wagers.reel_strip_estimates(spark, medium).collect()
    by_reel = {}
    for r in rows:
        by_reel.setdefault((r["dataset"], r["reel"]), []).append(r)
        assert 0.0 <= r["share_low"] <= r["share"] <= r["share_high"] <= 1.0
    for group in by_reel.values():
        assert abs(sum(r["share"] for r in group) - 1.0) < 1e-9
        assert len({r["spins"] for r in group}) == 1
