"""Approximate counts meet their bounds; nearest prices equal brute force, also with heavy ties."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from slotflow.operators import cars as CA
from slotflow.operators import combos as K
from slotflow.operators import heavy_hitters as HH
from slotflow.operators import likes as L
from slotflow.operators.pages import extract_page_fields
from slotflow.plans import text_jobs


def test_frequent_items_bounds(spark, medium):
    pairs = text_jobs.like_pairs(spark, medium).where(F.col("uid").isNotNull()).repartition(7)
    total = pairs.count()
    exact = {r["item"]: r["n"] for r in pairs.groupBy("item").count().withColumnRenamed("count", "n").collect()}
    est = {r["item"]: r["n_est"] for r in HH.frequent_items(pairs, 0.01, 0.001).collect()}
    for item, n in exact.items():
        if n >= 0.01 * total:
            assert item in est
        if n < 0.005 * total:
            assert item not in est
    for item, n_est in est.items():
        assert exact[item] <= n_est <= exact[item] + 0.001 * total


def test_frequent_items_on_a_long_tail(spark):
    rng = random.Random(7)
    items = [("hot",)] * 3000 + [(f"t{rng.randrange(20000)}",) for _ in range(20000)] + [("warm",)] * 300
    df = spark.createDataFrame(items, "item string").repartition(5)
    total = len(items)
    est = {r["item"]: r["n_est"] for r in HH.frequent_items(df, 0.01, 0.001).collect()}
    assert 3000 <= est["hot"] <= 3000 + 0.001 * total
    assert 300 <= est["warm"] <= 300 + 0.001 * total
    assert all(k in ("hot", "warm") for k in est)


def test_distinct_likers_error(spark, medium):
    pairs = text_jobs.like_pairs(spark, medium).where(F.col("uid").isNotNull())
    exact = {r["item"]: r["c"] for r in pairs.groupBy("item").agg(F.count_distinct("uid").alias("c")).collect()}
    est = {r["item"]: r["users_est"] for r in L.distinct_likers(pairs).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[i] - c) / c for i, c in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def _brute_nearest(rows, k):
    out = {}
    for tid, cl, p in rows:
        if p is None:
            continue
        cands = sorted((abs(p2 - p), t2) for t2, c2, p2 in rows if c2 == cl and t2 != tid and p2 is not None)
        out[tid] = [(t2, d) for d, t2 in cands[:k]]
    return {t: v for t, v in out.items() if v}


def test_nearest_by_price_with_ties(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 100.0, 100.0, 150.0, 200.0, 260.0, 90.0]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "trim_id long, cluster long, msrp double")
    got = {}
    for r in CA.nearest_by_price(df, 5).orderBy("trim_id", "rank").collect():
        got.setdefault(r["trim_id"], []).append((r["other_id"], r["diff"]))
    assert got == _brute_nearest(rows, 5)


def test_cluster_members_and_bands(spark):
    cars = spark.createDataFrame([(0, 1, 50000.0, None), (1, 1, None, "SUV"), (2, 2, 49999.0, "suv"), (9, 3, 1.0, "x")],
                                 "trim_id long, cluster long, msrp double, body_type string")
    members = sorted((r["probe_id"], r["trim_id"]) for r in CA.cluster_members(cars, [0, 2, 7]).collect())
    assert members == [(0, 0), (0, 1), (2, 2)]
    bands = {r["trim_id"]: r["band"] for r in CA.price_bands(cars).collect()}
    assert bands == {0: "high", 1: None, 2: "low", 9: "low"}
    clusters = {r["trim_id"]: r for r in CA.price_clusters(cars).collect()}
    assert clusters[1]["body_type_norm"] == "suv" and clusters[0]["body_type_norm"] == "unknown"


def test_combo_history_is_sorted_and_whole(spark):
    import datetime as dt
    base = dt.datetime(2014, 1, 1)
    rows = [("d", ["A", "B", "C"], base + dt.timedelta(hours=h % 50), w, h % 3) for h, w in
            zip(range(200), [1, 2, 3, 5] * 50)]
    rows.append(("d", ["A", "B", "C"], None, 9, 0))
    df = spark.createDataFrame(rows, "dataset string, symbols array<string>, ts timestamp, credits_wagered int, "
                                     "credits_won int")
    row = K.combo_history(df).collect()[0]
    hist = [(h["ts"], h["credits_wagered"], h["credits_won"]) for h in row["history"]]
    assert row["n"] == 201 and len(hist) == 201
    assert hist[0][0] is None
    assert hist[1:] == sorted(hist[1:])


def test_page_fields(spark):
    # Invented pages for the test.
    pages = spark.createDataFrame([
        (1, "https://example.test/a", "<html><head><title>A &amp; B</title></head><body><ul class='nav-list main'>"
         "<li><a href='/x'>Home </a></li><li><a>News &lt;1&gt;</a></li></ul><p>Hello<script>var s='<p>x</p>';</script>"
         " world</p>"),
        (2, "https://example.test/b", ""),
        (3, "ftp://example.test/c", "<title>skip</title>"),
    ], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in extract_page_fields(pages, r"^https?://").collect()}
    assert set(got) == {1, 2}
    assert got[1]["title"] == "A & B"
    assert got[1]["nav_links"] == ["Home", "News <1>"]
    assert "world" in got[1]["body_text"] and "var s" not in got[1]["body_text"]
    assert got[1]["body_html"].startswith("<ul class='nav-list main'>")
    assert got[2]["title"] is None and got[2]["nav_links"] == []


def test_nearest_by_price_in_one_huge_cluster(spark):
    rng = random.Random(11)
    rows = [(i, 7, float(rng.randrange(400))) for i in range(1500)] + [(5000, 8, 1.0)]
    df = spark.createDataFrame(rows, "trim_id long, cluster long, msrp double").repartition(6)
    got = {}
    for r in CA.nearest_by_price(df, 5).collect():
        got.setdefault(r["trim_id"], []).append((r["rank"], r["other_id"], r["diff"]))
    want = _brute_nearest(rows, 5)
    assert {t: [(o, d) for _, o, d in sorted(v)] for t, v in got.items()} == want
    assert 5000 not in got


def test_active_players_error(spark, medium):
    from slotflow.operators import logs as LG
    from slotflow.plans import log_jobs
    from slotflow.sources.tables import read_table
    events = read_table(spark, medium, "app_events").where(F.col("message").contains("#")).dropDuplicates(["event_id"])
    pairs = events.select("app", F.to_date("ts").alias("day"), F.inline(LG.kv_pairs(F.col("message"))))
    exact = {(r["app"], r["day"]): r["c"] for r in pairs.where(F.col("key") == "player").groupBy("app", "day")
             .agg(F.count_distinct("value").alias("c")).collect()}
    est = {(r["app"], r["day"]): r["players_est"] for r in log_jobs.approx_active_players(spark, medium).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - c) <= 0.05 * c for k, c in exact.items())
