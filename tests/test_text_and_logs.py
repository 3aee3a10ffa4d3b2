"""Likes, titles, key-value messages, server logs and syslog parsing on small invented rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from slotflow.operators import likes as L
from slotflow.operators import logs as LG
from slotflow.operators import text as T


def test_like_pairs_both_modes(spark):
    rows = spark.createDataFrame([(1, "u,aa,bb,bb"), (2, "v,x,y"), (3, ",z,,w,"), (4, "q, a,A"), (5, "solo")],
                                 "row_id long, line string")
    exact = sorted((r["row_id"], r["uid"], r["item"]) for r in L.like_pairs(rows).collect())
    assert exact == [(1, "u", "aa"), (1, "u", "bb"), (2, "v", "x"), (2, "v", "y"), (3, None, "w"),
                     (3, None, "z"), (4, "q", " a"), (4, "q", "A")]
    compat = sorted((r["row_id"], r["item"] or "", r["copy"]) for r in L.like_pairs_compat(rows).collect())
    # Row 1 is wide: its first item counts twice; row 2's third field is one byte long, so it is narrow.
    assert [c for c in compat if c[0] == 1] == [(1, "aa", 1), (1, "aa", 2), (1, "bb", 1)]
    assert [c for c in compat if c[0] == 2] == [(2, "x", 1)]
    assert [c for c in compat if c[0] == 5] == [(5, "", 1)]


def test_like_counts_threshold(spark):
    rows = [(i, f"u{i},hot") for i in range(50)] + [(100 + i, f"u{i},warm") for i in range(49)]
    df = spark.createDataFrame(rows, "row_id long, line string")
    frequent = L.frequent_likes(L.like_counts(L.like_pairs(df))).collect()
    assert [(r["item"], r["n"]) for r in frequent] == [("hot", 50)]


def test_title_bigrams(spark):
    titles = spark.createDataFrame([(1, "  Sunny\tHouse  sunny house "), (2, "One"), (3, None), (4, "ÉTÉ Cozy")],
                                   "oid long, title string")
    got = sorted((r["oid"], r["pos"], r["bigram"]) for r in T.title_ngrams(titles, 2).collect())
    assert got == [(1, 1, "sunny house"), (1, 2, "house sunny"), (1, 3, "sunny house"), (4, 1, "été cozy")]


def test_top_words_tie_at_the_cut(spark):
    rows = [(f"w{i:03d}", 1000 - i) for i in range(99)] + [("b", 5), ("a", 5), ("c", 5)]
    got = T.top_words(spark.createDataFrame(rows, "word string, freq int"), 100).collect()
    assert len(got) == 100 and got[-1]["word"] == "a" and got[-1]["rank"] == 100


def test_kv_messages_and_reel_messages(spark):
    msgs = spark.createDataFrame([(1, "a#1#b#2"), (2, "a#1#b"), (3, "a#1#b#"), (4, "a#1#a#2"), (5, "a##b#2"),
                                  (6, "plain")], "event_id long, message string")
    kv = {r["event_id"]: r["f"] for r in msgs.select("event_id", LG.kv_map(F.col("message")).alias("f")).collect()}
    assert kv[1] == {"a": "1", "b": "2"} and kv[2] == {"a": "1"} and kv[3] == {"a": "1"}
    assert kv[4] == {"a": "2"} and kv[5] == {"a": "", "b": "2"} and kv[6] is None
    res = {r["event_id"]: r["r"] for r in msgs.select("event_id", LG.numbered_results(F.col("message")).alias("r")).collect()}
    assert res[1] == {"results1": "1", "results2": "b", "results3": "2"}
    assert res[3] == {"results1": "1", "results2": "b"}
    assert res[6] == {}


def test_level_filter(spark):
    ev = spark.createDataFrame([(1, " warn "), (2, "debug"), (3, "Info"), (4, "TRACE"), (5, "FATAL")],
                               "event_id long, level string")
    ranks = {r["event_id"]: r["k"] for r in ev.select("event_id", LG.level_rank(F.col("level")).alias("k")).collect()}
    assert ranks == {1: 3, 2: 1, 3: 2, 4: None, 5: 5}


def test_embedded_reels_and_routes(spark):
    good = "GameResult got: '{\"reels\":[{\"symbol\":\"Seven\",\"yoffset\":-1500},{\"symbol\":null,\"yoffset\":1}]}'"
    lines = spark.createDataFrame([
        (1, "gwos/h/gw.os.log.0", "t\tINFO\t" + good + "\tx"),
        (2, "gwos/h/gw.os.log.0", "t\tINFO\t" + good.rstrip("'")),
        (3, "gwos/h/gw.os.log.0", "t\tINFO\tGameResult got '" + good.split("'", 1)[1]),
        (4, "gwos/h/gw.os.log.0", "t\tINFO\treels " + "x" * 47),
        (5, "gwos/h/gw.os.log.0", "short"),
    ], "line_id long, file string, line string")
    got = {r["line_id"]: r for r in LG.embedded_reels(lines).collect()}
    assert got[1]["reels"][0]["symbol"] == "Seven" and got[1]["reels"][1]["symbol"] is None
    assert got[2]["payload"] is None and got[3]["payload"] is None
    assert 4 not in got and 5 not in got
    routes = LG.route_by_length(LG.tab_message(lines).where(F.col("message").contains("reels")))
    assert {r["line_id"]: r["branch"] for r in routes.collect()}.get(4) is None


def test_marked_payloads_and_tokens(spark):
    lines = spark.createDataFrame([(1, "x <<Cherry>> y"), (2, "no marker"), (3, "a >> b < c"), (4, "<<>>")],
                                  "line_id long, line string")
    got = {r["line_id"]: (r["payload"], r["marked"]) for r in LG.marked_payload(lines).collect()}
    assert got == {1: ("Cherry", True), 2: ("no marker", False), 3: ("a >> b < c", False), 4: ("", True)}
    toks = spark.createDataFrame([(" a, b,,c ,",), ("",), (",,",), ("\tWIN\t,LOSE",)], "line string")
    assert [r["t"] for r in toks.select(LG.outcome_tokens(F.col("line")).alias("t")).collect()] == [
        ["a", "b", "c"], [], [], ["WIN", "LOSE"]]


def test_syslog_columns(spark):
    lines = spark.createDataFrame([
        (1, "a.tsv", "12\tg\tr\t0\tn\tip\tf\ts\tmsg\twith\ttabs"),
        (2, "a.tsv", "x1\tg\t\t0"),
    ], "line_id long, archive string, line string")
    got = {r["line_id"]: r for r in LG.syslog_rows(lines).collect()}
    assert got[1]["id"] == 12 and got[1]["message"] == "msg\twith\ttabs"
    assert got[2]["id"] is None and got[2]["received_at"] == "" and got[2]["message"] is None
