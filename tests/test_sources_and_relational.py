"""Text sources (plain and bzip2), ragged rows, wager logs from files, and relational helpers."""

from __future__ import annotations

import bz2
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from slotflow.operators.relational import conform_to_mapping, route_rows, stamp_run, union_tagged
from slotflow.sources import text as TX
from slotflow.sources import wagers as W

# Invented log content for the tests.
SPIN = ('{"reels":[{"symbol":"Cherry","yoffset":-1200},{"symbol":"Blank","yoffset":0},{"symbol":"Seven","yoffset":1}],'
        '"creditsTotal":10,"creditsWagered":1,"creditsWon":1,"wagerOutcome":"WIN","time":"1/2/2014 3:04"}')


def test_plain_and_bzip2_lines(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "a.tsv"), "w") as f:
        f.write("1\tx\n2\ty\n")
    with bz2.open(os.path.join(folder, "b.tsv.bz2"), "wt") as f:
        f.write("3\tz\n")
    rows = TX.read_lines(spark, [os.path.join(folder, "a.tsv"), os.path.join(folder, "b.tsv.bz2")]).collect()
    assert sorted(r["line"] for r in rows) == ["1\tx", "2\ty", "3\tz"]
    with pytest.raises(ValueError):
        TX.read_lines(spark, os.path.join(folder, "c.tsv.bz"))


def test_ragged_fields(spark):
    df = spark.createDataFrame([("u,a,,b,",), ("solo",)], "line string")
    got = [r["fields"] for r in TX.ragged_fields(df, ",").collect()]
    assert got == [["u", "a", None, "b", None], ["solo"]]
    kept = [r["fields"] for r in TX.ragged_fields(df, ",", keep=[0, 3]).collect()]
    assert kept == [["u", "b"], ["solo", None]]


def test_wager_logs_from_files(spark):
    folder = tempfile.mkdtemp(prefix="wagers-")
    a, b = os.path.join(folder, "a.log"), os.path.join(folder, "b.log")
    with open(a, "w") as f:
        f.write(SPIN + "}\nnoise\n")
    with open(b, "w") as f:
        f.write(SPIN + "\n")
    manifest = spark.createDataFrame([(a, "one", "MM/dd/yyyy HH:mm", ""), (b, "two", "MM/dd/yyyy HH:mm", "true")],
                                     "file string, dataset string, time_format string, skip string")
    lines = TX.read_wager_logs(spark, manifest)
    assert lines.count() == 3
    parsed = W.parse_wager_lines(W.select_wager_lines(lines, manifest)).collect()
    assert sorted(r["reason"] is None for r in parsed) == [False, True]
    assert [r["ts"] for r in parsed if r["reason"] is None] == [dt.datetime(2014, 1, 2, 3, 4)]


def test_syslog_archive(spark):
    folder = tempfile.mkdtemp(prefix="syslog-")
    path = os.path.join(folder, "2014-01-01.tsv.bz2")
    with bz2.open(path, "wt") as f:
        f.write("7\tg\tr\t1\thost\t10.0.0.1\tuser\tInfo\tmsg\twith tab\n")
    row = TX.read_syslog_archives(spark, path).collect()[0]
    assert row["id"] == 7 and row["message"] == "msg\twith tab" and row["archive"].endswith(".tsv.bz2")


def test_union_route_stamp(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(60,)], "x int")
    u = union_tagged({"a": a, "b": b})
    assert sorted((r["x"], r["tag"]) for r in u.collect()) == [(1, "a"), (1, "a"), (60, "b")]
    routed = route_rows(u, {"small": F.col("x") < 53, "large": F.col("x") > 53, "any": F.col("x") > 0})
    assert routed.count() == 6
    stamped = stamp_run(u).select("run_at").distinct().count()
    assert stamped == 1


def test_conform_to_mapping(spark):
    df = spark.createDataFrame([("2014-01-02T03:04:05", "5", "a"), ("02/Jan/2014:03:04:05", "x", None),
                                (None, None, "c")], "dt string, n string, reel0 string")
    mapping = {"dt": {"type": "date", "format": ["yyyy-MM-dd'T'HH:mm:ss", "dd/MMM/yyyy:HH:mm:ss"]},
               "n": {"type": "long"}, "reel0": {"type": "string"}}
    rows = conform_to_mapping(df, mapping).collect()
    assert rows[0]["dt"] == dt.datetime(2014, 1, 2, 3, 4, 5) and rows[0]["errors"] == []
    assert rows[1]["dt"] == dt.datetime(2014, 1, 2, 3, 4, 5) and rows[1]["errors"] == ["n"]
    assert rows[2]["errors"] == []


def test_filter_matches_whole_string(spark):
    from slotflow.operators.relational import filter_matches
    df = spark.createDataFrame([("abc",), ("xabcx",), (None,)], "s string")
    assert [r["s"] for r in filter_matches(df, "s", "a.c").collect()] == ["abc"]


def test_documents_rename_fields(spark):
    import json
    from slotflow.operators.documents import rows_as_documents
    df = spark.createDataFrame([(1, dt.datetime(2014, 1, 2, 3, 4, 5))], "k long, date timestamp")
    row = rows_as_documents(df, F.lit("idx"), ["k"], ["k", "date"], {"date": "@timestamp"}).collect()[0]
    assert json.loads(row["body"]) == {"k": 1, "@timestamp": "2014-01-02T03:04:05.000000Z"}
