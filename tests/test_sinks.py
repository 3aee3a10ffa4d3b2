"""File sinks round-trip; index delivery goes through an injected sender and fails on a missing index."""

from __future__ import annotations

import json
import os
import sys
import tempfile
import uuid

import pytest

from slotflow.operators import documents as D
from slotflow.plans import spins, wagers
from slotflow.session import ship_by_value
from slotflow.sinks.files import write_delimited, write_json
from slotflow.sources.text import read_delimited


class FolderSender:
    """A stand-in for a search-index client that appends bulk bodies to files in a folder."""

    def __init__(self, folder, indexes):
        self.folder = folder
        self.indexes = set(indexes)

    def index_exists(self, name):
        return name in self.indexes

    def bulk(self, body, timeout):
        assert timeout == 300.0
        with open(os.path.join(self.folder, uuid.uuid4().hex + ".ndjson"), "w") as f:
            f.write(body)


ship_by_value(sys.modules[__name__])


def test_delimited_round_trip_per_dataset(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "counts")
    counts = wagers.symbol_counts(spark, small)
    write_delimited(counts, out, "\t", ["dataset"])
    assert any(name.startswith("dataset=") for name in os.listdir(out))
    back = read_delimited(spark, out, "symbol string, reel int, n bigint, dataset string")
    assert back.count() == counts.count()


def test_json_lines_keep_nulls(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="sink-"), "json")
    write_json(spark.createDataFrame([(1, None)], "a long, b string"), out)
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.endswith(".json"))
    assert json.loads(text.strip()) == {"a": 1, "b": None}


def test_rtp_documents_share_run_time(spark, small):
    docs = spins.rtp_documents(spark, small).collect()
    runs = {json.loads(r["body"])["run_at"] for r in docs}
    assert len(runs) == 1
    assert all(r["index"].startswith("rtp-sample-par-") for r in docs)


def test_merge_json_objects(spark):
    df = spark.createDataFrame([('{"a":1}', '{"b":2}'), ("{}", '{"b":2}')], "x string, y string")
    got = [r[0] for r in df.select(D.merge_json_objects(df.x, df.y)).collect()]
    assert got == ['{"a":1,"b":2}', '{"b":2}']


def test_publish_rtp_reports(spark, small):
    import datetime as dt

    from slotflow.plans.publish import publish_rtp_reports
    out = os.path.join(tempfile.mkdtemp(prefix="publish-"), "run")
    folder = tempfile.mkdtemp(prefix="index-")
    datasets = [r["dataset"] for r in wagers.rtp_report(spark, small).select("dataset").distinct().collect()]
    paths = publish_rtp_reports(spark, small, out, lambda: FolderSender(folder, [f"rtp-sample-par-{d}" for d in datasets]),
                                run_at=dt.datetime(2014, 5, 1))
    assert spark.read.json(paths["rtp_documents"]).count() == wagers.rtp_report(spark, small).count()
    assert any(n.startswith("dataset=") for n in os.listdir(paths["flat_spins"]))
    sent = [line for f in os.listdir(folder) for line in open(os.path.join(folder, f)).read().splitlines()]
    assert len(sent) == 2 * wagers.rtp_report(spark, small).count()
    with pytest.raises(Exception):
        publish_rtp_reports(spark, small, out)
