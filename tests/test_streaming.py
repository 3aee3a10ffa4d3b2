"""Streams end equal to the batch jobs, and restarts neither lose nor duplicate input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from slotflow import session
from slotflow.plans import spins
from slotflow.sources.tables import read_table, stream_table
from slotflow.streaming import jobs as J


def _split_table(spark, src_dir, name, parts):
    """Copy a table into a folder of ``parts`` Parquet files, returned with the folder."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    df = read_table(spark, src_dir, name)
    key = df.columns[0]
    folders = []
    for i in range(parts):
        piece = df.where((df[key] % parts) == i)
        path = os.path.join(root, f"part{i}")
        piece.coalesce(1).write.parquet(path)
        folders.append(path)
    return root, folders


def test_stream_sink_errors_are_raised(spark, small):
    import sys

    import pytest

    from slotflow.session import ship_by_value
    from tests import test_sinks
    ship_by_value(sys.modules[test_sinks.__name__])
    root = tempfile.mkdtemp(prefix="stream-err-")
    sender = test_sinks.FolderSender
    query = J.log_document_stream(stream_table(spark, small, "app_events"), os.path.join(root, "out"),
                                  os.path.join(root, "ckpt"), sender_factory=lambda: sender(root, []))
    with pytest.raises(Exception):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


STATEFUL = {
    "rtp_report": ("wager_lines", lambda rows, manifest, paytable, *to: J.rtp_report_stream(rows, manifest, paytable, *to)),
    "symbol_counts": ("wager_lines", lambda rows, manifest, _, *to: J.symbol_count_stream(rows, manifest, *to)),
    "error_incidents": ("app_events", lambda rows, _, __, *to: J.error_incident_stream(rows, *to)),
    "combo_counts": ("wager_lines", lambda rows, manifest, _, *to: J.combo_count_stream(rows, manifest, *to)),
    "like_counts": ("like_rows", lambda rows, _, __, *to: J.like_count_stream(rows, *to)),
}


@pytest.mark.parametrize("job", STATEFUL)
def test_waiting_files_share_a_batch(spark, small, tmp_path, job):
    table, start = STATEFUL[job]
    rows = read_table(spark, small, table)
    rows.repartition(4).write.parquet(f"{tmp_path}/{table}.parquet")
    query = start(stream_table(spark, str(tmp_path), table), read_table(spark, small, "log_manifest"),
                  read_table(spark, small, "paytable"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [rows.count()]


def _state_partitions(checkpoint):
    """The number of state partitions of each stateful step."""
    return {len([p for p in step.iterdir() if p.name.isdigit()]) for step in (checkpoint / "state").iterdir()}


@pytest.mark.parametrize("job", ["error_incidents", "combo_counts", "like_counts"])
def test_state_partitions_are_bounded_and_kept(spark, small, tmp_path, monkeypatch, job):
    table, start = STATEFUL[job]
    cores, setting = spark.sparkContext.defaultParallelism, "spark.sql.shuffle.partitions"
    rows, before = read_table(spark, small, table).limit(200), spark.conf.get(setting)

    def run(name, most):
        monkeypatch.setattr(session, "STATE_PARTITIONS", most)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
        start(stream_table(spark, str(tmp_path), table), read_table(spark, small, "log_manifest"),
              read_table(spark, small, "paytable"), f"{tmp_path}/{name}/out", f"{tmp_path}/{name}/checkpoint").awaitTermination()
        assert spark.conf.get(setting) == str(cores + 3)
        return _state_partitions(tmp_path / name / "checkpoint")

    try:
        spark.conf.set(setting, cores + 3)
        assert run("bounded", 1) == {cores}
        assert run("free", cores + 5) == {cores + 3}
        assert run("free", 1) == {cores + 3}
    finally:
        spark.conf.set(setting, before)
