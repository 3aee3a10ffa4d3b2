"""A store of log files: names of any form, lines that only a line feed ends, and a report of missing logs."""

import os
import tempfile

from slotflow.sinks.files import write_log_store
from slotflow.sources.text import missing_logs, read_listed_logs

# These log names and lines are made up.
LINES = {
    "hall/a.log": ["one\r", "two\rthree", "", "", "{broken"],
    "hall/A.log": ["upper"],
    " hall/a.log": ["space"],
    "a.log": ["short"],
    "../a*[b]{c}?=%20+é.log": ["odd name", "a\nb\n"],
    "x" * 300: ["long name"],
    "unlisted.log": ["no"],
    "skipped.log": ["no"],
}


def stored(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="logs-"), "store")
    write_log_store(spark.createDataFrame([(f, line) for f, lines in LINES.items() for line in lines], "file string, line string"), folder)
    listed = [(f, f"set {k}", "f", skip) for k, (f, skip) in enumerate(
        [(f, None) for f in LINES if f not in ("unlisted.log", "skipped.log")] + [("skipped.log", " TRUE\t"), ("gone.log", "no"), ("away.log", "true")])]
    return spark.createDataFrame(listed, "file string, dataset string, time_format string, skip string"), folder


def test_listed_logs_come_back_unchanged(spark):
    manifest, folder = stored(spark)
    assert len([f for f in os.listdir(folder) if f.startswith("log=")]) == len(LINES)
    found = {}
    for row in read_listed_logs(spark, manifest, folder).collect():
        found.setdefault(row.file, []).append(row.line)
        assert row.dataset.startswith("set ") and row.time_format == "f"
    want = {f: sorted("\n".join(lines).split("\n")) for f, lines in LINES.items() if f not in ("unlisted.log", "skipped.log")}
    assert {f: sorted(lines) for f, lines in found.items()} == want


def test_missing_logs_are_reported(spark):
    manifest, folder = stored(spark)
    assert [r.file for r in missing_logs(spark, manifest, folder).collect()] == ["gone.log"]


def test_folders_of_other_logs_are_not_read(spark):
    manifest, folder = stored(spark)
    plan = read_listed_logs(spark, manifest.where("file = 'a.log'"), folder)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
