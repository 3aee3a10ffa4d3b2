"""Job outputs: every stored folder holds the job's rows, and its documents reach the index under repeatable ids."""

from __future__ import annotations

import json
import os
import sys
import tempfile
import uuid

import pytest

from slotflow.plans.outputs import OUTPUTS, write_outputs
from slotflow.session import ship_by_value


class FolderSender:
    """A stand-in for a search-index client that appends bulk bodies to files in a folder."""

    def __init__(self, folder, missing=()):
        self.folder = folder
        self.missing = missing

    def index_exists(self, name):
        return name not in self.missing

    def bulk(self, body, timeout):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            f.write(body)


ship_by_value(sys.modules[__name__])


@pytest.mark.parametrize("name", OUTPUTS)
def test_outputs_hold_all_rows(spark, small, name):
    out, sent = tempfile.mkdtemp(prefix="outputs-"), tempfile.mkdtemp(prefix="index-")
    written = write_outputs(spark, small, out, [name], lambda: FolderSender(sent))
    output = OUTPUTS[name]
    rows = output.job(spark, small)
    expected = rows.count()
    assert expected > 0
    forms = {"text": output.text, "json": output.json, "documents": output.index is not None or output.documents}
    assert set(written) == {f"{name}/{form}" for form, used in forms.items() if used}
    if output.text:
        assert spark.read.text(written[f"{name}/text"]).count() == expected
        folders = {f.split("=")[0] for f in os.listdir(written[f"{name}/text"]) if "=" in f}
        assert folders == set(output.folders)
    if output.json:
        assert set(spark.read.json(written[f"{name}/json"]).columns) == set(rows.columns)
    if output.index:
        lines = [line for f in os.listdir(sent) for line in open(os.path.join(sent, f)).read().splitlines()]
        actions = [json.loads(line)["index"] for line in lines[::2]]
        assert len(actions) == expected
        assert len({(a["_index"], a["_id"]) for a in actions}) == rows.select(*output.key).distinct().count()
        assert all(a["_index"].startswith(output.index) for a in actions)
        assert all(set(json.loads(line)) == set(rows.columns) for line in lines[1::2])


def test_documents_are_shipped_as_they_are(spark, small):
    sent = tempfile.mkdtemp(prefix="index-")
    write_outputs(spark, small, tempfile.mkdtemp(prefix="outputs-"), ["spin_documents"], lambda: FolderSender(sent))
    lines = [line for f in os.listdir(sent) for line in open(os.path.join(sent, f)).read().splitlines()]
    got = {(a["_index"], a["_id"], body) for a, body in zip((json.loads(line)["index"] for line in lines[::2]), lines[1::2])}
    assert got == {tuple(r) for r in OUTPUTS["spin_documents"].job(spark, small).collect()}


def test_missing_index_and_existing_folder_stop_the_run(spark, small):
    out = tempfile.mkdtemp(prefix="outputs-")
    with pytest.raises(Exception, match="does not exist"):
        write_outputs(spark, small, out, ["frequent_likes"],
                      lambda: FolderSender(tempfile.mkdtemp(prefix="index-"), ["frequent-likes"]))
    with pytest.raises(Exception, match="(?i)already.exists"):
        write_outputs(spark, small, out, ["frequent_likes"])
