"""Storing job results as files, and shipping them to a search index.

Each job writes below its own new folder of ``out_dir``.  Index documents are written as
JSON lines first and sent from there, so a failed delivery is repeated without computing
the job again; their ids come from the row's key, so a repeated delivery replaces them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.operators.documents import rows_as_documents
from slotflow.plans import log_jobs, spins, text_jobs, wagers
from slotflow.sinks.files import write_delimited, write_json
from slotflow.sinks.index import deliver_documents


@dataclass(frozen=True)
class Output:
    """Where the rows of a job go: delimited text, JSON lines, index documents, or several of them."""

    job: Callable[[SparkSession, str], DataFrame]
    text: bool = False
    folders: tuple[str, ...] = ()   # columns with one text folder per value
    json: bool = False
    index: str | None = None
    key: tuple[str, ...] = ()       # columns that identify a document
    index_suffix: str | None = None  # column whose value ends the index name
    documents: bool = False         # the rows are documents already


OUTPUTS = {
    "like_pairs": Output(text_jobs.like_pairs, index="like-pairs", key=("row_id", "item")),
    "frequent_likes": Output(text_jobs.frequent_likes, index="frequent-likes", key=("item",)),
    "top_words": Output(text_jobs.top_words, text=True),
    "bigram_shares": Output(text_jobs.bigram_shares, text=True, folders=("word",)),
    "loss_records": Output(log_jobs.loss_records, index="losses", key=("line_id",)),
    "outcome_sequences": Output(log_jobs.outcome_sequences, index="outcomes", key=("line_id",)),
    "reel_offsets": Output(log_jobs.reel_offsets, text=True),
    "log_event_documents": Output(log_jobs.log_event_documents, index="log-events", key=("event_id",)),
    "combo_wagers": Output(spins.combo_wagers, json=True, index="combo-wagers",
                           key=("dataset", "symbols", "credits_wagered")),
    "combo_counts_no_blank": Output(spins.combo_counts_no_blank, text=True),
    "disputed_spins": Output(wagers.disputed_spins, json=True),
    "reel_result_documents": Output(log_jobs.reel_result_documents, index="bars", key=("source", "record_id")),
    "spin_documents": Output(spins.spin_documents, documents=True),
    "rtp_all_datasets": Output(wagers.rtp_all_datasets, index="rtp-sample-par-", key=("dataset", "code"),
                               index_suffix="dataset"),
}


def write_outputs(spark: SparkSession, data_dir: str, out_dir: str, names: Iterable[str] = tuple(OUTPUTS),
                  sender_factory: Callable[[], object] | None = None) -> dict[str, str]:
    """Run the named jobs and write their outputs; returns the written folders by ``<job>/<form>``.

    Documents are also delivered when a ``sender_factory`` is given.  An existing folder, a
    missing index or a sender's error stops the run.
    """
    written = {}

    def folder(name: str, form: str) -> str:
        written[f"{name}/{form}"] = os.path.join(out_dir, name, form)
        return written[f"{name}/{form}"]

    for name in names:
        output = OUTPUTS[name]
        rows = output.job(spark, data_dir)
        if output.text:
            write_delimited(rows, folder(name, "text"), partition_by=output.folders)
        if output.json:
            write_json(rows, folder(name, "json"))
        if output.index or output.documents:
            index = F.lit(output.index)
            if output.index_suffix:
                index = F.concat(index, F.col(output.index_suffix))
            documents = rows if output.documents else rows_as_documents(rows, index, list(output.key), rows.columns)
            path = folder(name, "documents")
            write_json(documents.select("index", "doc_id", "body"), path)
            if sender_factory is not None:
                stored = spark.read.schema("index string, doc_id string, body string").json(path)
                deliver_documents(stored, sender_factory)
    return written
