"""Scheduled report run: every output of the RTP report flow written in one go.

The parsed wager lines are written once as a Parquet table under the output
folder and re-read by every output, so the raw logs are parsed once and a
lost executor never forces a re-parse of the logs.  All outputs go to new
folders under ``out_dir`` (existing paths are never replaced).
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from slotflow.operators import counts as C
from slotflow.operators import documents as D
from slotflow.operators import par as P
from slotflow.operators import spins as S
from slotflow.plans import wagers as PW
from slotflow.sinks.files import write_delimited, write_json
from slotflow.sinks.index import deliver_documents
from slotflow.sources import wagers as W
from slotflow.sources.tables import read_table


def publish_rtp_reports(spark: SparkSession, data_dir: str, out_dir: str, sender_factory=None,
                        run_at=None) -> dict[str, str]:
    """Parse, quarantine, count, price and publish; returns the written folders by name."""
    paths = {name: os.path.join(out_dir, name) for name in (
        "parsed_lines", "rejects", "flat_spins", "symbol_counts", "par_sheet", "rtp_documents")}
    PW.parsed_lines(spark, data_dir).write.mode("errorifexists").parquet(paths["parsed_lines"])
    parsed = spark.read.parquet(paths["parsed_lines"])
    write_delimited(W.wager_line_rejects(parsed), paths["rejects"])
    flat = W.flat_spins(parsed)
    write_delimited(flat, paths["flat_spins"], partition_by=["dataset"])
    counts = C.named_symbol_counts(C.reel_symbol_counts(S.three_reel(S.distinct_spins(flat))))
    write_delimited(counts, paths["symbol_counts"], partition_by=["dataset"])
    counts = spark.read.option("sep", "\t").schema("symbol string, reel int, n bigint, dataset string").csv(
        paths["symbol_counts"])
    sheet = P.par_sheet(counts, read_table(spark, data_dir, "paytable"))
    stamp = F.current_timestamp() if run_at is None else F.lit(run_at).cast("timestamp")
    report = P.rtp_report(sheet, run_at=stamp)
    write_delimited(report.drop("run_at"), paths["par_sheet"], partition_by=["dataset"])
    body_cols = [c for c in report.columns if c != "dataset"]
    docs = D.rows_as_documents(report, F.concat(F.lit("rtp-sample-par-"), F.col("dataset")),
                               ["dataset", "code"], body_cols).select("index", "doc_id", "body")
    write_json(docs, paths["rtp_documents"])
    if sender_factory is not None:
        deliver_documents(spark.read.json(paths["rtp_documents"]), sender_factory)
    return paths
