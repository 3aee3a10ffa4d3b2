"""Streaming jobs.  Each builder takes a streaming DataFrame and folders for output and
checkpoint, and returns a started ``StreamingQuery``.

All sinks are ``foreachBatch`` writers into a ``BatchStore`` (idempotent per
batch id), optionally also delivering documents through an injected sender;
progress and state live in the checkpoint, so a restart after a stop resumes
without losing or double-counting input.  Stateless jobs never hold state;
the stateful ones keep only what the result needs: the distinct spin keys
(de-duplication across batches) and one counter per group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotflow.operators import counts as C
from slotflow.operators import likes as L
from slotflow.operators import logs as LG
from slotflow.operators import par as P
from slotflow.session import bounded_state_partitions
from slotflow.sinks.index import deliver_documents
from slotflow.sources import wagers as W
from slotflow.streaming.store import BatchStore


def _start(df: DataFrame, handler, checkpoint: str, name: str, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if output_mode == "append":  # these streams hold no state
        return writer.start()
    with bounded_state_partitions(df.sparkSession):
        return writer.start()


def _stateless(shape: Callable[[DataFrame], DataFrame], store: BatchStore,
               documents: Callable[[DataFrame], DataFrame] | None = None,
               sender_factory: Callable[[], object] | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        written = store.write(shape(batch), batch_id)
        if sender_factory is not None and documents is not None:
            deliver_documents(documents(batch.sparkSession.read.parquet(written)), sender_factory)
    return handle


def log_document_stream(events: DataFrame, out_dir: str, checkpoint: str, min_level: str = "INFO",
                        sender_factory=None, available_now: bool = True) -> StreamingQuery:
    """Index application log events as they arrive; repeated deliveries overwrite by event id."""
    def shape(batch):
        return LG.log_documents(batch.dropDuplicates(["event_id"]), min_level)

    def docs(rows):
        return rows.select(F.concat(F.lit("logs-"), F.col("application_name")).alias("index"),
                           F.sha2(F.col("event_id").cast("string"), 256).alias("doc_id"),
                           F.to_json(F.struct(*[c for c in rows.columns])).alias("body"))
    return _start(events, _stateless(shape, BatchStore(out_dir), docs, sender_factory), checkpoint,
                  "log_documents", available_now=available_now)


def reel_event_stream(events: DataFrame, out_dir: str, checkpoint: str, app: str = "reel-feed",
                      available_now: bool = True) -> StreamingQuery:
    """Numbered result documents of reel-feed events; my_time is the micro-batch time."""
    def shape(batch):
        return LG.reel_event_documents(batch.where(F.col("app") == app).dropDuplicates(["event_id"]), app)
    return _start(events, _stateless(shape, BatchStore(out_dir)), checkpoint, "reel_events",
                  available_now=available_now)


def rolled_log_stream(lines: DataFrame, out_dir: str, checkpoint: str, suffix: str = "/outcomes.log",
                      sender_factory=None, available_now: bool = True) -> StreamingQuery:
    """Token sequences of each closed outcome-log file, each file taken once."""
    def shape(batch):
        return (batch.where(F.col("file").endswith(suffix))
                .select("line_id", "file", LG.outcome_tokens(F.col("line")).alias("tokens")))

    def docs(rows):
        return rows.select(F.lit("outcomes").alias("index"), F.sha2(F.col("line_id").cast("string"), 256)
                           .alias("doc_id"), F.to_json(F.struct("line_id", "file", "tokens")).alias("body"))
    return _start(lines, _stateless(shape, BatchStore(out_dir), docs, sender_factory), checkpoint,
                  "rolled_logs", available_now=available_now)


def syslog_stream(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Typed syslog rows as archive lines arrive."""
    return _start(lines, _stateless(LG.syslog_rows, BatchStore(out_dir)), checkpoint, "syslog_rows",
                  available_now=available_now)


def wager_reject_stream(lines: DataFrame, manifest: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Quarantine of rejected wager lines as they arrive."""
    rejects = W.wager_line_rejects(W.parse_wager_lines(W.select_wager_lines(lines, manifest)))
    return _start(rejects, lambda b, i: BatchStore(out_dir).write(b, i), checkpoint, "wager_rejects",
                  available_now=available_now)


def _reel_counts_stream(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Running counts of every symbol per dataset and reel over distinct three-reel spins.

    The de-duplication state holds one key per distinct spin; the aggregation
    state one counter per (dataset, reel, symbol).  No watermark: late spins
    count like others.
    """
    spins = W.flat_spins(W.parse_wager_lines(W.select_wager_lines(lines, manifest)))
    distinct = spins.where(F.size("symbols") == 3).dropDuplicates(W.SPIN_KEY)
    return C.reel_symbol_counts(distinct)


def symbol_count_stream(lines: DataFrame, manifest: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Per-dataset named symbol counts (plus Any bars), rewritten as a snapshot each batch."""
    def handle(batch, batch_id):
        BatchStore(out_dir).write(C.named_symbol_counts(batch).select("dataset", "symbol", "reel", "n"), batch_id)
    return _start(_reel_counts_stream(lines, manifest), handle, checkpoint, "symbol_counts", "complete",
                  available_now)


def rtp_report_stream(lines: DataFrame, manifest: DataFrame, paytable: DataFrame, out_dir: str,
                      checkpoint: str, sender_factory=None, available_now: bool = True) -> StreamingQuery:
    """Each dataset's RTP report (classic sheet formula), recomputed from the running counts each batch."""
    def handle(batch, batch_id):
        sheet = P.par_sheet(C.named_symbol_counts(batch), paytable)
        report = P.rtp_report(sheet)
        written = BatchStore(out_dir).write(report, batch_id)
        if sender_factory is not None:
            rows = batch.sparkSession.read.parquet(written)
            docs = rows.select(F.concat(F.lit("rtp-sample-par-"), F.col("dataset")).alias("index"),
                               F.sha2(F.concat_ws("\u0001", "dataset", "code"), 256).alias("doc_id"),
                               F.to_json(F.struct(*[c for c in rows.columns if c != "dataset"])).alias("body"))
            deliver_documents(docs, sender_factory)
    return _start(_reel_counts_stream(lines, manifest), handle, checkpoint, "rtp_report", "complete",
                  available_now)


def like_count_stream(rows: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Item popularity counts; changed counters are upserted each batch (update mode)."""
    pairs = L.like_pairs(rows).where(F.col("item").isNotNull())
    counts = pairs.groupBy("item").agg(F.count("uid").alias("n"))
    return _start(counts, lambda b, i: BatchStore(out_dir).write(b, i), checkpoint, "like_counts", "update",
                  available_now)


def combo_count_stream(lines: DataFrame, manifest: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Rows per dataset and reel combination over all parsed spins (repeats kept); changed
    counters are upserted each batch (update mode), one state entry per combination."""
    spins = W.flat_spins(W.parse_wager_lines(W.select_wager_lines(lines, manifest)))
    counts = spins.groupBy("dataset", "symbols").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, lambda b, i: BatchStore(out_dir).write(b, i), checkpoint, "combo_counts", "update",
                  available_now)


def error_incident_stream(events: DataFrame, out_dir: str, checkpoint: str, gap: str = "2 hours",
                          available_now: bool = True) -> StreamingQuery:
    """Errors of each application grouped into incidents, rewritten as a snapshot each batch.

    An error joins an incident if it lies at most ``gap`` from one of its errors.  There is no watermark: a late error
    counts like others and may join two incidents.  State holds the ids of errors and one entry per incident.
    """
    errors = events.where(LG.level_rank(F.col("level")) >= LG.LEVELS.index("ERROR") + 1).dropDuplicates(["event_id"])
    incidents = errors.groupBy("app", F.session_window("ts", gap)).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("errors"),
        F.size(F.collect_set("host")).cast("bigint").alias("hosts"),
        F.array_sort(F.collect_set("exception_class")).alias("exception_classes")).drop("session_window")
    return _start(incidents, lambda b, i: BatchStore(out_dir).write(b, i), checkpoint, "error_incidents", "complete",
                  available_now)
