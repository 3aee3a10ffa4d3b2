"""Jobs over game-server, syslog and application logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.functions.times import SERVER_FORMAT
from slotflow.operators import logs as LG
from slotflow.operators.relational import conform_to_mapping, filter_matches, union_tagged
from slotflow.plans.wagers import flat_spins
from slotflow.session import use_utc
from slotflow.sources.tables import read_table, spread


def _server(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "server_lines")


def embedded_reels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reels JSON embedded in game-server messages, parsed."""
    return LG.embedded_reels(_server(spark, data_dir).where(LG.path_contains("/gw.os.log")))


def embedded_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols by reel position over the embedded reels."""
    return LG.position_symbol_counts(embedded_reels(spark, data_dir))


def server_log_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reel messages routed into short and long branches by length."""
    msgs = LG.tab_message(_server(spark, data_dir).where(LG.path_contains("/gw.os.log")))
    return LG.route_by_length(msgs.where(F.col("message").contains("reels")))


def outcome_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered outcome tokens of each outcome-log line."""
    lines = _server(spark, data_dir).where(LG.path_ends_with("/outcomes.log"))
    return lines.select("line_id", "file", LG.outcome_tokens(F.col("line")).alias("tokens"))


def loss_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two fields of the semicolon-delimited losses log."""
    lines = _server(spark, data_dir).where(LG.path_ends_with("/losses.log"))
    first, second = LG.delimited_fields(F.col("line"), ";", 2)
    return lines.select("line_id", first.alias("line"), second.alias("losses"))


def reel_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the corrected reel-offset CSV logs, stamped with the run time."""
    use_utc(spark)
    lines = _server(spark, data_dir).where(LG.path_ends_with("/r2.log"))
    reel, symbol, offset = LG.delimited_fields(F.col("line"), ",", 3)
    return lines.select("line_id", F.current_timestamp().alias("run_at"), reel.try_cast("int").alias("reel"),
                        symbol.alias("symbol"), offset.try_cast("double").alias("yoffset"))


def marked_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbol between '<<' and '>>' markers of game-server lines."""
    return LG.marked_payload(_server(spark, data_dir).where(LG.path_contains("/gw.os.log")))


def syslog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosted-syslog archive lines in their nine columns."""
    return LG.syslog_rows(read_table(spark, data_dir, "syslog_lines"))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "app_events")


def kv_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value pairs of '#'-delimited messages, one row per event and key."""
    events = LG.one_per_event(_events(spark, data_dir).where(F.col("message").contains("#"))
                              .select("event_id", "message"))
    return events.select("event_id", F.inline(LG.kv_pairs(F.col("message"))))


def log_event_documents(spark: SparkSession, data_dir: str, min_level: str = "INFO") -> DataFrame:
    """Index documents of events at or above ``min_level``."""
    events = _events(spark, data_dir)
    floor = LG.LEVELS.index(min_level.upper()) + 1
    kept = events.where(LG.level_rank(F.col("level")) >= floor)
    return LG.log_documents(LG.one_per_event(kept), min_level)


def reel_event_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered result documents of reel-feed events."""
    events = _events(spark, data_dir).where(F.col("app") == "reel-feed")
    return LG.reel_event_documents(LG.one_per_event(events))


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players per application and UTC day from key-value messages.

    Repeated deliveries need no de-duplication: a distinct-count sketch
    ignores repeats.
    """
    events = _events(spark, data_dir).where(F.col("message").contains("#"))
    pairs = events.select("app", F.to_date("ts").alias("day"), F.inline(LG.kv_pairs(F.col("message"))))
    return (pairs.where(F.col("key") == "player").groupBy("app", "day")
            .agg(F.approx_count_distinct("value", 0.01).cast("double").alias("players_est")))


def page_fields(spark: SparkSession, data_dir: str, url_regex: str = r"^https?://") -> DataFrame:
    """Title, body text, body HTML and navigation link texts of crawled pages."""
    from slotflow.operators.pages import extract_page_fields
    return extract_page_fields(spread(read_table(spark, data_dir, "web_pages")), url_regex)


def _messages(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Messages of syslog, application and game-server logs: record_id, ts, host, message."""
    use_utc(spark)
    return {
        "syslog": LG.syslog_messages(read_table(spark, data_dir, "syslog_lines")),
        "app": LG.event_messages(_events(spark, data_dir)),
        "server": LG.server_messages(_server(spark, data_dir).where(LG.path_contains("/gw.os.log"))),
    }


def log_search(spark: SparkSession, data_dir: str, pattern: str = ".*(reels|credits).*") -> DataFrame:
    """Every message of syslog, application and game-server logs that ``pattern`` matches as a whole, with time and host.

    Each source is filtered before its times are read.  An event that was delivered twice is listed once.
    """
    found = {source: filter_matches(messages, "message", pattern) for source, messages in _messages(spark, data_dir).items()}
    found["app"] = found["app"].dropDuplicates(["record_id"])
    return union_tagged(found, "source").select("source", "record_id", "ts", "host", "message")


# Field types of the index of reel results.
BARS_MAPPING = {
    "dt": {"type": "date", "format": [SERVER_FORMAT], "required": True},
    **{f"reel{i}": {"type": "string"} for i in range(5)},
    "application_name": {"type": "string"},
}


def reel_result_documents(spark: SparkSession, data_dir: str, application_name: str = "slot-engine") -> DataFrame:
    """Reel results of wager logs, game-server logs and the reel feed, typed for one index, with typing errors listed."""
    use_utc(spark)
    app = F.lit(application_name).alias("application_name")
    reels = lambda symbols: [F.get(symbols, i).alias(f"reel{i}") for i in range(5)]
    wagers = flat_spins(spark, data_dir).select(F.col("line_id").alias("record_id"), F.col("ts").alias("dt"), *reels(F.col("symbols")), app)
    embedded = LG.embedded_reels(_server(spark, data_dir).where(LG.path_contains("/gw.os.log")), keep=("line",))
    server = embedded.where(F.col("reels").isNotNull()).select(
        F.col("line_id").alias("record_id"), F.split_part("line", F.lit("\t"), F.lit(1)).alias("dt"), *reels(F.col("reels.symbol")), app)
    feed = LG.one_per_event(_events(spark, data_dir).where(F.col("app") == "reel-feed"))
    feed = feed.withColumn("results", LG.numbered_results(F.col("message"))).select(
        F.col("event_id").alias("record_id"), F.col("ts").alias("dt"),
        *[F.try_element_at("results", F.lit(f"results{i + 1}")).alias(f"reel{i}") for i in range(5)], F.col("app").alias("application_name"))
    typed = {source: conform_to_mapping(rows, BARS_MAPPING) for source, rows in (("wager", wagers), ("server", server), ("feed", feed))}
    return union_tagged(typed, "source").select("source", "record_id", *BARS_MAPPING, "errors")


def error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged exceptions, reduced to distinct errors by where in the code they arose."""
    return LG.error_groups(_events(spark, data_dir))


def message_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patterns that syslog, application and game-server messages follow once their numbers are left out."""
    found = _messages(spark, data_dir)
    found["app"] = found["app"].dropDuplicates(["record_id"])
    return LG.message_patterns(union_tagged(found, "source"))
