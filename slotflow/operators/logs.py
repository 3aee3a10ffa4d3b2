"""Server, syslog and application log parsing as column expressions.

All parsing is JVM-side (split, regex, JSON) and never fails a job on a
malformed line: missing pieces become nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.functions.text import null_if_empty, once, split_fields, strip_chars, strip_trailing, strip_ws
from slotflow.functions.times import SERVER_FORMAT, parse_log_time, parse_offset_time

EMBEDDED_REELS = "struct<reels:array<struct<symbol:string,yoffset:int>>>"
SYSLOG_COLUMNS = ["generated_at", "received_at", "source_id", "source_name", "source_ip",
                  "facility_name", "severity_name", "message"]
LEVELS = ["DEBUG", "INFO", "WARN", "ERROR", "FATAL"]


def path_contains(part: str) -> Column:
    return F.col("file").contains(part)


def path_ends_with(suffix: str) -> Column:
    return F.col("file").endswith(suffix)


def tab_message(lines: DataFrame, field_index: int = 2) -> DataFrame:
    """The tab-separated message field (0-based ``field_index``) of lines long enough to have it."""
    fields = split_fields("line", "\t")
    return (lines.withColumn("_fields", fields)
            .where(F.size("_fields") > field_index)
            .withColumn("message", F.get("_fields", field_index)).drop("_fields"))


def embedded_payload(message: Column) -> Column:
    """Text from 3 characters past the first ': ' up to the next single quote; null if either is missing."""
    colon = F.instr(message, ": ")
    rest = message.substr(colon + 3, F.length(message))
    end = F.instr(rest, "'")
    return F.when((colon > 0) & (end > 0), rest.substr(F.lit(1), end - 1))


def embedded_reels(lines: DataFrame, min_length: int = 53, marker: str = "reels", keep: Sequence[str] = ()) -> DataFrame:
    """Reels JSON embedded in messages containing ``marker`` and longer than ``min_length``.

    The cheap filters run on the raw message before any parsing.  The columns ``keep`` follow the result.
    """
    msgs = tab_message(lines).where(F.col("message").contains(marker) & (F.length("message") > min_length))
    payload = embedded_payload(F.col("message"))
    parsed = F.from_json(payload, EMBEDDED_REELS)
    strict = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    one = payload.startswith("{") & F.try_variant_get(strict, "$[1]", "variant").isNull()
    valid = strict.isNotNull() & one
    return msgs.select("line_id", "file", F.length("message").cast("int").alias("message_length"),
                       F.when(valid, payload).alias("payload"), F.when(valid, parsed["reels"]).alias("reels"), *keep)


def position_symbol_counts(rows: DataFrame, column: str = "reels") -> DataFrame:
    """Rows per 1-based position and symbol (null symbols counted under null)."""
    return (rows.where(F.col(column).isNotNull())
            .select(F.posexplode(column).alias("_pos", "_r"))
            .groupBy((F.col("_pos") + 1).cast("int").alias("reel"), F.col("_r.symbol").alias("symbol"))
            .agg(F.count(F.lit(1)).alias("n")))


def route_by_length(msgs: DataFrame, cut: int = 53) -> DataFrame:
    """Each message to every branch whose condition holds: 'short' (< cut), 'long' (> cut)."""
    n = F.length("message")
    branches = F.array_compact(F.array(F.when(n < cut, F.lit("short")), F.when(n > cut, F.lit("long"))))
    return msgs.select("line_id", F.explode(branches).alias("branch"), "message")


def outcome_tokens(line: Column) -> Column:
    """Comma-separated tokens with spaces and tabs stripped, empty tokens dropped, order kept."""
    return F.filter(F.transform(split_fields(line, ","), lambda x: strip_chars(x, " \t")), lambda x: x != "")


def delimited_fields(line: Column, sep: str, n: int) -> list[Column]:
    """The first ``n`` fields of a delimited line; missing and empty fields are null."""
    f = split_fields(line, sep)
    return [null_if_empty(F.get(f, i)) for i in range(n)]


def marked_payload(lines: DataFrame) -> DataFrame:
    """Text between the first '<' (+2) and the first '>>'; otherwise the whole line, unmarked."""
    line = F.col("line")
    a = F.instr(line, "<")
    b = F.instr(line, ">>")
    marked = (a > 0) & (b > 0) & (a + 2 <= b)
    return lines.select("line_id", F.when(marked, line.substr(a + 2, b - (a + 2))).otherwise(line).alias("payload"),
                        marked.alias("marked"))


def syslog_rows(lines: DataFrame) -> DataFrame:
    """Nine tab-separated syslog columns; the message keeps further tabs; short lines pad with null."""
    f = F.split(F.col("line"), "\t", 9)
    first = F.get(f, 0)
    ident = F.when(first.rlike(r"^[+-]?[0-9]+$"), first.try_cast("bigint"))
    return lines.select("line_id", "archive", ident.alias("id"),
                        *[F.get(f, i + 1).alias(name) for i, name in enumerate(SYSLOG_COLUMNS)])


def kv_pairs(message: Column) -> Column:
    """'k#v#k#v' as an array of (key, value) structs, the last pair of a repeated key winning.

    Trailing '#' characters are removed first; an unpaired last token is dropped.
    Pairs are sorted by key and then by position (latest first), and the first
    pair of each key is kept.  Tokens and sorted pairs are each computed once, so
    the cost grows little faster than the message.
    """
    def pairs(tokens):
        n = F.floor(F.size(tokens) / 2).cast("int")
        idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(idx, lambda i: F.struct(F.get(tokens, 2 * i).alias("key"), (-i).alias("i"),
                                                   F.get(tokens, 2 * i + 1).alias("value")))

    def newest(ordered):
        last = F.filter(ordered, lambda p, j: (j == 0) | (F.get(ordered, j - 1)["key"] != p["key"]))
        return F.transform(last, lambda p: F.struct(p["key"].alias("key"), p["value"].alias("value")))

    return once(F.sort_array(once(F.split(strip_trailing(message, "#"), "#", -1), pairs)), newest)


def kv_map(message: Column) -> Column:
    """Key-value map of a '#'-delimited message; null when the message has no '#'."""
    return F.when(message.contains("#"), F.map_from_entries(kv_pairs(message)))


def numbered_results(message: Column, prefix: str = "results") -> Column:
    """Tokens 1.. of a '#'-delimited message as ``<prefix>1``, ``<prefix>2``, ... (token 0 dropped)."""
    tokens = F.split(strip_trailing(message, "#"), "#", -1)
    rest = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.map_from_entries(F.transform(rest, lambda x, i: F.struct(
        F.concat(F.lit(prefix), (i + 1).cast("string")).alias("key"), x.alias("value"))))


def level_rank(level: Column) -> Column:
    """Severity rank 1..5 (DEBUG..FATAL), case-insensitive after trimming; null when unknown."""
    norm = F.upper(strip_ws(level))
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(LEVELS, start=1))):
        rank = F.when(norm == name, F.lit(i)).otherwise(rank)
    return rank


def log_documents(events: DataFrame, min_level: str = "INFO") -> DataFrame:
    """Index documents of events at or above ``min_level`` (events already one per id)."""
    floor = LEVELS.index(min_level.upper()) + 1
    rank = level_rank(F.col("level"))
    return events.where(rank >= floor).select(
        "event_id", F.col("host").alias("host_name"), F.col("app").alias("application_name"),
        F.col("ts").alias("timestamp"), "logger", F.upper(strip_ws(F.col("level"))).alias("level"),
        F.unix_millis(F.col("ts")).alias("my_time_es"), "message", kv_map(F.col("message")).alias("fields"),
        F.col("exception_class").alias("class_name"), "stack_trace")


def reel_event_documents(events: DataFrame, app: str = "reel-feed", at: Column | None = None) -> DataFrame:
    """Numbered result documents of one application's events (already one per id)."""
    now = at if at is not None else F.current_timestamp()
    return events.where(F.col("app") == app).select(
        "event_id", numbered_results(F.col("message")).alias("results"), F.unix_millis(now).alias("my_time"))


def one_per_event(events: DataFrame, key: Sequence[str] = ("event_id",)) -> DataFrame:
    """Drop repeated deliveries (identical rows sharing an event id)."""
    return events.dropDuplicates(list(key))


def syslog_messages(lines: DataFrame) -> DataFrame:
    """Messages of hosted-syslog lines: record_id, ts, host, message."""
    return syslog_rows(lines).select(F.col("line_id").alias("record_id"), parse_offset_time("generated_at").alias("ts"),
                                     F.col("source_name").alias("host"), "message")


def server_messages(lines: DataFrame) -> DataFrame:
    """Messages of game-server lines, whose host is the folder that holds the log: record_id, ts, host, message."""
    time = F.split_part("line", F.lit("\t"), F.lit(1))
    return tab_message(lines).select(F.col("line_id").alias("record_id"), parse_log_time(time, F.lit(SERVER_FORMAT)).alias("ts"),
                                     F.get(F.slice(F.split("file", "/"), -2, 1), 0).alias("host"), "message")


def event_messages(events: DataFrame) -> DataFrame:
    """Messages of application events: record_id, ts, host, message."""
    return events.select(F.col("event_id").alias("record_id"), "ts", "host", "message")


def stack_frames(trace: Column) -> Column:
    """The lines of a stack trace that name a place in the code ('at ...'), in order, without their indent; empty without any."""
    lines = F.transform(F.split(trace, "\n", -1), lambda line: F.ltrim(line, F.lit(" \t")))
    frames = F.transform(F.filter(lines, lambda line: line.startswith("at ")), lambda line: F.regexp_replace(line, r"\r\z", ""))
    return F.coalesce(frames, F.array().cast("array<string>"))


def error_groups(events: DataFrame) -> DataFrame:
    """Distinct errors by application, exception class and stack frames, with how often, where and when each arose.

    Takes events with an exception class or a stack trace, each ``event_id`` once.  Traces are long and few differ, so events
    move with a digest of what tells errors apart, and each task sends the frames of an error once.
    """
    error = ["app", "exception_class", "frames"]
    found = (events.where(F.col("exception_class").isNotNull() | F.col("stack_trace").isNotNull())
             .withColumn("frames", stack_frames(F.col("stack_trace"))))
    found = found.withColumn("error", F.sha2(F.to_json(F.struct(*error)), 256))
    counts = one_per_event(found.select("event_id", "error", "host", "ts")).groupBy("error").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("host").alias("hosts"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"), F.min(F.struct("ts", "event_id"))["event_id"].alias("example_id"))
    names = found.groupBy("error").agg(*[F.first(c).alias(c) for c in error])
    return counts.join(names, "error").select(*error, "events", "hosts", "first_ts", "last_ts", "example_id")


def message_patterns(messages: DataFrame, keys: Sequence[str] = ("source",)) -> DataFrame:
    """Messages with every run of digits replaced by '<n>', and the records, hosts and times of each such pattern.

    ``messages`` has ``ts``, ``host`` and ``message``; null messages are left out.  Records are first counted for each host, so
    a pattern that most messages follow reaches its task as one row for each host.
    """
    pattern = F.regexp_replace("message", "[0-9]+", "<n>").alias("pattern")
    per_host = (messages.where(F.col("message").isNotNull()).select(*keys, pattern, "host", "ts").groupBy(*keys, "pattern", "host")
                .agg(F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return per_host.groupBy(*keys, "pattern").agg(
        F.sum("records").alias("records"), F.count("host").alias("hosts"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"))
