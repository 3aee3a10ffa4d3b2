"""Wager logs: the manifest of log files and the JSON spin records in them.

A wager log line is one JSON object per spin.  Game servers often append one
surplus ``}``; that form is accepted.  Everything else that is not exactly one
JSON object (noise, empty or truncated lines, trailing text) is rejected with
a reason, as are records without reels, with a null symbol, or with a credit
field that is not an integer.  Rejected lines are kept apart, never dropped
silently, so every selected line lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.functions.text import is_true_flag
from slotflow.functions.times import parse_log_time

# Declared schema of one wager record.  restrictedCurrencyTotal drifts between
# an object and a bare number, so it is read as text; it is not used further.
WAGER_FIELDS = (
    "reels:array<struct<symbol:string>>,"
    "creditsTotal:int,creditsWagered:int,creditsWon:int,"
    "wagerOutcome:string,time:string,restrictedCurrencyTotal:string,_end:int"
)
# Money is read as a variant, which keeps every digit and tells a number from a text.
MONEY_FIELDS = "currencyWagered:variant,currencyWon:variant"
JSON_SPACE = " \t\r\n"

FLAT_SPIN_COLUMNS = ["line_id", "dataset", "file", "symbols", "credits_total",
                     "credits_wagered", "credits_won", "outcome", "ts"]
SPIN_KEY = ["dataset", "symbols", "credits_total", "credits_wagered", "credits_won", "outcome", "ts"]


def normalize_manifest(manifest: DataFrame) -> DataFrame:
    """Manifest rows with ``skipped`` parsed as a real boolean.

    ``skip`` is hand-typed: only 'true' (any case, surrounding white space
    ignored) skips; null, empty, 'false', 'no' and anything else do not.
    """
    return manifest.select("file", "dataset", "time_format", "skip",
                           is_true_flag("skip").alias("skipped"))


def select_wager_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of the listed, non-skipped log files, tagged with dataset and time format.

    The manifest has one row per log file; Spark broadcasts it when its size
    allows, and the line scan is then not shuffled for this join.
    """
    listed = (normalize_manifest(manifest).where(~F.col("skipped"))
              .select("file", "dataset", "time_format"))
    return lines.select("line_id", "file", "line").join(listed, "file", "inner")


def _parse_candidates(line: Column, fields: str) -> Column:
    """Records parsed from a line holding one JSON object, optionally followed by one '}'.

    The text is read as the first element of an array whose second element is an
    end mark, so anything before, after or between objects shows.  A line ending in
    '}}' is first tried without its last character.
    """
    text = F.trim(line, F.lit(JSON_SPACE))
    strict = {"allowSingleQuotes": "false"}
    array = lambda x: F.from_json(F.concat(F.lit("["), x, F.lit(',{"_end":1}]')), f"array<struct<{fields}>>", strict)
    without_surplus = array(text.substr(F.lit(1), F.length(text) - 1))
    return F.coalesce(F.when(text.endswith("}}"), without_surplus), array(text))


def _single_object(line: Column, candidates: Column) -> Column:
    alone = (F.size(candidates) == 2) & F.get(candidates, F.lit(1))["_end"].eqNullSafe(F.lit(1))
    return F.when(F.ltrim(line, F.lit(JSON_SPACE)).startswith("{") & alone, candidates[0])


def _cents(money: Column) -> Column:
    """The ``value`` of an amount of money, rounded half up to cents; null unless it is a JSON number."""
    value = F.try_variant_get(money, "$.value", "variant")
    number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(number, F.round(F.try_variant_get(value, "$", "decimal(38,20)"), 2)).cast("decimal(38,2)")


def parse_wager_lines(selected: DataFrame, zone: str = "UTC", keep: tuple[str, ...] = (), money: bool = False) -> DataFrame:
    """Parse selected wager lines; ``reason`` is null for accepted lines.

    Output: line_id, dataset, file, symbols, credits_total, credits_wagered,
    credits_won, outcome, ts, reason (plus the ``keep`` columns).  ``ts`` is the record time read in
    ``zone`` by the file's format; a time that does not match gives null and
    the spin is still accepted.  With ``money``, the currency amounts follow as ``wagered`` and ``won``.
    """
    rec = F.col("_rec")
    reels = rec["reels"]
    reason = (
        F.when(F.col("line").isNull() | (F.trim(F.col("line")) == ""), F.lit("empty line"))
        .when(rec.isNull(), F.lit("not a single JSON object"))
        .when(reels.isNull() | (F.size(reels) == 0), F.lit("reels missing or empty"))
        .when(F.exists(reels, lambda r: r.isNull() | r["symbol"].isNull()), F.lit("null symbol"))
        .when(rec["creditsTotal"].isNull(), F.lit("creditsTotal is not an integer"))
        .when(rec["creditsWagered"].isNull(), F.lit("creditsWagered is not an integer"))
        .when(rec["creditsWon"].isNull(), F.lit("creditsWon is not an integer"))
    )
    parsed = F.struct(
        F.transform(reels, lambda r: r["symbol"]).alias("symbols"),
        rec["creditsTotal"].alias("credits_total"),
        rec["creditsWagered"].alias("credits_wagered"),
        rec["creditsWon"].alias("credits_won"),
        rec["wagerOutcome"].alias("outcome"),
        parse_log_time(rec["time"], F.col("time_format"), zone).alias("ts"),
        reason.alias("reason"),
        *([_cents(rec["currencyWagered"]).alias("wagered"), _cents(rec["currencyWon"]).alias("won")] if money else []),
    )
    fields = f"{WAGER_FIELDS},{MONEY_FIELDS}" if money else WAGER_FIELDS
    # The parsed record is emitted through a one-row generator: filters on its
    # fields (accepted vs rejected) then stay above it instead of being pushed
    # into the scan with the JSON parse inlined once per referenced field.
    return (
        selected.withColumn("_arr", _parse_candidates(F.col("line"), fields))
        .withColumn("_rec", _single_object(F.col("line"), F.col("_arr")))
        .select("line_id", "dataset", "file", *keep, F.inline(F.array(parsed)))
    )


def flat_spins(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed flat spins, one row per line (repeats kept)."""
    return parsed.where(F.col("reason").isNull()).select(*FLAT_SPIN_COLUMNS)


def wager_line_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected lines with the first failed check as ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file", "reason")


def load_flat_spins(lines: DataFrame, manifest: DataFrame, zone: str = "UTC") -> DataFrame:
    return flat_spins(parse_wager_lines(select_wager_lines(lines, manifest), zone))
