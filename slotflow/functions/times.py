"""Strict, time-zone-explicit parsing of the wager log time formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotflow.functions.text import col_of

MINUTE_FORMAT = "MM/dd/yyyy HH:mm"
MILLIS_FORMAT = "MM/dd/yyyy HH:mm:ss.SSS"
SERVER_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"

# Month, day and hour may be written with one or two digits.
_MINUTE_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
_MILLIS_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\.(\d{3})$"

_SERVER_RE = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}),(\d{3})\z"
_OFFSET_RE = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def parse_offset_time(text) -> Column:
    """Timestamp of an ISO-8601 text with its offset, e.g. ``2014-04-07T11:23:50-08:00``; anything else gives null."""
    text = col_of(text)
    return F.when(text.rlike(_OFFSET_RE), text.try_cast("timestamp"))


def _build(text: Column, pattern: str, has_seconds: bool, zone: str, date: tuple[int, int, int] = (3, 1, 2)) -> Column:
    def part(i):
        return F.regexp_extract(text, pattern, i).cast("int")
    seconds = F.concat(F.regexp_extract(text, pattern, 6), F.lit("."),
                       F.regexp_extract(text, pattern, 7)).cast("decimal(8,6)") if has_seconds else F.lit(0).cast("decimal(8,6)")
    built = F.try_make_timestamp(*map(part, date), part(4), part(5), seconds, F.lit(zone))
    return F.when(text.rlike(pattern), built)


def parse_log_time(text, time_format, zone: str = "UTC") -> Column:
    """Timestamp of ``text`` read by the per-row ``time_format`` column, in ``zone``.

    The whole text must match the format (one- or two-digit month, day and
    hour allowed in the wager logs); anything else, an impossible date, or null gives null.
    Formats other than those of the wager and server logs fall back to Spark's parser.
    """
    text = col_of(text)
    fmt = col_of(time_format)
    minute = _build(text, _MINUTE_RE, False, zone)
    millis = _build(text, _MILLIS_RE, True, zone)
    other = F.to_utc_timestamp(F.try_to_timestamp(text, fmt), F.lit(zone)) if zone != "UTC" else F.try_to_timestamp(text, fmt)
    return (F.when(fmt == F.lit(MINUTE_FORMAT), minute)
             .when(fmt == F.lit(MILLIS_FORMAT), millis)
             .when(fmt == F.lit(SERVER_FORMAT), _build(text, _SERVER_RE, True, zone, date=(1, 2, 3)))
             .otherwise(other))
