"""String helpers expressed as built-in Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chars(c, chars: str = " \t") -> Column:
    """Remove the given characters from both ends (``trim`` only removes spaces)."""
    import re
    cls = "".join(re.escape(ch) if ch != "\t" else "\\t" for ch in chars)
    return F.regexp_replace(col_of(c), f"^[{cls}]+|[{cls}]+$", "")


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def null_if_empty(c) -> Column:
    return F.nullif(col_of(c), F.lit(""))


def split_fields(c, sep: str, limit: int = -1) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    import re
    return F.split(col_of(c), re.escape(sep), limit)


def strip_trailing(c, ch: str) -> Column:
    import re
    return F.regexp_replace(col_of(c), re.escape(ch) + "+$", "")


def is_true_flag(c) -> Column:
    """Parse a hand-typed boolean: true only for 'true' in any case, white space ignored."""
    return F.coalesce(F.lower(strip_ws(c)) == F.lit("true"), F.lit(False))


def iso_utc_micros(ts) -> Column:
    """ISO-8601 text of a timestamp in UTC with microseconds, e.g. 2013-12-16T12:20:00.000000Z.

    Assumes a UTC session time zone (see ``slotflow.session.use_utc``).
    """
    return F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
