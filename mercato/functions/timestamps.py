"""Parsing the exports' time text and measuring between times.

The exports write times as ``yyyy-MM-dd HH:mm:ss`` but not reliably: fields may
be unpadded, carry fractional seconds, a trailing zone note or a leading space.
The rule used everywhere: optional leading white space, then
``year-month-day hour:minute:second`` with one- or two-digit fields and a
four-digit year; anything after that is ignored.  Impossible dates or times and
any other text give NULL.  Values are ``timestamp_ntz``, so no session time zone
ever shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The leading date-time of a time text; group 1 is what gets parsed.
TIME_TEXT_PATTERN = r"^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"

# A time text in exactly the export format, two-digit fields, nothing around it.
STRICT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(text: Column | str) -> Column:
    """Time text -> ``timestamp_ntz``; NULL for text that is not a time.

    The extracted text is cast straight to ``timestamp_ntz`` (no time zone is
    involved); ``try_cast`` turns impossible dates such as 30 February into NULL.
    """
    return F.regexp_extract(_col(text), TIME_TEXT_PATTERN, 1).try_cast("timestamp_ntz")


def is_strict_time_text(text: Column | str) -> Column:
    """True when the text is exactly ``yyyy-MM-dd HH:mm:ss`` and a real time."""
    c = _col(text)
    return c.rlike(STRICT_TIME_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def day_difference(end: Column | str, start: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from ``start`` to ``end`` as exact seconds / 3600, a double."""
    return seconds_between(start, end).cast("double") / F.lit(3600.0)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")
