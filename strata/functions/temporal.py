"""Strict date and time parsing of landed text.

A value parses only when it has exactly the expected layout and names a real
calendar date; anything else becomes null, which callers treat as malformed.
Timestamps are read as UTC whatever the session time zone is. The layout is
checked by a pattern, so a plain cast can read the value, which takes far less
time than a formatter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; null when the text is not such a date."""
    c = _col(c)
    return F.when(c.rlike(DATE_LAYOUT), c.try_cast("date"))


def parse_utc_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` UTC text to a timestamp; null when invalid."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_LAYOUT), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def parse_timestamp_lenient(c: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd HH:mm:ss`` UTC text to a timestamp; blank or invalid gives null."""
    return parse_utc_timestamp(F.trim(_col(c)))


def utc_date(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def utc_timestamp_literal(value) -> Column:
    """A timestamp literal for a UTC wall-clock time (``datetime`` or text); a column stays as it is.

    The literal is parsed inside the JVM with an explicit zone, so neither the
    Python process zone nor the session zone can shift it.
    """
    if isinstance(value, Column):
        return value
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ssX")
