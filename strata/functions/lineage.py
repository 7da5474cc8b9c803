"""Lineage carried in landed file names such as ``cdr_20240301_001.csv``.

The name holds the feed (text before the first underscore), the landing day
(``yyyyMMdd``) and a region number of three or more digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# feed, landing day, region number
FILE_NAME_PATTERN = r"^([^_/]+)_([0-9]{8})_([0-9]+)\.[A-Za-z]+$"
# Year, month and day of the landing day; any other name matches as a whole and leaves them empty.
FILE_DAY_PATTERN = r"(?s)^[^_/]+_([0-9]{4})([0-9]{2})([0-9]{2})_[0-9]+\.[A-Za-z]+$|^.*$"


def _base_name(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.substring_index(c, "/", -1)


def file_feed(c: Column | str) -> Column:
    """The feed name, the text before the first underscore."""
    return F.nullif(F.regexp_extract(_base_name(c), r"^([^_]*)_", 1), F.lit(""))


def file_date(c: Column | str) -> Column:
    """The landing day encoded as ``yyyyMMdd`` after the first underscore."""
    return F.regexp_replace(_base_name(c), FILE_DAY_PATTERN, "$1-$2-$3").try_cast("date")


def file_region(c: Column | str) -> Column:
    """The region number after the second underscore, as an integer."""
    return F.regexp_extract(_base_name(c), FILE_NAME_PATTERN, 3).try_cast("int")
