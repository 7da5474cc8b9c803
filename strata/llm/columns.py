"""Column helpers and staged tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import discard, work_path

#: Folders staged since the innermost ``finished`` began.
UNFINISHED: ContextVar[list[str]] = ContextVar("unfinished", default=[])
#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage, so that a lost executor costs a read instead of the
    whole history, and gives the planner the true size of the table. Inside
    ``finished`` the folder is deleted once the result is written.
    """
    path = work_path(df.sparkSession, label)
    UNFINISHED.get().append(path)
    return stored(df, path)


def finished(build: Callable[[], DataFrame], path: str) -> DataFrame:
    """Write what ``build`` returns to the new folder ``path``, read it back, and delete all that ``build`` staged on the way."""
    outer = UNFINISHED.set([])
    try:
        result = stored(build(), path)
        for folder in UNFINISHED.get():
            discard(result.sparkSession, folder)
        return result
    finally:
        UNFINISHED.reset(outer)
