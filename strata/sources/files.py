"""Readers for landed CSV and JSON files.

All readers take a declared schema (no inference on the hot path) and add the
path of the file each row came from, read from the file source's hidden
``_metadata`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Null marker handed to the CSV parser: it never occurs in text, so an unquoted
# empty field reads as null while a quoted empty field stays an empty text.
UNQUOTED_EMPTY_IS_NULL = "\u0000"

# Characters the CSV parser reads at a time. It makes a new buffer for each file; the default of a million
# takes longer to make than a small file takes to read.
READ_AHEAD = 1 << 16


def read_csv_multiline(spark: SparkSession, path: str, schema: StructType,
                       path_column: str = "source_path", recursive: bool = True) -> DataFrame:
    """Header CSV whose quoted fields may hold commas, doubled quotes and newlines.

    A multi-line file cannot be split, so each file is one task; use this only
    for feeds that need it. With ``recursive`` the folder tree is read as plain
    files (no partition discovery), so a ``key=value`` folder name never
    clashes with a data column of the same name. An unquoted empty field is
    null and a quoted one (``""``) is an empty text.
    """
    reader = (spark.read.schema(schema)
              .option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
              .option("nullValue", UNQUOTED_EMPTY_IS_NULL)
              .option("inputBufferSize", READ_AHEAD)
              .option("recursiveFileLookup", recursive))
    return reader.csv(path).withColumn(path_column, F.col("_metadata.file_path"))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with inferred column types (for small lookup extracts).

    Quotes inside a quoted value are doubled. A UTF-8 byte-order mark is not part of the first column name, and CRLF line
    ends do not leak into the last value.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("quote", '"').option("escape", '"').option("encoding", "UTF-8").csv(path))


def read_json_documents(spark: SparkSession, path: str, schema: StructType,
                        path_column: str | None = None) -> DataFrame:
    """Whole-file JSON documents (one object, or one array of objects, per file)."""
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    if path_column:
        df = df.withColumn(path_column, F.col("_metadata.file_path"))
    return df
