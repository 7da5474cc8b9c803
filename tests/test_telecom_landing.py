"""Bronze file streams, the raw archive and landing reconciliation."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from strata import schemas
from strata.functions import lineage
from strata.sources import files

CDR_HEADER = ",".join(schemas.CDR_LANDED.fieldNames())


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_fields_run_across_the_parser_buffer(spark, tmp_path):
    """Long quoted fields with quotes and line breaks, wherever the buffer ends."""
    names = schemas.CDR_LANDED.fieldNames()
    values = [f'{i} "x",\n' * (n // 8) for i, n in enumerate((files.READ_AHEAD - 90, 40, 3 * files.READ_AHEAD, 9, files.READ_AHEAD))]
    lines = [",".join(['"' + v.replace('"', '""') + '"'] + [""] * (len(names) - 1)) for v in values]
    _write(str(tmp_path), "cdr_20240301_001.csv", "\r\n".join([CDR_HEADER, *lines, ""]))
    rows = files.read_csv_multiline(spark, str(tmp_path), schemas.CDR_LANDED).select(*names).collect()
    assert [tuple(r) for r in rows] == [(v, *[None] * (len(names) - 1)) for v in values]


def test_the_day_of_a_file_name_takes_one_pattern_search(spark):
    names = spark.createDataFrame([("cdr_20240301_001.csv",), ("in/cdr_20240302_1234.csv",), ("cdr_20240230_001.csv",), ("2024-03-01",), ("",), (None,)], "name string")
    days = names.select(lineage.file_date("name").alias("day"))
    assert [r["day"] for r in days.collect()] == [dt.date(2024, 3, 1), dt.date(2024, 3, 2), None, None, None, None]
    plan = days._jdf.queryExecution().analyzed().toString().lower()
    assert plan.count("regexp") + plan.count("rlike") == 1
