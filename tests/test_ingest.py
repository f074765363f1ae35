"""CSV loading checked against a plain-Python parse of the same lines."""

import csv
import datetime as dt
import re

import pandas as pd
import pytest
from roadlens.schemas import ACCIDENT_FIELDS, BOOLEAN, DOUBLE, INT, TIMESTAMP
from roadlens.sources import tables
from tests.conftest import  tables_dir

TS = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?")
DEC = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?")


def py_value(text, dtype):
    """(ok, value) for one non-empty field."""
    if dtype == INT:
        if re.fullmatch(r"[+-]?\d+", text) and -(2**31) <= int(text) < 2**31:
            return True, int(text)
        return False, None
    if dtype == DOUBLE:
        return (True, float(text)) if DEC.fullmatch(text) else (False, None)
    if dtype == TIMESTAMP:
        m = TS.fullmatch(text)
        if not m:
            return False, None
        y, mo, d, h, mi, s, frac = m.groups()
        try:
            return True, dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0")[:6].ljust(6, "0")))
        except ValueError:
            return False, None
    if dtype == BOOLEAN:
        low = text.lower()
        if low in ("true", "1"):
            return True, True
        if low in ("false", "0"):
            return True, False
        return False, None
    return True, text


def py_load(pdf):
    good, bad = {}, []
    for name, grp in pdf.groupby("file_name"):
        rows = []
        for line_no, line in sorted(zip(grp.line_no, grp.line)):
            if line_no == 1:
                continue
            fields = next(csv.reader([line]))
            if len(fields) != 46:
                bad.append((name, line_no, "field_count", None))
                continue
            vals, first_bad = [], None
            for text, (col, dtype) in zip(fields, ACCIDENT_FIELDS):
                if text == "":
                    vals.append(None)
                    continue
                ok, v = py_value(text, dtype)
                if not ok and first_bad is None:
                    first_bad = col
                vals.append(v)
            if first_bad:
                bad.append((name, line_no, "bad_value", first_bad))
            else:
                rows.append(tuple(vals))
        good[name] = rows
    return good, bad


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def lines(request, spark):
    folder = tables_dir(request.param)
    return tables.csv_lines(spark, folder), pd.read_parquet(f"{folder}/accident_csv_lines.parquet")


# An export line made up for the tests.
GOOD_LINE = ",".join(["A-1", "S", "2", "2020-01-01 00:00:00"] + [""] * 25 + ["0"] * 13 + ["Night"] * 4)


def test_validated_write(spark, tmp_path):
    from roadlens.operators.contracts import ContractError, validated_write
    from roadlens.schemas import WEATHER_CONTRACT

    # Summary rows made up for the test; the second lacks its year.
    df = spark.createDataFrame([(2020, "Rain", 2, 1.0), (None, "Fog", 1, 1.0)], "year long, condition string, count long, perc double")
    with pytest.raises(ContractError):
        validated_write(df, WEATHER_CONTRACT, str(tmp_path / "w"))
    assert not (tmp_path / "w").exists()
    rejected = validated_write(df, WEATHER_CONTRACT, str(tmp_path / "w"), return_rejected=True)
    assert [r.condition for r in rejected.collect()] == ["Fog"]
    validated_write(df.where("year IS NOT NULL"), WEATHER_CONTRACT, str(tmp_path / "w"))
    assert spark.read.parquet(str(tmp_path / "w")).count() == 1
