import pytest

from roadlens.plans import quality
from tests.conftest import assert_same_rows, duck, tables_dir

SETS = ["sf0.001", "odd"]
NAMES = [
    "accident_record_validation",
    "dedupe_accidents",
    "duplicate_accident_rows",
    "column_null_profile",
    "unknown_state_values",
]


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, tables, name):
    folder = tables_dir(tables)
    job = getattr(quality, f"{name}_job")
    sql = getattr(quality, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_duplicates_detects_differing_copies(spark):
    from roadlens.schemas import ACCIDENTS_SCHEMA

    # Two made-up records sharing an id but differing in one field, and an exact pair.
    base = [None] * 46
    a = ["A-1", *base[1:]]
    b = ["A-1", "Source2", *base[2:]]
    c = ["A-2", *base[1:]]
    df = spark.createDataFrame([a, b, c, c, c], ACCIDENTS_SCHEMA)
    got = {r.id: (r.copies, r.identical) for r in quality.duplicate_accident_rows(df).collect()}
    assert got == {"A-1": (2, False), "A-2": (3, True)}
