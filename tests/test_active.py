import datetime as dt

import pytest

from roadlens.plans import active
from roadlens.schemas import ACCIDENTS_SCHEMA
from tests.conftest import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module, name", [(active, "peak_active_accidents")])
def test_matches_sql(spark, folder, module, name):
    root = tables_dir(folder)
    assert_same_rows(getattr(module, f"{name}_job")(spark, root), duck(root), getattr(module, f"{name.upper()}_SQL"))


def test_peaks_at_month_ends_and_touching_spans(spark):
    # Accidents made up for the test.
    spans = [
        ("a", "CA", "2020-01-31 23:00", "2020-02-01 02:00"),
        ("b", "CA", "2020-01-31 23:30", "2020-02-01 01:00"),
        ("c", "CA", "2020-02-01 01:00", "2020-04-02 00:00"),  # starts as b ends
        ("d", "CA", "2020-04-05 10:00", "2020-04-05 10:00"),  # never active
        ("e", None, "2020-01-31 23:40", "2020-02-01 01:00"),
    ]
    rows = [dict(id=i, state=s, start_time=dt.datetime.fromisoformat(a), end_time=dt.datetime.fromisoformat(b)) for i, s, a, b in spans]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in ACCIDENTS_SCHEMA) for r in rows + rows[:1]], ACCIDENTS_SCHEMA)
    got = {r.month.month: (r.peak, r.peak_time) for r in active.peak_active_accidents(df).collect()}
    assert got == {1: (2, dt.datetime(2020, 1, 31, 23, 30)), 2: (2, dt.datetime(2020, 2, 1))}
    assert active.peak_active_accidents(df.limit(0)).count() == 0
