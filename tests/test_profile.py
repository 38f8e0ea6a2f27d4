"""Column profiles on rows worked out by hand and against exact counts."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from motorlake.plans import jobs
from motorlake.plans.profile import profile_columns
from motorlake.sources.schemas import SCHEMAS

SCHEMA = "n long, x double, t string, d date, at timestamp_ntz, b boolean, void string"
ROWS = [(1, float("nan"), "", dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 23, 59), True, None), (1, 2.5, "a", None, dt.datetime(2023, 5, 1), False, None),
        (-4, None, "A", dt.date(2020, 2, 29), None, True, None), (None, -0.0, "a ", None, None, None, None), (7, 0.0, " ", None, None, None, None)]
EXPECTED = {"n": (5, 1, 0, 3, -4.0, 7.0, None, None), "x": (5, 1, 0, 3, 0.0, 2.5, None, None), "t": (5, 0, 1, 5, None, None, None, None),
            "d": (5, 3, 0, 2, None, None, dt.date(2020, 2, 29), dt.date(2024, 1, 2)), "at": (5, 3, 0, 2, None, None, dt.date(2023, 5, 1), dt.date(2024, 1, 2)),
            "b": (5, 2, 0, 2, None, None, None, None), "void": (5, 5, 0, 0, None, None, None, None)}


@pytest.mark.parametrize("times", [0, 1, 2])
def test_every_kind_of_column(spark, times):
    found = {r.kolumna: tuple(r)[2:] for r in profile_columns(spark.createDataFrame(ROWS * times, SCHEMA), "t").collect()}
    assert found == {name: ((rows * times, nulls * times, empty * times, *rest) if times else (0, 0, 0, 0, None, None, None, None))
                     for name, (rows, nulls, empty, *rest) in EXPECTED.items()}


def test_different_values_are_near_the_exact_count(spark, sf001):
    found = jobs.profile_columns(spark, sf001).collect()
    assert len({(r.tabela, r.kolumna) for r in found}) == len(found) == sum(len(SCHEMAS[t].fields) for t in {r.tabela for r in found})
    for r in found:
        exact, rows = duckdb.sql(f"SELECT COUNT(DISTINCT {r.kolumna}), COUNT(*) FROM '{sf001}/{r.tabela}.parquet'").fetchall()[0]
        assert r.wiersze == rows and r.rozne == pytest.approx(exact, rel=0.05)
