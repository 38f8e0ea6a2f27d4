"""Versions of rows over several full deliveries."""

from __future__ import annotations

import datetime as dt

from motorlake.operators.history import apply_delivery
from motorlake.session import shared_dir
from motorlake.sources import catalog

DAYS = [dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2025, 1, 1)]


def test_versions_open_and_close(spark):
    catalog.ensure_schema(spark, "versions", f"{shared_dir(spark)}/versions.db")
    deliveries = [[(1, "a", None), (2, "b", 1), (3, "c", 1), (3, "c", 1)], [(1, "a", None), (2, "B", 1)], [(1, "a", 0), (2, "B", 1), (3, "c", 1), (4, None, None)]]
    a, b, c = DAYS
    want = {(1, "a", None, a, c), (1, "a", 0, c, None), (2, "b", 1, a, b), (2, "B", 1, b, None), (3, "c", 1, a, b), (3, "c", 1, c, None), (4, None, None, c, None)}
    for day, rows in [*zip(DAYS, deliveries), (dt.date(2025, 2, 1), deliveries[-1])]:
        found = apply_delivery(spark, "versions.people", spark.createDataFrame(rows, "id long, name string, n int"), "id", day).collect()
        if day >= c:
            assert len(found) == len(want) and set(map(tuple, found)) == want
    gone = apply_delivery(spark, "versions.people", spark.createDataFrame([], "id long, name string, n int"), "id", dt.date(2026, 1, 1))
    assert gone.count() == len(want) and gone.filter("wazne_do is null").isEmpty()
