"""Market baskets and demand forecasts on made-up sales and on the stored ones."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from motorlake.plans import baskets, forecast, jobs


def test_pairs_of_small_and_large_baskets(spark):
    draw = random.Random(2)
    held = {b: set(draw.sample(range(60), draw.randint(1, 6))) for b in range(50)} | {99: set(range(60))}
    want = Counter(p for items in held.values() for p in combinations(sorted(items), 2))
    rows = spark.createDataFrame([(b, i) for b, items in held.items() for i in items], "basket long, item long")
    for block in (64, 7):
        found = baskets.count_pairs(rows, "basket", "item", block).collect()
        assert {(r.a, r.b): r.n for r in found} == want and len(found) == len(want)


def test_lift_compares_with_chance(spark):
    lines = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 3), (4, 1), (4, 3)]
    found = baskets.products_bought_together(spark.createDataFrame(lines, "transaction_id long, product_id long"))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2, 2 * 4 / (3 * 2)), (1, 3, 1, 1 * 4 / (3 * 2))]


def _history(spark, units, years=range(2020, 2024)):
    rows = [("a", y, m, units(y, m)) for y in years for m in range(1, 13) if units(y, m) is not None]
    return spark.createDataFrame(rows, "kategoria string, rok int, miesiac int, ilosc long")


def test_forecast_follows_season_and_trend(spark):
    def steady(y, m):
        return 10_000 + (m == 3) * 20_000

    def growing(y, m):
        return 10_000 + 1_000 * ((y - 2020) * 12 + m - 1)

    for units, tolerance in ((steady, 0.03), (growing, 0.1)):
        found = forecast.seasonal_forecast(_history(spark, units), "kategoria", 2020, 2024).collect()
        assert len(found) == 12 and all(abs(r.prognoza / units(2024, r.miesiac) - 1) < tolerance for r in found)


def test_forecast_is_never_negative_or_null(spark):
    for units in (lambda y, m: 0, lambda y, m: 5 if (y, m) == (2020, 1) else None, lambda y, m: max(0, 9_000 - 400 * ((y - 2020) * 12 + m))):
        found = forecast.seasonal_forecast(_history(spark, units), "kategoria", 2020, 2024).collect()
        assert len(found) == 12 and all(r.prognoza >= 0 for r in found)


def test_forecast_beats_the_flat_one_and_reads_no_later_sale(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("fact_sales_items", "fact_sales_transactions", "dim_products")]
        found = jobs.forecast_category_demand(spark, root).collect()
        mean = {r.kategoria: r.n / 48 for r in forecast.monthly_units(*tables).filter("rok between 2020 and 2023").groupBy("kategoria").agg(F.sum("ilosc").alias("n")).collect()}
        assert sum(abs(r.prognoza - r.sprzedano) for r in found) < sum(abs(mean[r.kategoria] - r.sprzedano) for r in found)
        assert len(found) == 12 * len(mean)
    before = forecast.forecast_category_demand(tables[0], tables[1].filter("rok < 2024"), tables[2]).collect()
    assert {(r.kategoria, r.miesiac): round(r.prognoza, 6) for r in before} == {(r.kategoria, r.miesiac): round(r.prognoza, 6) for r in found}
