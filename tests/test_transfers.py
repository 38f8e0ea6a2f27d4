"""Stock transfers against all possible plans on small cases, and their laws on stored tables."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from motorlake.plans import jobs
from motorlake.plans.transfers import cheapest_transfers, distances, plan_stock_transfers
from motorlake.sources.readers import TableSet


def _cheapest_by_trial(surplus, lack, km):
    """The lowest cost over every way to pair single units."""
    givers, takers = np.repeat(np.arange(len(surplus)), surplus), np.repeat(np.arange(len(lack)), lack)
    if len(givers) > len(takers):
        return min(sum(km[g, t] for g, t in zip(chosen, takers)) for chosen in itertools.permutations(givers, len(takers)))
    return min(sum(km[g, t] for g, t in zip(givers, chosen)) for chosen in itertools.permutations(takers, len(givers)))


@pytest.mark.parametrize("seed", range(60))
def test_no_plan_is_shorter(seed):
    rng = np.random.default_rng(seed)
    surplus, lack = (rng.multinomial(rng.integers(1, 7), np.ones(n) / n) for n in rng.integers(1, 5, 2))
    km = rng.integers(0, 6, (len(surplus), len(lack))) * (1.0 if seed % 2 else 0.1)
    moved = cheapest_transfers(surplus, lack, km)
    assert (moved >= 0).all() and (moved.sum(1) <= surplus).all() and (moved.sum(0) <= lack).all()
    assert moved.sum() == min(surplus.sum(), lack.sum())
    assert (moved * km).sum() == pytest.approx(_cheapest_by_trial(surplus, lack, km))


def test_distance_of_known_places():
    quarter = distances(np.array([[0.0, 0.0]]), np.array([[0.0, 90.0], [90.0, 0.0], [0.0, 0.0]]))[0]
    assert quarter == pytest.approx([6371 * np.pi / 2, 6371 * np.pi / 2, 0.0])


def test_unknown_sites_and_products_and_repeated_movements(spark):
    moves = [(1, 1, 1, 9), (1, 1, 1, 9), (2, 1, 2, 3), (3, 1, 3, 1), (4, 1, 8, 99), (5, 7, 1, 9), (6, 7, 2, 0), (7, 2, 1, 50)]
    movements = spark.createDataFrame(moves, "movement_id long, product_id long, location_id long, ilosc long")
    products = spark.createDataFrame([(1, 5), (1, 5), (2, 5)], "product_id long, min_stan_magazynowy long")
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 0.0, 2.0)], "location_id long, latitude double, longitude double")
    assert sorted((r[:4] for r in map(tuple, plan_stock_transfers(movements, products, places).collect()))) == [(1, 1, 2, 2), (1, 1, 3, 2)]
    assert plan_stock_transfers(movements.limit(0), products, places).isEmpty()


def test_units_moved_on_stored_tables(spark, odd_dir):
    t = TableSet(spark, odd_dir)
    stock = t["fact_inventory_movements"].dropDuplicates(["movement_id"]).groupBy("product_id", "location_id").sum("ilosc").toPandas()
    least = t["dim_products"].toPandas().set_index("product_id")["min_stan_magazynowy"]
    sites = set(t["dim_locations"].toPandas()["location_id"])
    stock = stock[stock["product_id"].isin(least.index) & stock["location_id"].isin(sites)]
    balance = (stock["sum(ilosc)"] - stock["product_id"].map(least)).groupby([stock["product_id"], stock["location_id"]]).sum()
    plan = jobs.plan_stock_transfers(spark, odd_dir).toPandas()
    assert len(plan) and not plan.duplicated(["product_id", "z_lokalizacji", "do_lokalizacji"]).any() and (plan["ilosc"] > 0).all()
    for side, sign in (("z_lokalizacji", 1), ("do_lokalizacji", -1)):
        used = plan.groupby(["product_id", side])["ilosc"].sum()
        assert (used <= sign * balance.reindex(used.index)).all()
    totals = np.minimum(balance.clip(lower=0).groupby("product_id").sum(), (-balance).clip(lower=0).groupby("product_id").sum())
    moved = plan.groupby("product_id")["ilosc"].sum().reindex(totals.index, fill_value=0)
    assert (moved == totals).all()
