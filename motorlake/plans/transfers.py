"""Stock transfers between sites: surplus goes to sites below their minimum over the shortest total distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.dedup import distinct_by_key
from motorlake.operators.joins import is_small, maybe_broadcast

EARTH_KM = 6371.0
# Detours shorter than this are rounding errors of the distances.
_TOLERANCE_KM = 1e-9
_PLAN = "product_id long, z_lokalizacji long, do_lokalizacji long, ilosc long, km double"


def distances(from_: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Great-circle distances in km between two lists of (latitude, longitude) in degrees."""
    a, b = np.radians(from_)[:, None, :], np.radians(to)[None, :, :]
    half = np.sin((b - a) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.clip(half[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * half[..., 1], 0, 1)))


def cheapest_transfers(surplus: np.ndarray, lack: np.ndarray, km: np.ndarray) -> np.ndarray:
    """Units from every giver (row) to every taker (column): as many as possible at the lowest sum of units x km.

    Each step sends units along the shortest open way, which may take back earlier transfers; plans made so
    are the cheapest for the number of units that they move.
    """
    left, need = surplus.copy(), lack.copy()
    moved = np.zeros(km.shape, dtype=np.int64)
    givers, takers = np.arange(len(left)), np.arange(len(need))
    while left.any() and need.any():
        to_giver, to_taker = np.where(left > 0, 0.0, np.inf), np.full(len(need), np.inf)
        giver_of, taker_of = np.zeros(len(need), dtype=int), np.full(len(left), -1)
        while True:
            ways = to_giver[:, None] + km
            best = ways.argmin(axis=0)
            shorter = ways[best, takers] < to_taker - _TOLERANCE_KM
            to_taker[shorter], giver_of[shorter] = ways[best, takers][shorter], best[shorter]
            back = np.where(moved > 0, to_taker[None, :] - km, np.inf)
            best = back.argmin(axis=1)
            shorter = back[givers, best] < to_giver - _TOLERANCE_KM
            if not shorter.any():
                break
            to_giver[shorter], taker_of[shorter] = back[givers, best][shorter], best[shorter]
        taker = int(np.where(need > 0, to_taker, np.inf).argmin())
        sent, returned, at = [(giver_of[taker], taker)], [], giver_of[taker]
        while taker_of[at] >= 0:
            returned.append((at, taker_of[at]))
            at = giver_of[taker_of[at]]
            sent.append((at, returned[-1][1]))
        units = min(left[at], need[taker], *(moved[way] for way in returned))
        for way in sent:
            moved[way] += units
        for way in returned:
            moved[way] -= units
        left[at] -= units
        need[taker] -= units
    return moved


def _plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        plans = []
        for product, sites in zip(batch["product_id"], batch["sites"]):
            site, units = np.array([s["location_id"] for s in sites]), np.array([s["units"] for s in sites])
            place = np.array([(s["latitude"], s["longitude"]) for s in sites])
            gives, takes = units > 0, units < 0
            km = distances(place[gives], place[takes])
            moved = cheapest_transfers(units[gives], -units[takes], km)
            giver, taker = moved.nonzero()
            plans.append(pd.DataFrame({"product_id": product, "z_lokalizacji": site[gives][giver], "do_lokalizacji": site[takes][taker],
                                       "ilosc": moved[giver, taker], "km": km[giver, taker]}))
        if plans:
            yield pd.concat(plans)


def plan_stock_transfers(movements: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Per product, which site sends how many units where, so that lacks are met from surplus over the fewest km.

    Stock is the sum of a product's movements at a site; what exceeds the product's minimum can be given.  Movements are
    summed before anything is joined, and a product's plan needs one entry per site, however many movements there were.
    """
    stock = distinct_by_key(movements.select("movement_id", "product_id", "location_id", "ilosc"), "movement_id").groupBy("product_id", "location_id").agg(F.sum("ilosc").alias("stock"))
    least = distinct_by_key(products.select("product_id", "min_stan_magazynowy"), "product_id")
    places = distinct_by_key(locations.select("location_id", "latitude", "longitude"), "location_id")
    balance = (stock.join(maybe_broadcast(least, is_small(products)), "product_id").join(maybe_broadcast(places, is_small(locations)), "location_id")
               .withColumn("units", F.col("stock") - F.col("min_stan_magazynowy")).filter("units <> 0"))
    by_product = balance.groupBy("product_id").agg(F.collect_list(F.struct("location_id", "latitude", "longitude", "units")).alias("sites"))
    both = by_product.filter(F.exists("sites", lambda s: s["units"] > 0) & F.exists("sites", lambda s: s["units"] < 0))
    return both.mapInPandas(_plan, _PLAN)
