"""Sampler and key operators applied to warehouse tables.

Each function attaches repeatable random values or drawn keys to the rows of a table; the
values depend only on (seed, tag, key), so they are the same under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.functions import identity as idn
from motorlake.functions.sampling import (
    clipped_lognormal_cents, sample_positions, seasonal_date, seeded_uniform, weighted_choice,
)
from motorlake.config import SEASONAL_MONTH_WEIGHTS
from motorlake.functions.rules import from_cents
from motorlake.operators.joins import maybe_broadcast
from motorlake.operators.keys import fk_correlated
from motorlake.operators.numbering import dense_rank_index, fan_out
from motorlake.sources.schemas import SHOP_ROLES, WORKSHOP_ROLES

import datetime as dt

PERIOD = (dt.date(2020, 1, 1), dt.date(2024, 12, 31))


def uniform_pair(df: DataFrame, key: str, seed: int = 42, tags=("a", "b")) -> DataFrame:
    """One row per distinct key with two independent uniforms in (0, 1)."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.select(key, *[seeded_uniform(key, t, seed).alias(f"u_{t}") for t in tags])


def seasonal_days(df: DataFrame, key: str, out: str = "dzien", seed: int = 42,
                  period=PERIOD, weights=SEASONAL_MONTH_WEIGHTS) -> DataFrame:
    """One row per distinct key with a seasonal day of the period."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.select(key, seasonal_date(key, period[0], period[1], weights, "seasonal", seed).alias(out))


INVOICE_STATUS_WEIGHTS = (("oplacona", 80), ("oczekuje", 10), ("przeterminowana", 7), ("anulowana", 3))


def weighted_values(df: DataFrame, key: str, pairs=INVOICE_STATUS_WEIGHTS, out: str = "wartosc",
                    seed: int = 42) -> DataFrame:
    """One row per distinct key with a value drawn by normalised weights."""
    values, weights = zip(*pairs)
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.select(key, weighted_choice(key, list(values), list(weights), "weighted", seed).alias(out))


def lognormal_amounts(df: DataFrame, key: str, mu: float = 4.5, sigma: float = 1.0, lo: float = 10,
                      hi: float = 50_000, out: str = "kwota", seed: int = 42) -> DataFrame:
    """One row per distinct key with ``exp(mu + sigma Z)`` rounded to cents and clamped to [lo, hi]."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.select(key, from_cents(clipped_lognormal_cents(key, mu, sigma, lo, hi, "lognormal", seed)).alias(out))


def sample_products_per_site(locations: DataFrame, products: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """For each site, ``k`` distinct products drawn without replacement (all if fewer), ascending.

    Each site draws ``k`` distinct positions of the product list (Floyd's algorithm on its own
    hash), then finds the products by an equi-join on position; no site sees the whole list.
    """
    pool = dense_rank_index(products.select("product_id").where(F.col("product_id").isNotNull()).distinct(),
                            "product_id", "__pos")
    n = pool.count()  # a single number, needed as a literal by the per-site draw
    sites = locations.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    picks = sites.select("location_id", F.explode(sample_positions("location_id", n, k, "sample_distinct", seed))
                         .alias("__pos"))
    chosen = picks.join(maybe_broadcast(pool), "__pos")
    drawn = chosen.groupBy("location_id").agg(F.sort_array(F.collect_list("product_id")).alias("produkty"))
    return sites.join(drawn, "location_id", "left").select(
        "location_id", F.coalesce(F.col("produkty"), F.array().cast("array<bigint>")).alias("produkty")
    )


def service_bays(locations: DataFrame) -> DataFrame:
    """One row per service bay of each site, numbered gap-free across the chain."""
    sites = locations.select("location_id", "liczba_stanowisk").dropDuplicates(["location_id"])
    return fan_out(sites, "location_id", "liczba_stanowisk", "bay_id", "nr").select("bay_id", "location_id", "nr")


def staff_pools(employees: DataFrame) -> DataFrame:
    """Per site: ascending ids of workshop-role and of shop-role staff (empty array when none)."""
    e = employees.select("employee_id", "location_id", "stanowisko").dropDuplicates(["employee_id"])
    e = e.where(F.col("stanowisko").isin(*WORKSHOP_ROLES, *SHOP_ROLES))
    return e.groupBy("location_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("stanowisko").isin(*WORKSHOP_ROLES), F.col("employee_id"))))
        .alias("mechanicy"),
        F.sort_array(F.collect_list(F.when(F.col("stanowisko").isin(*SHOP_ROLES), F.col("employee_id"))))
        .alias("sprzedawcy"),
    )


def assign_mechanics(work_orders: DataFrame, employees: DataFrame, seed: int = 42, fallback_size: int = 5) -> DataFrame:
    """Each work order gets a uniform workshop employee of its own site, else one of the first few."""
    orders = work_orders.select("work_order_id", "location_id").where(F.col("work_order_id").isNotNull()).distinct()
    staff = employees.where(F.col("stanowisko").isin(*WORKSHOP_ROLES)).select("location_id", "employee_id")
    fallback = staff.select("employee_id").distinct().orderBy("employee_id").limit(fallback_size)
    out = fk_correlated(orders, "work_order_id", "location_id", staff, "employee_id", "mechanic_id", fallback,
                        "assign_site_staff", seed)
    return out.select("work_order_id", "mechanic_id")


def identity_columns(customers: DataFrame, seed: int = 42) -> DataFrame:
    """Synthetic identities for every customer key: names, firm, address, contacts, ids, VIN, plate, token."""
    k = "customer_id"
    keys = customers.select(k).where(F.col(k).isNotNull()).distinct()
    return keys.select(
        k,
        idn.first_name(k, "id.imie", seed).alias("imie"), idn.last_name(k, "id.nazwisko", seed).alias("nazwisko"),
        idn.company_name(k, "id.firma", seed).alias("nazwa_firmy"),
        idn.street_address(k, "id.ulica", seed).alias("ulica"), idn.postcode(k, "id.kod", seed).alias("kod_pocztowy"),
        idn.phone_number(k, "id.tel", seed).alias("telefon"), idn.email_address(k, "id.email", seed).alias("email"),
        idn.pesel(k, "id.pesel", seed).alias("pesel"), idn.nip(k, "id.nip", seed).alias("nip"),
        idn.vin(k, "id.vin", seed).alias("vin"), idn.license_plate(k, "id.plate", seed).alias("nr_rejestracyjny"),
        idn.hex_token(k, "PAY-", 12, "id.token", seed).alias("token_platnosci"),
    )
