"""Distribution audits: observed shares of a column against the weights it was drawn with."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.config import SEASONAL_MONTH_WEIGHTS
from motorlake.functions.sampling import seasonal_segments
from motorlake.operators.dedup import distinct_by_key

# Intended weights of the generated columns (they need not sum to 100).
MAKE_WEIGHTS = {
    "Aurexa": 12, "Borvik": 11, "Cantara": 10, "Delmo": 8, "Estria": 8, "Fenwick": 6, "Galvo": 6,
    "Hestia": 6, "Iveno": 5, "Jorvik": 5, "Kalmar": 4, "Lorenzi": 4, "Mistral": 4, "Norda": 3,
    "Orsini": 3, "Pavona": 2, "Quando": 2, "Rivet": 2, "Solvay": 2, "Tarven": 2,
}
FUEL_WEIGHTS = {"benzyna": 35, "diesel": 30, "LPG": 15, "hybryda": 15, "elektryczny": 5}
PAYMENT_WEIGHTS = {"gotówka": 15, "karta": 40, "przelew": 20, "BLIK": 15, "leasing": 5, "raty": 5}
RATING_WEIGHTS = {1: 3, 2: 5, 3: 12, 4: 30, 5: 50}
SALES_HOUR_WEIGHTS = {7: 3, 8: 8, 9: 10, 10: 10, 11: 9, 12: 8, 13: 8, 14: 8, 15: 8, 16: 8, 17: 8, 18: 7, 19: 5}


def share_audit(df: DataFrame, key: str, value: Column, expected: dict) -> DataFrame:
    """Observed share of each value against its normalised weight.

    One row per value that has a weight or occurs (NULL is its own value): ``wiersze`` rows
    with it, ``udzial`` their share of all distinct rows, ``oczekiwany`` the weight over
    the sum of weights (0 without a weight).  Counting is a partially aggregated group-by;
    the expected table is a small literal.
    """
    spark: SparkSession = df.sparkSession
    total_w = float(sum(expected.values()))
    rows = distinct_by_key(df.select(key, value.cast("string").alias("wartosc")), key)
    observed = rows.groupBy("wartosc").agg(F.count(F.lit(1)).alias("wiersze"))
    total = observed.select(F.sum("wiersze")).scalar()
    exp = spark.createDataFrame(
        [(str(k), w / total_w) for k, w in expected.items()], "wartosc string, oczekiwany double"
    )
    joined = observed.join(exp, observed["wartosc"].eqNullSafe(exp["wartosc"]), "full_outer")
    n = F.coalesce(observed["wiersze"], F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(observed["wartosc"], exp["wartosc"]).alias("wartosc"),
        n.alias("wiersze"),
        F.try_divide(n, total).alias("udzial"),
        F.coalesce(exp["oczekiwany"], F.lit(0.0)).alias("oczekiwany"),
    )


def _share_sql(table: str, key: str, value_sql: str, expected: dict) -> str:
    total_w = sum(expected.values())
    values = ", ".join(f"('{k}', {w}::DOUBLE / {total_w})" for k, w in expected.items())
    return f"""
WITH r AS (SELECT DISTINCT {key}, CAST({value_sql} AS VARCHAR) AS wartosc FROM {table}),
     o AS (SELECT wartosc, COUNT(*) AS n FROM r GROUP BY wartosc),
     e(wartosc, oczekiwany) AS (VALUES {values})
SELECT COALESCE(o.wartosc, e.wartosc) AS wartosc, COALESCE(o.n, 0)::BIGINT AS wiersze,
       COALESCE(o.n, 0) / (SELECT COUNT(*) FROM r) AS udzial, COALESCE(e.oczekiwany, 0.0) AS oczekiwany
FROM o FULL OUTER JOIN e ON o.wartosc IS NOT DISTINCT FROM e.wartosc
"""


def make_share_audit(vehicles: DataFrame) -> DataFrame:
    return share_audit(vehicles, "vehicle_id", F.col("marka"), MAKE_WEIGHTS)


def fuel_share_audit(vehicles: DataFrame) -> DataFrame:
    return share_audit(vehicles, "vehicle_id", F.col("typ_paliwa"), FUEL_WEIGHTS)


def payment_method_audit(sales: DataFrame) -> DataFrame:
    return share_audit(sales, "transaction_id", F.col("metoda_platnosci"), PAYMENT_WEIGHTS)


def rating_share_audit(feedback: DataFrame) -> DataFrame:
    return share_audit(feedback, "feedback_id", F.col("ocena"), RATING_WEIGHTS)


def sales_hour_audit(sales: DataFrame) -> DataFrame:
    return share_audit(sales, "transaction_id", F.hour("data_transakcji"), SALES_HOUR_WEIGHTS)


MAKE_SHARE_AUDIT_SQL = _share_sql("dim_vehicles", "vehicle_id", "marka", MAKE_WEIGHTS)
FUEL_SHARE_AUDIT_SQL = _share_sql("dim_vehicles", "vehicle_id", "typ_paliwa", FUEL_WEIGHTS)
PAYMENT_METHOD_AUDIT_SQL = _share_sql("fact_sales_transactions", "transaction_id", "metoda_platnosci", PAYMENT_WEIGHTS)
RATING_SHARE_AUDIT_SQL = _share_sql("fact_customer_feedback", "feedback_id", "ocena", RATING_WEIGHTS)
SALES_HOUR_AUDIT_SQL = _share_sql("fact_sales_transactions", "transaction_id", "hour(data_transakcji)",
                                  SALES_HOUR_WEIGHTS)


def expected_month_shares(start=dt.date(2020, 1, 1), end=dt.date(2024, 12, 31), weights=SEASONAL_MONTH_WEIGHTS):
    """Share of each calendar month: weight times its days in the period, normalised."""
    segs, total = seasonal_segments(start, end, weights)
    tickets = [0] * 12
    for off, days, w, _ in segs:
        month = (start + dt.timedelta(days=off)).month
        tickets[month - 1] += days * w
    return {m + 1: tickets[m] / total for m in range(12)}


def seasonality_audit(work_orders: DataFrame) -> DataFrame:
    """Share of work orders received in each calendar month (all years) against the seasonal weights."""
    spark = work_orders.sparkSession
    orders = distinct_by_key(work_orders.select("work_order_id", "data_przyjecia"), "work_order_id")
    per_month = orders.groupBy(F.month("data_przyjecia").alias("miesiac")).agg(F.count(F.lit(1)).alias("wiersze"))
    total = per_month.select(F.sum("wiersze")).scalar()  # all distinct orders, undated ones included
    observed = per_month.where(F.col("miesiac").isNotNull())
    exp = spark.createDataFrame(list(expected_month_shares().items()), "miesiac int, oczekiwany double")
    n = F.coalesce(F.col("wiersze"), F.lit(0)).cast("long")
    return exp.join(observed, "miesiac", "left").select(
        F.col("miesiac").cast("int"), n.alias("wiersze"), F.try_divide(n, total).alias("udzial"), "oczekiwany"
    )


def _seasonality_sql() -> str:
    values = ", ".join(f"({m}, {share!r}::DOUBLE)" for m, share in expected_month_shares().items())
    return f"""
WITH w AS (SELECT DISTINCT work_order_id, data_przyjecia FROM fact_work_orders),
     o AS (SELECT month(data_przyjecia) AS miesiac, COUNT(*) AS n FROM w GROUP BY 1),
     e(miesiac, oczekiwany) AS (VALUES {values})
SELECT e.miesiac::INTEGER AS miesiac, COALESCE(o.n, 0)::BIGINT AS wiersze,
       COALESCE(o.n, 0) / (SELECT COUNT(*) FROM w) AS udzial, e.oczekiwany
FROM e LEFT JOIN o ON e.miesiac = o.miesiac
"""


SEASONALITY_AUDIT_SQL = _seasonality_sql()
