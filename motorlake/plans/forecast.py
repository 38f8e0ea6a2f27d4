"""Forecasting demand from monthly sales, with a trend and seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.operators.dedup import distinct_by_key
from motorlake.operators.joins import maybe_broadcast

FIRST_YEAR = 2020
YEAR = 2024
# A category's own season counts in full only well beyond so many units a calendar month; below, that of all sales does.
PRIOR_UNITS = 500


def monthly_units(sales_items: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """(kategoria, rok, miesiac, ilosc): units sold; lines without a known sale or product are left out.

    Units are summed per sale and category before the sales are joined, so best-sellers do not weigh on a shuffle.
    """
    lines = distinct_by_key(sales_items.select("sales_item_id", "transaction_id", "product_id", "ilosc"), "sales_item_id")
    named = lines.join(maybe_broadcast(products.select("product_id", "kategoria").distinct()), "product_id")
    per_sale = named.groupBy("transaction_id", "kategoria").agg(F.sum("ilosc").alias("ilosc"))
    heads = distinct_by_key(sales.select("transaction_id", "rok", "miesiac"), "transaction_id")
    return per_sale.join(heads, "transaction_id").groupBy("kategoria", "rok", "miesiac").agg(F.sum("ilosc").alias("ilosc"))


def seasonal_forecast(history: DataFrame, group: str, first_year: int, year: int, prior_units: float = PRIOR_UNITS) -> DataFrame:
    """(group, miesiac, prognoza): units expected in each month of ``year`` from the years before it.

    ``history`` has ``group``, ``rok``, ``miesiac`` and ``ilosc`` with one row a month at most; months without one sold
    nothing, and rows of other years are not used.  The forecast is level times season plus trend.  A month's season is
    its share of the group's sales, drawn towards the share in all groups where few units are known.  The trend is the
    yearly growth within equal calendar months, so seasons do not disturb it.  It counts by the part of the variance
    that it explains, so that chance ups and downs are not carried on.
    """
    years = year - first_year
    known = history.filter(F.col("rok").between(first_year, year - 1))
    calendar = (known.select(group).distinct().withColumn("rok", F.explode(F.sequence(F.lit(first_year), F.lit(year - 1))))
                .withColumn("miesiac", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    full = calendar.join(known.select(group, "rok", "miesiac", "ilosc"), [group, "rok", "miesiac"], "left").fillna(0, ["ilosc"])

    # From here on there is one row per group and calendar month.
    by_group, by_month = Window.partitionBy(group), Window.partitionBy("miesiac")
    months = (full.groupBy(group, "miesiac").agg(F.sum("ilosc").alias("_own"), F.collect_list(F.struct("rok", "ilosc")).alias("_years"))
              .withColumn("_all", F.sum("_own").over(by_month)).withColumn("_mean", F.avg("_own").over(by_group)).withColumn("_mean_all", F.avg("_all").over(by_group)))
    season = (F.col("_own") + prior_units * F.coalesce(F.try_divide("_all", "_mean_all"), F.lit(1.0))) / (F.col("_mean") + prior_units)
    change = months.select(group, (F.col("_own") / years).alias("_usual"), F.inline("_years")).withColumn("_change", F.col("ilosc") - F.col("_usual"))
    growth = change.groupBy(group).agg((F.regr_slope("_change", "rok") * F.regr_r2("_change", "rok")).alias("_growth"))
    ahead = year - (first_year + year - 1) / 2  # years from the middle of the history
    expected = season * F.col("_mean") / years + F.coalesce("_growth", F.lit(0.0)) * ahead
    return months.join(growth, group).select(group, "miesiac", F.greatest(expected, F.lit(0.0)).alias("prognoza"))


def forecast_category_demand(sales_items: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units of each product category expected in every month of 2024 from earlier years, beside those really sold."""
    units = monthly_units(sales_items, sales, products)
    sold = units.filter(F.col("rok") == YEAR).select("kategoria", "miesiac", F.col("ilosc").alias("sprzedano"))
    expected = seasonal_forecast(units, "kategoria", FIRST_YEAR, YEAR)
    return (expected.join(sold, ["kategoria", "miesiac"], "left")
            .select("kategoria", "miesiac", "prognoza", F.coalesce("sprzedano", F.lit(0)).cast("long").alias("sprzedano")))
