"""The revenue table for reports: every shop and workshop line with its day, site, customer and article."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.operators.dedup import distinct_by_key
from motorlake.operators.joins import is_small, maybe_broadcast
from motorlake.sources.schemas import PARTITION_COLS

SALES, ORDERS = "sales", "work_order"
AMOUNTS = ("ilosc", "wartosc_netto", "wartosc_brutto")


def _described(rows: DataFrame, tables, small: bool) -> DataFrame:
    """``rows`` with the columns of those ``tables`` (table, key, whether it is small) that are small, or that are not."""
    for table, key, is_small_table in tables:
        if is_small_table == small:
            rows = rows.join(maybe_broadcast(table, small), key, "left")
    return rows


def revenue_lines(sales: DataFrame, sales_items: DataFrame, orders: DataFrame, order_items: DataFrame, locations: DataFrame,
                  customers: DataFrame, products: DataFrame, services: DataFrame) -> DataFrame:
    """One row per line that has its sale or work order, with what is known of site, customer and article, dealt out by month.

    Lines are moved with ids only: small tables of sites, customers and articles are joined after the lines have been
    dealt out by month.  Large ones are joined before, sites and customers to the sales and orders, of which there are
    fewer than lines.  Products and services are one table of articles, so that lines meet them in one join.
    """
    sites = distinct_by_key(locations.select("location_id", "miasto", "wojewodztwo"), "location_id")
    people = distinct_by_key(customers.select("customer_id", "typ_klienta"), "customer_id")
    goods = (distinct_by_key(products.select("product_id", "nazwa", "kategoria"), "product_id").select(F.lit(False).alias("is_service"), F.col("product_id").alias("article_id"), "nazwa", "kategoria")
             .union(distinct_by_key(services.select("service_id", "nazwa", "kategoria"), "service_id").select(F.lit(True), "service_id", "nazwa", "kategoria")))
    parties = [(sites, "location_id", is_small(locations)), (people, "customer_id", is_small(customers))]
    articles = [(goods, ["is_service", "article_id"], is_small(products) and is_small(services))]

    def joined(kind: str, heads: DataFrame, key: str, day: str, lines: DataFrame, line: str, is_service: Column, article: Column) -> DataFrame:
        heads = distinct_by_key(heads.select(F.col(key).alias("source_id"), F.to_date(day).alias("data"), "location_id", "customer_id"), "source_id")
        lines = distinct_by_key(lines.select(F.col(line).alias("item_id"), F.col(key).alias("source_id"), is_service.alias("is_service"), article.alias("article_id"), *AMOUNTS), "item_id")
        return lines.join(_described(heads, parties, small=False), "source_id").withColumn("source_type", F.lit(kind))

    is_service = F.coalesce(F.col("typ_pozycji") == "usluga", F.lit(False))
    rows = joined(SALES, sales, "transaction_id", "data_transakcji", sales_items, "sales_item_id", F.lit(False), F.col("product_id")).unionByName(
        joined(ORDERS, orders, "work_order_id", "data_przyjecia", order_items, "wo_item_id", is_service, F.when(is_service, F.col("service_id")).otherwise(F.col("product_id"))))
    rows = _described(rows, articles, small=False).withColumns({"rok": F.year("data"), "miesiac": F.month("data")})
    rows = _described(rows.hint("rebalance", *PARTITION_COLS), parties + articles, small=True)
    return rows.select("source_type", "item_id", "source_id", "data", "rok", "miesiac", "location_id", "miasto", "wojewodztwo",
                       "customer_id", "typ_klienta", "nazwa", "kategoria", *AMOUNTS)


def missing_sources(sales: DataFrame, sales_items: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """The sales and work orders that lines name but that do not exist, each once; NULL if a line names none."""
    missing = [lines.select(key).distinct().join(heads.select(key), key, "left_anti").select(F.lit(kind).alias("source_type"), F.col(key).alias("source_id"))
               for kind, lines, heads, key in ((SALES, sales_items, sales, "transaction_id"), (ORDERS, order_items, orders, "work_order_id"))]
    return missing[0].union(missing[1])


def lines_without_source(sales_items: DataFrame, order_items: DataFrame, missing: DataFrame) -> DataFrame:
    """The lines of the ``missing`` sales and work orders, unchanged; ``source_type`` tells which table they are from.

    ``missing`` is best a stored table: if its size shows that it is small, lines are not shuffled to find its rows.
    """
    small = is_small(missing)

    def strays(kind: str, lines: DataFrame, line: str, key: str) -> DataFrame:
        sources = maybe_broadcast(missing.where(F.col("source_type") == kind).select("source_id"), small)
        found = lines.join(sources, F.col(key).eqNullSafe(F.col("source_id")), "left_semi")
        return distinct_by_key(found, line).select(F.lit(kind).alias("source_type"), *lines.columns)

    return strays(SALES, sales_items, "sales_item_id", "transaction_id").unionByName(
        strays(ORDERS, order_items, "wo_item_id", "work_order_id"), allowMissingColumns=True)


REVENUE_LINES_SQL = """
WITH h AS (SELECT DISTINCT 'sales' AS source_type, transaction_id AS source_id, data_transakcji::DATE AS data, location_id, customer_id FROM fact_sales_transactions
           UNION ALL SELECT DISTINCT 'work_order', work_order_id, data_przyjecia, location_id, customer_id FROM fact_work_orders),
     l AS (SELECT DISTINCT 'sales' AS source_type, sales_item_id AS item_id, transaction_id AS source_id, NULL AS typ, NULL AS service_id, product_id, ilosc, wartosc_netto, wartosc_brutto FROM fact_sales_items
           UNION ALL SELECT DISTINCT 'work_order', wo_item_id, work_order_id, typ_pozycji, service_id, product_id, ilosc, wartosc_netto, wartosc_brutto FROM fact_work_order_items)
SELECT source_type, item_id, source_id, data, year(data)::INT AS rok, month(data)::INT AS miesiac, h.location_id, m.miasto, m.wojewodztwo, h.customer_id, c.typ_klienta,
       CASE typ WHEN 'usluga' THEN s.nazwa ELSE p.nazwa END AS nazwa, CASE typ WHEN 'usluga' THEN s.kategoria ELSE p.kategoria END AS kategoria, ilosc, wartosc_netto, wartosc_brutto
FROM l JOIN h USING (source_type, source_id)
     LEFT JOIN (SELECT DISTINCT location_id, miasto, wojewodztwo FROM dim_locations) m ON m.location_id = h.location_id
     LEFT JOIN (SELECT DISTINCT customer_id, typ_klienta FROM dim_customers) c ON c.customer_id = h.customer_id
     LEFT JOIN (SELECT DISTINCT product_id, nazwa, kategoria FROM dim_products) p ON p.product_id = l.product_id
     LEFT JOIN (SELECT DISTINCT service_id, nazwa, kategoria FROM dim_services) s ON s.service_id = l.service_id
"""
