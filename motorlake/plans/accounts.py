"""What is owed, what was earned and who the customers are: one row per invoice, product and customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.rules import from_cents, to_cents
from motorlake.operators.dedup import distinct_by_key

REPORTING_DAY = dt.date(2024, 12, 31)


def _or_zero(column: str):
    return F.coalesce(F.col(column), F.lit(0))


def invoice_settlement(invoices: DataFrame, payments: DataFrame, day: dt.date = REPORTING_DAY) -> DataFrame:
    """Per invoice what is owed, paid by ``day`` and still open, and for how many days it has been overdue.

    Cancelled invoices owe nothing, and only completed payments count.  Amounts are exact to the cent.
    """
    done = (F.col("status") == "zrealizowana") & (F.col("data_platnosci") <= F.lit(day))
    paid = distinct_by_key(payments.filter(done), "payment_id").groupBy("invoice_id").agg(F.sum(to_cents("kwota")).alias("wplacono"))
    owed = distinct_by_key(invoices.select("invoice_id", "customer_id", "termin_platnosci", "status", "wartosc_brutto"), "invoice_id")
    rows = owed.join(paid, "invoice_id", "left").select(
        "invoice_id", "customer_id", "termin_platnosci", _or_zero("wplacono").alias("wplacono"),
        F.when(F.col("status") == "anulowana", 0).otherwise(to_cents("wartosc_brutto")).alias("do_zaplaty"))
    open_ = F.col("do_zaplaty") - F.col("wplacono")
    late = F.when(open_ > 0, F.greatest(F.datediff(F.lit(day), "termin_platnosci"), F.lit(0))).otherwise(0)
    return rows.select("invoice_id", "customer_id", from_cents("do_zaplaty").alias("do_zaplaty"), from_cents("wplacono").alias("wplacono"),
                       from_cents(open_).alias("saldo"), F.coalesce(late, F.lit(0)).alias("dni_po_terminie"))


def payments_without_invoice(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """The payments whose invoice does not exist, unchanged."""
    return distinct_by_key(payments, "payment_id").join(invoices.select("invoice_id"), "invoice_id", "left_anti").select(*payments.columns)


INVOICE_SETTLEMENT_SQL = """
WITH i AS (SELECT DISTINCT invoice_id, customer_id, termin_platnosci AS t, CASE status WHEN 'anulowana' THEN 0 ELSE round(wartosc_brutto * 100)::BIGINT END AS c FROM fact_invoices),
     p AS (SELECT invoice_id, SUM(round(kwota * 100)::BIGINT) AS c
           FROM (SELECT DISTINCT payment_id, invoice_id, kwota FROM fact_payments WHERE status = 'zrealizowana' AND data_platnosci <= DATE '2024-12-31')
           GROUP BY invoice_id)
SELECT i.invoice_id, customer_id, i.c / 100 AS do_zaplaty, coalesce(p.c, 0) / 100 AS wplacono, (i.c - coalesce(p.c, 0)) / 100 AS saldo,
       CASE WHEN i.c > coalesce(p.c, 0) AND t < DATE '2024-12-31' THEN date_diff('day', t, DATE '2024-12-31') ELSE 0 END::INT AS dni_po_terminie
FROM i LEFT JOIN p USING (invoice_id)
"""


def product_profitability(products: DataFrame, sales_items: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per product the pieces sold in shop and workshop, what they brought, and the margin over the purchase price."""
    sold = [distinct_by_key(lines.select(key, "product_id", "ilosc", "wartosc_netto"), key).drop(key)
            for lines, key in ((sales_items, "sales_item_id"), (order_items.filter("typ_pozycji = 'czesc'"), "wo_item_id"))]
    totals = sold[0].union(sold[1]).groupBy("product_id").agg(F.sum("ilosc").alias("sprzedano"), F.sum(to_cents("wartosc_netto")).alias("przychod"))
    rows = distinct_by_key(products.select("product_id", "cena_zakupu_netto"), "product_id").join(totals, "product_id", "left")
    margin = _or_zero("przychod") - _or_zero("sprzedano") * to_cents("cena_zakupu_netto")
    return rows.select("product_id", _or_zero("sprzedano").alias("sprzedano"), from_cents(_or_zero("przychod")).alias("przychod"),
                       F.col("cena_zakupu_netto").alias("koszt_jednostkowy"), from_cents(margin).alias("marza"))


PRODUCT_PROFITABILITY_SQL = """
WITH l AS (SELECT DISTINCT sales_item_id AS k, 's' AS z, product_id, ilosc, wartosc_netto AS w FROM fact_sales_items
           UNION ALL SELECT DISTINCT wo_item_id, 'w', product_id, ilosc, wartosc_netto FROM fact_work_order_items WHERE typ_pozycji = 'czesc'),
     t AS (SELECT product_id, SUM(ilosc) AS n, SUM(round(w * 100)::BIGINT) AS c FROM l GROUP BY product_id)
SELECT product_id, coalesce(n, 0)::BIGINT AS sprzedano, coalesce(c, 0) / 100 AS przychod, cena_zakupu_netto AS koszt_jednostkowy,
       (coalesce(c, 0) - coalesce(n, 0) * round(cena_zakupu_netto * 100)::BIGINT) / 100 AS marza
FROM (SELECT DISTINCT product_id, cena_zakupu_netto FROM dim_products) LEFT JOIN t USING (product_id)
"""


def _activity(heads: DataFrame, lines: DataFrame, key: str, line_key: str, day, names: tuple[str, str, str]) -> DataFrame:
    """Per customer the number of orders or sales, the value of their lines and the last day.

    Lines are summed per order before they meet the customers, so one customer's many orders are never in one task.
    """
    values = distinct_by_key(lines.select(line_key, key, "wartosc_brutto"), line_key).groupBy(key).agg(F.sum(to_cents("wartosc_brutto")).alias("_c"))
    known = distinct_by_key(heads.filter("customer_id <> 0").select(key, "customer_id", day.alias("_day")), key)
    n, value, last = names
    return known.join(values, key, "left").groupBy("customer_id").agg(F.count("*").alias(n), F.sum("_c").alias(value), F.max("_day").alias(last))


def customer_profile(customers: DataFrame, vehicles: DataFrame, orders: DataFrame, order_items: DataFrame, sales: DataFrame,
                     sales_items: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row per customer: vehicles, orders and purchases with their values, the last contact and the mean rating.

    Every table is reduced to one row per customer by itself, so rows of one never multiply those of another.
    """
    owned = distinct_by_key(vehicles.select("vehicle_id", "customer_id"), "vehicle_id").groupBy("customer_id").agg(F.count("*").alias("pojazdy"))
    rated = distinct_by_key(feedback.select("feedback_id", "customer_id", "ocena"), "feedback_id").groupBy("customer_id").agg(F.avg("ocena").alias("srednia_ocena"))
    ordered = _activity(orders, order_items, "work_order_id", "wo_item_id", F.col("data_przyjecia"), ("zlecenia", "wartosc_zlecen", "_order"))
    bought = _activity(sales, sales_items, "transaction_id", "sales_item_id", F.to_date("data_transakcji"), ("zakupy", "wartosc_zakupow", "_sale"))
    rows = customers.select("customer_id").distinct()
    for part in (owned, ordered, bought, rated):
        rows = rows.join(part, "customer_id", "left")
    return rows.select("customer_id", _or_zero("pojazdy").alias("pojazdy"), _or_zero("zlecenia").alias("zlecenia"), from_cents(_or_zero("wartosc_zlecen")).alias("wartosc_zlecen"),
                       _or_zero("zakupy").alias("zakupy"), from_cents(_or_zero("wartosc_zakupow")).alias("wartosc_zakupow"),
                       F.greatest("_order", "_sale").alias("ostatni_kontakt"), "srednia_ocena")


CUSTOMER_PROFILE_SQL = """
WITH v AS (SELECT customer_id, COUNT(DISTINCT vehicle_id) AS n FROM dim_vehicles GROUP BY ALL),
     wl AS (SELECT work_order_id, SUM(c) AS c FROM (SELECT DISTINCT wo_item_id, work_order_id, round(wartosc_brutto * 100)::BIGINT AS c FROM fact_work_order_items) GROUP BY ALL),
     w AS (SELECT customer_id, COUNT(*) AS n, SUM(c) AS c, MAX(d) AS d
           FROM (SELECT DISTINCT work_order_id, customer_id, data_przyjecia AS d FROM fact_work_orders) LEFT JOIN wl USING (work_order_id) GROUP BY ALL),
     sl AS (SELECT transaction_id, SUM(c) AS c FROM (SELECT DISTINCT sales_item_id, transaction_id, round(wartosc_brutto * 100)::BIGINT AS c FROM fact_sales_items) GROUP BY ALL),
     s AS (SELECT customer_id, COUNT(*) AS n, SUM(c) AS c, MAX(d) AS d
           FROM (SELECT DISTINCT transaction_id, customer_id, data_transakcji::DATE AS d FROM fact_sales_transactions WHERE customer_id <> 0) LEFT JOIN sl USING (transaction_id) GROUP BY ALL),
     f AS (SELECT customer_id, AVG(ocena) AS o FROM (SELECT DISTINCT feedback_id, customer_id, ocena FROM fact_customer_feedback) GROUP BY ALL)
SELECT customer_id, coalesce(v.n, 0)::BIGINT AS pojazdy, coalesce(w.n, 0)::BIGINT AS zlecenia, coalesce(w.c, 0) / 100 AS wartosc_zlecen,
       coalesce(s.n, 0)::BIGINT AS zakupy, coalesce(s.c, 0) / 100 AS wartosc_zakupow, greatest(w.d, s.d) AS ostatni_kontakt, f.o AS srednia_ocena
FROM (SELECT DISTINCT customer_id FROM dim_customers) LEFT JOIN v USING (customer_id) LEFT JOIN w USING (customer_id)
     LEFT JOIN s USING (customer_id) LEFT JOIN f USING (customer_id)
"""


def _sources(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """What can be invoiced: every work order and every shop sale."""
    return (orders.select(F.lit("work_order").alias("source_type"), F.col("work_order_id").alias("source_id"))
            .union(sales.select(F.lit("sales"), "transaction_id")))


def reconcile_billing(orders: DataFrame, order_items: DataFrame, sales: DataFrame, sales_items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per work order and shop sale the value of its lines, what was invoiced for it and the difference.

    Cancelled invoices do not count.  Orders, lines and invoices are stacked and summed by source in one aggregation, so
    that nothing is joined and a source with very many lines is summed before the shuffle.
    """
    lines = [distinct_by_key(items.select(key, source, "wartosc_brutto"), key).select(
        F.lit(kind).alias("source_type"), F.col(source).alias("source_id"), to_cents("wartosc_brutto").alias("value"))
        for items, key, source, kind in ((order_items, "wo_item_id", "work_order_id", "work_order"), (sales_items, "sales_item_id", "transaction_id", "sales"))]
    billed = distinct_by_key(invoices.filter("status <> 'anulowana'").select("invoice_id", "source_type", "source_id", "wartosc_brutto"), "invoice_id")
    entries = (_sources(orders, sales).withColumn("known", F.lit(True))
               .unionByName(lines[0].union(lines[1]), allowMissingColumns=True)
               .unionByName(billed.select("source_type", "source_id", to_cents("wartosc_brutto").alias("billed"), F.lit(1).alias("invoice")), allowMissingColumns=True))
    sums = entries.groupBy("source_type", "source_id").agg(
        F.max("known").alias("known"), F.coalesce(F.sum("value"), F.lit(0)).alias("value"),
        F.count("invoice").alias("faktury"), F.coalesce(F.sum("billed"), F.lit(0)).alias("billed"))
    return sums.filter("known").select("source_type", "source_id", from_cents("value").alias("wartosc"), "faktury", from_cents("billed").alias("zafakturowano"),
                                       from_cents(F.col("value") - F.col("billed")).alias("roznica"))


def invoices_without_source(invoices: DataFrame, orders: DataFrame, sales: DataFrame) -> DataFrame:
    """The invoices whose work order or sale does not exist, unchanged."""
    return distinct_by_key(invoices, "invoice_id").join(_sources(orders, sales), ["source_type", "source_id"], "left_anti").select(*invoices.columns)


RECONCILE_BILLING_SQL = """
WITH h AS (SELECT DISTINCT 'work_order' AS source_type, work_order_id AS source_id FROM fact_work_orders
           UNION ALL SELECT DISTINCT 'sales', transaction_id FROM fact_sales_transactions),
     l AS (SELECT source_type, source_id, SUM(c) AS c FROM (
             SELECT DISTINCT 'work_order' AS source_type, work_order_id AS source_id, wo_item_id, round(wartosc_brutto * 100)::BIGINT AS c FROM fact_work_order_items
             UNION ALL SELECT DISTINCT 'sales', transaction_id, sales_item_id, round(wartosc_brutto * 100)::BIGINT FROM fact_sales_items) GROUP BY ALL),
     i AS (SELECT source_type, source_id, COUNT(*) AS n, SUM(c) AS c
           FROM (SELECT DISTINCT invoice_id, source_type, source_id, round(wartosc_brutto * 100)::BIGINT AS c FROM fact_invoices WHERE status <> 'anulowana') GROUP BY ALL)
SELECT source_type, source_id, coalesce(l.c, 0) / 100 AS wartosc, coalesce(i.n, 0)::BIGINT AS faktury, coalesce(i.c, 0) / 100 AS zafakturowano,
       (coalesce(l.c, 0) - coalesce(i.c, 0)) / 100 AS roznica
FROM h LEFT JOIN l USING (source_type, source_id) LEFT JOIN i USING (source_type, source_id)
"""


def retention_cohorts(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """How many customers of each month's newcomers are active again in every later month, walk-ins left out.

    The months of a customer are gathered as a set before the shuffle, so each customer is moved once.
    """
    visits = orders.select("customer_id", F.trunc("data_przyjecia", "month").alias("month"))
    active = visits.union(sales.select("customer_id", F.trunc("data_transakcji", "month"))).filter("customer_id <> 0 and month is not null")
    months = active.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    later = months.select(F.array_min("months").alias("kohorta"), F.explode("months").alias("month"))
    counts = later.groupBy("kohorta", "month").agg(F.count("*").alias("aktywni"))
    # All customers of a cohort are active in its first month.
    everyone = F.max("aktywni").over(Window.partitionBy("kohorta"))
    return counts.select("kohorta", F.months_between("month", "kohorta").cast("int").alias("miesiace"), "aktywni", (F.col("aktywni") / everyone).alias("udzial"))


RETENTION_COHORTS_SQL = """
WITH a AS (SELECT customer_id, date_trunc('month', data_przyjecia)::DATE AS m FROM fact_work_orders WHERE customer_id <> 0
           UNION SELECT customer_id, date_trunc('month', data_transakcji)::DATE FROM fact_sales_transactions WHERE customer_id <> 0),
     k AS (SELECT customer_id, MIN(m) AS kohorta FROM a GROUP BY ALL),
     n AS (SELECT kohorta, COUNT(*) AS n FROM k GROUP BY ALL)
SELECT kohorta, date_diff('month', kohorta, m)::INT AS miesiace, COUNT(*) AS aktywni, COUNT(*) / any_value(n) AS udzial
FROM a JOIN k USING (customer_id) JOIN n USING (kohorta) GROUP BY kohorta, m
"""
