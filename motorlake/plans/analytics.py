"""Analytical queries over the warehouse: revenue, activity, popularity and ratings.

Every query takes DataFrames and returns a lazy DataFrame.  Fact tables may hold chunks
written twice (exact copies sharing a key), so each query first keeps one row per key.
Money is summed in integer cents, which makes sums exact and independent of the order in
which partitions are combined.  Each query has a reference SQL text (DuckDB dialect over
views named like the tables) that states the same result for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.functions.rules import from_cents, ratio_half_up, to_cents
from motorlake.functions.sampling import bernoulli
from motorlake.operators.dedup import distinct_by_key
from motorlake.operators.joins import maybe_broadcast

# ---------------------------------------------------------------------------------------------
# Shop revenue
# ---------------------------------------------------------------------------------------------


def _sale_line_totals(sales_items: DataFrame) -> DataFrame:
    """Per sale: distinct lines, net and gross cents.

    Lines are de-duplicated on their own (uniform) key, then summed per sale with map-side
    partial aggregation, so a sale holding a large share of all lines is reduced in every
    task before its partial sums are shuffled; the result is hash-partitioned on
    transaction_id, ready for the join with the sale headers.
    """
    lines = distinct_by_key(sales_items, "sales_item_id")
    return lines.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("linie"),
        F.sum(to_cents("wartosc_netto")).alias("netto_c"),
        F.sum(to_cents("wartosc_brutto")).alias("brutto_c"),
    )


def monthly_revenue_by_location(sales_items: DataFrame, sales: DataFrame) -> DataFrame:
    """Shop revenue per year, month and site: lines are summed per sale before the join."""
    per_sale = _sale_line_totals(sales_items)
    heads = distinct_by_key(sales.select("transaction_id", "rok", "miesiac", "location_id"), "transaction_id")
    return (
        per_sale.join(heads, "transaction_id")
        .groupBy("rok", "miesiac", "location_id")
        .agg(
            F.count(F.lit(1)).alias("transakcje"),
            F.sum("linie").alias("linie"),
            from_cents(F.sum("netto_c")).alias("netto"),
            from_cents(F.sum("brutto_c")).alias("brutto"),
        )
        .select(
            F.col("rok").cast("int"), F.col("miesiac").cast("int"), "location_id",
            "transakcje", F.col("linie").cast("long"), "netto", "brutto",
        )
    )


MONTHLY_REVENUE_BY_LOCATION_SQL = """
WITH i AS (SELECT DISTINCT * FROM fact_sales_items),
     t AS (SELECT DISTINCT * FROM fact_sales_transactions)
SELECT t.rok::INTEGER AS rok, t.miesiac::INTEGER AS miesiac, t.location_id,
       COUNT(DISTINCT t.transaction_id)::BIGINT AS transakcje, COUNT(*)::BIGINT AS linie,
       SUM(ROUND(i.wartosc_netto * 100)::BIGINT) / 100.0 AS netto,
       SUM(ROUND(i.wartosc_brutto * 100)::BIGINT) / 100.0 AS brutto
FROM i JOIN t ON i.transaction_id = t.transaction_id
GROUP BY 1, 2, 3
"""


def top_products_by_revenue(sales_items: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most gross shop revenue.

    Lines are de-duplicated on their (uniform) key and then partially aggregated per product,
    so a product holding a large share of lines never lands whole in one task.
    """
    lines = distinct_by_key(sales_items, "sales_item_id")
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("linie"),
        F.sum("ilosc").alias("sztuki"),
        F.sum(to_cents("wartosc_brutto")).alias("brutto_c"),
    )
    names = maybe_broadcast(products.select("product_id", "nazwa"))
    return (
        per_product.join(names, "product_id")
        .orderBy(F.desc("brutto_c"), F.asc("product_id"))
        .limit(k)
        .select("product_id", "nazwa", "linie", F.col("sztuki").cast("long"), from_cents("brutto_c").alias("brutto"))
    )


TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH i AS (SELECT DISTINCT * FROM fact_sales_items)
SELECT i.product_id, p.nazwa, COUNT(*)::BIGINT AS linie, SUM(i.ilosc)::BIGINT AS sztuki,
       SUM(ROUND(i.wartosc_brutto * 100)::BIGINT) / 100.0 AS brutto
FROM i JOIN dim_products p ON i.product_id = p.product_id
GROUP BY i.product_id, p.nazwa
ORDER BY SUM(ROUND(i.wartosc_brutto * 100)::BIGINT) DESC, i.product_id
LIMIT 20
"""


def basket_size_distribution(sales: DataFrame, sales_items: DataFrame) -> DataFrame:
    """How many sales have each number of distinct lines (0 included)."""
    per_sale = _sale_line_totals(sales_items).select("transaction_id", "linie")
    heads = distinct_by_key(sales.select("transaction_id"), "transaction_id")
    return (
        heads.join(per_sale, "transaction_id", "left")
        .select(F.coalesce(F.col("linie"), F.lit(0)).cast("long").alias("liczba_pozycji"))
        .groupBy("liczba_pozycji")
        .agg(F.count(F.lit(1)).alias("transakcje"))
    )


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH t AS (SELECT DISTINCT transaction_id FROM fact_sales_transactions),
     i AS (SELECT DISTINCT sales_item_id, transaction_id FROM fact_sales_items),
     c AS (SELECT t.transaction_id, COUNT(i.sales_item_id) AS n
           FROM t LEFT JOIN i ON t.transaction_id = i.transaction_id GROUP BY t.transaction_id)
SELECT n::BIGINT AS liczba_pozycji, COUNT(*)::BIGINT AS transakcje FROM c GROUP BY n
"""


def revenue_by_payment_method(sales: DataFrame, sales_items: DataFrame) -> DataFrame:
    """Gross shop revenue and sales per year and payment method (NULL is its own method)."""
    per_sale = _sale_line_totals(sales_items).select("transaction_id", "brutto_c")
    heads = distinct_by_key(sales.select("transaction_id", "rok", "metoda_platnosci"), "transaction_id")
    return (
        per_sale.join(heads, "transaction_id")
        .groupBy("rok", "metoda_platnosci")
        .agg(F.count(F.lit(1)).alias("transakcje"), from_cents(F.sum("brutto_c")).alias("brutto"))
        .select(F.col("rok").cast("int"), "metoda_platnosci", "transakcje", "brutto")
    )


REVENUE_BY_PAYMENT_METHOD_SQL = """
WITH i AS (SELECT DISTINCT * FROM fact_sales_items),
     t AS (SELECT DISTINCT * FROM fact_sales_transactions)
SELECT t.rok::INTEGER AS rok, t.metoda_platnosci, COUNT(DISTINCT t.transaction_id)::BIGINT AS transakcje,
       SUM(ROUND(i.wartosc_brutto * 100)::BIGINT) / 100.0 AS brutto
FROM i JOIN t ON i.transaction_id = t.transaction_id
GROUP BY 1, 2
"""


def invoice_source_revenue(invoices: DataFrame, work_orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Invoice totals per source kind and the site of the source document.

    Invoices are first reduced to one row per (source_type, source_id) with their count and
    gross cents (a source carrying many invoices collapses map-side), then the two-way key
    is resolved with one equi-join against the union of both source tables tagged by kind;
    unknown sources get a NULL site.
    """
    sources = (
        distinct_by_key(work_orders.select("work_order_id", "location_id"), "work_order_id")
        .select(F.lit("work_order").alias("source_type"), F.col("work_order_id").alias("source_id"), "location_id")
        .unionByName(
            distinct_by_key(sales.select("transaction_id", "location_id"), "transaction_id")
            .select(F.lit("sales").alias("source_type"), F.col("transaction_id").alias("source_id"), "location_id")
        )
    )
    inv = distinct_by_key(invoices.select("invoice_id", "source_type", "source_id", "wartosc_brutto"), "invoice_id")
    per_source = inv.groupBy("source_type", "source_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_cents("wartosc_brutto")).alias("c")
    )
    return (
        per_source.join(sources, ["source_type", "source_id"], "left")
        .groupBy("source_type", "location_id")
        .agg(F.sum("n").cast("long").alias("faktury"), from_cents(F.sum("c")).alias("brutto"))
    )


INVOICE_SOURCE_REVENUE_SQL = """
WITH inv AS (SELECT DISTINCT * FROM fact_invoices),
     wo AS (SELECT DISTINCT work_order_id, location_id FROM fact_work_orders),
     tx AS (SELECT DISTINCT transaction_id, location_id FROM fact_sales_transactions)
SELECT inv.source_type,
       CASE WHEN inv.source_type = 'work_order' THEN wo.location_id
            WHEN inv.source_type = 'sales' THEN tx.location_id END AS location_id,
       COUNT(*)::BIGINT AS faktury,
       SUM(ROUND(inv.wartosc_brutto * 100)::BIGINT) / 100.0 AS brutto
FROM inv
LEFT JOIN wo ON inv.source_type = 'work_order' AND inv.source_id = wo.work_order_id
LEFT JOIN tx ON inv.source_type = 'sales' AND inv.source_id = tx.transaction_id
GROUP BY 1, 2
"""


def top_customers_by_activity(work_orders: DataFrame, sales: DataFrame, invoices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most work orders plus shop sales (walk-ins and NULL excluded).

    Documents of all three kinds are unioned as (customer, kind, document id), de-duplicated
    on all three (which spreads a hot customer over every partition), then partially
    aggregated per customer.
    """
    docs = (
        work_orders.select("customer_id", F.lit(0).alias("kind"), F.col("work_order_id").alias("doc"))
        .unionByName(sales.select("customer_id", F.lit(1).alias("kind"), F.col("transaction_id").alias("doc")))
        .unionByName(invoices.select("customer_id", F.lit(2).alias("kind"), F.col("invoice_id").alias("doc")))
        .where(F.col("customer_id").isNotNull() & (F.col("customer_id") != 0))
        .distinct()
    )
    per_customer = docs.groupBy("customer_id").agg(
        F.count_if(F.col("kind") == 0).alias("zlecenia"),
        F.count_if(F.col("kind") == 1).alias("transakcje"),
        F.count_if(F.col("kind") == 2).alias("faktury"),
    )
    return (
        per_customer.orderBy(F.desc(F.col("zlecenia") + F.col("transakcje")), F.asc("customer_id"))
        .limit(k)
        .select("customer_id", "zlecenia", "transakcje", "faktury")
    )


TOP_CUSTOMERS_BY_ACTIVITY_SQL = """
WITH d AS (
  SELECT DISTINCT customer_id, 0 AS kind, work_order_id AS doc FROM fact_work_orders
  UNION SELECT DISTINCT customer_id, 1, transaction_id FROM fact_sales_transactions
  UNION SELECT DISTINCT customer_id, 2, invoice_id FROM fact_invoices),
c AS (SELECT customer_id, COUNT(*) FILTER (WHERE kind = 0) AS zlecenia,
             COUNT(*) FILTER (WHERE kind = 1) AS transakcje, COUNT(*) FILTER (WHERE kind = 2) AS faktury
      FROM d WHERE customer_id IS NOT NULL AND customer_id <> 0 GROUP BY customer_id)
SELECT customer_id, zlecenia::BIGINT AS zlecenia, transakcje::BIGINT AS transakcje, faktury::BIGINT AS faktury
FROM c ORDER BY zlecenia + transakcje DESC, customer_id LIMIT 10
"""

# ---------------------------------------------------------------------------------------------
# Workshop activity
# ---------------------------------------------------------------------------------------------


def _order_line_totals(order_items: DataFrame) -> DataFrame:
    """Per work order: distinct lines and gross cents (de-duplicated on the line key, then
    partially aggregated per order, so a hot order is reduced map-side)."""
    lines = distinct_by_key(order_items, "wo_item_id")
    return lines.groupBy("work_order_id").agg(
        F.count(F.lit(1)).alias("linie"), F.sum(to_cents("wartosc_brutto")).alias("brutto_c")
    )


def mechanic_workload(work_orders: DataFrame, order_items: DataFrame, employees: DataFrame) -> DataFrame:
    """Work orders, their lines and gross line value per mechanic, with the mechanic's site and role."""
    orders = distinct_by_key(work_orders.select("work_order_id", "mechanic_id"), "work_order_id")
    per_order = _order_line_totals(order_items)
    per_mechanic = (
        orders.join(per_order, "work_order_id", "left")
        .groupBy("mechanic_id")
        .agg(
            F.count(F.lit(1)).alias("zlecenia"),
            F.coalesce(F.sum("linie"), F.lit(0)).cast("long").alias("linie"),
            from_cents(F.coalesce(F.sum("brutto_c"), F.lit(0))).alias("brutto"),
        )
    )
    staff = maybe_broadcast(
        employees.select(F.col("employee_id").alias("mechanic_id"), "location_id", "stanowisko").dropDuplicates(["mechanic_id"])
    )
    return per_mechanic.join(staff, "mechanic_id", "left").select(
        "mechanic_id", "location_id", "stanowisko", "zlecenia", "linie", "brutto"
    )


MECHANIC_WORKLOAD_SQL = """
WITH o AS (SELECT DISTINCT work_order_id, mechanic_id FROM fact_work_orders),
     i AS (SELECT DISTINCT * FROM fact_work_order_items),
     per_o AS (SELECT work_order_id, COUNT(*) AS n, SUM(ROUND(wartosc_brutto * 100)::BIGINT) AS c
               FROM i GROUP BY work_order_id),
     m AS (SELECT o.mechanic_id, COUNT(*) AS zlecenia, COALESCE(SUM(per_o.n), 0) AS linie,
                  COALESCE(SUM(per_o.c), 0) / 100.0 AS brutto
           FROM o LEFT JOIN per_o ON o.work_order_id = per_o.work_order_id GROUP BY o.mechanic_id)
SELECT m.mechanic_id, e.location_id, e.stanowisko, m.zlecenia::BIGINT AS zlecenia, m.linie::BIGINT AS linie,
       m.brutto::DOUBLE AS brutto
FROM m LEFT JOIN dim_employees e ON m.mechanic_id = e.employee_id
"""


def service_mix_by_make(order_items: DataFrame, work_orders: DataFrame, vehicles: DataFrame,
                        services: DataFrame) -> DataFrame:
    """Service lines per (vehicle make, service name), reducing to counts before each join."""
    lines = distinct_by_key(
        order_items.where(F.col("typ_pozycji") == "usluga").select("wo_item_id", "work_order_id", "service_id"),
        "wo_item_id",
    )
    per_order = lines.groupBy("work_order_id", "service_id").agg(F.count(F.lit(1)).alias("n"))
    orders = distinct_by_key(work_orders.select("work_order_id", "vehicle_id"), "work_order_id")
    per_vehicle = (
        per_order.join(orders, "work_order_id")
        .groupBy("vehicle_id", "service_id").agg(F.sum("n").alias("n"))
    )
    makes = maybe_broadcast(vehicles.select("vehicle_id", "marka").dropDuplicates(["vehicle_id"]))
    names = maybe_broadcast(services.select("service_id", "nazwa").dropDuplicates(["service_id"]))
    return (
        per_vehicle.join(makes, "vehicle_id").join(names, "service_id")
        .groupBy("marka", "nazwa").agg(F.sum("n").cast("long").alias("ilosc"))
    )


SERVICE_MIX_BY_MAKE_SQL = """
WITH i AS (SELECT DISTINCT * FROM fact_work_order_items WHERE typ_pozycji = 'usluga'),
     o AS (SELECT DISTINCT work_order_id, vehicle_id FROM fact_work_orders)
SELECT v.marka, s.nazwa, COUNT(*)::BIGINT AS ilosc
FROM i JOIN o ON i.work_order_id = o.work_order_id
JOIN dim_vehicles v ON o.vehicle_id = v.vehicle_id
JOIN dim_services s ON i.service_id = s.service_id
GROUP BY 1, 2
"""


def top_locations_by_revenue(work_orders: DataFrame, order_items: DataFrame, locations: DataFrame,
                             k: int = 10) -> DataFrame:
    """The ``k`` towns with most gross work-order line revenue; counts lines, cancelled orders included."""
    per_order = _order_line_totals(order_items)
    orders = distinct_by_key(work_orders.select("work_order_id", "location_id"), "work_order_id")
    towns = maybe_broadcast(locations.select("location_id", "miasto"))
    return (
        per_order.join(orders, "work_order_id").join(towns, "location_id")
        .groupBy("miasto")
        .agg(F.sum("linie").cast("long").alias("zlecenia"), F.sum("brutto_c").alias("brutto_c"))
        .orderBy(F.desc("brutto_c"), F.asc("miasto"))
        .limit(k)
        .select("miasto", "zlecenia", from_cents("brutto_c").alias("przychod"))
    )


TOP_LOCATIONS_BY_REVENUE_SQL = """
WITH w AS (SELECT DISTINCT * FROM fact_work_orders),
     i AS (SELECT DISTINCT * FROM fact_work_order_items)
SELECT l.miasto, COUNT(*)::BIGINT AS zlecenia, SUM(ROUND(i.wartosc_brutto * 100)::BIGINT) / 100.0 AS przychod
FROM w JOIN i ON w.work_order_id = i.work_order_id
JOIN dim_locations l ON w.location_id = l.location_id
GROUP BY l.miasto
ORDER BY SUM(ROUND(i.wartosc_brutto * 100)::BIGINT) DESC, l.miasto
LIMIT 10
"""


def monthly_order_counts(work_orders: DataFrame) -> DataFrame:
    """Distinct work orders per stored (rok, miesiac), in date order."""
    return (
        work_orders.groupBy("rok", "miesiac")
        .agg(F.count_distinct("work_order_id").alias("liczba_zlecen"))
        .orderBy("rok", "miesiac")
        .select(F.col("rok").cast("int"), F.col("miesiac").cast("int"), "liczba_zlecen")
    )


MONTHLY_ORDER_COUNTS_SQL = """
SELECT rok::INTEGER AS rok, miesiac::INTEGER AS miesiac, COUNT(DISTINCT work_order_id)::BIGINT AS liczba_zlecen
FROM fact_work_orders GROUP BY 1, 2 ORDER BY 1, 2
"""


def popular_services(order_items: DataFrame, services: DataFrame) -> DataFrame:
    """Service names by the number of service lines using them, most frequent first."""
    lines = distinct_by_key(
        order_items.where(F.col("typ_pozycji") == "usluga").select("wo_item_id", "service_id"), "wo_item_id"
    )
    per_service = lines.groupBy("service_id").agg(F.count(F.lit(1)).alias("n"))
    names = maybe_broadcast(services.select("service_id", "nazwa"))
    return (
        per_service.join(names, "service_id")
        .groupBy("nazwa").agg(F.sum("n").cast("long").alias("ilosc"))
        .orderBy(F.desc("ilosc"), F.asc("nazwa"))
    )


POPULAR_SERVICES_SQL = """
WITH i AS (SELECT DISTINCT * FROM fact_work_order_items)
SELECT s.nazwa, COUNT(*)::BIGINT AS ilosc
FROM i JOIN dim_services s ON i.service_id = s.service_id
WHERE i.typ_pozycji = 'usluga'
GROUP BY s.nazwa ORDER BY ilosc DESC, s.nazwa
"""

# ---------------------------------------------------------------------------------------------
# Ratings and customers
# ---------------------------------------------------------------------------------------------


def rating_by_location(feedback: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean rating (half up, 2 decimals) and rating count per site town, best first."""
    fb = distinct_by_key(feedback.select("feedback_id", "location_id", "ocena"), "feedback_id")
    per_site = fb.groupBy("location_id").agg(
        F.sum("ocena").alias("s"), F.count("ocena").alias("c"), F.count(F.lit(1)).alias("n")
    )
    towns = maybe_broadcast(locations.select("location_id", "miasto"))
    return (
        per_site.join(towns, "location_id")
        .groupBy("miasto").agg(F.sum("s").alias("s"), F.sum("c").alias("c"), F.sum("n").alias("n"))
        .select("miasto", ratio_half_up("s", "c", 2).alias("avg_ocena"), F.col("n").cast("long"))
        .orderBy(F.desc("avg_ocena"), F.asc("miasto"))
    )


RATING_BY_LOCATION_SQL = """
WITH f AS (SELECT DISTINCT * FROM fact_customer_feedback)
SELECT l.miasto,
       CASE WHEN COUNT(f.ocena) > 0
            THEN ((SUM(f.ocena) * 200 + COUNT(f.ocena)) // (2 * COUNT(f.ocena)))::DOUBLE / 100 END AS avg_ocena,
       COUNT(*)::BIGINT AS n
FROM f JOIN dim_locations l ON f.location_id = l.location_id
GROUP BY l.miasto ORDER BY avg_ocena DESC, l.miasto
"""


def feedback_by_category_channel(feedback: DataFrame) -> DataFrame:
    """Rating count, rounded mean and share of low (1-2) ratings per category and channel."""
    fb = distinct_by_key(feedback, "feedback_id")
    return (
        fb.groupBy("kategoria", "kanal")
        .agg(
            F.count("ocena").alias("n"),
            F.sum("ocena").alias("s"),
            F.count_if(F.col("ocena").isin(1, 2)).alias("low"),
        )
        .select(
            "kategoria", "kanal", "n",
            ratio_half_up("s", "n", 2).alias("avg_ocena"),
            ratio_half_up("low", "n", 4).alias("niskie"),
        )
    )


FEEDBACK_BY_CATEGORY_CHANNEL_SQL = """
WITH f AS (SELECT DISTINCT * FROM fact_customer_feedback),
     g AS (SELECT kategoria, kanal, COUNT(ocena) AS n, SUM(ocena) AS s,
                  COUNT(*) FILTER (WHERE ocena IN (1, 2)) AS low
           FROM f GROUP BY kategoria, kanal)
SELECT kategoria, kanal, n::BIGINT AS n,
       CASE WHEN n > 0 THEN ((s * 200 + n) // (2 * n))::DOUBLE / 100 END AS avg_ocena,
       CASE WHEN n > 0 THEN ((low * 20000 + n) // (2 * n))::DOUBLE / 10000 END AS niskie
FROM g
"""


def clean_town(text) -> "F.Column":
    """Town text without surrounding white space; NULL when nothing is left."""
    t = F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"(?U)^\s+|\s+\z", "")
    return F.when(t != "", t)


def folded(text) -> "F.Column":
    """Text for comparison without case: capitals, which unlike small letters also equate ß and ss."""
    return F.upper(text)


def customers_by_town(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers and firms per home town, spellings matched case-insensitively to the site towns."""
    towns = maybe_broadcast(
        locations.select(folded("miasto").alias("klucz"), F.col("miasto").alias("miasto_lok"))
        .dropDuplicates(["klucz"])
    )
    c = distinct_by_key(customers.select("customer_id", "miasto", "typ_klienta"), "customer_id")
    c = c.select("customer_id", "typ_klienta", clean_town("miasto").alias("t"))
    return (
        c.join(towns, folded(c["t"]) == towns["klucz"], "left")
        .select(F.coalesce(F.col("miasto_lok"), F.lower(F.col("t"))).alias("miasto"), "typ_klienta")
        .groupBy("miasto")
        .agg(F.count(F.lit(1)).alias("klienci"), F.count_if(F.col("typ_klienta") == "firma").alias("firmy"))
    )


CUSTOMERS_BY_TOWN_SQL = """
WITH c AS (SELECT DISTINCT customer_id, typ_klienta,
                  NULLIF(regexp_replace(miasto, '^\\s+|\\s+$', '', 'g'), '') AS t
           FROM dim_customers),
     l AS (SELECT DISTINCT ON (lower(miasto)) lower(miasto) AS k, miasto FROM dim_locations)
SELECT COALESCE(l.miasto, lower(c.t)) AS miasto, COUNT(*)::BIGINT AS klienci,
       COUNT(*) FILTER (WHERE c.typ_klienta = 'firma')::BIGINT AS firmy
FROM c LEFT JOIN l ON lower(c.t) = l.k
GROUP BY 1
"""


def vehicles_per_customer(customers: DataFrame, vehicles: DataFrame) -> DataFrame:
    """How many customers own each number of vehicles (0 included); unknown owners ignored."""
    owners = distinct_by_key(vehicles.select("vehicle_id", "customer_id"), "vehicle_id")
    counts = owners.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    cust = distinct_by_key(customers.select("customer_id"), "customer_id")
    return (
        cust.join(counts, "customer_id", "left")
        .select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("liczba_pojazdow"))
        .groupBy("liczba_pojazdow").agg(F.count(F.lit(1)).alias("klienci"))
    )


VEHICLES_PER_CUSTOMER_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM dim_customers),
     v AS (SELECT DISTINCT vehicle_id, customer_id FROM dim_vehicles),
     n AS (SELECT c.customer_id, COUNT(v.vehicle_id) AS k FROM c LEFT JOIN v ON c.customer_id = v.customer_id
           GROUP BY c.customer_id)
SELECT k::BIGINT AS liczba_pojazdow, COUNT(*)::BIGINT AS klienci FROM n GROUP BY k
"""

# ---------------------------------------------------------------------------------------------
# Approximate and sampled summaries
# ---------------------------------------------------------------------------------------------

QUANTILES = (0.01, 0.25, 0.50, 0.75, 0.99)


def invoice_amount_quantiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of invoice net amounts per year (rank error about n / accuracy).

    ``percentile_approx`` keeps a bounded sketch per year and merges partial sketches, so
    its memory does not grow with the data.
    """
    inv = distinct_by_key(invoices.select("invoice_id", "rok", "wartosc_netto"), "invoice_id")
    q = F.percentile_approx("wartosc_netto", list(QUANTILES), accuracy)
    return (
        inv.where(F.col("wartosc_netto").isNotNull())
        .groupBy("rok").agg(q.alias("q"))
        .select(
            F.col("rok").cast("int"),
            *[F.col("q")[i].alias(n) for i, n in enumerate(("p01", "p25", "p50", "p75", "p99"))],
        )
    )


def distinct_customers_per_month(sales: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct known customers per (rok, miesiac) of shop sales (HyperLogLog++).

    Repeated rows cannot change a distinct count, so no de-duplication pass is needed.
    Months whose sales are all walk-ins give 0.
    """
    known = F.when(F.col("customer_id") != 0, F.col("customer_id"))
    return (
        sales.groupBy("rok", "miesiac")
        .agg(F.approx_count_distinct(known, rsd).alias("klienci"))
        .select(F.col("rok").cast("int"), F.col("miesiac").cast("int"), F.col("klienci").cast("long"))
    )


def heavy_hitter_products(sales_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of distinct sale lines, with their share.

    Counts per product come from a partially aggregated group-by (exact, and a hot product
    is combined map-side); the line total is a scalar subquery summing those counts.
    """
    lines = distinct_by_key(sales_items.select("sales_item_id", "product_id"), "sales_item_id")
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("c"))
    # the total is summed from the per-product counts, so the lines are read and shuffled once
    total = per_product.select(F.sum("c")).scalar()
    return (
        per_product.where(F.col("c") >= F.lit(min_share) * total)
        .select("product_id", (F.col("c") / total).alias("udzial"))
    )


HEAVY_HITTER_PRODUCTS_SQL = """
WITH i AS (SELECT DISTINCT sales_item_id, product_id FROM fact_sales_items),
     c AS (SELECT product_id, COUNT(*) AS c FROM i GROUP BY product_id)
SELECT product_id, c / (SELECT COUNT(*) FROM i) AS udzial
FROM c WHERE c >= 0.01 * (SELECT COUNT(*) FROM i)
"""


def sample_sale_lines(sales_items: DataFrame, p: float = 0.01, seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample of distinct sale lines, decided by (seed, sales_item_id) alone.

    The keep decision is a hash of the key, so it is the same under any partitioning or row
    order, and sampling a subset gives the subset of the sample.  The filter runs before the
    de-duplication, which then only touches the sampled rows.
    """
    keep = bernoulli("sales_item_id", p, "sample_sale_lines", seed)
    return distinct_by_key(sales_items.where(keep), "sales_item_id")
