"""Data checks: check digits, amount formulas, code formats, keys, duplicates and dates.

Rule checks return ``(tabela, regula, sprawdzone, bledne)``: rows checked and rows failing.
Each check is one pass with conditional counts; checks on several tables are unioned.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.functions.rules import (
    base_name, div_half_up, format_code, keyword_rule, nip_valid, pesel_valid, ratio_half_up, to_cents,
)
from motorlake.operators.dedup import distinct_by_key
from motorlake.operators.joins import maybe_broadcast
from motorlake.operators.numbering import exclusive_prefix
from motorlake.sources.schemas import (
    CORE_FACTS, CORE_TABLES, FOREIGN_KEYS, SHOP_ROLES, WORKSHOP_ROLES, ForeignKey, key_of,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _rules(df: DataFrame, table: str, rules: list[tuple[str, object, object]]) -> DataFrame:
    """``(tabela, regula, sprawdzone, bledne)`` rows for several rules over one table in one pass.

    Each rule is ``(name, checked, failed)``; ``failed`` is counted among ``checked`` rows and
    a NULL outcome counts as a failure.  All counts come from a single aggregation, which is
    then unpivoted to one row per rule.
    """
    aggs = []
    for i, (_, checked, failed) in enumerate(rules):
        aggs += [F.count_if(checked).alias(f"c{i}"),
                 F.count_if(checked & F.coalesce(failed, F.lit(True))).alias(f"f{i}")]
    rows = F.array(*[
        F.struct(F.lit(name).alias("regula"), F.col(f"c{i}").alias("sprawdzone"), F.col(f"f{i}").alias("bledne"))
        for i, (name, _, _) in enumerate(rules)
    ])
    return df.agg(*aggs).select(F.inline(rows)).select(
        F.lit(table).alias("tabela"), "regula", "sprawdzone", "bledne"
    )


def _present(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


# ---- identity numbers ----------------------------------------------------------------------

def identity_number_check(employees: DataFrame, customers: DataFrame) -> DataFrame:
    """Check digits of staff personal ids (pesel) and customer tax ids (nip); NULL and '' are skipped."""
    e = distinct_by_key(employees.select("employee_id", "pesel"), "employee_id")
    c = distinct_by_key(customers.select("customer_id", "nip"), "customer_id")
    return _union([
        _rules(e, "dim_employees", [("pesel", _present("pesel"), ~pesel_valid("pesel"))]),
        _rules(c, "dim_customers", [("nip", _present("nip"), ~nip_valid("nip"))]),
    ])


IDENTITY_NUMBER_CHECK_SQL = """
WITH e AS (SELECT DISTINCT employee_id, pesel FROM dim_employees),
     c AS (SELECT DISTINCT customer_id, nip FROM dim_customers),
     pe AS (SELECT pesel, regexp_full_match(pesel, '[0-9]{11}') AS ok_shape FROM e
            WHERE pesel IS NOT NULL AND pesel <> ''),
     pc AS (SELECT nip, regexp_full_match(nip, '[0-9]{10}') AS ok_shape FROM c WHERE nip IS NOT NULL AND nip <> '')
SELECT 'dim_employees' AS tabela, 'pesel' AS regula, COUNT(*)::BIGINT AS sprawdzone,
       COUNT(*) FILTER (WHERE NOT ok_shape OR
         (10 - (substr(pesel,1,1)::INT*1 + substr(pesel,2,1)::INT*3 + substr(pesel,3,1)::INT*7 + substr(pesel,4,1)::INT*9
              + substr(pesel,5,1)::INT*1 + substr(pesel,6,1)::INT*3 + substr(pesel,7,1)::INT*7 + substr(pesel,8,1)::INT*9
              + substr(pesel,9,1)::INT*1 + substr(pesel,10,1)::INT*3) % 10) % 10 <> substr(pesel,11,1)::INT
       )::BIGINT AS bledne
FROM pe
UNION ALL
SELECT 'dim_customers', 'nip', COUNT(*)::BIGINT,
       COUNT(*) FILTER (WHERE NOT ok_shape OR
         (substr(nip,1,1)::INT*6 + substr(nip,2,1)::INT*5 + substr(nip,3,1)::INT*7 + substr(nip,4,1)::INT*2
          + substr(nip,5,1)::INT*3 + substr(nip,6,1)::INT*4 + substr(nip,7,1)::INT*5 + substr(nip,8,1)::INT*6
          + substr(nip,9,1)::INT*7) % 11 <> substr(nip,10,1)::INT
       )::BIGINT
FROM pc
"""


# ---- line amounts --------------------------------------------------------------------------

def line_amount_check(order_items: DataFrame, sales_items: DataFrame) -> DataFrame:
    """Stored net and gross line values against price, quantity, discount and 23 % VAT (1 cent slack)."""
    wo = distinct_by_key(order_items, "wo_item_id")
    si = distinct_by_key(sales_items, "sales_item_id")

    def off(stored, expected):
        return F.abs(to_cents(stored) - expected) > 1

    wo_net = to_cents("cena_jednostkowa_netto") * F.col("ilosc")
    wo_gross = div_half_up(wo_net * 123, F.lit(100))
    si_net = div_half_up(to_cents("cena_jednostkowa_netto") * F.col("ilosc") * (F.lit(100) - F.col("rabat_procent")),
                         F.lit(100))
    si_gross = div_half_up(to_cents("wartosc_netto") * 123, F.lit(100))
    wo_in = F.col("cena_jednostkowa_netto").isNotNull() & F.col("ilosc").isNotNull()
    si_in = wo_in & F.col("rabat_procent").isNotNull()
    return _union([
        _rules(wo, "fact_work_order_items", [
            ("netto", wo_in & F.col("wartosc_netto").isNotNull(), off("wartosc_netto", wo_net)),
            ("brutto", wo_in & F.col("wartosc_brutto").isNotNull(), off("wartosc_brutto", wo_gross)),
        ]),
        _rules(si, "fact_sales_items", [
            ("netto", si_in & F.col("wartosc_netto").isNotNull(), off("wartosc_netto", si_net)),
            ("brutto", F.col("wartosc_netto").isNotNull() & F.col("wartosc_brutto").isNotNull(),
             off("wartosc_brutto", si_gross)),
        ]),
    ])


LINE_AMOUNT_CHECK_SQL = """
WITH w AS (SELECT DISTINCT * FROM fact_work_order_items),
     s AS (SELECT DISTINCT * FROM fact_sales_items),
     wc AS (SELECT ROUND(cena_jednostkowa_netto * 100)::BIGINT * ilosc AS exp_net,
                   ROUND(wartosc_netto * 100)::BIGINT AS net, ROUND(wartosc_brutto * 100)::BIGINT AS gross,
                   cena_jednostkowa_netto IS NOT NULL AND ilosc IS NOT NULL AS ins FROM w),
     sc AS (SELECT floor((2 * ROUND(cena_jednostkowa_netto * 100)::BIGINT * ilosc * (100 - rabat_procent) + 100)
                         / 200.0)::BIGINT AS exp_net,
                   ROUND(wartosc_netto * 100)::BIGINT AS net, ROUND(wartosc_brutto * 100)::BIGINT AS gross,
                   cena_jednostkowa_netto IS NOT NULL AND ilosc IS NOT NULL AND rabat_procent IS NOT NULL AS ins
            FROM s)
SELECT 'fact_work_order_items' AS tabela, 'netto' AS regula,
       COUNT(*) FILTER (WHERE ins AND net IS NOT NULL)::BIGINT AS sprawdzone,
       COUNT(*) FILTER (WHERE ins AND net IS NOT NULL AND abs(net - exp_net) > 1)::BIGINT AS bledne FROM wc
UNION ALL SELECT 'fact_work_order_items', 'brutto', COUNT(*) FILTER (WHERE ins AND gross IS NOT NULL),
       COUNT(*) FILTER (WHERE ins AND gross IS NOT NULL
                        AND abs(gross - floor((2 * exp_net * 123 + 100) / 200.0)::BIGINT) > 1) FROM wc
UNION ALL SELECT 'fact_sales_items', 'netto', COUNT(*) FILTER (WHERE ins AND net IS NOT NULL),
       COUNT(*) FILTER (WHERE ins AND net IS NOT NULL AND abs(net - exp_net) > 1) FROM sc
UNION ALL SELECT 'fact_sales_items', 'brutto', COUNT(*) FILTER (WHERE net IS NOT NULL AND gross IS NOT NULL),
       COUNT(*) FILTER (WHERE net IS NOT NULL AND gross IS NOT NULL
                        AND abs(gross - floor((2 * net * 123 + 100) / 200.0)::BIGINT) > 1) FROM sc
"""


# ---- product price rules -------------------------------------------------------------------

# Cost bands in whole currency units, chosen by the first keyword found in the base name.
PRICE_BANDS = (
    ("Opona", (180, 600)),
    ("Akumulator", (250, 800)),
    ("Komplet sprzęgła", (400, 2000)),
    ("Koło dwumasowe", (400, 2000)),
    ("Amortyzator", (100, 400)),
    ("Filtr", (15, 80)),
    ("Klocki", (60, 300)),
    ("Tarcze", (60, 300)),
    ("Olej", (30, 180)),
    ("Żarówka", (8, 120)),
)
DEFAULT_BAND = (5, 800)
LITRE_KEYWORDS = ("Olej", "Płyn")  # products sold by the litre
MARKUP_RANGE = (1.145, 1.455)


def product_price_rules_check(products: DataFrame) -> DataFrame:
    """Cost band, markup range and unit of each product against the keyword rules on its base name."""
    p = distinct_by_key(products, "product_id").withColumn("__base", base_name("nazwa"))
    lo = keyword_rule("__base", [(w, b[0]) for w, b in PRICE_BANDS], DEFAULT_BAND[0])
    hi = keyword_rule("__base", [(w, b[1]) for w, b in PRICE_BANDS], DEFAULT_BAND[1])
    cost = F.col("cena_zakupu_netto")
    unit = F.when(reduce(lambda a, b: a | b, [F.instr("__base", w) > 0 for w in LITRE_KEYWORDS]), "L").otherwise("szt")
    markup = F.try_divide(F.col("cena_sprzedazy_netto"), cost)
    everything = F.lit(True)
    return _rules(p, "dim_products", [
        ("pasmo", everything, ~((cost >= lo) & (cost <= hi))),
        ("marza", everything, ~((markup >= MARKUP_RANGE[0]) & (markup <= MARKUP_RANGE[1]))),
        ("jednostka", everything, ~(F.col("jednostka") == unit)),
    ])


def _price_rules_sql() -> str:
    def band(i: int) -> str:
        whens = " ".join(f"WHEN contains(base, '{w}') THEN {b[i]}" for w, b in PRICE_BANDS)
        return f"CASE {whens} ELSE {DEFAULT_BAND[i]} END"

    litre = " OR ".join(f"contains(base, '{w}')" for w in LITRE_KEYWORDS)
    return f"""
WITH p AS (SELECT DISTINCT * FROM dim_products),
     b AS (SELECT *, CASE WHEN instr(nazwa, ' ') > 0 THEN regexp_replace(nazwa, ' [^ ]*$', '') ELSE '' END AS base
           FROM p),
     r AS (SELECT COALESCE(cena_zakupu_netto BETWEEN {band(0)} AND {band(1)}, FALSE) AS ok_band,
                  COALESCE(cena_sprzedazy_netto / NULLIF(cena_zakupu_netto, 0) BETWEEN {MARKUP_RANGE[0]}
                           AND {MARKUP_RANGE[1]}, FALSE) AS ok_markup,
                  COALESCE(jednostka = CASE WHEN {litre} THEN 'L' ELSE 'szt' END, FALSE) AS ok_unit
           FROM b)
SELECT 'dim_products' AS tabela, 'pasmo' AS regula, COUNT(*)::BIGINT AS sprawdzone,
       COUNT(*) FILTER (WHERE NOT ok_band)::BIGINT AS bledne FROM r
UNION ALL SELECT 'dim_products', 'marza', COUNT(*), COUNT(*) FILTER (WHERE NOT ok_markup) FROM r
UNION ALL SELECT 'dim_products', 'jednostka', COUNT(*), COUNT(*) FILTER (WHERE NOT ok_unit) FROM r
"""


PRODUCT_PRICE_RULES_CHECK_SQL = _price_rules_sql()


# ---- code formats --------------------------------------------------------------------------

def code_format_check(locations: DataFrame, employees: DataFrame, customers: DataFrame,
                      work_orders: DataFrame, sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """Business codes and document numbers rebuilt from each row's own key and dates."""
    def check(df, table, *rules):
        d = distinct_by_key(df, key_of(table))
        return _rules(d, table, [(col, F.col(col).isNotNull(), ~(F.col(col) == expected)) for col, expected in rules])

    receipt_ok = F.concat(
        F.lit("PAR/"), F.substring("nr_paragonu", 5, 3), F.lit("/"), F.format_string("%08d", F.col("transaction_id"))
    )
    receipt_expected = F.when(
        F.substring("nr_paragonu", 5, 3).rlike("^(00[1-9]|0[1-9][0-9]|[1-9][0-9][0-9])$"), receipt_ok
    )
    invoice_expected = F.format_string("FV/%d/%08d", F.year("data_wystawienia"), F.col("invoice_id"))
    return _union([
        check(locations, "dim_locations", ("location_code", format_code("LOC-", "location_id", 3))),
        check(employees, "dim_employees", ("employee_code", format_code("EMP-", "employee_id", 5))),
        check(customers, "dim_customers", ("customer_code", format_code("CUS-", "customer_id", 7))),
        check(work_orders, "fact_work_orders", ("work_order_code", format_code("WO-", "work_order_id", 8))),
        check(sales, "fact_sales_transactions",
              ("transaction_code", format_code("TRX-", "transaction_id", 9)), ("nr_paragonu", receipt_expected)),
        check(invoices, "fact_invoices", ("invoice_code", invoice_expected)),
    ])


CODE_FORMAT_CHECK_SQL = """
WITH l AS (SELECT DISTINCT * FROM dim_locations), e AS (SELECT DISTINCT * FROM dim_employees),
     c AS (SELECT DISTINCT * FROM dim_customers), w AS (SELECT DISTINCT * FROM fact_work_orders),
     t AS (SELECT DISTINCT * FROM fact_sales_transactions), i AS (SELECT DISTINCT * FROM fact_invoices)
SELECT 'dim_locations' AS tabela, 'location_code' AS regula, COUNT(location_code)::BIGINT AS sprawdzone,
       COUNT(*) FILTER (WHERE location_code <> printf('LOC-%03d', location_id))::BIGINT AS bledne FROM l
UNION ALL SELECT 'dim_employees', 'employee_code', COUNT(employee_code),
       COUNT(*) FILTER (WHERE employee_code <> printf('EMP-%05d', employee_id)) FROM e
UNION ALL SELECT 'dim_customers', 'customer_code', COUNT(customer_code),
       COUNT(*) FILTER (WHERE customer_code <> printf('CUS-%07d', customer_id)) FROM c
UNION ALL SELECT 'fact_work_orders', 'work_order_code', COUNT(work_order_code),
       COUNT(*) FILTER (WHERE work_order_code <> printf('WO-%08d', work_order_id)) FROM w
UNION ALL SELECT 'fact_sales_transactions', 'transaction_code', COUNT(transaction_code),
       COUNT(*) FILTER (WHERE transaction_code <> printf('TRX-%09d', transaction_id)) FROM t
UNION ALL SELECT 'fact_sales_transactions', 'nr_paragonu', COUNT(nr_paragonu),
       COUNT(*) FILTER (WHERE NOT (regexp_matches(substr(nr_paragonu, 5, 3), '^[0-9]{3}$')
                                   AND substr(nr_paragonu, 5, 3) <> '000'
                                   AND nr_paragonu = 'PAR/' || substr(nr_paragonu, 5, 3) || '/'
                                                     || printf('%08d', transaction_id))) FROM t
UNION ALL SELECT 'fact_invoices', 'invoice_code', COUNT(invoice_code),
       COUNT(*) FILTER (WHERE invoice_code IS DISTINCT FROM
                        printf('FV/%d/%08d', year(data_wystawienia), invoice_id)) FROM i
"""


# ---- partition columns ---------------------------------------------------------------------

DATED_FACTS = (
    ("fact_work_orders", "work_order_id", "data_przyjecia"),
    ("fact_sales_transactions", "transaction_id", "data_transakcji"),
    ("fact_invoices", "invoice_id", "data_wystawienia"),
)


def partition_column_check(work_orders: DataFrame, sales: DataFrame, invoices: DataFrame) -> DataFrame:
    """``rok``/``miesiac`` against the year and month of each dated fact's own date."""
    frames = []
    for df, (table, key, day) in zip((work_orders, sales, invoices), DATED_FACTS):
        d = distinct_by_key(df.select(key, day, "rok", "miesiac"), key)
        bad = ~((F.col("rok") == F.year(day)) & (F.col("miesiac") == F.month(day)))
        frames.append(_rules(d, table, [("rok_miesiac", F.col(day).isNotNull(), bad)]))
    return _union(frames)


PARTITION_COLUMN_CHECK_SQL = """
WITH w AS (SELECT DISTINCT * FROM fact_work_orders), t AS (SELECT DISTINCT * FROM fact_sales_transactions),
     i AS (SELECT DISTINCT * FROM fact_invoices)
SELECT 'fact_work_orders' AS tabela, 'rok_miesiac' AS regula, COUNT(data_przyjecia)::BIGINT AS sprawdzone,
       COUNT(*) FILTER (WHERE data_przyjecia IS NOT NULL AND (rok IS DISTINCT FROM year(data_przyjecia)
            OR miesiac IS DISTINCT FROM month(data_przyjecia)))::BIGINT AS bledne FROM w
UNION ALL SELECT 'fact_sales_transactions', 'rok_miesiac', COUNT(data_transakcji),
       COUNT(*) FILTER (WHERE data_transakcji IS NOT NULL AND (rok IS DISTINCT FROM year(data_transakcji)
            OR miesiac IS DISTINCT FROM month(data_transakcji))) FROM t
UNION ALL SELECT 'fact_invoices', 'rok_miesiac', COUNT(data_wystawienia),
       COUNT(*) FILTER (WHERE data_wystawienia IS NOT NULL AND (rok IS DISTINCT FROM year(data_wystawienia)
            OR miesiac IS DISTINCT FROM month(data_wystawienia))) FROM i
"""


# ---- staff and site ------------------------------------------------------------------------

def staff_site_consistency(work_orders: DataFrame, sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Each order's mechanic and each sale's seller must be an employee of the same site in the right group."""
    staff = maybe_broadcast(
        employees.select(F.col("employee_id").alias("__emp"), F.col("location_id").alias("__site"), "stanowisko")
        .dropDuplicates(["__emp"])
    )

    def check(df, table, key, col, roles):
        d = distinct_by_key(df.select(key, col, "location_id"), key)
        # one row per (employee, site) pair with its row count: a busy employee collapses map-side
        pairs = d.groupBy(col, "location_id").agg(F.count(F.lit(1)).alias("__n"))
        j = pairs.join(staff, pairs[col] == staff["__emp"], "left")
        ok = (
            F.col("__emp").isNotNull()
            & (F.col("__site") == F.col("location_id"))
            & F.col("stanowisko").isin(*roles)
        )
        bad = ~F.coalesce(ok, F.lit(False))
        return j.agg(
            F.coalesce(F.sum(F.when(F.col(col).isNotNull(), F.col("__n"))), F.lit(0)).cast("long").alias("sprawdzone"),
            F.coalesce(F.sum(F.when(F.col(col).isNotNull() & bad, F.col("__n"))), F.lit(0)).cast("long")
            .alias("bledne"),
        ).select(F.lit(table).alias("tabela"), F.lit(col).alias("regula"), "sprawdzone", "bledne")

    return _union([
        check(work_orders, "fact_work_orders", "work_order_id", "mechanic_id", WORKSHOP_ROLES),
        check(sales, "fact_sales_transactions", "transaction_id", "employee_id", SHOP_ROLES),
    ])


STAFF_SITE_CONSISTENCY_SQL = """
WITH w AS (SELECT DISTINCT work_order_id, mechanic_id, location_id FROM fact_work_orders),
     t AS (SELECT DISTINCT transaction_id, employee_id, location_id FROM fact_sales_transactions)
SELECT 'fact_work_orders' AS tabela, 'mechanic_id' AS regula, COUNT(w.mechanic_id)::BIGINT AS sprawdzone,
       COUNT(*) FILTER (WHERE w.mechanic_id IS NOT NULL AND NOT COALESCE(e.employee_id IS NOT NULL
            AND e.location_id = w.location_id
            AND e.stanowisko IN ('mechanik','mechanik_senior','elektryk_samochodowy','blacharz','lakiernik','diagnosta'),
            FALSE))::BIGINT AS bledne
FROM w LEFT JOIN dim_employees e ON w.mechanic_id = e.employee_id
UNION ALL
SELECT 'fact_sales_transactions', 'employee_id', COUNT(t.employee_id),
       COUNT(*) FILTER (WHERE t.employee_id IS NOT NULL AND NOT COALESCE(e.employee_id IS NOT NULL
            AND e.location_id = t.location_id
            AND e.stanowisko IN ('sprzedawca','sprzedawca_senior','kasjer','magazynier'), FALSE))
FROM t LEFT JOIN dim_employees e ON t.employee_id = e.employee_id
"""


# ---- duplicates ----------------------------------------------------------------------------

def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (all columns), repeats, and keys carried by differing rows.

    One aggregation over distinct rows grouped by key gives everything: per key the number of
    distinct rows and the number of stored copies.
    """
    frames = []
    for name, df in tables.items():
        key = df.columns[0]
        per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = per_row.groupBy(F.col(f"`{key}`")).agg(
            F.count(F.lit(1)).alias("__rows"), F.sum("__copies").alias("__stored")
        )
        frames.append(
            per_key.agg(
                F.sum("__stored").alias("wiersze"),
                F.sum("__rows").alias("unikalne"),
                F.count_if(F.col("__rows") >= 2).alias("konflikty"),
            ).select(
                F.lit(name).alias("tabela"),
                F.coalesce(F.col("wiersze"), F.lit(0)).cast("long").alias("wiersze"),
                F.coalesce(F.col("unikalne"), F.lit(0)).cast("long").alias("unikalne"),
                (F.coalesce(F.col("wiersze"), F.lit(0)) - F.coalesce(F.col("unikalne"), F.lit(0))).cast("long")
                .alias("powtorzenia"),
                "konflikty",
            )
        )
    return _union(frames)


# ---- orders without lines and late entries -------------------------------------------------

def orders_without_lines(work_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Work orders with no line item at all (any status)."""
    orders = distinct_by_key(work_orders.select("work_order_id", "status", "rok", "miesiac"), "work_order_id")
    # distinct first: an order with very many lines collapses map-side before the anti join
    with_lines = order_items.select("work_order_id").where(F.col("work_order_id").isNotNull()).distinct()
    return orders.join(with_lines, "work_order_id", "left_anti").select(
        "work_order_id", "status", F.col("rok").cast("int"), F.col("miesiac").cast("int")
    )


ORDERS_WITHOUT_LINES_SQL = """
SELECT DISTINCT w.work_order_id, w.status, w.rok::INTEGER AS rok, w.miesiac::INTEGER AS miesiac
FROM fact_work_orders w
WHERE NOT EXISTS (SELECT 1 FROM fact_work_order_items i WHERE i.work_order_id = w.work_order_id)
"""


def late_entry_report(work_orders: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Orders keyed after orders received on later days, with the delay in days.

    The latest receipt day among smaller keys is a running maximum computed per key bucket
    plus a carry from earlier buckets, so no task sees more than ``bucket_size`` orders.
    """
    orders = distinct_by_key(work_orders.select("work_order_id", "data_przyjecia"), "work_order_id")
    orders = orders.where(F.col("work_order_id").isNotNull())
    with_prev = exclusive_prefix(orders, "work_order_id", "data_przyjecia", "max", "__p", bucket_size)
    return with_prev.where(F.col("data_przyjecia") < F.col("__p")).select(
        "work_order_id", "data_przyjecia", F.datediff("__p", "data_przyjecia").cast("int").alias("opoznienie_dni")
    )


LATE_ENTRY_REPORT_SQL = """
WITH w AS (SELECT DISTINCT work_order_id, data_przyjecia FROM fact_work_orders),
     p AS (SELECT work_order_id, data_przyjecia,
                  MAX(data_przyjecia) OVER (ORDER BY work_order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
           FROM w)
SELECT work_order_id, data_przyjecia, (p - data_przyjecia)::INTEGER AS opoznienie_dni
FROM p WHERE data_przyjecia < p
"""


# ---- date bounds ---------------------------------------------------------------------------

PERIOD = (dt.date(2020, 1, 1), dt.date(2024, 12, 30))
DATE_COLUMNS = (
    ("fact_work_orders", ("data_przyjecia", "data_zakonczenia")),
    ("fact_sales_transactions", ("data_transakcji",)),
    ("fact_invoices", ("data_wystawienia", "data_sprzedazy", "termin_platnosci")),
    ("fact_customer_feedback", ("data_opinii",)),
)


def date_bounds_check(tables: dict[str, DataFrame], period=PERIOD) -> DataFrame:
    """Per dated column: non-NULL values, values before and after the warehouse period."""
    lo, hi = F.lit(period[0]), F.lit(period[1])
    frames = []
    for table, cols in DATE_COLUMNS:
        d = distinct_by_key(tables[table].select(key_of(table), *cols), key_of(table))
        aggs, rows = [], []
        for i, c in enumerate(cols):
            day = F.to_date(F.col(c))
            aggs += [F.count(day).alias(f"n{i}"), F.count_if(day < lo).alias(f"lo{i}"),
                     F.count_if(day > hi).alias(f"hi{i}")]
            rows.append(F.struct(F.lit(c).alias("kolumna"), F.col(f"n{i}").alias("sprawdzone"),
                                 F.col(f"lo{i}").alias("przed"), F.col(f"hi{i}").alias("po")))
        frames.append(
            d.agg(*aggs).select(F.inline(F.array(*rows)))
            .select(F.lit(table).alias("tabela"), "kolumna", "sprawdzone", "przed", "po")
        )
    return _union(frames)


DATE_BOUNDS_CHECK_SQL = """
WITH w AS (SELECT DISTINCT * FROM fact_work_orders), t AS (SELECT DISTINCT * FROM fact_sales_transactions),
     i AS (SELECT DISTINCT * FROM fact_invoices), f AS (SELECT DISTINCT * FROM fact_customer_feedback),
     v AS (
       SELECT 'fact_work_orders' AS tabela, 'data_przyjecia' AS kolumna, data_przyjecia AS d FROM w
       UNION ALL SELECT 'fact_work_orders', 'data_zakonczenia', data_zakonczenia FROM w
       UNION ALL SELECT 'fact_sales_transactions', 'data_transakcji', CAST(data_transakcji AS DATE) FROM t
       UNION ALL SELECT 'fact_invoices', 'data_wystawienia', data_wystawienia FROM i
       UNION ALL SELECT 'fact_invoices', 'data_sprzedazy', data_sprzedazy FROM i
       UNION ALL SELECT 'fact_invoices', 'termin_platnosci', termin_platnosci FROM i
       UNION ALL SELECT 'fact_customer_feedback', 'data_opinii', data_opinii FROM f)
SELECT tabela, kolumna, COUNT(d)::BIGINT AS sprawdzone,
       COUNT(*) FILTER (WHERE d < DATE '2020-01-01')::BIGINT AS przed,
       COUNT(*) FILTER (WHERE d > DATE '2024-12-30')::BIGINT AS po
FROM v GROUP BY tabela, kolumna
"""


# ---- row counts, dimension summary, foreign keys -------------------------------------------

def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows stored and distinct keys per table."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("wiersze"), F.count_distinct(F.col(df.columns[0])).alias("klucze"))
        .select(F.lit(name).alias("tabela"), "wiersze", "klucze")
        for name, df in tables.items()
    ]
    return _union(frames)


def dimension_summary(employees: DataFrame, customers: DataFrame, vehicles: DataFrame,
                      products: DataFrame) -> DataFrame:
    """One row: mechanics, sellers, persons, firms, vehicles per customer, products, categories."""
    def scalar(df, expr):
        return df.select(expr).scalar()

    n_customers = scalar(customers, F.count_distinct("customer_id"))
    n_vehicles = scalar(vehicles, F.count_distinct("vehicle_id"))
    return employees.agg(
        F.count_distinct(F.when(F.col("stanowisko").isin(*WORKSHOP_ROLES), F.col("employee_id"))).alias("mechanicy"),
        F.count_distinct(F.when(F.col("stanowisko").isin(*SHOP_ROLES), F.col("employee_id"))).alias("sprzedawcy"),
    ).select(
        "mechanicy", "sprzedawcy",
        scalar(customers, F.count_distinct(F.when(F.col("typ_klienta") == "indywidualny", F.col("customer_id"))))
        .alias("klienci_indywidualni"),
        scalar(customers, F.count_distinct(F.when(F.col("typ_klienta") == "firma", F.col("customer_id"))))
        .alias("klienci_firmowi"),
        ratio_half_up(n_vehicles, n_customers, 1).alias("pojazdy_na_klienta"),
        scalar(products, F.count_distinct("product_id")).alias("produkty"),
        scalar(products, F.count_distinct("kategoria")).alias("kategorie"),
    )


DIMENSION_SUMMARY_SQL = """
SELECT
  (SELECT COUNT(DISTINCT employee_id) FROM dim_employees WHERE stanowisko IN
     ('mechanik','mechanik_senior','elektryk_samochodowy','blacharz','lakiernik','diagnosta'))::BIGINT AS mechanicy,
  (SELECT COUNT(DISTINCT employee_id) FROM dim_employees WHERE stanowisko IN
     ('sprzedawca','sprzedawca_senior','kasjer','magazynier'))::BIGINT AS sprzedawcy,
  (SELECT COUNT(DISTINCT customer_id) FROM dim_customers WHERE typ_klienta = 'indywidualny')::BIGINT
     AS klienci_indywidualni,
  (SELECT COUNT(DISTINCT customer_id) FROM dim_customers WHERE typ_klienta = 'firma')::BIGINT AS klienci_firmowi,
  (SELECT CASE WHEN c > 0 THEN ((v * 20 + c) // (2 * c))::DOUBLE / 10 END FROM
     (SELECT (SELECT COUNT(DISTINCT vehicle_id) FROM dim_vehicles) AS v,
             (SELECT COUNT(DISTINCT customer_id) FROM dim_customers) AS c)) AS pojazdy_na_klienta,
  (SELECT COUNT(DISTINCT product_id) FROM dim_products)::BIGINT AS produkty,
  (SELECT COUNT(DISTINCT kategoria) FROM dim_products)::BIGINT AS kategorie
"""


def fk_audit(tables: dict[str, DataFrame], keys: tuple[ForeignKey, ...]) -> DataFrame:
    """Per declared foreign key: child rows with a present value, absent rows, and orphans.

    Each child table is read once: its key columns are unpivoted to
    ``(kolumna, rodzic, value)`` rows and reduced by a partially aggregated group-by (a hot
    value such as a fleet customer collapses map-side).  The reduced values are joined to
    the distinct keys of all parents, tagged by parent name.  Absent means NULL, or 0 where
    the key declares 0 as absent; a polymorphic key only covers rows of its source type.
    """
    keys = [fk for fk in keys if fk.child in tables and fk.parent in tables]
    if not keys:
        raise ValueError("no foreign key has both its tables present")
    parent_names = sorted({fk.parent for fk in keys})
    parents = _union([
        tables[p].select(F.lit(p).alias("rodzic"), F.col(key_of(p)).alias("__v")).where(F.col("__v").isNotNull())
        for p in parent_names
    ]).distinct().withColumn("__found", F.lit(True))

    frames = []
    for child in sorted({fk.child for fk in keys}):
        fks = [fk for fk in keys if fk.child == child]
        k = key_of(child)
        cols = sorted({fk.column for fk in fks} | {fk.when_column for fk in fks if fk.when_column})
        d = distinct_by_key(tables[child].select(k, *cols), k)
        entries = []
        for fk in fks:
            absent = F.col(fk.column).isNull()
            if fk.zero_absent:
                absent = absent | (F.col(fk.column) == 0)
            applies = F.lit(True) if not fk.when_column else F.coalesce(
                F.col(fk.when_column) == F.lit(fk.when_value), F.lit(False))
            entries.append(F.struct(
                F.lit(fk.column).alias("kolumna"), F.lit(fk.parent).alias("rodzic"),
                F.when(~absent, F.col(fk.column)).alias("__v"), absent.alias("__absent"), applies.alias("__applies"),
            ))
        frames.append(
            d.select(F.inline(F.array(*entries))).where("__applies")
            .groupBy("kolumna", "rodzic", "__v", "__absent").agg(F.count(F.lit(1)).alias("__n"))
            .withColumn("tabela", F.lit(child))
        )
    values = _union(frames)
    counted = values.join(parents, ["rodzic", "__v"], "left").groupBy("tabela", "kolumna", "rodzic").agg(
        F.sum(F.when(~F.col("__absent"), F.col("__n")).otherwise(0)).alias("sprawdzone"),
        F.sum(F.when(F.col("__absent"), F.col("__n")).otherwise(0)).alias("brak"),
        F.sum(F.when(~F.col("__absent") & F.col("__found").isNull(), F.col("__n")).otherwise(0)).alias("sieroty"),
    )
    # keys whose child has no applicable rows still get a row of zeros
    declared = tables[keys[0].child].sparkSession.createDataFrame(
        [(fk.child, fk.column, fk.parent) for fk in keys], "tabela string, kolumna string, rodzic string"
    )
    return declared.join(counted, ["tabela", "kolumna", "rodzic"], "left").select(
        "tabela", "kolumna", "rodzic",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("sprawdzone", "brak", "sieroty")],
    )


def _row_counts_sql(tables=CORE_TABLES) -> str:
    parts = [f"SELECT '{t}' AS tabela, COUNT(*)::BIGINT AS wiersze, COUNT(DISTINCT {key_of(t)})::BIGINT AS klucze "
             f"FROM {t}" for t in tables]
    return "\nUNION ALL ".join(parts)


ROW_COUNTS_SQL = _row_counts_sql()


def _duplicate_rows_sql(tables=CORE_FACTS) -> str:
    parts = []
    for t in tables:
        k = key_of(t)
        parts.append(
            f"SELECT '{t}' AS tabela, (SELECT COUNT(*) FROM {t})::BIGINT AS wiersze, "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS unikalne, "
            f"((SELECT COUNT(*) FROM {t}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS powtorzenia, "
            f"(SELECT COUNT(*) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k} "
            f"HAVING COUNT(*) >= 2))::BIGINT AS konflikty")
    return "\nUNION ALL ".join(parts)


DUPLICATE_ROWS_REPORT_SQL = _duplicate_rows_sql()


def _fk_audit_sql(keys=FOREIGN_KEYS, tables=CORE_TABLES) -> str:
    parts = []
    for fk in keys:
        if fk.child not in tables or fk.parent not in tables:
            continue
        k = key_of(fk.child)
        extra = f", {fk.when_column}" if fk.when_column else ""
        where = f" WHERE {fk.when_column} = '{fk.when_value}'" if fk.when_column else ""
        absent = f"(c.{fk.column} IS NULL" + (f" OR c.{fk.column} = 0)" if fk.zero_absent else ")")
        parts.append(
            f"SELECT '{fk.child}' AS tabela, '{fk.column}' AS kolumna, '{fk.parent}' AS rodzic, "
            f"COUNT(*) FILTER (WHERE NOT {absent})::BIGINT AS sprawdzone, "
            f"COUNT(*) FILTER (WHERE {absent})::BIGINT AS brak, "
            f"COUNT(*) FILTER (WHERE NOT {absent} AND p.k IS NULL)::BIGINT AS sieroty "
            f"FROM (SELECT DISTINCT {k}, {fk.column}{extra} FROM {fk.child}{where}) c "
            f"LEFT JOIN (SELECT DISTINCT {key_of(fk.parent)} AS k FROM {fk.parent}) p ON c.{fk.column} = p.k")
    return "\nUNION ALL ".join(parts)


FK_AUDIT_SQL = _fk_audit_sql()
