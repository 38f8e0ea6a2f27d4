"""Table generators of the workshop-and-shop warehouse.

Every generator returns a lazy DataFrame.  Fact tables start from ``spark.range`` (split into
``GenConfig.partitions_for`` slices) and every column is a seeded sampler of the row key, so
a table is the same for any cluster shape, retry or build order, and no row passes through
the driver.  Parent keys come from dense ranges (``1..n``) or from small indexed pools joined
by broadcast (sizes are checked).  Money is drawn and combined in integer cents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlake.config import SUPPLIER_ROWS, GenConfig
from motorlake.functions import identity as idn
from motorlake.functions import vocab
from motorlake.functions.rules import (
    base_name, div_half_up, format_code, from_cents, gross_cents, keyword_rule, line_net_cents, signed_quantity,
    slug, vat_cents,
)
from motorlake.functions.sampling import (
    bernoulli, clipped_lognormal_cents, date_between, sample_positions, shuffled, seasonal_date, seeded_uniform,
    time_of_day, uniform_cents, uniform_choice, uniform_date, uniform_index, uniform_int, uniform_real,
    weighted_choice,
)
from motorlake.operators.joins import is_small, maybe_broadcast
from motorlake.operators.keys import fk_correlated, fk_dense, fk_subset
from motorlake.operators.numbering import dense_rank_index, fan_out
from motorlake.plans.checks import DEFAULT_BAND, LITRE_KEYWORDS, PRICE_BANDS
from motorlake.sources.schemas import (
    MANAGER_ROLES, SCHEMAS, SHOP_ROLES, SHOP_SITE_TYPES, WORKSHOP_ROLES, WORKSHOP_SITE_TYPES,
)

PERIOD_END_INCLUSIVE = dt.date(2024, 12, 31)


def _wc(key, pairs, tag, cfg: GenConfig) -> Column:
    values, weights = zip(*pairs)
    return weighted_choice(key, list(values), list(weights), tag, cfg.seed)


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Columns in declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def _range(spark: SparkSession, cfg: GenConfig, n: int, key: str) -> DataFrame:
    return spark.range(1, n + 1, 1, cfg.partitions_for(n)).withColumnRenamed("id", key)


def _seasonal(key, tag, cfg: GenConfig) -> Column:
    return seasonal_date(key, cfg.start, cfg.end, cfg.month_weights, tag, cfg.seed)


def _uniform_day(key, tag, cfg: GenConfig) -> Column:
    return uniform_date(key, cfg.start, cfg.end, tag, cfg.seed)


def _sites_of(locations: DataFrame, types) -> DataFrame:
    return locations.where(F.col("typ").isin(*types)).select("location_id")


def _staff_pool(employees: DataFrame, roles) -> DataFrame:
    return employees.where(F.col("stanowisko").isin(*roles)).select("location_id", "employee_id")


def _small(*parents: DataFrame) -> bool:
    """One size check per parent table; pools derived from them (filtered, indexed or
    aggregated) are never larger, so they are broadcast without further checks."""
    return all(is_small(p) for p in parents)


def _first_staff(employees: DataFrame, roles, n: int) -> DataFrame:
    """The ``n`` employees of the role group with the smallest ids (fallback pool; a bounded top-n)."""
    return employees.where(F.col("stanowisko").isin(*roles)).select("employee_id").orderBy("employee_id").limit(n)


# ---- dimensions ------------------------------------------------------------------------------

def generate_locations(towns: DataFrame, cfg: GenConfig, order_col: str = "location_id") -> DataFrame:
    """One site per town of ``towns`` (miasto, wojewodztwo, latitude, longitude) in ``order_col`` order."""
    k = "location_id"
    t = dense_rank_index(towns.select(order_col, "miasto", "wojewodztwo", "latitude", "longitude"), order_col, "__i",
                         small=_small(towns))
    t = t.select((F.col("__i") + 1).alias(k), "miasto", "wojewodztwo", "latitude", "longitude")
    typ = _wc(k, vocab.SITE_TYPES, "loc.typ", cfg)
    s = cfg.seed
    df = t.select(
        k,
        format_code("LOC-", k, 3).alias("location_code"),
        F.concat_ws(" ", F.lit(cfg.chain_name), F.col("miasto")).alias("nazwa"),
        typ.alias("typ"),
        idn.street_address(k, "loc.ulica", s).alias("ulica"),
        "miasto", "wojewodztwo",
        idn.postcode(k, "loc.kod", s).alias("kod_pocztowy"),
        (F.col("latitude") + uniform_real(k, -0.02, 0.02, "loc.lat", s)).alias("latitude"),
        (F.col("longitude") + uniform_real(k, -0.02, 0.02, "loc.lon", s)).alias("longitude"),
        idn.phone_number(k, "loc.tel", s).alias("telefon"),
        F.concat(F.lit("serwis."), slug("miasto"), F.lit("@" + cfg.chain_domain)).alias("email"),
        F.lit(None).cast("long").alias("kierownik_id"),
        F.when(typ == "sklep", F.lit(0)).otherwise(uniform_int(k, 4, 11, "loc.stanowiska", s)).alias("liczba_stanowisk"),
        uniform_int(k, 200, 799, "loc.pow", s).alias("powierzchnia_m2"),
        uniform_date(k, dt.date(2005, 1, 1), dt.date(2020, 7, 1), "loc.otwarcie", s).alias("data_otwarcia"),
        (F.col(k) <= 95).alias("czy_aktywna"),
    )
    return _conform(df, "dim_locations")


def generate_employees(locations: DataFrame, cfg: GenConfig) -> DataFrame:
    """Per site: 3 managers, 5..9 workshop staff if it has a workshop, 3..6 shop staff if it has a shop.

    Ids are gap-free by site and then group (a fan-out with a bucketed running total).
    """
    s = cfg.seed
    sites = locations.select("location_id", "typ", "data_otwarcia", "czy_aktywna")
    n_ws = F.when(F.col("typ").isin(*WORKSHOP_SITE_TYPES), uniform_int("location_id", 5, 9, "emp.n_ws", s)).otherwise(0)
    n_shop = F.when(F.col("typ").isin(*SHOP_SITE_TYPES), uniform_int("location_id", 3, 6, "emp.n_shop", s)).otherwise(0)
    counts = sites.select("location_id", n_ws.alias("n_ws"), n_shop.alias("n_shop"))
    small = _small(locations)
    rows = fan_out(counts.select("location_id", (3 + F.col("n_ws") + F.col("n_shop")).alias("n")),
                   "location_id", "n", "employee_id", "nr", small=small)
    rows = rows.join(maybe_broadcast(sites.join(counts, "location_id"), small), "location_id")
    k = "employee_id"
    grp = F.when(F.col("nr") <= 3, F.lit("m")).when(F.col("nr") <= 3 + F.col("n_ws"), F.lit("w")).otherwise(F.lit("s"))
    rows = rows.withColumn("__g", grp)
    g = F.col("__g")
    end = F.lit(PERIOD_END_INCLUSIVE)
    mgr_hired = date_between(k, "data_otwarcia", F.least(F.date_add("data_otwarcia", 365), end), "emp.hired", s)
    hired = F.when(g == "m", mgr_hired).otherwise(date_between(k, "data_otwarcia", end, "emp.hired", s))
    dismissed_p = F.when(g == "w", F.lit(0.10)).when(g == "s", F.lit(0.15)).otherwise(F.lit(0.0))
    dismissed = F.when(
        seeded_uniform(k, "emp.dismissed", s) < dismissed_p,
        uniform_date(k, dt.date(2022, 1, 1), dt.date(2025, 1, 1), "emp.dismissal_day", s),
    )
    rate = (
        F.when(g == "m", uniform_cents(k, 45, 80, "emp.rate_m", s))
        .when(g == "w", uniform_cents(k, 30, 65, "emp.rate_w", s))
        .otherwise(uniform_cents(k, 25, 45, "emp.rate_s", s))
    )
    role = (
        F.when(g == "m", F.element_at(F.array(*[F.lit(r) for r in MANAGER_ROLES]), F.col("nr").cast("int")))
        .when(g == "w", uniform_choice(k, WORKSHOP_ROLES, "emp.role_w", s))
        .otherwise(uniform_choice(k, SHOP_ROLES, "emp.role_s", s))
    )
    active = (
        F.when(g == "m", F.col("czy_aktywna"))
        .when(g == "w", bernoulli(k, 0.90, "emp.active", s))
        .otherwise(bernoulli(k, 0.88, "emp.active", s))
    )
    first = F.when(g == "w", idn.first_name(k, "emp.imie", s, 0.9)).otherwise(idn.first_name(k, "emp.imie", s, 0.5))
    df = rows.select(
        k, format_code("EMP-", k, 5).alias("employee_code"), first.alias("imie"),
        idn.last_name(k, "emp.nazwisko", s).alias("nazwisko"), idn.pesel(k, "emp.pesel", s).alias("pesel"),
        role.alias("stanowisko"), "location_id", hired.alias("data_zatrudnienia"), dismissed.alias("data_zwolnienia"),
        from_cents(rate).alias("stawka_godzinowa"), active.alias("czy_aktywny"),
    )
    return _conform(df, "dim_employees")


def _town_pick(df: DataFrame, key: str, locations: DataFrame, out: str, tag: str, cfg: GenConfig,
               small: bool | None = None) -> DataFrame:
    """Uniform town of the site list (towns indexed by site id)."""
    with_site = fk_subset(df, key, locations.select("location_id"), "location_id", "__site", tag, cfg.seed, small)
    towns = maybe_broadcast(locations.select(F.col("location_id").alias("__site"), F.col("miasto").alias(out)), small)
    return with_site.join(towns, "__site", "left").drop("__site")


def generate_customers(spark: SparkSession, locations: DataFrame, cfg: GenConfig) -> DataFrame:
    """``floor(500,000 * scale)`` persons (70 %) and firms (30 %) with contacts, town, day and preferred site."""
    s, k = cfg.seed, "customer_id"
    base = _range(spark, cfg, cfg.rows("dim_customers"), k)
    small = _small(locations)
    base = _town_pick(base, k, locations, "miasto", "cus.miasto", cfg, small)
    base = fk_subset(base, k, locations.select("location_id"), "location_id", "preferowana_lokalizacja_id",
                     "cus.pref", s, small)
    typ = _wc(k, vocab.CUSTOMER_TYPES, "cus.typ", cfg)
    firm = typ == "firma"
    df = base.select(
        k, format_code("CUS-", k, 7).alias("customer_code"), typ.alias("typ_klienta"),
        F.when(firm, "").otherwise(idn.first_name(k, "cus.imie", s)).alias("imie"),
        F.when(firm, "").otherwise(idn.last_name(k, "cus.nazwisko", s)).alias("nazwisko"),
        F.when(firm, idn.company_name(k, "cus.firma", s)).otherwise("").alias("nazwa_firmy"),
        F.when(firm, idn.nip(k, "cus.nip", s)).otherwise("").alias("nip"),
        F.when(firm, idn.email_address(k, "cus.email", s, company=True))
        .otherwise(idn.email_address(k, "cus.email", s)).alias("email"),
        idn.phone_number(k, "cus.tel", s).alias("telefon"), "miasto",
        idn.postcode(k, "cus.kod", s).alias("kod_pocztowy"),
        _uniform_day(k, "cus.rejestracja", cfg).alias("data_rejestracji"),
        "preferowana_lokalizacja_id", bernoulli(k, 0.60, "cus.zgoda", s).alias("zgoda_marketing"),
    )
    return _conform(df, "dim_customers")


def generate_vehicles(spark: SparkSession, cfg: GenConfig) -> DataFrame:
    """``floor(600,000 * scale)`` vehicles: random owner, weighted make, model uniform within the make."""
    s, k = cfg.seed, "vehicle_id"
    makes = [m for m, _ in vocab.MAKES]
    model_lists = F.create_map(*[
        x for i, m in enumerate(makes)
        for x in (F.lit(m), F.array(*[F.lit(n) for n in vocab.model_names(m, 6 + i % 3)]))
    ])
    make = _wc(k, vocab.MAKES, "veh.marka", cfg)
    models = F.element_at(model_lists, make)
    model = F.element_at(models, (uniform_index(k, F.size(models), "veh.model", s) + 1).cast("int"))
    base = _range(spark, cfg, cfg.rows("dim_vehicles"), k)
    df = base.select(
        k, fk_dense(k, cfg.rows("dim_customers"), "veh.owner", s).alias("customer_id"), make.alias("marka"),
        model.alias("model"), uniform_int(k, 2005, 2024, "veh.rocznik", s).alias("rocznik"),
        idn.vin(k, "veh.vin", s).alias("vin"), idn.license_plate(k, "veh.plate", s).alias("nr_rejestracyjny"),
        _wc(k, vocab.FUELS, "veh.paliwo", cfg).alias("typ_paliwa"),
        _wc(k, vocab.ENGINE_SIZES, "veh.pojemnosc", cfg).alias("pojemnosc_silnika"),
        uniform_int(k, 60, 349, "veh.moc", s).alias("moc_km"),
        uniform_choice(k, vocab.COLOURS, "veh.kolor", s).alias("kolor"),
        uniform_int(k, 5000, 349_999, "veh.przebieg", s).alias("przebieg_km"),
        uniform_date(k, dt.date(2005, 1, 1), cfg.end, "veh.rejestracja", s).alias("data_pierwszej_rejestracji"),
    )
    return _conform(df, "dim_vehicles")


def product_catalogue(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Base products ``(base_id, nazwa_bazowa, kategoria)`` and makers ``(maker_id, producent)`` of a product table.

    Base products are numbered by their first product id; makers by name.
    """
    base = (
        products.select(base_name("nazwa").alias("nazwa_bazowa"), "kategoria", "product_id")
        .groupBy("nazwa_bazowa", "kategoria").agg(F.min("product_id").alias("__first"))
    )
    base = dense_rank_index(base, "__first", "base_id", small=_small(products)).drop("__first")
    # the maker list is a small catalogue, so one ordered window over it is bounded
    makers = products.select("producent").where(F.col("producent").isNotNull()).distinct()
    makers = makers.select("producent", (F.dense_rank().over(Window.orderBy("producent")) - 1).alias("maker_id"))
    # the first maker is listed twice, so a base product can get two variants of it
    again = makers.where("maker_id = 0").select("producent", F.lit(-1).alias("maker_id"))
    return base, makers.union(again).select((F.col("maker_id") + 1).alias("maker_id"), "producent")


def generate_products(base: DataFrame, makers: DataFrame, cfg: GenConfig) -> DataFrame:
    """2..6 maker variants per base product, makers drawn without replacement; price band by keyword."""
    s = cfg.seed
    n_makers = makers.count()  # a single number; the sampler needs it as a literal
    b = base.select("base_id", "nazwa_bazowa", "kategoria", uniform_int("base_id", 2, 6, "prd.n", s).alias("n"))
    small = _small(base, makers)
    rows = fan_out(b.select("base_id", "n"), "base_id", "n", "product_id", "nr", small=small)
    # Variants take the first of these, so the makers drawn must not stand in the order of their names.
    picks = b.select("base_id", shuffled(sample_positions("base_id", n_makers, 6, "prd.makers", s), "base_id", "prd.makers", s).alias("__pos"))
    rows = rows.join(maybe_broadcast(b, small), "base_id").join(maybe_broadcast(picks, small), "base_id")
    rows = rows.withColumn("maker_id", F.element_at(F.col("__pos"), F.col("nr")))
    rows = rows.join(maybe_broadcast(makers, small), "maker_id", "left")
    k = "product_id"
    lo = keyword_rule("nazwa_bazowa", [(w, b_[0]) for w, b_ in PRICE_BANDS], DEFAULT_BAND[0])
    hi = keyword_rule("nazwa_bazowa", [(w, b_[1]) for w, b_ in PRICE_BANDS], DEFAULT_BAND[1])
    cost = (lo * 100 + F.floor(uniform_real(k, 0, 1, "prd.koszt", s) * (hi - lo) * 100 + 0.5)).cast("long")
    markup = uniform_int(k, 115, 145, "prd.marza", s)
    litre = F.instr("nazwa_bazowa", LITRE_KEYWORDS[0]) > 0
    for w in LITRE_KEYWORDS[1:]:
        litre = litre | (F.instr("nazwa_bazowa", w) > 0)
    df = rows.select(
        k, format_code("PRD-", k, 6).alias("product_code"),
        F.concat_ws(" ", "nazwa_bazowa", "producent").alias("nazwa"), "kategoria", "producent",
        from_cents(cost).alias("cena_zakupu_netto"),
        from_cents(div_half_up(cost * markup, F.lit(100))).alias("cena_sprzedazy_netto"),
        F.lit(23).alias("vat_procent"), F.when(litre, "L").otherwise("szt").alias("jednostka"),
        from_cents(uniform_int(k, 10, 1500, "prd.waga", s)).alias("waga_kg"),
        uniform_int(k, 2, 19, "prd.min", s).alias("min_stan_magazynowy"),
        bernoulli(k, 0.95, "prd.aktywny", s).alias("czy_aktywny"),
    )
    return _conform(df, "dim_products")


def generate_services(catalogue: DataFrame) -> DataFrame:
    """The service catalogue in its stored order, with new gap-free ids and codes; no randomness."""
    df = dense_rank_index(catalogue, "service_id", "position").withColumn("service_id", F.col("position") + 1).select(
        "service_id", format_code("SRV-", "service_id", 3).alias("service_code"), "nazwa", "kategoria",
        "cena_min_netto", "cena_max_netto", "szacowany_czas_min", F.lit(True).alias("czy_aktywna"),
    )
    return _conform(df, "dim_services")


def generate_suppliers(spark: SparkSession, locations: DataFrame, cfg: GenConfig) -> DataFrame:
    """300 suppliers with company identity, contact, payment terms and minimum order value."""
    s, k = cfg.seed, "supplier_id"
    base = spark.range(1, SUPPLIER_ROWS + 1, 1, 1).withColumnRenamed("id", k)
    base = _town_pick(base, k, locations, "miasto", "sup.miasto", cfg, _small(locations))
    df = base.select(
        k, format_code("SUP-", k, 4).alias("supplier_code"), idn.company_name(k, "sup.nazwa", s).alias("nazwa"),
        idn.nip(k, "sup.nip", s).alias("nip"), "miasto", idn.street_address(k, "sup.adres", s).alias("adres"),
        idn.postcode(k, "sup.kod", s).alias("kod_pocztowy"), idn.phone_number(k, "sup.tel", s).alias("telefon"),
        idn.email_address(k, "sup.email", s, company=True).alias("email"),
        idn.full_name(k, "sup.osoba", s).alias("osoba_kontaktowa"),
        uniform_choice(k, vocab.PAYMENT_TERMS_SUPPLIER, "sup.termin", s).alias("warunki_platnosci_dni"),
        from_cents(uniform_cents(k, 200, 2000, "sup.min", s)).alias("min_wartosc_zamowienia"),
        bernoulli(k, 0.92, "sup.aktywny", s).alias("czy_aktywny"),
    )
    return _conform(df, "dim_suppliers")


# ---- facts -----------------------------------------------------------------------------------

def generate_work_orders(spark: SparkSession, locations: DataFrame, employees: DataFrame, cfg: GenConfig) -> DataFrame:
    """Seasonal work orders at workshop sites, each with a workshop employee of its own site."""
    s, k = cfg.seed, "work_order_id"
    base = _range(spark, cfg, cfg.rows("fact_work_orders"), k)
    small = _small(locations, employees)
    base = fk_subset(base, k, _sites_of(locations, WORKSHOP_SITE_TYPES), "location_id", "location_id", "wo.site", s,
                     small)
    base = fk_correlated(base, k, "location_id", _staff_pool(employees, WORKSHOP_ROLES), "employee_id", "mechanic_id",
                         _first_staff(employees, WORKSHOP_ROLES, 5), "wo.mechanic", s, small)
    day = _seasonal(k, "wo.przyjecie", cfg)
    base = base.withColumn("data_przyjecia", day)
    df = base.select(
        k, format_code("WO-", k, 8).alias("work_order_code"), "location_id",
        fk_dense(k, cfg.rows("dim_customers"), "wo.customer", s).alias("customer_id"),
        fk_dense(k, cfg.rows("dim_vehicles"), "wo.vehicle", s).alias("vehicle_id"), "mechanic_id", "data_przyjecia",
        F.date_add("data_przyjecia", uniform_int(k, 0, 4, "wo.koniec", s).cast("int")).alias("data_zakonczenia"),
        _wc(k, vocab.WORK_ORDER_STATUS, "wo.status", cfg).alias("status"),
        uniform_int(k, 10_000, 349_999, "wo.przebieg", s).alias("przebieg_przy_przyjeciu"),
        uniform_choice(k, vocab.WORK_ORDER_NOTES, "wo.uwagi", s).alias("uwagi_klienta"),
        F.year("data_przyjecia").alias("rok"), F.month("data_przyjecia").alias("miesiac"),
    )
    return _conform(df, "fact_work_orders")


def generate_work_order_items(spark: SparkSession, services: DataFrame, products: DataFrame,
                              cfg: GenConfig) -> DataFrame:
    """Service (40 %) and part (60 %) lines; the stored discount is not applied."""
    s, k = cfg.seed, "wo_item_id"
    base = _range(spark, cfg, cfg.rows("fact_work_order_items"), k)
    small = _small(services, products)
    base = fk_subset(base, k, services.select("service_id"), "service_id", "__srv", "woi.service", s, small)
    base = fk_subset(base, k, products.select("product_id"), "product_id", "__prd", "woi.product", s, small)
    service = _wc(k, vocab.LINE_TYPES, "woi.typ", cfg) == "usluga"
    qty = F.when(service, F.lit(1)).otherwise(uniform_int(k, 1, 4, "woi.ilosc", s))
    price = F.when(service, uniform_cents(k, 30, 2000, "woi.cena_u", s)).otherwise(uniform_cents(k, 5, 500, "woi.cena_c", s))
    base = base.select(
        k, F.when(service, "usluga").otherwise("czesc").alias("typ_pozycji"),
        F.when(service, F.col("__srv")).otherwise(0).alias("service_id"),
        F.when(service, 0).otherwise(F.col("__prd")).alias("product_id"),
        qty.alias("ilosc"), price.alias("__price"),
        fk_dense(k, cfg.rows("fact_work_orders"), "woi.order", s).alias("work_order_id"),
        uniform_choice(k, vocab.WO_DISCOUNTS, "woi.rabat", s).alias("rabat_procent"),
    )
    net = line_net_cents("__price", "ilosc")
    df = base.select(
        k, "work_order_id", "typ_pozycji", "service_id", "product_id", "ilosc",
        from_cents("__price").alias("cena_jednostkowa_netto"), from_cents(net).alias("wartosc_netto"),
        F.lit(23).alias("vat_procent"), from_cents(gross_cents(net)).alias("wartosc_brutto"), "rabat_procent",
    )
    return _conform(df, "fact_work_order_items")


def generate_sales_transactions(spark: SparkSession, locations: DataFrame, employees: DataFrame,
                                cfg: GenConfig) -> DataFrame:
    """Shop sales: shop site, one of its shop staff, 30 % walk-ins, seasonal time in opening hours."""
    s, k = cfg.seed, "transaction_id"
    base = _range(spark, cfg, cfg.rows("fact_sales_transactions"), k)
    small = _small(locations, employees)
    base = fk_subset(base, k, _sites_of(locations, SHOP_SITE_TYPES), "location_id", "location_id", "tx.site", s, small)
    base = fk_correlated(base, k, "location_id", _staff_pool(employees, SHOP_ROLES), "employee_id", "employee_id",
                         _first_staff(employees, SHOP_ROLES, 3), "tx.seller", s, small)
    day = _seasonal(k, "tx.dzien", cfg)
    ts = time_of_day(k, day, vocab.SALES_HOURS, vocab.SALES_HOUR_WEIGHTS, "tx.czas", s, minutes=True)
    base = base.withColumn("data_transakcji", ts)
    walk_in = bernoulli(k, 0.30, "tx.walkin", s)
    df = base.select(
        k, format_code("TRX-", k, 9).alias("transaction_code"), "location_id",
        F.when(walk_in, F.lit(0)).otherwise(fk_dense(k, cfg.rows("dim_customers"), "tx.customer", s)).alias("customer_id"),
        "employee_id", "data_transakcji", _wc(k, vocab.PAYMENT_METHODS, "tx.metoda", cfg).alias("metoda_platnosci"),
        F.format_string("PAR/%03d/%08d", uniform_int(k, 1, 999, "tx.kasa", s), F.col(k)).alias("nr_paragonu"),
        F.year("data_transakcji").alias("rok"), F.month("data_transakcji").alias("miesiac"),
    )
    return _conform(df, "fact_sales_transactions")


def generate_sales_items(spark: SparkSession, products: DataFrame, cfg: GenConfig) -> DataFrame:
    """Shop sale lines with an applied discount: net and gross rounded half up to cents."""
    s, k = cfg.seed, "sales_item_id"
    base = _range(spark, cfg, cfg.rows("fact_sales_items"), k)
    base = fk_subset(base, k, products.select("product_id"), "product_id", "product_id", "si.product", s,
                     _small(products))
    base = base.select(
        k, fk_dense(k, cfg.rows("fact_sales_transactions"), "si.tx", s).alias("transaction_id"), "product_id",
        uniform_choice(k, vocab.SALE_QUANTITIES, "si.ilosc", s).alias("ilosc"),
        uniform_cents(k, 3, 600, "si.cena", s).alias("__price"),
        uniform_choice(k, vocab.SALE_DISCOUNTS, "si.rabat", s).alias("rabat_procent"),
    )
    net = line_net_cents("__price", "ilosc", "rabat_procent")
    df = base.select(
        k, "transaction_id", "product_id", "ilosc", from_cents("__price").alias("cena_jednostkowa_netto"),
        "rabat_procent", from_cents(net).alias("wartosc_netto"), F.lit(23).alias("vat_procent"),
        from_cents(gross_cents(net)).alias("wartosc_brutto"),
    )
    return _conform(df, "fact_sales_items")


def generate_invoices(spark: SparkSession, locations: DataFrame, cfg: GenConfig) -> DataFrame:
    """Invoices for work orders (15 %) or sales (85 %) with log-normal net amounts."""
    s, k = cfg.seed, "invoice_id"
    base = _range(spark, cfg, cfg.rows("fact_invoices"), k)
    base = fk_subset(base, k, locations.select("location_id"), "location_id", "location_id", "inv.site", s,
                     _small(locations))
    kind = _wc(k, vocab.SOURCE_TYPES, "inv.source_type", cfg)
    source = F.when(kind == "work_order", fk_dense(k, cfg.rows("fact_work_orders"), "inv.wo", s)).otherwise(
        fk_dense(k, cfg.rows("fact_sales_transactions"), "inv.tx", s))
    issued = _seasonal(k, "inv.wystawienie", cfg)
    term = _wc(k, vocab.PAYMENT_TERMS_DAYS, "inv.termin", cfg)
    net = clipped_lognormal_cents(k, 4.5, 1.0, 10, 50_000, "inv.netto", s)
    base = base.select(
        k, kind.alias("source_type"), source.alias("source_id"), "location_id", issued.alias("data_wystawienia"),
        net.alias("__net"), term.alias("__term"),
    )
    vat = vat_cents("__net")
    df = base.select(
        k, F.format_string("FV/%d/%08d", F.year("data_wystawienia"), F.col(k)).alias("invoice_code"),
        _wc(k, vocab.DOCUMENT_TYPES, "inv.typ", cfg).alias("typ_dokumentu"), "source_type", "source_id",
        fk_dense(k, cfg.rows("dim_customers"), "inv.customer", s).alias("customer_id"), "location_id",
        "data_wystawienia",
        F.date_sub("data_wystawienia", uniform_int(k, 0, 2, "inv.sprzedaz", s).cast("int")).alias("data_sprzedazy"),
        F.date_add("data_wystawienia", F.col("__term").cast("int")).alias("termin_platnosci"),
        from_cents("__net").alias("wartosc_netto"), from_cents(vat).alias("wartosc_vat"),
        from_cents(F.col("__net") + vat).alias("wartosc_brutto"),
        _wc(k, vocab.INVOICE_STATUS, "inv.status", cfg).alias("status"),
        F.year("data_wystawienia").alias("rok"), F.month("data_wystawienia").alias("miesiac"),
    )
    return _conform(df, "fact_invoices")


def generate_payments(spark: SparkSession, cfg: GenConfig, invoices: int | None = None) -> DataFrame:
    """Payments of random invoices: seasonal day, log-normal amount, method, status and a token.

    With ``invoices``, the number of stored invoices, there are as many payments as that.
    """
    s, k = cfg.seed, "payment_id"
    base = _range(spark, cfg, invoices or cfg.rows("fact_payments"), k)
    day = _seasonal(k, "pay.dzien", cfg)
    df = base.select(
        k, fk_dense(k, invoices or cfg.rows("fact_invoices"), "pay.invoice", s).alias("invoice_id"), day.alias("data_platnosci"),
        from_cents(clipped_lognormal_cents(k, 4.5, 1.0, 5, 60_000, "pay.kwota", s)).alias("kwota"),
        _wc(k, vocab.PAYMENT_METHODS, "pay.metoda", cfg).alias("metoda_platnosci"),
        _wc(k, vocab.PAYMENT_STATUS, "pay.status", cfg).alias("status"),
        idn.hex_token(k, "PAY-", 12, "pay.token", s).alias("numer_transakcji"),
    ).withColumn("rok", F.year("data_platnosci")).withColumn("miesiac", F.month("data_platnosci"))
    return _conform(df, "fact_payments")


def generate_inventory_movements(spark: SparkSession, products: DataFrame, locations: DataFrame,
                                 cfg: GenConfig) -> DataFrame:
    """Stock movements with signed quantities (outbound types negative) and value from |qty| x price."""
    s, k = cfg.seed, "movement_id"
    base = _range(spark, cfg, cfg.rows("fact_inventory_movements"), k)
    small = _small(products, locations)
    base = fk_subset(base, k, products.select("product_id"), "product_id", "product_id", "mov.product", s, small)
    base = fk_subset(base, k, locations.select("location_id"), "location_id", "location_id", "mov.site", s, small)
    kind = _wc(k, vocab.MOVEMENT_TYPES, "mov.typ", cfg)
    qty = uniform_int(k, 1, 19, "mov.ilosc", s)
    unit = uniform_real(k, 5, 500, "mov.cena", s)
    day = _uniform_day(k, "mov.dzien", cfg)
    df = base.select(
        k, "product_id", "location_id", kind.alias("typ_ruchu"),
        signed_quantity(kind, qty, vocab.OUTBOUND_MOVEMENTS).alias("ilosc"), day.alias("data_ruchu"),
        uniform_choice(k, vocab.STOCK_DOCUMENTS, "mov.dok", s).alias("dokument_zrodlowy"),
        format_code("DOC-", k, 9).alias("nr_dokumentu"),
        from_cents(F.floor(qty * unit * 100 + 0.5).cast("long")).alias("wartosc_netto"),
        uniform_choice(k, vocab.INVENTORY_NOTES, "mov.uwagi", s).alias("uwagi"),
    ).withColumn("rok", F.year("data_ruchu")).withColumn("miesiac", F.month("data_ruchu"))
    return _conform(df, "fact_inventory_movements")


def generate_appointments(spark: SparkSession, locations: DataFrame, services: DataFrame, cfg: GenConfig) -> DataFrame:
    """Workshop bookings: seasonal visit on a whole hour 7..16, booked 1..13 days before."""
    s, k = cfg.seed, "appointment_id"
    base = _range(spark, cfg, cfg.rows("fact_appointments"), k)
    small = _small(locations, services)
    base = fk_subset(base, k, _sites_of(locations, WORKSHOP_SITE_TYPES), "location_id", "location_id", "apt.site", s,
                     small)
    base = fk_subset(base, k, services.select("service_id"), "service_id", "service_id", "apt.service", s, small)
    day = _seasonal(k, "apt.dzien", cfg)
    visit = time_of_day(k, day, list(range(7, 17)), None, "apt.godzina", s, minutes=False)
    df = base.select(
        k, fk_dense(k, cfg.rows("dim_customers"), "apt.customer", s).alias("customer_id"),
        fk_dense(k, cfg.rows("dim_vehicles"), "apt.vehicle", s).alias("vehicle_id"), "location_id", "service_id",
        F.date_sub(day, uniform_int(k, 1, 13, "apt.rezerwacja", s).cast("int")).alias("data_rezerwacji"),
        visit.alias("data_wizyty"), _wc(k, vocab.APPOINTMENT_STATUS, "apt.status", cfg).alias("status"),
        _wc(k, vocab.BOOKING_CHANNELS, "apt.kanal", cfg).alias("kanal_rezerwacji"),
        uniform_choice(k, vocab.APPOINTMENT_NOTES, "apt.uwagi", s).alias("uwagi"),
    ).withColumn("rok", F.year("data_wizyty")).withColumn("miesiac", F.month("data_wizyty"))
    return _conform(df, "fact_appointments")


def generate_purchase_orders(spark: SparkSession, locations: DataFrame, cfg: GenConfig) -> DataFrame:
    """Purchase orders to suppliers with planned and actual delivery and a log-normal value."""
    s, k = cfg.seed, "po_id"
    base = _range(spark, cfg, cfg.rows("fact_purchase_orders"), k)
    base = fk_subset(base, k, locations.select("location_id"), "location_id", "location_id", "po.site", s,
                     _small(locations))
    ordered = _uniform_day(k, "po.zamowienie", cfg)
    net = clipped_lognormal_cents(k, 7.0, 0.8, 200, 100_000, "po.netto", s)
    df = base.select(
        k, format_code("PO-", k, 7).alias("po_code"), fk_dense(k, SUPPLIER_ROWS, "po.supplier", s).alias("supplier_id"),
        "location_id", ordered.alias("data_zamowienia"),
        F.date_add(ordered, uniform_int(k, 3, 20, "po.plan", s).cast("int")).alias("data_dostawy_planowana"),
        F.date_add(ordered, uniform_int(k, 3, 24, "po.fakt", s).cast("int")).alias("data_dostawy_rzeczywista"),
        from_cents(net).alias("wartosc_netto"), from_cents(gross_cents(net)).alias("wartosc_brutto"),
        _wc(k, vocab.PO_STATUS, "po.status", cfg).alias("status"), F.year(ordered).alias("rok"),
    )
    return _conform(df, "fact_purchase_orders")


def generate_purchase_order_items(spark: SparkSession, products: DataFrame, cfg: GenConfig) -> DataFrame:
    """Purchase-order lines: ordered 1..49, delivered ordered minus 0..2 (clamped), net = price x ordered."""
    s, k = cfg.seed, "po_item_id"
    base = _range(spark, cfg, cfg.rows("fact_purchase_order_items"), k)
    base = fk_subset(base, k, products.select("product_id"), "product_id", "product_id", "poi.product", s,
                     _small(products))
    ordered = uniform_int(k, 1, 49, "poi.ilosc", s)
    price = uniform_cents(k, 5, 500, "poi.cena", s)
    df = base.select(
        k, fk_dense(k, cfg.rows("fact_purchase_orders"), "poi.po", s).alias("po_id"), "product_id",
        ordered.alias("ilosc_zamowiona"),
        F.greatest(F.lit(0), F.least(F.lit(100), ordered - uniform_int(k, 0, 2, "poi.brak", s))).alias("ilosc_dostarczona"),
        from_cents(price).alias("cena_jednostkowa_netto"), from_cents(price * ordered).alias("wartosc_netto"),
    )
    return _conform(df, "fact_purchase_order_items")


def generate_customer_feedback(spark: SparkSession, locations: DataFrame, cfg: GenConfig) -> DataFrame:
    """Ratings 1..5 with comments, categories and channels, unrelated to the rated order's customer."""
    s, k = cfg.seed, "feedback_id"
    base = _range(spark, cfg, cfg.rows("fact_customer_feedback"), k)
    base = fk_subset(base, k, locations.select("location_id"), "location_id", "location_id", "fb.site", s,
                     _small(locations))
    df = base.select(
        k, fk_dense(k, cfg.rows("dim_customers"), "fb.customer", s).alias("customer_id"), "location_id",
        fk_dense(k, cfg.rows("fact_work_orders"), "fb.order", s).alias("work_order_id"),
        _uniform_day(k, "fb.dzien", cfg).alias("data_opinii"), _wc(k, vocab.RATINGS, "fb.ocena", cfg).alias("ocena"),
        uniform_choice(k, vocab.FEEDBACK_COMMENTS, "fb.komentarz", s).alias("komentarz"),
        _wc(k, vocab.FEEDBACK_CATEGORIES, "fb.kategoria", cfg).alias("kategoria"),
        _wc(k, vocab.FEEDBACK_CHANNELS, "fb.kanal", cfg).alias("kanal"),
    )
    return _conform(df, "fact_customer_feedback")


def generate_loyalty_program(spark: SparkSession, cfg: GenConfig) -> DataFrame:
    """Loyalty point events from 2021 on; the balance is a random figure, not a running total."""
    s, k = cfg.seed, "loyalty_id"
    base = _range(spark, cfg, cfg.rows("fact_loyalty_program"), k)
    df = base.select(
        k, fk_dense(k, cfg.rows("dim_customers"), "loy.customer", s).alias("customer_id"),
        uniform_date(k, max(cfg.start, dt.date(2021, 1, 1)), cfg.end, "loy.dzien", s).alias("data_zdarzenia"),
        _wc(k, vocab.LOYALTY_EVENTS, "loy.typ", cfg).alias("typ_zdarzenia"),
        _wc(k, vocab.LOYALTY_POINTS, "loy.punkty", cfg).alias("punkty"),
        uniform_choice(k, vocab.LOYALTY_NOTES, "loy.opis", s).alias("opis"),
        uniform_int(k, 0, 4999, "loy.saldo", s).alias("saldo_po"),
        _wc(k, vocab.LOYALTY_TIERS, "loy.poziom", cfg).alias("poziom"),
    )
    return _conform(df, "fact_loyalty_program")


def generate_employee_schedules(spark: SparkSession, employees: DataFrame, cfg: GenConfig) -> DataFrame:
    """Shifts: weighted start hour and length (unclamped, up to hour 26), type, overtime and attendance."""
    s, k = cfg.seed, "schedule_id"
    base = _range(spark, cfg, cfg.rows("fact_employee_schedules"), k)
    base = fk_subset(base, k, employees.select("employee_id"), "employee_id", "employee_id", "sch.employee", s,
                     _small(employees))
    start = _wc(k, vocab.SHIFT_STARTS, "sch.start", cfg)
    df = base.select(
        k, "employee_id", _uniform_day(k, "sch.dzien", cfg).alias("data"), start.alias("godzina_start"),
        (start + _wc(k, vocab.SHIFT_LENGTHS, "sch.dlugosc", cfg)).alias("godzina_koniec"),
        _wc(k, vocab.SHIFT_TYPES, "sch.typ", cfg).alias("typ_zmiany"),
        uniform_choice(k, vocab.OVERTIME_HOURS, "sch.nadgodziny", s).alias("nadgodziny_h"),
        _wc(k, vocab.ATTENDANCE, "sch.obecnosc", cfg).alias("obecnosc"),
    )
    return _conform(df, "fact_employee_schedules")
