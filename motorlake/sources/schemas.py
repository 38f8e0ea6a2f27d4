"""Declared schemas, keys, partitioning and foreign keys of the twenty warehouse tables.

Column names are Polish domain terms kept as the interface: ``rok`` year, ``miesiac`` month,
``miasto`` town, ``nazwa`` name, ``ilosc`` quantity, ``cena`` price, ``wartosc`` value,
``netto``/``brutto`` net/gross, ``rabat`` discount, ``ocena`` rating.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

_TYPES = {
    "bigint": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType(),
    "date": DateType(), "boolean": BooleanType(), "timestamp_ntz": TimestampNTZType(),
}


def _schema(ddl: str) -> StructType:
    """``"name type, ..."`` to a nullable StructType (works before any session exists)."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "dim_locations": _schema(
        "location_id bigint, location_code string, nazwa string, typ string, ulica string, miasto string, "
        "wojewodztwo string, kod_pocztowy string, latitude double, longitude double, telefon string, "
        "email string, kierownik_id bigint, liczba_stanowisk bigint, powierzchnia_m2 bigint, "
        "data_otwarcia date, czy_aktywna boolean"),
    "dim_employees": _schema(
        "employee_id bigint, employee_code string, imie string, nazwisko string, pesel string, "
        "stanowisko string, location_id bigint, data_zatrudnienia date, data_zwolnienia date, "
        "stawka_godzinowa double, czy_aktywny boolean"),
    "dim_customers": _schema(
        "customer_id bigint, customer_code string, typ_klienta string, imie string, nazwisko string, "
        "nazwa_firmy string, nip string, email string, telefon string, miasto string, kod_pocztowy string, "
        "data_rejestracji date, preferowana_lokalizacja_id bigint, zgoda_marketing boolean"),
    "dim_vehicles": _schema(
        "vehicle_id bigint, customer_id bigint, marka string, model string, rocznik bigint, vin string, "
        "nr_rejestracyjny string, typ_paliwa string, pojemnosc_silnika double, moc_km bigint, kolor string, "
        "przebieg_km bigint, data_pierwszej_rejestracji date"),
    "dim_products": _schema(
        "product_id bigint, product_code string, nazwa string, kategoria string, producent string, "
        "cena_zakupu_netto double, cena_sprzedazy_netto double, vat_procent bigint, jednostka string, "
        "waga_kg double, min_stan_magazynowy bigint, czy_aktywny boolean"),
    "dim_services": _schema(
        "service_id bigint, service_code string, nazwa string, kategoria string, cena_min_netto bigint, "
        "cena_max_netto bigint, szacowany_czas_min bigint, czy_aktywna boolean"),
    "dim_suppliers": _schema(
        "supplier_id bigint, supplier_code string, nazwa string, nip string, miasto string, adres string, "
        "kod_pocztowy string, telefon string, email string, osoba_kontaktowa string, "
        "warunki_platnosci_dni bigint, min_wartosc_zamowienia double, czy_aktywny boolean"),
    "fact_work_orders": _schema(
        "work_order_id bigint, work_order_code string, location_id bigint, customer_id bigint, "
        "vehicle_id bigint, mechanic_id bigint, data_przyjecia date, data_zakonczenia date, status string, "
        "przebieg_przy_przyjeciu bigint, uwagi_klienta string, rok int, miesiac int"),
    "fact_work_order_items": _schema(
        "wo_item_id bigint, work_order_id bigint, typ_pozycji string, service_id bigint, product_id bigint, "
        "ilosc bigint, cena_jednostkowa_netto double, wartosc_netto double, vat_procent bigint, "
        "wartosc_brutto double, rabat_procent bigint"),
    "fact_sales_transactions": _schema(
        "transaction_id bigint, transaction_code string, location_id bigint, customer_id bigint, "
        "employee_id bigint, data_transakcji timestamp_ntz, metoda_platnosci string, nr_paragonu string, "
        "rok int, miesiac int"),
    "fact_sales_items": _schema(
        "sales_item_id bigint, transaction_id bigint, product_id bigint, ilosc bigint, "
        "cena_jednostkowa_netto double, rabat_procent bigint, wartosc_netto double, vat_procent bigint, "
        "wartosc_brutto double"),
    "fact_invoices": _schema(
        "invoice_id bigint, invoice_code string, typ_dokumentu string, source_type string, source_id bigint, "
        "customer_id bigint, location_id bigint, data_wystawienia date, data_sprzedazy date, "
        "termin_platnosci date, wartosc_netto double, wartosc_vat double, wartosc_brutto double, "
        "status string, rok int, miesiac int"),
    "fact_payments": _schema(
        "payment_id bigint, invoice_id bigint, data_platnosci date, kwota double, metoda_platnosci string, "
        "status string, numer_transakcji string, rok int, miesiac int"),
    "fact_inventory_movements": _schema(
        "movement_id bigint, product_id bigint, location_id bigint, typ_ruchu string, ilosc bigint, "
        "data_ruchu date, dokument_zrodlowy string, nr_dokumentu string, wartosc_netto double, uwagi string, "
        "rok int, miesiac int"),
    "fact_appointments": _schema(
        "appointment_id bigint, customer_id bigint, vehicle_id bigint, location_id bigint, service_id bigint, "
        "data_rezerwacji date, data_wizyty timestamp_ntz, status string, kanal_rezerwacji string, "
        "uwagi string, rok int, miesiac int"),
    "fact_purchase_orders": _schema(
        "po_id bigint, po_code string, supplier_id bigint, location_id bigint, data_zamowienia date, "
        "data_dostawy_planowana date, data_dostawy_rzeczywista date, wartosc_netto double, "
        "wartosc_brutto double, status string, rok int"),
    "fact_purchase_order_items": _schema(
        "po_item_id bigint, po_id bigint, product_id bigint, ilosc_zamowiona bigint, "
        "ilosc_dostarczona bigint, cena_jednostkowa_netto double, wartosc_netto double"),
    "fact_customer_feedback": _schema(
        "feedback_id bigint, customer_id bigint, location_id bigint, work_order_id bigint, data_opinii date, "
        "ocena bigint, komentarz string, kategoria string, kanal string"),
    "fact_loyalty_program": _schema(
        "loyalty_id bigint, customer_id bigint, data_zdarzenia date, typ_zdarzenia string, punkty bigint, "
        "opis string, saldo_po bigint, poziom string"),
    "fact_employee_schedules": _schema(
        "schedule_id bigint, employee_id bigint, data date, godzina_start bigint, godzina_koniec bigint, "
        "typ_zmiany string, nadgodziny_h bigint, obecnosc string"),
}

# Tables written under rok=/miesiac= folders.
PARTITIONED = {
    "fact_work_orders", "fact_sales_transactions", "fact_invoices", "fact_payments",
    "fact_inventory_movements", "fact_appointments",
}
PARTITION_COLS = ("rok", "miesiac")

DIMENSIONS = ("dim_locations", "dim_employees", "dim_services", "dim_products", "dim_customers", "dim_vehicles")
DIMENSIONS_ALL = DIMENSIONS + ("dim_suppliers",)
FACTS = (
    "fact_work_orders", "fact_work_order_items", "fact_sales_transactions", "fact_sales_items",
    "fact_invoices", "fact_payments", "fact_inventory_movements", "fact_appointments",
    "fact_purchase_orders", "fact_purchase_order_items", "fact_customer_feedback",
    "fact_loyalty_program", "fact_employee_schedules",
)
ALL_TABLES = DIMENSIONS_ALL + FACTS

# The twelve tables shipped as raw files for loading and analysis.
CORE_TABLES = DIMENSIONS + (
    "fact_work_orders", "fact_work_order_items", "fact_sales_transactions", "fact_sales_items",
    "fact_invoices", "fact_customer_feedback",
)
CORE_FACTS = CORE_TABLES[len(DIMENSIONS):]


def key_of(table: str) -> str:
    """The table's key: always its first column."""
    return SCHEMAS[table].fieldNames()[0]


@dataclass(frozen=True)
class ForeignKey:
    """``child.column -> parent.key``; ``zero_absent`` marks columns where 0 means "no parent"."""

    child: str
    column: str
    parent: str
    zero_absent: bool = False
    when_column: str | None = None  # polymorphic key: applies where when_column = when_value
    when_value: str | None = None


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("dim_employees", "location_id", "dim_locations"),
    ForeignKey("dim_locations", "kierownik_id", "dim_employees"),
    ForeignKey("dim_customers", "preferowana_lokalizacja_id", "dim_locations"),
    ForeignKey("dim_vehicles", "customer_id", "dim_customers"),
    ForeignKey("fact_work_orders", "location_id", "dim_locations"),
    ForeignKey("fact_work_orders", "customer_id", "dim_customers"),
    ForeignKey("fact_work_orders", "vehicle_id", "dim_vehicles"),
    ForeignKey("fact_work_orders", "mechanic_id", "dim_employees"),
    ForeignKey("fact_work_order_items", "work_order_id", "fact_work_orders"),
    ForeignKey("fact_work_order_items", "service_id", "dim_services", zero_absent=True),
    ForeignKey("fact_work_order_items", "product_id", "dim_products", zero_absent=True),
    ForeignKey("fact_sales_transactions", "location_id", "dim_locations"),
    ForeignKey("fact_sales_transactions", "customer_id", "dim_customers", zero_absent=True),
    ForeignKey("fact_sales_transactions", "employee_id", "dim_employees"),
    ForeignKey("fact_sales_items", "transaction_id", "fact_sales_transactions"),
    ForeignKey("fact_sales_items", "product_id", "dim_products"),
    ForeignKey("fact_invoices", "customer_id", "dim_customers"),
    ForeignKey("fact_invoices", "location_id", "dim_locations"),
    ForeignKey("fact_invoices", "source_id", "fact_work_orders", when_column="source_type", when_value="work_order"),
    ForeignKey("fact_invoices", "source_id", "fact_sales_transactions", when_column="source_type", when_value="sales"),
    ForeignKey("fact_customer_feedback", "customer_id", "dim_customers"),
    ForeignKey("fact_customer_feedback", "location_id", "dim_locations"),
    ForeignKey("fact_customer_feedback", "work_order_id", "fact_work_orders"),
    ForeignKey("fact_payments", "invoice_id", "fact_invoices"),
    ForeignKey("fact_inventory_movements", "product_id", "dim_products"),
    ForeignKey("fact_inventory_movements", "location_id", "dim_locations"),
    ForeignKey("fact_appointments", "customer_id", "dim_customers"),
    ForeignKey("fact_appointments", "vehicle_id", "dim_vehicles"),
    ForeignKey("fact_appointments", "location_id", "dim_locations"),
    ForeignKey("fact_appointments", "service_id", "dim_services"),
    ForeignKey("fact_purchase_orders", "supplier_id", "dim_suppliers"),
    ForeignKey("fact_purchase_orders", "location_id", "dim_locations"),
    ForeignKey("fact_purchase_order_items", "po_id", "fact_purchase_orders"),
    ForeignKey("fact_purchase_order_items", "product_id", "dim_products"),
    ForeignKey("fact_loyalty_program", "customer_id", "dim_customers"),
    ForeignKey("fact_employee_schedules", "employee_id", "dim_employees"),
)

# Role groups of staff; exact, case-sensitive names.
MANAGER_ROLES = ("kierownik_oddzialu", "zastepca_kierownika", "ksiegowy")
WORKSHOP_ROLES = ("mechanik", "mechanik_senior", "elektryk_samochodowy", "blacharz", "lakiernik", "diagnosta")
SHOP_ROLES = ("sprzedawca", "sprzedawca_senior", "kasjer", "magazynier")
WORKSHOP_SITE_TYPES = ("warsztat", "warsztat_i_sklep")
SHOP_SITE_TYPES = ("sklep", "warsztat_i_sklep")
