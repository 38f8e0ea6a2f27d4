"""Invoices, products, customers and supporting tables on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from motorlake.plans import accounts, mart, storage_jobs

D = dt.date


def test_settlement_of_paid_open_and_cancelled_invoices(spark):
    invoices = [(1, 7, D(2024, 12, 1), "oplacona", 100.1), (1, 7, D(2024, 12, 1), "oplacona", 100.1), (2, 7, D(2024, 12, 1), "oczekuje", 50.0),
                (3, 8, D(2025, 1, 5), "oczekuje", 20.0), (4, 8, D(2024, 1, 1), "anulowana", 9.0)]
    payments = [(1, 1, D(2024, 12, 2), 60.05, "zrealizowana"), (2, 1, D(2024, 12, 31), 40.05, "zrealizowana"), (2, 1, D(2024, 12, 31), 40.05, "zrealizowana"),
                (3, 2, D(2025, 1, 1), 50.0, "zrealizowana"), (4, 2, D(2024, 12, 5), 50.0, "odrzucona"), (5, 4, D(2024, 1, 1), 9.0, "zrealizowana"), (6, 99, D(2024, 1, 1), 5.0, "zwrot")]
    i = spark.createDataFrame(invoices, "invoice_id long, customer_id long, termin_platnosci date, status string, wartosc_brutto double")
    p = spark.createDataFrame(payments, "payment_id long, invoice_id long, data_platnosci date, kwota double, status string")
    assert sorted(map(tuple, accounts.invoice_settlement(i, p).collect())) == [
        (1, 7, 100.1, 100.1, 0.0, 0), (2, 7, 50.0, 0.0, 50.0, 30), (3, 8, 20.0, 0.0, 20.0, 0), (4, 8, 0.0, 9.0, -9.0, 0)]
    assert [tuple(r) for r in accounts.payments_without_invoice(p, i).collect()] == [payments[-1]]


def test_margin_of_sold_and_unsold_products(spark):
    products = spark.createDataFrame([(1, 2.5), (2, 4.0)], "product_id long, cena_zakupu_netto double")
    sales = spark.createDataFrame([(1, 1, 2, 6.0), (1, 1, 2, 6.0), (2, 9, 1, 1.0)], "sales_item_id long, product_id long, ilosc long, wartosc_netto double")
    orders = spark.createDataFrame([(1, 1, 1, 2.0, "czesc"), (2, 1, 5, 9.0, "usluga")], "wo_item_id long, product_id long, ilosc long, wartosc_netto double, typ_pozycji string")
    assert sorted(map(tuple, accounts.product_profitability(products, sales, orders).collect())) == [(1, 3, 8.0, 2.5, 0.5), (2, 0, 0.0, 4.0, 0.0)]


def test_supporting_tables_account_for_every_row(spark, odd_dir):
    first, again = (sorted(map(tuple, storage_jobs.load_supporting_tables(spark, odd_dir).collect())) for _ in range(2))
    assert first == again and len(first) == 4
    for table, written, repeated, failed in first:
        assert written + repeated + failed == spark.read.parquet(f"{odd_dir}/{table}.parquet").count()
        assert spark.table(f"warehouse.{table}").count() == written


def test_orders_billed_twice_and_never(spark):
    orders = spark.createDataFrame([(1,), (1,), (2,)], "work_order_id long")
    sales = spark.createDataFrame([(1,)], "transaction_id long")
    order_items = spark.createDataFrame([(1, 1, 10.1), (1, 1, 10.1), (2, 1, 5.0), (3, 9, 7.0)], "wo_item_id long, work_order_id long, wartosc_brutto double")
    sales_items = spark.createDataFrame([(1, 1, 3.3)], "sales_item_id long, transaction_id long, wartosc_brutto double")
    bills = [(1, "work_order", 1, "oplacona", 15.1), (2, "work_order", 1, "oczekuje", 15.1), (2, "work_order", 1, "oczekuje", 15.1),
             (3, "sales", 1, "anulowana", 3.3), (4, "sales", 2, "anulowana", 1.0)]
    invoices = spark.createDataFrame(bills, "invoice_id long, source_type string, source_id long, status string, wartosc_brutto double")
    found = accounts.reconcile_billing(orders, order_items, sales, sales_items, invoices).collect()
    assert sorted(map(tuple, found)) == [("sales", 1, 3.3, 0, 0.0, 3.3), ("work_order", 1, 15.1, 2, 30.2, -15.1), ("work_order", 2, 0.0, 0, 0.0, 0.0)]
    assert [tuple(r) for r in accounts.invoices_without_source(invoices, orders, sales).collect()] == [bills[-1]]


def test_newcomers_who_return(spark):
    orders = spark.createDataFrame([(1, D(2023, 12, 31)), (1, D(2024, 2, 1)), (2, D(2023, 12, 1)), (0, D(2023, 1, 1))], "customer_id long, data_przyjecia date")
    sales = spark.createDataFrame([(1, dt.datetime(2024, 2, 29, 23)), (3, dt.datetime(2024, 2, 1))], "customer_id long, data_transakcji timestamp")
    assert sorted(map(tuple, accounts.retention_cohorts(orders, sales).collect())) == [(D(2023, 12, 1), 0, 2, 1.0), (D(2023, 12, 1), 2, 1, 0.5), (D(2024, 2, 1), 0, 1, 1.0)]


def _stored(spark, folder, **tables):
    """The tables as files, whose sizes Spark knows, unlike those of rows given in code."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}


def _revenue_tables(spark):
    amounts = "ilosc long, wartosc_netto double, wartosc_brutto double"
    sold, ordered = (1, 1, 5, 2, 10.0, 12.3), (1, 1, "usluga", 5, 0, 1, 1.0, 1.23)
    return {
        "sales": spark.createDataFrame([(1, dt.datetime(2024, 2, 29, 23), 3, 0)] * 2, "transaction_id long, data_transakcji timestamp_ntz, location_id long, customer_id long"),
        "sales_items": spark.createDataFrame([sold, sold, (2, 9, *sold[2:]), (2, 9, *sold[2:]), (3, None, *sold[2:])], f"sales_item_id long, transaction_id long, product_id long, {amounts}"),
        "orders": spark.createDataFrame([(1, D(2023, 12, 31), 4, 8)], "work_order_id long, data_przyjecia date, location_id long, customer_id long"),
        "order_items": spark.createDataFrame([ordered, (2, 1, "czesc", 0, 5, *ordered[5:]), (3, 9, *ordered[2:])],
                                             f"wo_item_id long, work_order_id long, typ_pozycji string, service_id long, product_id long, {amounts}"),
        "locations": spark.createDataFrame([(3, "Opole", "opolskie")], "location_id long, miasto string, wojewodztwo string"),
        "customers": spark.createDataFrame([(8, "firma")], "customer_id long, typ_klienta string"),
        "products": spark.createDataFrame([(5, "Filtr", "filtry")], "product_id long, nazwa string, kategoria string"),
        "services": spark.createDataFrame([(5, "Wymiana oleju", "serwis")], "service_id long, nazwa string, kategoria string"),
    }


def test_revenue_lines_with_small_and_large_tables_of_names(spark, tmp_path):
    large = _revenue_tables(spark)
    expected = [("sales", 1, 1, D(2024, 2, 29), 2024, 2, 3, "Opole", "opolskie", 0, None, "Filtr", "filtry", 2, 10.0, 12.3),
                ("work_order", 1, 1, D(2023, 12, 31), 2023, 12, 4, None, None, 8, "firma", "Wymiana oleju", "serwis", 1, 1.0, 1.23),
                ("work_order", 2, 1, D(2023, 12, 31), 2023, 12, 4, None, None, 8, "firma", "Filtr", "filtry", 1, 1.0, 1.23)]
    for tables in (large, _stored(spark, tmp_path, **large)):
        assert sorted(map(tuple, mart.revenue_lines(**tables).collect())) == expected


def test_revenue_lines_are_dealt_out_by_month_before_they_get_names(spark, tmp_path):
    rows = mart.revenue_lines(**_stored(spark, tmp_path, **_revenue_tables(spark)))
    above, moved = rows._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    assert above.count("Join LeftOuter") == 3
    assert "Join Inner" in moved


def test_lines_without_source_are_found_without_moving_all_lines(spark, tmp_path):
    tables = {name: df for name, df in _revenue_tables(spark).items() if name in ("sales", "sales_items", "orders", "order_items")}
    missing = mart.missing_sources(**tables)
    assert sorted(map(tuple, missing.collect()), key=str) == [("sales", 9), ("sales", None), ("work_order", 9)]
    for sources in (missing, _stored(spark, tmp_path, missing=missing)["missing"]):
        strays = mart.lines_without_source(tables["sales_items"], tables["order_items"], sources)
        found = [(r.source_type, r.sales_item_id, r.wo_item_id, r.transaction_id, r.work_order_id, r.wartosc_brutto) for r in strays.collect()]
        assert sorted(found, key=str) == [("sales", 2, None, 9, None, 12.3), ("sales", 3, None, None, None, 12.3), ("work_order", None, 3, None, 9, 1.23)]
    assert "SortMergeJoin" not in strays._jdf.queryExecution().executedPlan().toString()
