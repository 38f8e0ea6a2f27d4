"""Stock, delivery and service-history reports on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from motorlake.operators.asof import next_event
from motorlake.plans import operations

D = dt.date


def test_stock_runs_by_day_and_counts_repeats_once(spark):
    rows = [(1, 1, 5, D(2024, 1, 2), 10), (1, 1, 5, D(2024, 1, 2), 10), (2, 1, 5, D(2024, 1, 2), -4), (3, 1, 5, D(2024, 1, 1), -1), (4, 2, 5, D(2024, 1, 1), 3)]
    df = spark.createDataFrame(rows, "movement_id long, location_id long, product_id long, data_ruchu date, ilosc long")
    got = sorted(tuple(r) for r in operations.inventory_balance_by_site(df).collect())
    assert got == [(1, 5, D(2024, 1, 1), -1, -1), (1, 5, D(2024, 1, 2), 6, 5), (2, 5, D(2024, 1, 1), 3, 3)]


def test_delays_leave_out_orders_without_delivery(spark):
    rows = [(1, 7, D(2024, 1, 1), D(2024, 1, 5), D(2024, 1, 7)), (2, 7, D(2024, 1, 1), D(2024, 1, 9), D(2024, 1, 8)), (3, 7, D(2024, 1, 1), D(2024, 3, 1), None),
            (4, 8, D(2024, 1, 1), D(2024, 1, 2), None)]
    df = spark.createDataFrame(rows, "po_id long, supplier_id long, data_zamowienia date, data_dostawy_planowana date, data_dostawy_rzeczywista date")
    got = sorted(tuple(r) for r in operations.purchase_delivery_delays(df).collect())
    assert got == [(7, 3, 2, 6.0, 6.5, 0.5, 1), (8, 1, 0, None, None, None, 0)]


def test_history_compares_with_the_highest_known_mileage(spark):
    rows = [(3, 9, D(2024, 1, 1), 100), (1, 9, D(2024, 1, 5), None), (2, 9, D(2024, 1, 5), 90), (4, 9, D(2024, 2, 5), 100), (5, 8, D(2024, 1, 1), 1)]
    df = spark.createDataFrame(rows, "work_order_id long, vehicle_id long, data_przyjecia date, przebieg_przy_przyjeciu long")
    got = sorted(tuple(r) for r in operations.vehicle_service_history(df).collect())
    assert got == [(1, 9, 3, 4, None), (2, 9, 1, 0, True), (3, 9, None, None, None), (4, 9, 2, 31, False), (5, 8, None, None, None)]


def test_appointments_find_the_next_order_of_their_vehicle_and_site(spark):
    T = dt.datetime
    visits = [(1, 7, 5, T(2024, 1, 2, 15)), (1, 7, 5, T(2024, 1, 2, 15)), (2, 7, 5, T(2024, 1, 4, 8)), (3, 7, 6, T(2024, 1, 1, 9)), (4, 7, 5, T(2024, 2, 1, 9)), (5, None, 5, T(2024, 1, 1, 9))]
    orders = [(9, 7, 5, D(2024, 1, 2)), (8, 7, 5, D(2024, 1, 2)), (8, 7, 5, D(2024, 1, 2)), (2, 7, 5, D(2024, 1, 7)), (1, 7, 5, D(2023, 1, 1)), (3, None, 5, D(2024, 3, 1))]
    found = operations.match_appointments_to_orders(
        spark.createDataFrame(visits, "appointment_id long, vehicle_id long, location_id long, data_wizyty timestamp_ntz"),
        spark.createDataFrame(orders, "work_order_id long, vehicle_id long, location_id long, data_przyjecia date"))
    assert sorted(map(tuple, found.collect())) == [(1, 8, 0), (2, 2, 3), (3, None, None), (4, None, None), (5, None, None)]


def test_the_next_event_costs_one_shuffle(spark):
    rows = spark.range(100).selectExpr("id", "id % 5 as g", "id as at")
    found = next_event(rows, rows.withColumnRenamed("id", "event"), ["g"], "id", "event", "at")
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert found.count() == 100 and found.filter("event = id").count() == 100
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_vehicles_in_a_workshop_count_once_a_day(spark):
    day = lambda d: dt.date(2024, 5, d)
    rows = [(1, 10, day(1), day(9), "zakonczone"), (1, 10, day(2), day(3), "zakonczone"), (1, 10, day(9), day(10), "nowe"), (1, 11, day(3), day(4), "nowe"),
            (1, 12, day(3), day(4), "anulowane"), (1, 13, day(5), day(4), "nowe"), (2, 14, day(20), day(20), "nowe")]
    orders = spark.createDataFrame(rows, "location_id long, vehicle_id long, data_przyjecia date, data_zakonczenia date, status string")
    sites = spark.createDataFrame([(1, 1)], "location_id long, liczba_stanowisk long")
    want = [(1, day(d), 2 if d in (3, 4) else 1, 1, int(d in (3, 4))) for d in range(1, 11)] + [(2, day(20), 1, None, None)]
    assert sorted(map(tuple, operations.workshop_occupancy(orders, sites).collect())) == want
