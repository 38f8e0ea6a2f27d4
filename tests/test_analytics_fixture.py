"""The four headline queries on a hand-worked fixture built here."""

from __future__ import annotations

from motorlake.plans import analytics


def _fixture(spark):
    locations = spark.createDataFrame([(1, "Alfa"), (2, "Beta"), (3, "Gamma")], "location_id bigint, miasto string")
    services = spark.createDataFrame([(1, "oil"), (2, "tyres")], "service_id bigint, nazwa string")
    orders = spark.createDataFrame(
        [(1, 1, "zakonczone", 2020, 3), (2, 1, "anulowane", 2020, 3), (3, 2, "zakonczone", 2020, 10),
         (4, 3, "nowe", 2021, 1), (4, 3, "nowe", 2021, 1)],
        "work_order_id bigint, location_id bigint, status string, rok int, miesiac int")
    items = spark.createDataFrame(
        [(1, 1, "usluga", 1, 1, 123.00), (2, 1, "czesc", 0, 2, 123.00), (3, 2, "usluga", 1, 1, 246.00),
         (4, 3, "usluga", 2, 1, 492.00), (4, 3, "usluga", 2, 1, 492.00)],
        "wo_item_id bigint, work_order_id bigint, typ_pozycji string, service_id bigint, ilosc bigint, "
        "wartosc_brutto double")
    feedback = spark.createDataFrame([(1, 1, 5), (2, 1, 4), (3, 1, 4), (4, 2, 5), (5, 100, 1)],
                                     "feedback_id bigint, location_id bigint, ocena bigint")
    return locations, services, orders, items, feedback


def test_top_locations_counts_lines_and_breaks_ties_on_town(spark):
    loc, _, orders, items, _ = _fixture(spark)
    got = [tuple(r) for r in analytics.top_locations_by_revenue(orders, items, loc).collect()]
    assert got == [("Alfa", 3, 492.0), ("Beta", 1, 492.0)]


def test_monthly_order_counts_sorted_as_numbers(spark):
    _, _, orders, _, _ = _fixture(spark)
    got = [tuple(r) for r in analytics.monthly_order_counts(orders).collect()]
    assert got == [(2020, 3, 2), (2020, 10, 1), (2021, 1, 1)]


def test_popular_services_leave_out_parts(spark):
    _, services, _, items, _ = _fixture(spark)
    assert [tuple(r) for r in analytics.popular_services(items, services).collect()] == [("oil", 2), ("tyres", 1)]


def test_rating_by_location_drops_orphans_and_rounds(spark):
    loc, _, _, _, feedback = _fixture(spark)
    got = [tuple(r) for r in analytics.rating_by_location(feedback, loc).collect()]
    assert got == [("Beta", 5.0, 1), ("Alfa", 4.33, 3)]
