"""Running the business: stock levels, supplier delays, appointments, full workshops and the service history of vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.operators.asof import next_event
from motorlake.operators.joins import maybe_broadcast


def inventory_balance_by_site(movements: DataFrame) -> DataFrame:
    """Net movement and closing stock per site, product and day with a movement.

    Quantities are signed, so issues lower the stock, which may fall below zero.  Movements are summed per day
    before the running total, so a busy product weighs no more than its days.
    """
    daily = (movements.select("movement_id", "location_id", "product_id", "data_ruchu", "ilosc").distinct()
             .groupBy("location_id", "product_id", "data_ruchu").agg(F.sum("ilosc").alias("ruch")))
    so_far = Window.partitionBy("location_id", "product_id").orderBy("data_ruchu").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("stan", F.sum("ruch").over(so_far))


INVENTORY_BALANCE_BY_SITE_SQL = """
WITH m AS (SELECT DISTINCT movement_id, location_id, product_id, data_ruchu, ilosc FROM fact_inventory_movements),
     d AS (SELECT location_id, product_id, data_ruchu, SUM(ilosc)::BIGINT AS ruch FROM m GROUP BY ALL)
SELECT location_id, product_id, data_ruchu, ruch,
       (SUM(ruch) OVER (PARTITION BY location_id, product_id ORDER BY data_ruchu))::BIGINT AS stan
FROM d
"""


def purchase_delivery_delays(orders: DataFrame) -> DataFrame:
    """Per supplier, planned and actual days to delivery and the number of late deliveries.

    Orders without a delivery day count as orders only.
    """
    planned = F.datediff("data_dostawy_planowana", "data_zamowienia")
    actual = F.datediff("data_dostawy_rzeczywista", "data_zamowienia")
    known = F.when(F.col("data_dostawy_rzeczywista").isNotNull(), planned)
    columns = ["po_id", "supplier_id", "data_zamowienia", "data_dostawy_planowana", "data_dostawy_rzeczywista"]
    return (orders.select(*columns).distinct().groupBy("supplier_id").agg(
        F.count("*").alias("zamowienia"), F.count("data_dostawy_rzeczywista").alias("dostawy"), F.avg(known).alias("dni_planowane"),
        F.avg(actual).alias("dni_rzeczywiste"), F.avg(actual - planned).alias("opoznienie_dni"), F.count_if(actual > planned).alias("spoznione")))


PURCHASE_DELIVERY_DELAYS_SQL = """
WITH o AS (SELECT DISTINCT po_id, supplier_id, data_zamowienia AS z, data_dostawy_planowana AS p, data_dostawy_rzeczywista AS r
           FROM fact_purchase_orders)
SELECT supplier_id, COUNT(*)::BIGINT AS zamowienia, COUNT(r)::BIGINT AS dostawy,
       AVG(date_diff('day', z, p)) FILTER (WHERE r IS NOT NULL) AS dni_planowane, AVG(date_diff('day', z, r)) AS dni_rzeczywiste,
       AVG(date_diff('day', p, r)) AS opoznienie_dni, COUNT(*) FILTER (WHERE r > p)::BIGINT AS spoznione
FROM o GROUP BY supplier_id
"""


def vehicle_service_history(orders: DataFrame) -> DataFrame:
    """Every work order with the one before it on the same vehicle, the days between, and a mileage warning.

    The warning compares with the highest mileage known before, and is NULL where either is unknown.
    """
    visits = Window.partitionBy("vehicle_id").orderBy("data_przyjecia", "work_order_id")
    earlier = visits.rowsBetween(Window.unboundedPreceding, -1)
    rows = orders.select("work_order_id", "vehicle_id", "data_przyjecia", "przebieg_przy_przyjeciu").distinct()
    return rows.select(
        "work_order_id", "vehicle_id", F.lag("work_order_id").over(visits).alias("poprzednie_id"),
        F.datediff("data_przyjecia", F.lag("data_przyjecia").over(visits)).alias("dni_od_poprzedniego"),
        (F.col("przebieg_przy_przyjeciu") < F.max("przebieg_przy_przyjeciu").over(earlier)).alias("przebieg_cofniety"))


VEHICLE_SERVICE_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT work_order_id, vehicle_id, data_przyjecia AS d, przebieg_przy_przyjeciu AS km FROM fact_work_orders)
SELECT work_order_id, vehicle_id, lag(work_order_id) OVER v AS poprzednie_id,
       date_diff('day', lag(d) OVER v, d)::INT AS dni_od_poprzedniego,
       km < max(km) OVER (PARTITION BY vehicle_id ORDER BY d, work_order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS przebieg_cofniety
FROM o WINDOW v AS (PARTITION BY vehicle_id ORDER BY d, work_order_id)
"""


def match_appointments_to_orders(appointments: DataFrame, orders: DataFrame) -> DataFrame:
    """For every appointment the work order that followed it: same vehicle and site, received on the day or next after it.

    Nothing in the data links the two.  Neither status nor customer is compared, and there is no limit on the wait.
    """
    visits = appointments.select("appointment_id", "vehicle_id", "location_id", F.to_date("data_wizyty").alias("dzien"))
    received = orders.select("work_order_id", "vehicle_id", "location_id", F.col("data_przyjecia").alias("dzien"))
    found = next_event(visits, received, ["vehicle_id", "location_id"], "appointment_id", "work_order_id", "dzien")
    return found.select("appointment_id", "work_order_id", F.datediff("event_dzien", "dzien").alias("dni"))


MATCH_APPOINTMENTS_TO_ORDERS_SQL = """
WITH a AS (SELECT DISTINCT appointment_id, vehicle_id, location_id, data_wizyty::DATE AS d FROM fact_appointments),
     o AS (SELECT DISTINCT work_order_id, vehicle_id, location_id, data_przyjecia AS d FROM fact_work_orders)
SELECT a.appointment_id, (arg_min(o.work_order_id, (o.d, o.work_order_id)))::BIGINT AS work_order_id, date_diff('day', a.d, min(o.d))::INT AS dni
FROM a LEFT JOIN o ON o.vehicle_id = a.vehicle_id AND o.location_id = a.location_id AND o.d >= a.d
GROUP BY a.appointment_id, a.d
"""


def workshop_occupancy(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Vehicles that stand in each workshop on each day, against its service bays.

    A vehicle is there from the day it is received to the day its order ends, cancelled orders aside.  Stays of a vehicle
    that overlap are merged, then arrivals and departures are summed per day, so days are written out once for each
    site and not for every vehicle, however long it stays.
    """
    stays = (orders.filter("status <> 'anulowane' and data_zakonczenia >= data_przyjecia")
             .groupBy("location_id", "vehicle_id", F.col("data_przyjecia").alias("od")).agg(F.max("data_zakonczenia").alias("do")))
    earlier = Window.partitionBy("location_id", "vehicle_id").orderBy("od").rowsBetween(Window.unboundedPreceding, -1)
    # A stay counts from the day after all earlier ones of the vehicle have ended.
    free = F.date_add(F.max("do").over(earlier), 1)
    added = stays.withColumn("od", F.greatest("od", free)).filter("od <= do")
    moves = added.select("location_id", F.inline(F.array(F.struct(F.col("od").alias("dzien"), F.lit(1).alias("n")),
                                                         F.struct(F.date_add("do", 1).alias("dzien"), F.lit(-1).alias("n")))))
    by_day = Window.partitionBy("location_id").orderBy("dzien")
    levels = moves.groupBy("location_id", "dzien").agg(F.sum("n").alias("n")).select(
        "location_id", "dzien", F.sum("n").over(by_day).alias("pojazdy"), F.lead("dzien").over(by_day).alias("next")).filter("pojazdy > 0")
    days = levels.select("location_id", F.explode(F.sequence("dzien", F.date_sub("next", 1))).alias("dzien"), "pojazdy")
    bays = locations.select("location_id", F.col("liczba_stanowisk").cast("long").alias("stanowiska")).dropDuplicates(["location_id"])
    missing = F.when(F.col("stanowiska").isNotNull(), F.greatest(F.col("pojazdy") - F.col("stanowiska"), F.lit(0)))
    return days.join(maybe_broadcast(bays), "location_id", "left").select("location_id", "dzien", "pojazdy", "stanowiska", missing.alias("brakuje"))


WORKSHOP_OCCUPANCY_SQL = """
WITH o AS (SELECT DISTINCT location_id, vehicle_id, data_przyjecia AS a, data_zakonczenia AS b FROM fact_work_orders
           WHERE status <> 'anulowane' AND data_zakonczenia >= data_przyjecia),
     d AS (SELECT DISTINCT location_id, vehicle_id, unnest(generate_series(a, b, INTERVAL 1 DAY))::DATE AS dzien FROM o),
     n AS (SELECT location_id, dzien, COUNT(*) AS pojazdy FROM d GROUP BY ALL),
     l AS (SELECT DISTINCT location_id, liczba_stanowisk::BIGINT AS stanowiska FROM dim_locations)
SELECT location_id, dzien, pojazdy, stanowiska, CASE WHEN stanowiska IS NOT NULL THEN greatest(pojazdy - stanowiska, 0) END AS brakuje
FROM n LEFT JOIN l USING (location_id)
"""
