"""Orders under way: how many there are on each day, and how long deliveries take when the
orders still on the road are counted too.

Both jobs reduce orders to counts per state or route and day before anything is sorted, so a
running total sees at most one row for each day of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.text import clean_status
from mercato.functions.timestamps import parse_time_text
from mercato.plans.customers import (
    CUSTOMERS_DEDUPLICATED_SQL,
    ORDERS_CURRENT_VERSION_SQL,
    customers_deduplicated,
    orders_current_version,
)
from mercato.plans.geo import SELLER_LOCATIONS_SQL, seller_locations
from mercato.plans.reference_sql import time_sql
from mercato.session import ensure_checkpoint_dir
from mercato.sources.tables import read_sources


def orders_on_their_way(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, customer_state, purchased, delivered): current orders with a purchase date.

    ``delivered`` is NULL while an order is under way.  Orders that never arrive (canceled,
    unavailable) and those with contradictory times (delivered without a time, or before
    the purchase) are left out."""
    status = F.coalesce(clean_status("order_status"), F.lit(""))
    dated = orders_current_version(orders).select(
        "order_id",
        "customer_id",
        status.alias("status"),
        parse_time_text("order_purchase_timestamp").cast("date").alias("purchased"),
        parse_time_text("order_delivered_customer_date").cast("date").alias("delivered"),
    )
    arriving = dated.where(
        "purchased is not null and status not in ('canceled', 'unavailable') "
        "and case when delivered is null then status <> 'delivered' else delivered >= purchased end"
    )
    located = customers_deduplicated(customers).select("customer_id", "customer_state")
    return arriving.join(located, "customer_id", "left").select("order_id", "customer_state", "purchased", "delivered")


def open_orders_per_day(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders purchased, delivered and under way per customer state, for each day on which
    one of the state's orders was purchased or delivered.

    An order counts as under way from its purchase date to the day before its delivery.
    Each order adds two events, not a row for each of its days."""
    start = F.struct(F.col("purchased").alias("day"), F.lit(1).alias("purchased"), F.lit(0).alias("delivered"))
    end = F.struct(F.col("delivered").alias("day"), F.lit(0).alias("purchased"), F.lit(1).alias("delivered"))
    events = orders_on_their_way(orders, customers).select("customer_state", F.inline(F.array(start, end))).where("day is not null")
    days = events.groupBy("customer_state", "day").agg(F.sum("purchased").alias("purchased"), F.sum("delivered").alias("delivered"))
    so_far = Window.partitionBy("customer_state").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("open_orders", F.sum(F.col("purchased") - F.col("delivered")).over(so_far))


def delivery_time_curves(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of the days from purchase to delivery, per route from seller state
    to customer state.

    An order still under way counts as waiting up to the latest date in the data, so slow
    deliveries are not left out just because they have not arrived.  One row per route and
    number of days after which one of its orders arrived: orders ``at_risk`` (waiting at
    least so long), ``delivered`` after exactly so many days, and the estimated
    ``waiting_share`` of orders not delivered by then.  An order with sellers in several
    states counts once for each."""
    ensure_checkpoint_dir(orders.sparkSession)
    found = orders_on_their_way(orders, customers).checkpoint(eager=True)
    latest = found.agg(F.max(F.greatest("purchased", "delivered"))).first()[0]
    pairs = items.where("order_id is not null").select("order_id", "seller_id").distinct()
    sent = pairs.join(seller_locations(sellers), "seller_id", "left").select("order_id", "seller_state").distinct()
    route = ["seller_state", "customer_state"]
    days = F.datediff(F.coalesce("delivered", F.lit(latest).cast("date")), "purchased").alias("days")
    counts = found.join(sent, "order_id").groupBy(*route, days).agg(
        F.count(F.lit(1)).alias("orders"), F.count("delivered").alias("delivered")
    )
    at_least = Window.partitionBy(*route).orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    up_to = Window.partitionBy(*route).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    steps = counts.withColumn("at_risk", F.sum("orders").over(at_least)).where("delivered > 0")
    waiting = F.product(1 - F.col("delivered") / F.col("at_risk")).over(up_to)
    return steps.select(*route, "days", "at_risk", "delivered", waiting.alias("waiting_share"))


# -- queries over a snapshot folder -------------------------------------------


def open_orders_per_day_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_orders_per_day(*read_sources(spark, source_dir, "shop_orders", "customers").values())


def delivery_time_with_open_orders_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_time_curves(*read_sources(spark, source_dir, "shop_orders", "customers", "order_items", "sellers").values())


# -- reference SQL (DuckDB) ----------------------------------------------------

_ON_THEIR_WAY_SQL = f"""
current_orders AS ({ORDERS_CURRENT_VERSION_SQL}),
located AS ({CUSTOMERS_DEDUPLICATED_SQL}),
dated AS (
    SELECT o.order_id, c.customer_state, coalesce(lower(trim(o.order_status, E' \\t\\n\\r')), '') AS status,
           {time_sql('o.order_purchase_timestamp')}::DATE AS purchased,
           {time_sql('o.order_delivered_customer_date')}::DATE AS delivered
    FROM current_orders o LEFT JOIN located c ON o.customer_id = c.customer_id
),
under_way AS (
    SELECT * FROM dated
    WHERE purchased IS NOT NULL AND status NOT IN ('canceled', 'unavailable')
      AND NOT (status = 'delivered' AND delivered IS NULL) AND coalesce(delivered >= purchased, true)
)"""

# Every day of every state looks at all of the state's orders.
OPEN_ORDERS_PER_DAY_SQL = f"""
WITH {_ON_THEIR_WAY_SQL},
days AS (
    SELECT customer_state, purchased AS day FROM under_way
    UNION SELECT customer_state, delivered FROM under_way WHERE delivered IS NOT NULL
)
SELECT d.customer_state, d.day,
       count(*) FILTER (o.purchased = d.day) AS purchased,
       count(*) FILTER (o.delivered = d.day) AS delivered,
       count(*) FILTER (o.purchased <= d.day AND coalesce(o.delivered > d.day, true)) AS open_orders
FROM days d JOIN under_way o ON o.customer_state IS NOT DISTINCT FROM d.customer_state
GROUP BY ALL
"""

DELIVERY_TIME_CURVES_SQL = f"""
WITH {_ON_THEIR_WAY_SQL}, {SELLER_LOCATIONS_SQL},
latest AS (SELECT greatest(max(purchased), max(delivered)) AS day FROM under_way),
routes AS (
    SELECT DISTINCT i.order_id, sl.seller_state FROM order_items i LEFT JOIN sl ON i.seller_id = sl.seller_id
),
waits AS (
    SELECT r.seller_state, o.customer_state, o.delivered IS NOT NULL AS arrived,
           date_diff('day', o.purchased, coalesce(o.delivered, latest.day))::INTEGER AS days
    FROM under_way o JOIN routes r ON o.order_id = r.order_id CROSS JOIN latest
),
steps AS (
    SELECT s.seller_state, s.customer_state, s.days, count(*) AS at_risk,
           count(*) FILTER (w.arrived AND w.days = s.days) AS delivered
    FROM (SELECT DISTINCT seller_state, customer_state, days FROM waits WHERE arrived) s
    JOIN waits w ON w.seller_state IS NOT DISTINCT FROM s.seller_state
                AND w.customer_state IS NOT DISTINCT FROM s.customer_state AND w.days >= s.days
    GROUP BY ALL
)
SELECT *, product(1 - delivered / at_risk) OVER (PARTITION BY seller_state, customer_state ORDER BY days) AS waiting_share
FROM steps
"""
