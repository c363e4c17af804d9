"""Delivery analytics: lateness against the estimate, stage durations, seller
delivery performance and delay distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.numbers import guarded_ratio
from mercato.functions.timestamps import hours_between, parse_time_text
from mercato.operators.quantiles import approx_quantiles, exact_quantiles
from mercato.plans.gold import DELIVERED, lean_orders_enriched
from mercato.plans.reference_sql import ORDERS_ENRICHED_CTE, time_sql
from mercato.sources.tables import read_source, read_sources

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _delivered_with_delay(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    return orders.where((F.col("order_status") == status) & F.col("delivery_delay_days").isNotNull())


def late_delivery_rate_by_state(orders: DataFrame) -> DataFrame:
    """Per customer state: delivered rows with a known delay, those after the
    estimate, their share and the largest delay."""
    rows = _delivered_with_delay(orders)
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_if(F.col("delivery_delay_days") > 0).alias("late_rows"),
        guarded_ratio(F.count_if(F.col("delivery_delay_days") > 0), F.count(F.lit(1))).alias("late_rate"),
        F.max("delivery_delay_days").alias("max_delay_days"),
    )


def delivery_stage_durations(orders: DataFrame, customers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Mean hours from purchase to approval, to the carrier, carrier to customer
    and purchase to customer, per customer state, over delivered order rows times
    the customer rows of their customer (none: NULL state).  Each mean uses the
    rows where both of its times parse; negative durations count as they are."""
    t = orders.where(F.col("order_id").isNotNull() & (F.col("order_status") == status)).select(
        "customer_id",
        parse_time_text("order_purchase_timestamp").alias("_p"),
        parse_time_text("order_approved_at").alias("_a"),
        parse_time_text("order_delivered_carrier_date").alias("_c"),
        parse_time_text("order_delivered_customer_date").alias("_d"),
    )
    located = t.join(customers.select("customer_id", "customer_state"), on="customer_id", how="left")
    return located.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(hours_between("_p", "_a")).alias("approve_hours"),
        F.avg(hours_between("_p", "_c")).alias("carrier_hours"),
        F.avg(hours_between("_c", "_d")).alias("transit_hours"),
        F.avg(hours_between("_p", "_d")).alias("total_hours"),
    )


def seller_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: delivered orders it sold items in, how many were late, the late
    share and the mean delay over its (seller, order) pairs times the order's
    delivered Silver rows.  Orders are reduced to one row each before the join."""
    per_order = _delivered_with_delay(orders).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("delivery_delay_days").cast("long")).alias("_days"),
        F.max((F.col("delivery_delay_days") > 0).cast("int")).alias("_late"),
    )
    pairs = items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    joined = pairs.join(per_order, on="order_id", how="inner")
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("_late").cast("long").alias("late_orders"),
        guarded_ratio(F.sum("_late"), F.count(F.lit(1))).alias("late_share"),
        guarded_ratio(F.sum("_days"), F.sum("_rows")).alias("avg_delay_days"),
    )


def delivery_delay_percentiles(orders: DataFrame) -> DataFrame:
    """Exact 50th, 90th and 99th percentile, minimum and maximum of the delays
    that delivery delay by state averages (repeated rows count again)."""
    q = exact_quantiles(_delivered_with_delay(orders), ["customer_state"], "delivery_delay_days", PERCENTILES, extremes=True)
    return q.select(
        "customer_state",
        "n",
        *[F.col(p).cast("int").alias(p) for p in PERCENTILES],
        F.col("min_value").cast("int").alias("min_delay"),
        F.col("max_value").cast("int").alias("max_delay"),
    )


def approx_delay_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the delay per state from a
    bounded-memory summary (rank error at most n / accuracy), with exact n."""
    q = approx_quantiles(_delivered_with_delay(orders), ["customer_state"], "delivery_delay_days", PERCENTILES, accuracy)
    return q.select("customer_state", "n", *[F.col(p).cast("int").alias(p) for p in PERCENTILES])


# -- queries over a snapshot folder -------------------------------------------


def late_delivery_rate_by_state_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_delivery_rate_by_state(lean_orders_enriched(spark, source_dir, payments=False, reviews=False))


def delivery_stage_durations_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers")
    return delivery_stage_durations(t["shop_orders"], t["customers"])


def seller_delivery_performance_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_delivery_performance(
        lean_orders_enriched(spark, source_dir, payments=False, reviews=False), read_source(spark, source_dir, "order_items")
    )


def delivery_delay_percentiles_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_delay_percentiles(lean_orders_enriched(spark, source_dir, payments=False, reviews=False))


def approx_delay_quantiles_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_delay_quantiles(lean_orders_enriched(spark, source_dir, payments=False, reviews=False))


# -- reference SQL (DuckDB) ----------------------------------------------------

LATE_DELIVERY_RATE_BY_STATE_SQL = f"""
WITH {ORDERS_ENRICHED_CTE}
SELECT customer_state, count(*) AS delivered_rows, count(*) FILTER (WHERE delivery_delay_days > 0) AS late_rows,
       (count(*) FILTER (WHERE delivery_delay_days > 0))::DOUBLE / count(*) AS late_rate,
       max(delivery_delay_days) AS max_delay_days
FROM oe WHERE order_status = 'delivered' AND delivery_delay_days IS NOT NULL
GROUP BY customer_state
"""

DELIVERY_STAGE_DURATIONS_SQL = f"""
WITH t AS (
    SELECT c.customer_state,
           {time_sql('o.order_purchase_timestamp')} AS p, {time_sql('o.order_approved_at')} AS a,
           {time_sql('o.order_delivered_carrier_date')} AS cr, {time_sql('o.order_delivered_customer_date')} AS d
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_id IS NOT NULL AND o.order_status = 'delivered'
)
SELECT customer_state, count(*) AS rows,
       avg(epoch(a) - epoch(p)) / 3600 AS approve_hours, avg(epoch(cr) - epoch(p)) / 3600 AS carrier_hours,
       avg(epoch(d) - epoch(cr)) / 3600 AS transit_hours, avg(epoch(d) - epoch(p)) / 3600 AS total_hours
FROM t GROUP BY customer_state
"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""
WITH {ORDERS_ENRICHED_CTE},
pairs AS (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL),
j AS (
    SELECT p.seller_id, p.order_id, o.delivery_delay_days AS d
    FROM pairs p JOIN oe o ON p.order_id = o.order_id
    WHERE o.order_status = 'delivered' AND o.delivery_delay_days IS NOT NULL
)
SELECT seller_id, count(DISTINCT order_id) AS delivered_orders,
       count(DISTINCT order_id) FILTER (WHERE d > 0) AS late_orders,
       (count(DISTINCT order_id) FILTER (WHERE d > 0))::DOUBLE / count(DISTINCT order_id) AS late_share,
       avg(d)::DOUBLE AS avg_delay_days
FROM j GROUP BY seller_id
"""

DELIVERY_DELAY_PERCENTILES_SQL = f"""
WITH {ORDERS_ENRICHED_CTE},
r AS (
    SELECT customer_state, delivery_delay_days AS d,
           row_number() OVER (PARTITION BY customer_state ORDER BY delivery_delay_days) AS rn,
           count(*) OVER (PARTITION BY customer_state) AS n
    FROM oe WHERE order_status = 'delivered' AND delivery_delay_days IS NOT NULL
)
SELECT customer_state, max(n) AS n,
       min(d) FILTER (WHERE rn >= 0.5 * n) AS p50, min(d) FILTER (WHERE rn >= 0.9 * n) AS p90,
       min(d) FILTER (WHERE rn >= 0.99 * n) AS p99, min(d) AS min_delay, max(d) AS max_delay
FROM r GROUP BY customer_state
"""
