"""Where orders stall, what routes and products earn, and which items were paid.

Reports on the way of orders (stages reached, causes of delay) and on their money
(instalments by order value, freight by route, product classes, payments spread
over items).  Repeated order versions count once; item and payment rows count as
often as they are stored.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.numbers import guarded_ratio, money
from mercato.functions.timestamps import day_difference, month_start, parse_time_text
from mercato.operators.ranking import with_position
from mercato.operators.rollups import payment_rollup
from mercato.plans.customers import orders_current_version
from mercato.plans.geo import order_locations, seller_locations
from mercato.plans.gold import DELIVERED
from mercato.plans.reference_sql import time_sql
from mercato.plans.silver import delivered_order_multiplicity
from mercato.sources.tables import read_sources

VALUE_BANDS = (0, 50, 100, 200, 500, 1000)

#: Products up to these shares of all revenue form the classes A and B.
CLASS_A, CLASS_B = 80, 95

#: Rows of a running total that meet in one task.
_BLOCK = 100_000


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Per month of first purchase: orders that were approved, handed to the carrier
    and delivered, with the share that went on from each stage to the next.  A time
    for a later stage shows that the earlier ones were reached too."""
    approved, carrier, delivered = (
        F.max(parse_time_text(c).isNotNull())
        for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    )
    per_order = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        month_start(F.min(parse_time_text("order_purchase_timestamp"))).alias("month"),
        (approved | carrier | delivered).alias("_approved"),
        (carrier | delivered).alias("_carrier"),
        delivered.alias("_delivered"),
    )
    stages = per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), *[F.count_if(f"_{c}").alias(c) for c in ("approved", "carrier", "delivered")]
    )
    return stages.withColumns(
        {
            "approved_rate": guarded_ratio("approved", "orders"),
            "carrier_rate": guarded_ratio("carrier", "approved"),
            "delivered_rate": guarded_ratio("delivered", "carrier"),
        }
    )


def late_delivery_cause(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: late orders that it handed over after its limit, that the carrier
    held up, and those where a time is missing."""
    arrived, promised = (parse_time_text(f"order_{c}_date") for c in ("delivered_customer", "estimated_delivery"))
    late = orders_current_version(orders).where((F.col("order_status") == DELIVERED) & (day_difference(arrived, promised) > 0))
    late = late.select("order_id", parse_time_text("order_delivered_carrier_date").alias("_handed"))
    limits = items.where(F.col("seller_id").isNotNull()).join(late, "order_id").groupBy("seller_id", "order_id").agg(
        (F.any_value("_handed") > F.min(parse_time_text("shipping_limit_date"))).alias("_by_seller")
    )
    causes = limits.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("late_orders"),
        F.count_if("_by_seller").alias("seller_late"),
        F.count_if(~F.col("_by_seller")).alias("carrier_late"),
        F.count_if(F.col("_by_seller").isNull()).alias("unknown"),
    )
    return causes.withColumn("seller_late_share", guarded_ratio("seller_late", F.col("seller_late") + F.col("carrier_late")))


def payment_installment_value_bands(payments: DataFrame) -> DataFrame:
    """Credit-card payments by the value of their whole order and by instalments, with
    each number's share of the band's payments."""
    total = F.col("_total")
    band = F.when(total.isNotNull(), F.greatest(F.lit(0), *[F.when(total >= v, F.lit(v)) for v in VALUE_BANDS]))
    totals = payment_rollup(payments).select("order_id", F.col("payment_value").alias("_total"))
    counted = (
        payments.where("payment_type = 'credit_card'")
        .join(totals, "order_id", "left")
        .groupBy(band.alias("value_from"), "payment_installments")
        .agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"), money(F.sum("payment_value")).alias("value"))
    )
    return counted.withColumn("band_share", guarded_ratio("payments", F.sum("payments").over(Window.partitionBy("value_from"))))


def seller_freight_share(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per pair of seller and customer state: items, orders, and freight as a share of
    the items' price."""
    baskets = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_price"), F.sum("freight_value").alias("_freight")
    )
    routes = (
        baskets.join(order_locations(orders, customers).select("order_id", "customer_state"), "order_id", "left")
        .join(seller_locations(sellers).select("seller_id", "seller_state"), "seller_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("_items").alias("items"),
            F.count_distinct("order_id").alias("orders"),
            money(F.sum("_price")).alias("price_total"),
            money(F.sum("_freight")).alias("freight_total"),
        )
    )
    return routes.withColumn("freight_share", guarded_ratio("freight_total", "price_total"))


def product_abc_classes(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Products by revenue of delivered orders, with the running share of all revenue
    and the class A, B or C that the products before each one leave it in."""
    sold = items.where(F.col("product_id").isNotNull()).join(delivered_order_multiplicity(orders, customers), "order_id")
    price = F.coalesce("price", F.lit(0)) * F.col("multiplicity")
    revenue = sold.groupBy("product_id").agg(money(F.sum(price)).alias("revenue"))
    ranked = with_position(revenue, [F.col("revenue").desc(), F.col("product_id").asc()]).withColumn(
        "_block", F.floor((F.col("position") - 1) / _BLOCK)
    )
    # Running totals inside blocks, plus what all earlier blocks hold.
    blocks = ranked.groupBy("_block").agg(F.sum("revenue").alias("_sum"))
    so_far = F.sum("_sum").over(Window.orderBy("_block")) - F.col("_sum")
    blocks = blocks.select("_block", so_far.alias("_earlier"), F.sum("_sum").over(Window.partitionBy()).alias("_all"))
    inside = F.sum("revenue").over(Window.partitionBy("_block").orderBy("position"))
    running = ranked.withColumn("_inside", inside).join(blocks, "_block").withColumn("_total", F.col("_earlier") + F.col("_inside"))
    before = (F.col("_total") - F.col("revenue")) * 100
    return running.select(
        "product_id",
        "revenue",
        "position",
        guarded_ratio("_total", "_all").alias("cumulative_share"),
        F.when(before < F.col("_all") * CLASS_A, "A").when(before < F.col("_all") * CLASS_B, "B").otherwise("C").alias("abc_class"),
    )


def item_payment_allocation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Item rows with the part of their order's payments that falls to them by price
    plus freight, exact to the cent: parts are rounded down, and the cents left over
    go to the rows that lost most.  Payments without items keep a row of their own."""
    columns = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]
    paid = payment_rollup(payments.where(F.col("order_id").isNotNull())).select("order_id", F.col("payment_value").alias("_paid"))
    items = items.where(F.col("order_id").isNotNull()).select(*columns)
    cost = F.greatest(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0)), F.lit(0))
    order = Window.partitionBy("order_id")
    rows = items.withColumn("_cost", (cost * 100).cast("decimal(16,0)")).withColumn("_costs", F.sum("_cost").over(order))
    equal = F.col("_costs") == 0
    rows = rows.withColumns(
        {
            "_cost": F.when(equal, F.lit(1)).otherwise(F.col("_cost")).cast("decimal(16,0)"),
            "_costs": F.when(equal, F.count(F.lit(1)).over(order)).otherwise(F.col("_costs")).cast("decimal(38,0)"),
        }
    ).join(paid, "order_id", "left")
    product = (F.col("_cost") * (F.col("_paid") * 100).cast("decimal(21,0)")).cast("decimal(38,0)")
    rows = rows.withColumn("_lost", F.pmod(product, F.col("_costs")).cast("decimal(38,0)"))
    rows = rows.withColumn("_cents", ((product - F.col("_lost")) / F.col("_costs")).cast("decimal(38,0)"))
    most = order.orderBy(F.col("_lost").desc(), *[F.col(c).asc_nulls_first() for c in columns[1:]])
    left = (F.col("_paid") * 100).cast("decimal(38,0)") - F.sum("_cents").over(order)
    extra = F.when(F.row_number().over(most) <= left, F.lit(1)).otherwise(F.lit(0))
    spread = rows.select(*columns, money((F.col("_cents") + extra) * F.lit(Decimal("0.01"))).alias("paid"))
    alone = paid.join(items, "order_id", "left_anti").withColumnRenamed("_paid", "paid")
    return spread.unionByName(alone, allowMissingColumns=True)


# -- queries over a snapshot folder -------------------------------------------


def order_status_funnel_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_funnel(read_sources(spark, source_dir, "shop_orders")["shop_orders"])


def late_delivery_cause_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "order_items")
    return late_delivery_cause(t["shop_orders"], t["order_items"])


def payment_installment_value_bands_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_installment_value_bands(read_sources(spark, source_dir, "order_payments")["order_payments"])


def seller_freight_share_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "order_items", "shop_orders", "customers", "sellers")
    return seller_freight_share(t["order_items"], t["shop_orders"], t["customers"], t["sellers"])


def product_abc_classes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers", "order_items")
    return product_abc_classes(t["shop_orders"], t["customers"], t["order_items"])


def item_payment_allocation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "order_items", "order_payments")
    return item_payment_allocation(t["order_items"], t["order_payments"])


# -- reference SQL (DuckDB) ----------------------------------------------------

ORDER_STATUS_FUNNEL_SQL = f"""
WITH o AS (
    SELECT order_id, date_trunc('month', min({time_sql('order_purchase_timestamp')}))::DATE AS month,
           count({time_sql('order_approved_at')}) AS a, count({time_sql('order_delivered_carrier_date')}) AS c,
           count({time_sql('order_delivered_customer_date')}) AS d
    FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
), m AS (
    SELECT month, count(*) AS orders, count(*) FILTER (a + c + d > 0) AS approved,
           count(*) FILTER (c + d > 0) AS carrier, count(*) FILTER (d > 0) AS delivered
    FROM o GROUP BY month
)
SELECT *, approved / nullif(orders, 0) AS approved_rate, carrier / nullif(approved, 0) AS carrier_rate,
       delivered / nullif(carrier, 0) AS delivered_rate
FROM m
"""

PAYMENT_INSTALLMENT_VALUE_BANDS_SQL = """
WITH t AS (SELECT order_id, sum(payment_value) AS total FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id),
b AS (
    SELECT CASE WHEN total >= 1000 THEN 1000 WHEN total >= 500 THEN 500 WHEN total >= 200 THEN 200
                WHEN total >= 100 THEN 100 WHEN total >= 50 THEN 50 WHEN total IS NOT NULL THEN 0 END AS value_from,
           p.*
    FROM order_payments p LEFT JOIN t USING (order_id) WHERE payment_type = 'credit_card'
)
SELECT value_from, payment_installments, count(*) AS payments, count(DISTINCT order_id) AS orders,
       sum(payment_value) AS value, count(*) / sum(count(*)) OVER (PARTITION BY value_from) AS band_share
FROM b GROUP BY value_from, payment_installments
"""
