"""Silver tables: orders enriched with customer, payment and review facts, and
products with their English category.

``orders_enriched`` keeps one row per order row with an id, times the customer
rows of its ``customer_id`` (a customer listed twice repeats the order, exactly
as a plain left join does).  Payments and reviews are reduced to one row per
order *before* they are joined, so they can never multiply orders.  All three
``order_id`` inputs of the final joins are hash-partitioned on ``order_id``, so
the two joins share one shuffle of the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.timestamps import day_difference, parse_time_text
from mercato.operators.rollups import asc_nulls_last, first_by, payment_rollup, review_rollup
from mercato.plans.reference_sql import ORDERS_ENRICHED_CTE, PRODUCTS_TRANSLATED_CTE, time_sql
from mercato.sources.tables import read_source, read_sources

ORDERS_ENRICHED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_delay_days",
    "customer_state",
    "customer_city",
    "payment_value",
    "payment_type",
    "review_score",
)


def parsed_orders(orders: DataFrame) -> DataFrame:
    """Order rows with an id, their three lifecycle times parsed and the delay.

    ``delivery_delay_days`` is lateness against the estimate in calendar days
    (negative = early), NULL when either date is unknown.
    """
    return (
        orders.where(F.col("order_id").isNotNull())
        .select(
            "order_id",
            "customer_id",
            "order_status",
            parse_time_text("order_purchase_timestamp").alias("order_purchase_timestamp"),
            parse_time_text("order_delivered_customer_date").alias("order_delivered_customer_date"),
            parse_time_text("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
        )
        .withColumn(
            "delivery_delay_days",
            day_difference("order_delivered_customer_date", "order_estimated_delivery_date"),
        )
    )


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join on ``customer_id``: state and city, NULL for unknown customers."""
    located = customers.select("customer_id", "customer_state", "customer_city")
    return orders.join(located, on="customer_id", how="left")


def orders_enriched(
    orders: DataFrame,
    customers: DataFrame,
    payments: DataFrame | None = None,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """The Silver orders table.

    ``payments`` or ``reviews`` may be omitted when a caller does not read the
    columns they supply; those columns are then NULL and the join is skipped.
    """
    df = orders_with_customer(parsed_orders(orders), customers)
    if payments is not None:
        df = df.join(payment_rollup(payments).drop("payment_rows"), on="order_id", how="left")
    else:
        df = df.withColumn("payment_value", F.lit(None).cast("decimal(38,2)")).withColumn(
            "payment_type", F.lit(None).cast("string")
        )
    if reviews is not None:
        df = df.join(review_rollup(reviews).drop("review_rows"), on="order_id", how="left")
    else:
        df = df.withColumn("review_score", F.lit(None).cast("double"))
    return df.select(*ORDERS_ENRICHED_COLUMNS)


def products_translated(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per distinct ``product_id`` (NULL forms one row) with its English
    category: the translation row whose category equals the product's exactly.

    Repeated products or translation rows give several candidates; the first by
    English name, local category, then weight (ascending, NULLs last) is kept.
    """
    candidates = products.select("product_id", "product_category_name", "product_weight_g").join(
        translation.select("product_category_name", "product_category_name_english"),
        on="product_category_name",
        how="left",
    )
    order = (
        asc_nulls_last("product_category_name_english")
        + asc_nulls_last("product_category_name")
        + asc_nulls_last("product_weight_g")
    )
    return first_by(
        candidates,
        ["product_id"],
        order,
        ["product_category_name", "product_category_name_english", "product_weight_g"],
    )


def delivered_order_multiplicity(
    orders: DataFrame,
    customers: DataFrame,
    status: str | None = "delivered",
    by: dict | None = None,
) -> DataFrame:
    """Per ``order_id`` (and the extra keys in ``by``): how many ``orders_enriched``
    rows with exactly ``status`` it has -- its order rows times the customer rows
    of their customer id, at least 1.  ``status=None`` keeps every status.

    ``by`` maps names to expressions over the raw order row (for instance the
    purchase month); rows where one of them is NULL are dropped.  Marts that
    count each item once per such row join this instead of the whole Silver
    table, which keeps payments and reviews out of their plans.
    """
    by = by or {}
    per_customer = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_customer_rows"))
    keep = F.col("order_id").isNotNull()
    if status is not None:
        keep = keep & (F.col("order_status") == F.lit(status))
    rows = orders.where(keep).select("order_id", "customer_id", *[c.alias(n) for n, c in by.items()])
    for n in by:
        rows = rows.where(F.col(n).isNotNull())
    return (
        rows.join(per_customer, on="customer_id", how="left")
        .groupBy("order_id", *by)
        .agg(F.sum(F.coalesce(F.col("_customer_rows"), F.lit(1))).alias("multiplicity"))
    )


# -- queries over a snapshot folder -------------------------------------------


def orders_enriched_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers", "order_payments", "order_reviews")
    return orders_enriched(t["shop_orders"], t["customers"], t["order_payments"], t["order_reviews"])


def products_translated_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_translated(
        read_source(spark, source_dir, "products"),
        read_source(spark, source_dir, "product_category_name_translation"),
    )


def order_payment_rollup_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_rollup(read_source(spark, source_dir, "order_payments"))


def order_review_rollup_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_rollup(read_source(spark, source_dir, "order_reviews"))


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Every order row (NULL ids and repeats included) with its five times parsed."""
    return orders.select(
        "order_id",
        parse_time_text("order_purchase_timestamp").alias("purchase_ts"),
        parse_time_text("order_approved_at").alias("approved_ts"),
        parse_time_text("order_delivered_carrier_date").alias("carrier_ts"),
        parse_time_text("order_delivered_customer_date").alias("delivered_ts"),
        parse_time_text("order_estimated_delivery_date").alias("estimated_ts"),
    )


def parse_order_timestamps_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_order_timestamps(read_source(spark, source_dir, "shop_orders"))


# -- reference SQL (DuckDB) ----------------------------------------------------

ORDERS_ENRICHED_SQL = f"WITH {ORDERS_ENRICHED_CTE} SELECT * FROM oe"

PRODUCTS_TRANSLATED_SQL = f"WITH {PRODUCTS_TRANSLATED_CTE} SELECT * FROM pt"

ORDER_PAYMENT_ROLLUP_SQL = """
SELECT order_id,
       round(sum(payment_value), 2)::DECIMAL(38,2) AS payment_value,
       first(payment_type ORDER BY payment_sequential NULLS FIRST, payment_type NULLS FIRST) AS payment_type,
       count(*) AS payment_rows
FROM order_payments
GROUP BY order_id
"""

ORDER_REVIEW_ROLLUP_SQL = """
SELECT order_id, avg(review_score)::DOUBLE AS review_score, count(*) AS review_rows
FROM order_reviews
GROUP BY order_id
"""

PARSE_ORDER_TIMESTAMPS_SQL = f"""
SELECT order_id,
       {time_sql('order_purchase_timestamp')} AS purchase_ts,
       {time_sql('order_approved_at')} AS approved_ts,
       {time_sql('order_delivered_carrier_date')} AS carrier_ts,
       {time_sql('order_delivered_customer_date')} AS delivered_ts,
       {time_sql('order_estimated_delivery_date')} AS estimated_ts
FROM shop_orders
"""
