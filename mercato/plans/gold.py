"""Gold marts built from the Silver tables.

Every mart filters first, aggregates partially on the map side and shuffles only
aggregated rows.  Two of them join order items to larger tables; both reduce the
items before the wider join so that a hot product or a seller holding a tenth of
all items never concentrates raw rows in one task:

* revenue by category sums items per ``product_id`` before looking up the
  category, so the product join sees one row per product;
* seller satisfaction sums items per ``seller_id`` before adding the seller's
  state, so the seller join sees one row per seller.

Distinct order counts shuffle on ``(group, order_id)`` first, which spreads a
skewed group (one state holds ~40% of customers) across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.numbers import mean_half_away
from mercato.plans.reference_sql import ORDERS_ENRICHED_CTE, PRODUCTS_TRANSLATED_CTE, half_away_sql
from mercato.plans.silver import delivered_order_multiplicity, orders_enriched, products_translated
from mercato.sources.tables import read_source, read_sources

DELIVERED = "delivered"


def _delivered(col: str = "order_status", status: str = DELIVERED):
    # exact, case- and space-sensitive match, as the marts define "delivered"
    return F.col(col) == F.lit(status)


def revenue_by_state(orders: DataFrame, count_rows: bool = False, status: str = DELIVERED) -> DataFrame:
    """Revenue, orders and mean order payment per customer state.

    Over Silver order rows with exactly ``status`` and a known payment.  NULL
    state forms its own row.  ``order_count`` counts distinct orders, or order
    rows when ``count_rows`` is set (a repeated order then counts again).
    """
    paid = orders.where(_delivered(status=status) & F.col("payment_value").isNotNull())
    count = F.count("order_id") if count_rows else F.count_distinct("order_id")
    return (
        paid.groupBy("customer_state")
        .agg(
            F.sum("payment_value").alias("_total"),
            count.alias("order_count"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .select(
            "customer_state",
            F.round("_total", 2).cast("decimal(38,2)").alias("revenue"),
            "order_count",
            mean_half_away("_total", "_rows", 2).alias("avg_order_value"),
        )
    )


def delivery_delay_by_state(orders: DataFrame, count_rows: bool = False, status: str = DELIVERED) -> DataFrame:
    """Mean delay against the estimate (two places, negative = early) and delivered
    orders per customer state, over rows with exactly ``status`` and a known delay."""
    late = orders.where(_delivered(status=status) & F.col("delivery_delay_days").isNotNull())
    count = F.count("order_id") if count_rows else F.count_distinct("order_id")
    return (
        late.groupBy("customer_state")
        .agg(
            F.sum(F.col("delivery_delay_days").cast("long")).alias("_days"),
            F.count(F.lit(1)).alias("_rows"),
            count.alias("delivered_orders"),
        )
        .select(
            "customer_state",
            mean_half_away("_days", "_rows", 2).cast("double").alias("avg_delay_days"),
            "delivered_orders",
        )
    )


def revenue_by_category(
    delivered_multiplicity: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Item revenue and items sold per English category over items of delivered orders.

    ``delivered_multiplicity`` gives, per order, how many delivered Silver order
    rows it has; an item counts once per such row.  Items are first reduced per
    product, then the (one-row-per-product) Silver products supply the category;
    unknown products and NULL categories drop out.  Freight is not revenue.
    """
    per_product = (
        items.select("order_id", "product_id", "price", "order_item_id")
        .join(delivered_multiplicity, on="order_id", how="inner")
        .groupBy("product_id")
        .agg(
            F.sum(F.col("price") * F.col("multiplicity")).alias("_revenue"),
            F.sum(F.when(F.col("order_item_id").isNotNull(), F.col("multiplicity")).otherwise(0)).alias("_items"),
        )
    )
    categorised = per_product.join(
        products.where(F.col("product_category_name_english").isNotNull()).select(
            "product_id", "product_category_name_english"
        ),
        on="product_id",
        how="inner",
    )
    return categorised.groupBy("product_category_name_english").agg(
        F.round(F.sum("_revenue"), 2).cast("decimal(38,2)").alias("revenue"),
        F.sum("_items").cast("long").alias("items_sold"),
    )


def seller_satisfaction(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item-weighted mean review score, scored item rows and distinct orders per
    seller and seller state, over orders in any status with a known score.

    Each item pairs with every scored Silver row of its order and every seller
    row of its seller (none: NULL state).  Items are reduced per seller before the
    seller rows are attached; a seller listed twice with one state doubles its
    pairs, one listed with two states forms two groups.
    """
    scored = (
        orders.where(F.col("review_score").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("_score_sum"), F.count(F.lit(1)).alias("_score_rows"))
    )
    per_seller = (
        items.select("order_id", "seller_id")
        .join(scored, on="order_id", how="inner")
        .groupBy("seller_id")
        .agg(
            F.sum("_score_sum").alias("_score_sum"),
            F.sum("_score_rows").alias("_pairs"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    seller_rows = sellers.groupBy("seller_id", "seller_state").agg(F.count(F.lit(1)).alias("_seller_rows"))
    joined = per_seller.join(seller_rows, on="seller_id", how="left")
    repeat = F.coalesce(F.col("_seller_rows"), F.lit(1))
    return joined.select(
        "seller_id",
        "seller_state",
        # Nine places first, so that a mean on an exact half always rounds the same way.
        F.round(F.round(F.col("_score_sum") / F.col("_pairs"), 9), 2).alias("avg_score"),
        (F.col("_pairs") * repeat).cast("long").alias("review_count"),
        F.col("order_count"),
    )


# -- queries over a snapshot folder -------------------------------------------


def lean_orders_enriched(spark: SparkSession, source_dir: str, payments: bool, reviews: bool) -> DataFrame:
    """Silver orders over a snapshot folder with only the payment and review
    joins a caller reads (the other columns stay NULL)."""
    t = read_sources(spark, source_dir, "shop_orders", "customers")
    return orders_enriched(
        t["shop_orders"],
        t["customers"],
        read_source(spark, source_dir, "order_payments") if payments else None,
        read_source(spark, source_dir, "order_reviews") if reviews else None,
    )


def revenue_by_state_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_state(lean_orders_enriched(spark, source_dir, payments=True, reviews=False))


def revenue_by_state_row_count_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_state(lean_orders_enriched(spark, source_dir, payments=True, reviews=False), count_rows=True)


def delivery_delay_by_state_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_delay_by_state(lean_orders_enriched(spark, source_dir, payments=False, reviews=False))


def delivery_delay_by_state_row_count_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_delay_by_state(lean_orders_enriched(spark, source_dir, payments=False, reviews=False), count_rows=True)


def revenue_by_category_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(
        spark, source_dir, "shop_orders", "customers", "order_items", "products", "product_category_name_translation"
    )
    return revenue_by_category(
        delivered_order_multiplicity(t["shop_orders"], t["customers"]),
        t["order_items"],
        products_translated(t["products"], t["product_category_name_translation"]),
    )


def seller_satisfaction_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_satisfaction(
        lean_orders_enriched(spark, source_dir, payments=False, reviews=True),
        read_source(spark, source_dir, "order_items"),
        read_source(spark, source_dir, "sellers"),
    )


def delivered_multiplicity_from_silver(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per ``order_id``: Silver order rows with exactly ``status`` (see
    :func:`revenue_by_category`), taken from a built Silver orders table."""
    return orders.where(_delivered(status=status)).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("multiplicity")
    )


# -- reference SQL (DuckDB) ----------------------------------------------------

REVENUE_BY_STATE_SQL = f"""
WITH {ORDERS_ENRICHED_CTE}
SELECT customer_state,
       round(sum(payment_value), 2)::DECIMAL(38,2) AS revenue,
       count(DISTINCT order_id) AS order_count,
       ({half_away_sql('sum(payment_value)', 'count(*)')})::DECIMAL(38,2) AS avg_order_value
FROM oe
WHERE order_status = 'delivered' AND payment_value IS NOT NULL
GROUP BY customer_state
"""

REVENUE_BY_STATE_ROW_COUNT_SQL = REVENUE_BY_STATE_SQL.replace("count(DISTINCT order_id)", "count(order_id)")

DELIVERY_DELAY_BY_STATE_SQL = f"""
WITH {ORDERS_ENRICHED_CTE}
SELECT customer_state,
       ({half_away_sql('sum(delivery_delay_days)', 'count(*)')})::DOUBLE AS avg_delay_days,
       count(DISTINCT order_id) AS delivered_orders
FROM oe
WHERE order_status = 'delivered' AND delivery_delay_days IS NOT NULL
GROUP BY customer_state
"""

DELIVERY_DELAY_BY_STATE_ROW_COUNT_SQL = DELIVERY_DELAY_BY_STATE_SQL.replace(
    "count(DISTINCT order_id)", "count(order_id)"
)

REVENUE_BY_CATEGORY_SQL = f"""
WITH {ORDERS_ENRICHED_CTE}, {PRODUCTS_TRANSLATED_CTE}
SELECT pt.product_category_name_english,
       round(sum(i.price), 2)::DECIMAL(38,2) AS revenue,
       count(i.order_item_id) AS items_sold
FROM order_items i
JOIN (SELECT order_id FROM oe WHERE order_status = 'delivered') d ON i.order_id = d.order_id
JOIN pt ON i.product_id = pt.product_id
WHERE pt.product_category_name_english IS NOT NULL
GROUP BY pt.product_category_name_english
"""

SELLER_SATISFACTION_SQL = f"""
WITH {ORDERS_ENRICHED_CTE}
SELECT i.seller_id, s.seller_state,
       round(avg(o.review_score)::DECIMAL(28,9), 2)::DOUBLE AS avg_score,
       count(o.review_score) AS review_count,
       count(DISTINCT i.order_id) AS order_count
FROM order_items i
JOIN (SELECT order_id, review_score FROM oe WHERE review_score IS NOT NULL) o ON i.order_id = o.order_id
LEFT JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY i.seller_id, s.seller_state
"""
