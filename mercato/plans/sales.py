"""Sales analytics: revenue over time, payment behaviour, category economics,
seller rankings and trends, baskets.

Item-level marts reduce order items per product or per seller before joining
the wider tables (see :mod:`mercato.plans.gold`), so neither a popular product
nor the seller holding a tenth of all items concentrates raw rows in one task.
Shares of a total are taken over aggregated rows whose count is bounded by the
grouping domain (payment types, months, categories).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.numbers import guarded_ratio, money
from mercato.functions.text import clean_city, clean_state
from mercato.functions.timestamps import month_start, parse_time_text
from mercato.operators.ranking import dense_rank_within, join_null_safe
from mercato.plans.gold import DELIVERED, lean_orders_enriched
from mercato.plans.reference_sql import ORDERS_ENRICHED_CTE, PRODUCTS_TRANSLATED_CTE
from mercato.plans.silver import delivered_order_multiplicity, products_translated
from mercato.sources.tables import read_source, read_sources


def _share(value: str, over: list[str]) -> F.Column:
    # share of the group total over aggregated rows (bounded by the grouping domain)
    total = F.sum(value).over(Window.partitionBy(*over))
    return guarded_ratio(F.col(value), total)


def monthly_revenue_by_state(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Revenue and distinct orders per purchase month and customer state over
    delivered, paid Silver order rows (NULL purchase time dropped)."""
    rows = orders.where(
        (F.col("order_status") == status)
        & F.col("payment_value").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull()
    )
    return rows.groupBy(month_start("order_purchase_timestamp").alias("month"), "customer_state").agg(
        money(F.sum("payment_value")).alias("revenue"), F.count_distinct("order_id").alias("orders")
    )


def monthly_category_revenue(order_rows: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue and items sold per purchase month and English category, with
    each month's share per category.

    ``order_rows``: (order_id, month, multiplicity) of delivered Silver order rows;
    each item counts once per row, dated by that row's purchase month."""
    per_product = (
        items.select("order_id", "product_id", "price", "order_item_id")
        .join(order_rows, on="order_id", how="inner")
        .groupBy("month", "product_id")
        .agg(
            F.sum(F.col("price") * F.col("multiplicity")).alias("_revenue"),
            F.sum(F.when(F.col("order_item_id").isNotNull(), F.col("multiplicity")).otherwise(0)).alias("_items"),
        )
    )
    named = products.where(F.col("product_category_name_english").isNotNull()).select(
        "product_id", "product_category_name_english"
    )
    per_month = (
        per_product.join(named, on="product_id", how="inner")
        .groupBy("month", "product_category_name_english")
        .agg(money(F.sum("_revenue")).alias("revenue"), F.sum("_items").cast("long").alias("items_sold"))
    )
    return per_month.withColumn("month_share", _share("revenue", ["month"]))


def weekday_hour_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders and revenue per purchase weekday (1 = Monday) and hour, over
    Silver order rows with a purchase time, any status."""
    rows = orders.where(F.col("order_purchase_timestamp").isNotNull())
    ts = F.col("order_purchase_timestamp")
    return rows.groupBy(
        (F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour")
    ).agg(F.count_distinct("order_id").alias("orders"), money(F.sum("payment_value")).alias("revenue"))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Rows, distinct orders, value, value share and mean instalments per raw
    payment type (NULL forms a row)."""
    per_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        money(F.sum("payment_value")).alias("value"),
        F.avg(F.col("payment_installments").cast("double")).alias("avg_installments"),
    )
    return per_type.select(
        "payment_type", "rows", "orders", "value", _share("value", []).alias("value_share"), "avg_installments"
    )


def installments_by_state(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Credit-card instalment behaviour per customer state.

    Each credit-card payment with known instalments pairs with every order row of
    its order id and every customer row of that order's customer (none: NULL
    state); payments of unknown orders drop out.  Payments are reduced per order
    first, so the joins see one row per order."""
    per_order = (
        payments.where((F.col("payment_type") == "credit_card") & F.col("payment_installments").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("payment_installments").alias("_inst"),
            F.count_if(F.col("payment_installments") > 1).alias("_multi"),
            F.sum("payment_value").alias("_value"),
        )
    )
    located = (
        orders.where(F.col("order_id").isNotNull())
        .select("order_id", "customer_id")
        .join(per_order, on="order_id", how="inner")
        .join(customers.select("customer_id", "customer_state"), on="customer_id", how="left")
    )
    return located.groupBy("customer_state").agg(
        F.sum("_n").alias("payments"),
        (F.sum("_inst") / F.sum("_n")).alias("avg_installments"),
        (F.sum("_multi") / F.sum("_n")).alias("multi_share"),
        money(F.sum("_value")).alias("value"),
    )


def freight_ratio_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight relative to price and mean product weight per English category,
    over all sold items (unknown product or category: NULL category)."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("price").alias("_price"),
        F.sum("freight_value").alias("_freight"),
    )
    joined = per_product.join(
        products.select("product_id", "product_category_name_english", "product_weight_g"),
        on="product_id",
        how="left",
    )
    weighed = F.col("product_weight_g").isNotNull()
    per_cat = joined.groupBy("product_category_name_english").agg(
        F.sum("_n").cast("long").alias("items"),
        money(F.sum("_price")).alias("price_total"),
        money(F.sum("_freight")).alias("freight_total"),
        F.sum(F.when(weighed, F.col("product_weight_g") * F.col("_n"))).alias("_w"),
        F.sum(F.when(weighed, F.col("_n"))).alias("_wn"),
    )
    return per_cat.select(
        "product_category_name_english",
        "items",
        "price_total",
        "freight_total",
        guarded_ratio("freight_total", "price_total").alias("freight_ratio"),
        guarded_ratio("_w", "_wn").alias("avg_weight_g"),
    )


def seller_state_lookup(sellers: DataFrame) -> DataFrame:
    """One state per seller id: the smallest non-NULL raw state."""
    return sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))


def seller_revenue_rank(delivered: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item revenue of delivered orders per seller, densely ranked within the
    seller's state, with its share of the state's revenue."""
    per_seller = (
        items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id", "price")
        .join(delivered, on="order_id", how="inner")
        .groupBy("seller_id")
        .agg(
            money(F.sum(F.col("price") * F.col("multiplicity"))).alias("revenue"),
            F.sum("multiplicity").cast("long").alias("items"),
        )
        .join(seller_state_lookup(sellers), on="seller_id", how="left")
    )
    state_totals = per_seller.groupBy("seller_state").agg(F.sum("revenue").alias("_state_total"))
    ranked = dense_rank_within(per_seller, ["seller_state"], "revenue", descending=True, name="rank_in_state")
    with_total = join_null_safe(ranked, state_totals, ["seller_state"], how="left")
    return with_total.select(
        "seller_state",
        "seller_id",
        "revenue",
        "items",
        "rank_in_state",
        guarded_ratio("revenue", "_state_total").alias("state_share"),
    )


def seller_sales_trend(monthly_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly delivered item revenue per seller, the previous calendar month's
    revenue, the change, and the three-month moving average (absent months 0).

    Previous months are attached by equi-joins on (seller, month shifted by one
    or two), so no window has to hold a seller's history in one task."""
    monthly = (
        items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id", "price")
        .join(monthly_rows, on="order_id", how="inner")
        .groupBy("seller_id", "month")
        .agg(money(F.sum(F.col("price") * F.col("multiplicity"))).alias("revenue"))
    )
    prev1 = monthly.select("seller_id", F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue"))
    prev2 = monthly.select("seller_id", F.add_months("month", 2).alias("month"), F.col("revenue").alias("_prev2"))
    joined = monthly.join(prev1, on=["seller_id", "month"], how="left").join(prev2, on=["seller_id", "month"], how="left")
    zero = F.lit(0).cast("decimal(38,2)")
    avg3 = (
        F.coalesce("revenue", zero) + F.coalesce("prev_revenue", zero) + F.coalesce("_prev2", zero)
    ).cast("double") / 3.0
    return joined.select(
        "seller_id",
        "month",
        "revenue",
        "prev_revenue",
        money(F.col("revenue") - F.col("prev_revenue")).alias("change"),
        avg3.alias("avg_3m"),
    )


def basket_category_pairs(items: DataFrame, products: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of English categories bought in the same order, with support,
    confidence and lift.

    A basket is the set of distinct categories of one order, so the pairs of one
    basket are bounded by the number of categories, however many items the order
    holds.  The basket total is one figure, attached by a join on a constant
    single-row key."""
    baskets = (
        items.where(F.col("order_id").isNotNull())
        .select("order_id", "product_id")
        .join(
            products.where(F.col("product_category_name_english").isNotNull()).select(
                "product_id", F.col("product_category_name_english").alias("category")
            ),
            on="product_id",
            how="inner",
        )
        .select("order_id", "category")
        .distinct()
    )
    holding = baskets.groupBy("category").agg(F.count(F.lit(1)).alias("_holding"))
    total = baskets.agg(F.count_distinct("order_id")).first()[0] or 0
    a = baskets.select("order_id", F.col("category").alias("category_a"))
    b = baskets.select("order_id", F.col("category").alias("category_b"))
    pairs = (
        a.join(b, on="order_id", how="inner")
        .where(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    ha = holding.select(F.col("category").alias("category_a"), F.col("_holding").alias("_ha"))
    hb = holding.select(F.col("category").alias("category_b"), F.col("_holding").alias("_hb"))
    scored = pairs.join(ha, on="category_a", how="inner").join(hb, on="category_b", how="inner")
    n = F.lit(float(total))
    support = F.col("orders") / n
    return scored.select(
        "category_a",
        "category_b",
        "orders",
        support.alias("support"),
        (F.col("orders") / F.col("_ha")).alias("confidence_ab"),
        (support / ((F.col("_ha") / n) * (F.col("_hb") / n))).alias("lift"),
    )


def city_revenue_normalized(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered revenue per (cleaned state, cleaned city): revenue, distinct
    orders and distinct raw spellings, over the rows revenue by state counts."""
    paid = orders.where((F.col("order_status") == status) & F.col("payment_value").isNotNull())
    return paid.groupBy(
        clean_state("customer_state").alias("customer_state"), clean_city("customer_city").alias("customer_city")
    ).agg(
        money(F.sum("payment_value")).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_city").alias("spellings"),
    )


# -- queries over a snapshot folder -------------------------------------------


def _purchase_month() -> dict:
    return {"month": month_start(parse_time_text("order_purchase_timestamp"))}


def monthly_revenue_by_state_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_by_state(lean_orders_enriched(spark, source_dir, payments=True, reviews=False))


def monthly_category_revenue_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers", "order_items", "products", "product_category_name_translation")
    rows = delivered_order_multiplicity(t["shop_orders"], t["customers"], by=_purchase_month())
    return monthly_category_revenue(rows, t["order_items"], products_translated(t["products"], t["product_category_name_translation"]))


def weekday_hour_orders_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekday_hour_orders(lean_orders_enriched(spark, source_dir, payments=True, reviews=False))


def payment_type_mix_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_type_mix(read_source(spark, source_dir, "order_payments"))


def installments_by_state_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "order_payments", "shop_orders", "customers")
    return installments_by_state(t["order_payments"], t["shop_orders"], t["customers"])


def freight_ratio_by_category_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "order_items", "products", "product_category_name_translation")
    return freight_ratio_by_category(t["order_items"], products_translated(t["products"], t["product_category_name_translation"]))


def seller_revenue_rank_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers", "order_items", "sellers")
    return seller_revenue_rank(delivered_order_multiplicity(t["shop_orders"], t["customers"]), t["order_items"], t["sellers"])


def seller_sales_trend_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers", "order_items")
    rows = delivered_order_multiplicity(t["shop_orders"], t["customers"], by=_purchase_month())
    return seller_sales_trend(rows, t["order_items"])


def basket_category_pairs_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "order_items", "products", "product_category_name_translation")
    return basket_category_pairs(t["order_items"], products_translated(t["products"], t["product_category_name_translation"]))


def city_revenue_normalized_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_revenue_normalized(lean_orders_enriched(spark, source_dir, payments=True, reviews=False))


# -- reference SQL (DuckDB) ----------------------------------------------------

MONTHLY_REVENUE_BY_STATE_SQL = f"""
WITH {ORDERS_ENRICHED_CTE}
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, customer_state,
       sum(payment_value)::DECIMAL(38,2) AS revenue, count(DISTINCT order_id) AS orders
FROM oe
WHERE order_status = 'delivered' AND payment_value IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY ALL
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH {ORDERS_ENRICHED_CTE}, {PRODUCTS_TRANSLATED_CTE},
m AS (
    SELECT date_trunc('month', d.order_purchase_timestamp)::DATE AS month, pt.product_category_name_english,
           sum(i.price)::DECIMAL(38,2) AS revenue, count(i.order_item_id) AS items_sold
    FROM order_items i
    JOIN oe d ON i.order_id = d.order_id AND d.order_status = 'delivered' AND d.order_purchase_timestamp IS NOT NULL
    JOIN pt ON i.product_id = pt.product_id
    WHERE pt.product_category_name_english IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY month) <> 0
               THEN revenue::DOUBLE / sum(revenue) OVER (PARTITION BY month) END AS month_share
FROM m
"""

WEEKDAY_HOUR_ORDERS_SQL = f"""
WITH {ORDERS_ENRICHED_CTE}
SELECT isodow(order_purchase_timestamp)::INTEGER AS weekday, hour(order_purchase_timestamp)::INTEGER AS hour,
       count(DISTINCT order_id) AS orders, sum(payment_value)::DECIMAL(38,2) AS revenue
FROM oe WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
"""

PAYMENT_TYPE_MIX_SQL = """
WITH t AS (
    SELECT payment_type, count(*) AS rows, count(DISTINCT order_id) AS orders,
           sum(payment_value)::DECIMAL(38,2) AS value, avg(payment_installments)::DOUBLE AS avg_installments
    FROM order_payments GROUP BY payment_type
)
SELECT payment_type, rows, orders, value,
       CASE WHEN sum(value) OVER () <> 0 THEN value::DOUBLE / sum(value) OVER () END AS value_share,
       avg_installments
FROM t
"""

INSTALLMENTS_BY_STATE_SQL = """
SELECT c.customer_state, count(*) AS payments, avg(p.payment_installments)::DOUBLE AS avg_installments,
       avg(CASE WHEN p.payment_installments > 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS multi_share,
       sum(p.payment_value)::DECIMAL(38,2) AS value
FROM order_payments p
JOIN shop_orders o ON p.order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE p.payment_type = 'credit_card' AND p.payment_installments IS NOT NULL
GROUP BY c.customer_state
"""

FREIGHT_RATIO_BY_CATEGORY_SQL = f"""
WITH {PRODUCTS_TRANSLATED_CTE}
SELECT pt.product_category_name_english, count(*) AS items,
       sum(i.price)::DECIMAL(38,2) AS price_total, sum(i.freight_value)::DECIMAL(38,2) AS freight_total,
       CASE WHEN sum(i.price) <> 0 THEN sum(i.freight_value)::DOUBLE / sum(i.price)::DOUBLE END AS freight_ratio,
       avg(pt.product_weight_g)::DOUBLE AS avg_weight_g
FROM order_items i LEFT JOIN pt ON i.product_id = pt.product_id
GROUP BY pt.product_category_name_english
"""

SELLER_REVENUE_RANK_SQL = f"""
WITH {ORDERS_ENRICHED_CTE},
ss AS (SELECT seller_id, min(seller_state) AS seller_state FROM sellers GROUP BY seller_id),
r AS (
    SELECT ss.seller_state, i.seller_id, sum(i.price)::DECIMAL(38,2) AS revenue, count(*) AS items
    FROM order_items i
    JOIN oe d ON i.order_id = d.order_id AND d.order_status = 'delivered'
    LEFT JOIN ss ON i.seller_id = ss.seller_id
    WHERE i.seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT seller_state, seller_id, revenue, items,
       (dense_rank() OVER (PARTITION BY seller_state ORDER BY revenue DESC NULLS LAST))::INTEGER AS rank_in_state,
       CASE WHEN sum(revenue) OVER (PARTITION BY seller_state) <> 0
            THEN revenue::DOUBLE / sum(revenue) OVER (PARTITION BY seller_state) END AS state_share
FROM r
"""

SELLER_SALES_TREND_SQL = f"""
WITH {ORDERS_ENRICHED_CTE},
m AS (
    SELECT i.seller_id, date_trunc('month', d.order_purchase_timestamp)::DATE AS month,
           sum(i.price)::DECIMAL(38,2) AS revenue
    FROM order_items i
    JOIN oe d ON i.order_id = d.order_id AND d.order_status = 'delivered' AND d.order_purchase_timestamp IS NOT NULL
    WHERE i.seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.seller_id, m.month, m.revenue, p1.revenue AS prev_revenue,
       (m.revenue - p1.revenue)::DECIMAL(38,2) AS change,
       (coalesce(m.revenue, 0) + coalesce(p1.revenue, 0) + coalesce(p2.revenue, 0))::DOUBLE / 3 AS avg_3m
FROM m
LEFT JOIN m p1 ON p1.seller_id = m.seller_id AND p1.month = m.month - INTERVAL 1 MONTH
LEFT JOIN m p2 ON p2.seller_id = m.seller_id AND p2.month = m.month - INTERVAL 2 MONTH
"""

BASKET_CATEGORY_PAIRS_SQL = f"""
WITH {PRODUCTS_TRANSLATED_CTE},
b AS (
    SELECT DISTINCT i.order_id, pt.product_category_name_english AS category
    FROM order_items i JOIN pt ON i.product_id = pt.product_id
    WHERE i.order_id IS NOT NULL AND pt.product_category_name_english IS NOT NULL
),
h AS (SELECT category, count(*) AS n FROM b GROUP BY category),
t AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM b),
p AS (
    SELECT x.category AS category_a, y.category AS category_b, count(*) AS orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.category < y.category
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT p.category_a, p.category_b, p.orders, p.orders / t.n AS support, p.orders / ha.n AS confidence_ab,
       (p.orders / t.n) / ((ha.n / t.n) * (hb.n / t.n)) AS lift
FROM p JOIN h ha ON ha.category = p.category_a JOIN h hb ON hb.category = p.category_b, t
"""

CITY_REVENUE_NORMALIZED_SQL = f"""
WITH {ORDERS_ENRICHED_CTE}
SELECT nullif(upper(trim(regexp_replace(customer_state, '\\s+', ' ', 'g'))), '') AS customer_state,
       nullif(strip_accents(lower(trim(regexp_replace(customer_city, '\\s+', ' ', 'g')))), '') AS customer_city,
       sum(payment_value)::DECIMAL(38,2) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_city) AS spellings
FROM oe WHERE order_status = 'delivered' AND payment_value IS NOT NULL
GROUP BY ALL
"""
