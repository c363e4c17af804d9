"""Shared pieces of the DuckDB reference SQL that tests compare queries with.

The reference SQL states what a query returns in plain SQL over the raw tables
(registered as views under their own names), written independently of the Spark
plans.  Each query's full statement is a constant next to the query's code; the
pieces here are the rules several of them share.
"""

from __future__ import annotations

TIME_TEXT_REGEX = r"^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"


def time_sql(column: str) -> str:
    """DuckDB expression parsing a time text column by the library's rule."""
    return (
        f"try_strptime(nullif(regexp_extract({column}, '{TIME_TEXT_REGEX}', 1), ''), "
        f"'%Y-%m-%d %H:%M:%S')"
    )


def half_away_sql(total: str, count: str, places: int = 2) -> str:
    """DuckDB expression: exact ``total / count`` rounded half away from zero."""
    scale = 10**places
    units = f"(({total}) * {scale})::HUGEINT"
    return (
        f"(CASE WHEN ({count}) > 0 THEN sign({units}) * ((2 * abs({units}) + ({count})) // (2 * ({count}))) END)"
        f"::DECIMAL(38,0) / {scale}"
    )


# Silver orders: order rows with an id, times the customer rows of their id.
ORDERS_ENRICHED_CTE = f"""
parsed_orders AS (
    SELECT order_id, customer_id, order_status,
           {time_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
           {time_sql('order_delivered_customer_date')} AS order_delivered_customer_date,
           {time_sql('order_estimated_delivery_date')} AS order_estimated_delivery_date
    FROM shop_orders
    WHERE order_id IS NOT NULL
),
payment_totals AS (
    SELECT order_id,
           round(sum(payment_value), 2)::DECIMAL(38,2) AS payment_value,
           first(payment_type ORDER BY payment_sequential NULLS FIRST, payment_type NULLS FIRST) AS payment_type
    FROM order_payments
    GROUP BY order_id
),
review_means AS (
    SELECT order_id, avg(review_score)::DOUBLE AS review_score
    FROM order_reviews
    GROUP BY order_id
),
oe AS (
    SELECT o.order_id, o.customer_id, o.order_status,
           o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
           date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE)::INTEGER
               AS delivery_delay_days,
           c.customer_state, c.customer_city,
           p.payment_value, p.payment_type, r.review_score
    FROM parsed_orders o
    LEFT JOIN customers c ON o.customer_id = c.customer_id
    LEFT JOIN payment_totals p ON o.order_id = p.order_id
    LEFT JOIN review_means r ON o.order_id = r.order_id
)"""

# Silver products: one row per product id with its English category.
PRODUCTS_TRANSLATED_CTE = """
product_candidates AS (
    SELECT p.product_id, p.product_category_name, t.product_category_name_english, p.product_weight_g,
           row_number() OVER (
               PARTITION BY p.product_id
               ORDER BY t.product_category_name_english NULLS LAST, p.product_category_name NULLS LAST,
                        p.product_weight_g NULLS LAST) AS rn
    FROM products p
    LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
),
pt AS (
    SELECT product_id, product_category_name, product_category_name_english, product_weight_g
    FROM product_candidates WHERE rn = 1
)"""
