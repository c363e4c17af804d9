"""Declared column names and types of the source, Silver and Gold tables.

Every column is nullable and no key is assumed unique: the raw exports carry
NULL ids, repeated rows and repeated keys.  Times stay text in the sources and
Bronze; Silver parses them into ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine raw tables, in the order the readiness check reports them.
SOURCE_TABLES = (
    "shop_orders",
    "customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "geolocation",
    "product_category_name_translation",
)

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_MONEY, _COORD = T.DecimalType(10, 2), T.DecimalType(12, 8)
_TS = T.TimestampNTZType()

# Source columns and declared types.  `lenght` is the exports' own spelling.
SOURCE_COLUMNS = {
    "shop_orders": (
        ("order_id", _S), ("customer_id", _S), ("order_status", _S), ("order_purchase_timestamp", _S),
        ("order_approved_at", _S), ("order_delivered_carrier_date", _S),
        ("order_delivered_customer_date", _S), ("order_estimated_delivery_date", _S),
    ),
    "customers": (
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _S),
        ("customer_city", _S), ("customer_state", _S),
    ),
    "sellers": (("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S), ("seller_state", _S)),
    "products": (
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _I),
        ("product_description_lenght", _I), ("product_photos_qty", _I), ("product_weight_g", _MONEY),
        ("product_length_cm", _MONEY), ("product_height_cm", _MONEY), ("product_width_cm", _MONEY),
    ),
    "product_category_name_translation": (("product_category_name", _S), ("product_category_name_english", _S)),
    "order_items": (
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _S), ("price", _MONEY), ("freight_value", _MONEY),
    ),
    "order_payments": (
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S), ("payment_installments", _I),
        ("payment_value", _MONEY),
    ),
    "order_reviews": (
        ("review_id", _S), ("order_id", _S), ("review_score", _I), ("review_comment_title", _S),
        ("review_comment_message", _S), ("review_creation_date", _S), ("review_answer_timestamp", _S),
    ),
    "geolocation": (
        ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _COORD), ("geolocation_lng", _COORD),
        ("geolocation_city", _S), ("geolocation_state", _S),
    ),
}

# Time text columns of the sources, per table.
TIME_TEXT_COLUMNS = {
    "shop_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}

SILVER_COLUMNS = {
    "orders_enriched": (
        ("order_id", _S), ("customer_id", _S), ("order_status", _S), ("order_purchase_timestamp", _TS),
        ("order_delivered_customer_date", _TS), ("order_estimated_delivery_date", _TS),
        ("delivery_delay_days", _I), ("customer_state", _S), ("customer_city", _S),
        ("payment_value", T.DecimalType(38, 2)), ("payment_type", _S), ("review_score", _D),
    ),
    "products_translated": (
        ("product_id", _S), ("product_category_name", _S), ("product_category_name_english", _S),
        ("product_weight_g", _MONEY),
    ),
}

GOLD_COLUMNS = {
    "revenue_by_state": (
        ("customer_state", _S), ("revenue", T.DecimalType(38, 2)), ("order_count", _L),
        ("avg_order_value", T.DecimalType(38, 2)),
    ),
    "revenue_by_category": (
        ("product_category_name_english", _S), ("revenue", T.DecimalType(38, 2)), ("items_sold", _L),
    ),
    "delivery_delay_by_state": (("customer_state", _S), ("avg_delay_days", _D), ("delivered_orders", _L)),
    "seller_satisfaction": (
        ("seller_id", _S), ("seller_state", _S), ("avg_score", _D), ("review_count", _L), ("order_count", _L),
    ),
}

# Gold tables in publishing order.
GOLD_TABLES = tuple(GOLD_COLUMNS)
SILVER_TABLES = tuple(SILVER_COLUMNS)


def struct_of(columns) -> T.StructType:
    """A StructType with every field nullable from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


def ddl_of(columns) -> str:
    """Spark DDL column list for (name, type) pairs."""
    return ", ".join(f"{n} {t.simpleString()}" for n, t in columns)


def source_schema(table: str) -> T.StructType:
    """Declared schema of a source table."""
    return struct_of(SOURCE_COLUMNS[table])


def table_schema(table: str) -> T.StructType:
    """Declared schema of a source, Silver or Gold table."""
    for group in (SOURCE_COLUMNS, SILVER_COLUMNS, GOLD_COLUMNS):
        if table in group:
            return struct_of(group[table])
    raise KeyError(table)
