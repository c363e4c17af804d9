"""Data-quality checks and audits of the raw sources and the Silver tables.

Reports are DataFrames.  Checks that gate a run (source readiness, output
validation) compute their small report (one row per table), log it and raise when
a table is missing or empty.  Profiles over whole tables reduce each table with
partial aggregation before anything is shuffled; no report pulls table rows to
the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.text import clean_status, is_blank
from mercato.functions.timestamps import is_strict_time_text, parse_time_text
from mercato.plans.reference_sql import ORDERS_ENRICHED_CTE, PRODUCTS_TRANSLATED_CTE, time_sql
from mercato.plans.silver import orders_enriched, products_translated
from mercato.sources.schemas import SOURCE_TABLES, TIME_TEXT_COLUMNS, source_schema
from mercato.session import ensure_checkpoint_dir, new_run_dir
from mercato.sources.files import try_read_parquet
from mercato.sources.tables import read_source, read_sources, table_path

log = logging.getLogger(__name__)


class CheckFailed(RuntimeError):
    """A gating check found missing or empty tables."""


# -- row-count gates ----------------------------------------------------------


def count_report(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """(table_name, row_count, ok) per table, in the given order, from one job.

    ``None`` stands for a missing table and counts as 0 rows.
    """
    parts = []
    for i, (name, df) in enumerate(tables.items()):
        if df is None:
            parts.append(spark.range(1).select(F.lit(i).alias("_i"), F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("row_count")))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(i).alias("_i"), F.lit(name).alias("table_name"), "row_count"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.select("_i", "table_name", "row_count", (F.col("row_count") > 0).alias("ok"))


def gate(report: DataFrame, what: str) -> DataFrame:
    """Materialise a per-table count report (one row per table), log it and raise
    :class:`CheckFailed` if any table is empty or missing; return the report."""
    rows = sorted(report.collect(), key=lambda r: r["_i"])
    for r in rows:
        log.info("%s: %s has %d rows", what, r["table_name"], r["row_count"])
    spark = report.sparkSession
    out = spark.createDataFrame(
        [(r["table_name"], r["row_count"], r["ok"]) for r in rows], "table_name string, row_count bigint, ok boolean"
    )
    bad = [r["table_name"] for r in rows if not r["ok"]]
    if bad:
        raise CheckFailed(f"{what}: missing or empty: {', '.join(bad)}")
    return out


def source_readiness(spark: SparkSession, source_dir: str, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Count the sources; fail the run on any missing or empty one (after logging
    the whole report)."""
    found = {t: try_read_parquet(spark, table_path(source_dir, t)) for t in tables}
    return gate(count_report(spark, found), "source readiness")


# -- Silver completeness -------------------------------------------------------


def orders_completeness(orders: DataFrame) -> DataFrame:
    """Silver orders, and those without a payment or a review score (warns only)."""
    return orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("payment_value").isNull()).alias("without_payment"),
        F.count_if(F.col("review_score").isNull()).alias("without_score"),
    )


def products_completeness(products: DataFrame) -> DataFrame:
    """Silver products, and those without an English category (warns only)."""
    return products.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("product_category_name_english").isNull()).alias("without_english"),
    )


# -- column profiles ------------------------------------------------------------


def _long_form(table: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, is_text, value) with every value as text."""
    schema = df.schema
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                    F.col(f.name).cast("string").alias("value"),
                )
                for f in schema.fields
            ]
        )
    )
    return df.select(cells.alias("c")).select(F.lit(table).alias("table_name"), "c.*")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, NULLs, blank texts (NULL for non-text
    columns) and distinct non-NULL values (text exactly, numbers by value).

    Tables are stacked in long form and reduced per (column, value) first, so
    the shuffle carries one row per distinct value and partition; a value held
    by most rows is combined on the map side.
    """
    stacked = None
    for name, df in tables.items():
        part = _long_form(name, df)
        stacked = part if stacked is None else stacked.unionByName(part)
    per_value = stacked.groupBy("table_name", "column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("table_name", "column_name", "is_text").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value").isNotNull() & is_blank("value"), F.col("_n")).otherwise(0)).alias("_blanks"),
        F.count("value").alias("distinct_values"),
    )
    # every declared column appears, also for an empty table
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame(
        [(t, f.name, isinstance(f.dataType, T.StringType)) for t, df in tables.items() for f in df.schema.fields],
        "table_name string, column_name string, is_text boolean",
    )
    row_counts = per_column.groupBy("table_name").agg(F.max("rows").alias("_table_rows"))
    return (
        columns.join(per_column.drop("is_text"), on=["table_name", "column_name"], how="left")
        .join(row_counts, on="table_name", how="left")
        .select(
            "table_name",
            "column_name",
            F.coalesce("rows", "_table_rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
            F.when(F.col("is_text"), F.coalesce("_blanks", F.lit(0))).cast("long").alias("blanks"),
            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        )
    )


# Natural keys of the sources; geolocation has none, so its key is the whole row.
NATURAL_KEYS = {
    "shop_orders": ("order_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "product_category_name_translation": ("product_category_name",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "geolocation": tuple(source_schema("geolocation").fieldNames()),
}


def duplicate_key_report(tables: dict[str, DataFrame], keys: dict[str, Sequence[str]] = NATURAL_KEYS) -> DataFrame:
    """Per table and natural key: rows, rows with a NULL key part, keys on two or
    more rows, the rows holding them, and exact duplicate rows (NULLs equal).

    Each table is reduced once to its distinct rows with their counts; the key
    figures are then aggregated from those (a key is part of the row), so every
    table is scanned and shuffled once."""
    parts = []
    for name, key in keys.items():
        df = tables[name]
        any_null = F.lit(False)
        for k in key:
            any_null = any_null | F.col(k).isNull()
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = (
            per_row.groupBy(*key)
            .agg(F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("_dup"))
            .withColumn("_null", any_null)
        )
        repeated = ~F.col("_null") & (F.col("_n") >= 2)
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_key_rows"),
                F.count_if(repeated).cast("long").alias("repeated_keys"),
                F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("long").alias("rows_with_repeated_key"),
                F.coalesce(F.sum("_dup"), F.lit(0)).cast("long").alias("duplicate_rows"),
            ).select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"), "*")
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked


# (child table, child column, parent table, parent column)
RELATIONSHIPS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("products", "product_category_name", "product_category_name_translation", "product_category_name"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def referential_integrity_report(tables: dict[str, DataFrame], relationships=RELATIONSHIPS) -> DataFrame:
    """Per relationship: child rows, NULL references, and references (rows and
    distinct values) that find no parent row.  Text matches exactly.

    The child side is reduced to one row per referenced value before the
    anti-join, so a hot value costs one row in the shuffle."""
    parts = []
    for child, ccol, parent, pcol in relationships:
        refs = tables[child].groupBy(F.col(ccol).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        parents = tables[parent].select(F.col(pcol).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
        known = refs.join(parents.withColumn("_found", F.lit(True)), on="_ref", how="left")
        orphan = F.col("_ref").isNotNull() & F.col("_found").isNull()
        parts.append(
            known.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
                F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
                F.count_if(orphan).cast("long").alias("orphan_keys"),
            ).select(F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relationship"), "*")
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked


def status_spelling_audit(orders: DataFrame) -> DataFrame:
    """Every raw status spelling with its trimmed lower-case form and row count."""
    return (
        orders.groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "order_status",
            clean_status("order_status").alias("normalized"),
            "rows",
            F.coalesce(F.col("order_status") == clean_status("order_status"), F.lit(True)).alias("exact"),
        )
    )


def timestamp_text_audit(tables: dict[str, DataFrame], columns=TIME_TEXT_COLUMNS) -> DataFrame:
    """Per time text column: non-NULL values, values in the exact export format,
    values the parsing rule accepts, and the rest."""
    parts = []
    for table, cols in columns.items():
        df = tables[table]
        aggs = []
        for c in cols:
            aggs += [
                F.count(c).alias(f"{c}__non_null"),
                F.count_if(is_strict_time_text(c)).alias(f"{c}__strict"),
                F.count_if(parse_time_text(c).isNotNull()).alias(f"{c}__parseable"),
            ]
        wide = df.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__non_null").alias("non_null"),
                        F.col(f"{c}__strict").alias("strict"),
                        F.col(f"{c}__parseable").alias("parseable"),
                    )
                    for c in cols
                ]
            )
        )
        parts.append(wide.select(F.lit(table).alias("table_name"), rows.alias("r")).select("table_name", "r.*"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.select(
        "table_name",
        "column_name",
        F.col("non_null").cast("long").alias("non_null"),
        F.col("strict").cast("long").alias("strict"),
        F.col("parseable").cast("long").alias("parseable"),
        (F.col("non_null") - F.col("parseable")).cast("long").alias("unparseable"),
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Per order id: item prices plus freight against payments, classified as
    'no_items', 'no_payment', 'match' (within the tolerance) or 'mismatch'."""
    item_totals = (
        items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).alias("items_total"))
    )
    pay_totals = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.coalesce(F.sum("payment_value"), F.lit(0)).alias("payments_total"))
    )
    joined = item_totals.join(pay_totals, on="order_id", how="full")
    diff = (F.col("payments_total") - F.col("items_total")).cast("decimal(38,2)")
    status = (
        F.when(F.col("items_total").isNull(), F.lit("no_items"))
        .when(F.col("payments_total").isNull(), F.lit("no_payment"))
        .when(F.abs(diff) <= F.lit(tolerance).cast("decimal(38,2)"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "order_id",
        F.col("items_total").cast("decimal(38,2)").alias("items_total"),
        F.col("payments_total").cast("decimal(38,2)").alias("payments_total"),
        diff.alias("difference"),
        status.alias("status"),
    )


ORDER_COLUMNS = tuple(source_schema("shop_orders").fieldNames())


def quarantine_reasons(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order row with the first reason that quarantines it (NULL: clean).

    Reasons, in order: 'null_order_id'; 'conflicting_order_id' (the id has rows
    that differ in some column -- all of them); 'bad_purchase_time' (the purchase
    text is not a time); 'unknown_customer' (no customers row has its id);
    'repeated_row' (an exact copy of a clean row: all but one copy).

    Rows are numbered once (checkpointed), identical rows are grouped to find the
    one copy that stays, and every other figure is a per-key aggregate joined
    back on its key, so a key held by a third of all rows is only ever reduced,
    never gathered.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    stamped = orders.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    distinct_rows = stamped.groupBy(*ORDER_COLUMNS).agg(F.min("_row").alias("_row"))
    variants = distinct_rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_variants")
    )
    known = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().withColumn(
        "_known", F.lit(True)
    )
    kept = distinct_rows.select("_row", F.lit(True).alias("_kept"))
    flagged = (
        stamped.join(variants, on="order_id", how="left")
        .join(known, on="customer_id", how="left")
        .join(kept, on="_row", how="left")
    )
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
        .when(F.col("_variants") > 1, F.lit("conflicting_order_id"))
        .when(parse_time_text("order_purchase_timestamp").isNull(), F.lit("bad_purchase_time"))
        .when(F.col("_known").isNull(), F.lit("unknown_customer"))
        .when(F.col("_kept").isNull(), F.lit("repeated_row"))
    )
    return flagged.select(*ORDER_COLUMNS, reason.alias("reason"))


def orders_quarantine(orders: DataFrame, customers: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean orders and the quarantined orders (with their reason) as two
    tables and return the quarantine.  Together they hold every input row once."""
    flagged = quarantine_reasons(orders, customers).checkpoint(eager=True)
    flagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    flagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return orders.sparkSession.read.parquet(quarantine_path)


# -- queries over a snapshot folder -------------------------------------------


def orders_quarantine_query(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "quarantine")
    t = read_sources(spark, source_dir, "shop_orders", "customers")
    return orders_quarantine(t["shop_orders"], t["customers"], f"{root}/orders_clean", f"{root}/orders_quarantine")


def _all_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, *SOURCE_TABLES)


def source_readiness_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_readiness(spark, source_dir)


def orders_completeness_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers", "order_payments", "order_reviews")
    return orders_completeness(orders_enriched(t["shop_orders"], t["customers"], t["order_payments"], t["order_reviews"]))


def products_completeness_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_completeness(
        products_translated(
            read_source(spark, source_dir, "products"), read_source(spark, source_dir, "product_category_name_translation")
        )
    )


def null_profile_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_profile(_all_sources(spark, source_dir))


def duplicate_key_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_key_report(_all_sources(spark, source_dir))


def referential_integrity_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return referential_integrity_report(_all_sources(spark, source_dir))


def status_spelling_audit_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_spelling_audit(read_source(spark, source_dir, "shop_orders"))


def timestamp_text_audit_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return timestamp_text_audit(read_sources(spark, source_dir, *TIME_TEXT_COLUMNS))


def payment_reconciliation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_reconciliation(read_source(spark, source_dir, "order_items"), read_source(spark, source_dir, "order_payments"))


# -- reference SQL (DuckDB) ----------------------------------------------------

ORDERS_COMPLETENESS_SQL = f"""
WITH {ORDERS_ENRICHED_CTE}
SELECT count(*) AS orders, count(*) FILTER (WHERE payment_value IS NULL) AS without_payment,
       count(*) FILTER (WHERE review_score IS NULL) AS without_score
FROM oe
"""

PRODUCTS_COMPLETENESS_SQL = f"""
WITH {PRODUCTS_TRANSLATED_CTE}
SELECT count(*) AS products, count(*) FILTER (WHERE product_category_name_english IS NULL) AS without_english
FROM pt
"""

SOURCE_READINESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) > 0 AS ok FROM {t}" for t in SOURCE_TABLES
)

STATUS_SPELLING_AUDIT_SQL = """
SELECT order_status, lower(trim(order_status, E' \\t\\n\\r\\x0b\\x0c')) AS normalized, count(*) AS rows,
       coalesce(order_status = lower(trim(order_status, E' \\t\\n\\r\\x0b\\x0c')), true) AS exact
FROM shop_orders GROUP BY order_status
"""


def _ts_audit_sql(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS non_null,
       count(*) FILTER (WHERE regexp_full_match({column}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                        AND try_strptime({column}, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS strict,
       count({time_sql(column)}) AS parseable,
       count({column}) - count({time_sql(column)}) AS unparseable
FROM {table}"""


TIMESTAMP_TEXT_AUDIT_SQL = " UNION ALL ".join(
    _ts_audit_sql(t, c) for t, cols in TIME_TEXT_COLUMNS.items() for c in cols
)

PAYMENT_RECONCILIATION_SQL = """
WITH i AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS items_total
    FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
), p AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS payments_total
    FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT coalesce(i.order_id, p.order_id) AS order_id,
       i.items_total::DECIMAL(38,2) AS items_total, p.payments_total::DECIMAL(38,2) AS payments_total,
       (p.payments_total - i.items_total)::DECIMAL(38,2) AS difference,
       CASE WHEN i.items_total IS NULL THEN 'no_items'
            WHEN p.payments_total IS NULL THEN 'no_payment'
            WHEN abs(p.payments_total - i.items_total) <= 0.01 THEN 'match'
            ELSE 'mismatch' END AS status
FROM i FULL OUTER JOIN p ON i.order_id = p.order_id
"""

REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}.{cc}->{p}.{pc}' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE c.{cc} IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT c.{cc}) FILTER (WHERE c.{cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_keys
FROM {c} c"""
    for c, cc, p, pc in RELATIONSHIPS
)


def _dup_sql(table: str, key: Sequence[str]) -> str:
    k = ", ".join(key)
    null_cond = " OR ".join(f"{c} IS NULL" for c in key)
    return f"""
SELECT '{table}' AS table_name, '{",".join(key)}' AS key_columns,
       (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM {table} WHERE {null_cond}) AS null_key_rows,
       (SELECT count(*) FROM (SELECT {k} FROM {table} WHERE NOT ({null_cond}) GROUP BY {k} HAVING count(*) >= 2)) AS repeated_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE NOT ({null_cond}) GROUP BY {k} HAVING count(*) >= 2))
           AS rows_with_repeated_key,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows"""


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(_dup_sql(t, k) for t, k in NATURAL_KEYS.items())


def _profile_sql(table: str) -> str:
    fields = source_schema(table).fields
    parts = []
    for f in fields:
        text = isinstance(f.dataType, T.StringType)
        blanks = (
            f"count(*) FILTER (WHERE regexp_full_match({f.name}, '\\s*'))" if text else "NULL::BIGINT"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
            f"count(*) - count({f.name}) AS nulls, {blanks} AS blanks, count(DISTINCT {f.name}) AS distinct_values "
            f"FROM {table}"
        )
    return " UNION ALL ".join(parts)


NULL_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t) for t in SOURCE_TABLES)


ORDERS_QUARANTINE_SQL = f"""
WITH s AS (SELECT *, row_number() OVER () AS rid FROM shop_orders),
v AS (SELECT order_id, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_id IS NOT NULL GROUP BY order_id),
k AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
r AS (SELECT s.*, row_number() OVER (PARTITION BY {', '.join(ORDER_COLUMNS)} ORDER BY rid) AS copy FROM s),
q AS (
    SELECT {', '.join('r.' + c for c in ORDER_COLUMNS)},
           CASE WHEN r.order_id IS NULL THEN 'null_order_id'
                WHEN v.n > 1 THEN 'conflicting_order_id'
                WHEN {time_sql('r.order_purchase_timestamp')} IS NULL THEN 'bad_purchase_time'
                WHEN k.customer_id IS NULL THEN 'unknown_customer'
                WHEN r.copy > 1 THEN 'repeated_row' END AS reason
    FROM r LEFT JOIN v ON r.order_id = v.order_id LEFT JOIN k ON r.customer_id = k.customer_id
)
SELECT * FROM q WHERE reason IS NOT NULL
"""
