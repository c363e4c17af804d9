"""Customer analytics: cleaned customers, current order versions, repeat
purchases, RFM segments, cohorts, distinct buyers and linked orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.text import clean_city, clean_state, clean_status
from mercato.functions.timestamps import month_start, parse_time_text
from mercato.operators.graph import connected_components
from mercato.operators.ranking import ntile
from mercato.operators.rollups import asc_nulls_last, first_by, payment_rollup
from mercato.plans.reference_sql import time_sql
from mercato.session import ensure_checkpoint_dir
from mercato.sources.schemas import SOURCE_COLUMNS, TIME_TEXT_COLUMNS
from mercato.sources.tables import read_sources

ORDER_COLUMNS = tuple(n for n, _ in SOURCE_COLUMNS["shop_orders"])
_EPOCH = dt.datetime(1970, 1, 1)


def customers_deduplicated(customers: DataFrame) -> DataFrame:
    """One row per customer id with cleaned state and city: the first of its rows
    by cleaned state, cleaned city, zip prefix and person (NULLs last), plus the
    number of rows the id had."""
    cleaned = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        clean_city("customer_city").alias("customer_city"),
        clean_state("customer_state").alias("customer_state"),
    )
    order = (
        asc_nulls_last("customer_state")
        + asc_nulls_last("customer_city")
        + asc_nulls_last("customer_zip_code_prefix")
        + asc_nulls_last("customer_unique_id")
    )
    return first_by(
        cleaned,
        ["customer_id"],
        order,
        ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
        count_as="rows",
    )


def _seconds(ts: F.Column) -> F.Column:
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def order_version_key() -> F.Column:
    """Sort key of an order row version; the greatest key is the current version:
    most parseable times, latest delivery, greatest normalised status, then the
    greatest raw values column by column, NULL always losing."""
    times = [parse_time_text(c) for c in TIME_TEXT_COLUMNS["shop_orders"]]
    known = sum((t.isNotNull().cast("int") for t in times), F.lit(0))
    delivered = parse_time_text("order_delivered_customer_date")
    status = clean_status("order_status")
    key = [known, delivered.isNotNull(), _seconds(delivered), status.isNotNull(), status]
    for c in ORDER_COLUMNS:
        key += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*key)


def best_versions(orders: DataFrame) -> DataFrame:
    """Per order id: (order_id, _key, versions).  The key of the current version holds all
    its columns.

    The reduction is associative -- the best of several partial results is
    their best by ``_key``, versions add up -- so batches can be merged in any
    cut (see :func:`merge_best_versions`)."""
    return (
        orders.where(F.col("order_id").isNotNull())
        .select("order_id", order_version_key().alias("_key"))
        .groupBy("order_id")
        .agg(F.max("_key").alias("_key"), F.count(F.lit(1)).alias("versions"))
    )


def merge_best_versions(*parts: DataFrame) -> DataFrame:
    """Combine partial :func:`best_versions` results into one."""
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("order_id").agg(
        F.max("_key").alias("_key"), F.sum("versions").cast("long").alias("versions")
    )


def orders_current_version(orders: DataFrame) -> DataFrame:
    """One row per order id: its current version (see :func:`order_version_key`)
    with the columns unchanged, plus the number of versions the id had."""
    return unpack_versions(best_versions(orders))


def unpack_versions(best: DataFrame) -> DataFrame:
    return best.select(*[F.col(f"_key.{c}").alias(c) for c in ORDER_COLUMNS], "versions")


def person_orders(orders: DataFrame, customers: DataFrame, status: str | None = None) -> DataFrame:
    """(customer_unique_id, order_id, purchase time) for order rows with an id
    (and exactly ``status``) reached through customer rows naming a person."""
    keep = F.col("order_id").isNotNull()
    if status is not None:
        keep = keep & (F.col("order_status") == status)
    o = orders.where(keep).select("order_id", "customer_id", parse_time_text("order_purchase_timestamp").alias("purchase"))
    c = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    return o.join(c, on="customer_id", how="inner").select("customer_unique_id", "order_id", "purchase")


def customer_repeat_purchase(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, status: str | None = None
) -> DataFrame:
    """Per person: distinct orders, first and last purchase, money paid (sum of
    the rounded payment totals of its distinct orders) and whether it bought
    more than once."""
    rows = person_orders(orders, customers, status)
    per_person = rows.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("purchase").alias("first_purchase"),
        F.max("purchase").alias("last_purchase"),
    )
    totals = payment_rollup(payments).select("order_id", "payment_value")
    paid = (
        rows.select("customer_unique_id", "order_id")
        .distinct()
        .join(totals, on="order_id", how="inner")
        .groupBy("customer_unique_id")
        .agg(F.sum("payment_value").cast("decimal(38,2)").alias("paid"))
    )
    return per_person.join(paid, on="customer_unique_id", how="left").select(
        "customer_unique_id", "orders", "first_purchase", "last_purchase", "paid", (F.col("orders") > 1).alias("repeat")
    )


def rfm_segments(orders: DataFrame, customers: DataFrame, payments: DataFrame, status: str = "delivered") -> DataFrame:
    """Recency, frequency and monetary quintile scores per person over delivered
    orders; 5 is best.  Recency is counted in days to the latest purchase in the
    data.  Quintiles split people in measure order (ties by person) into groups
    whose sizes differ by at most one, larger groups first."""
    ensure_checkpoint_dir(orders.sparkSession)
    # computed once: the reference time and three orderings all read it
    base = customer_repeat_purchase(orders, customers, payments, status).checkpoint(eager=True)
    latest = base.agg(F.max("last_purchase")).first()[0]
    measured = base.select(
        "customer_unique_id",
        F.datediff(F.lit(latest).cast("timestamp_ntz").cast("date"), F.col("last_purchase").cast("date")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.coalesce("paid", F.lit(0).cast("decimal(38,2)")).alias("monetary"),
    )
    person = F.col("customer_unique_id").asc()
    scored = ntile(measured, [F.col("recency_days").desc_nulls_first(), person], 5, "r_score")
    scored = ntile(scored, [F.col("frequency").asc(), person], 5, "f_score")
    scored = ntile(scored, [F.col("monetary").asc(), person], 5, "m_score")
    return scored.withColumn("rfm", F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score"))


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly cohorts by first purchase and the share of each cohort buying
    again in every later calendar month."""
    months = (
        person_orders(orders, customers)
        .where(F.col("purchase").isNotNull())
        .select("customer_unique_id", month_start("purchase").alias("month"))
        .distinct()
    )
    first = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))

    def index(c):
        return F.year(c) * 12 + F.month(c)

    active = (
        months.join(first, on="customer_unique_id")
        .groupBy("cohort_month", (index("month") - index("cohort_month")).cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, on="cohort_month").select(
        "cohort_month", "months_since", "active", "cohort_size", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


def approx_distinct_buyers_by_state(orders: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per raw customer state (HyperLogLog++, relative
    standard deviation ``rsd``) over customer rows whose id has orders, with the
    exact row count."""
    buyers = customers.where(F.col("customer_unique_id").isNotNull()).join(
        orders.select("customer_id"), on="customer_id", how="left_semi"
    )
    return buyers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("buyers_estimate"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def order_components(orders: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders linked through the same person or a shared review id, transitively:
    each order with its component (smallest order id) and the component's size."""
    nodes = orders.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("node"))
    by_person = person_orders(orders, customers).select(
        F.col("order_id").alias("node"), F.concat(F.lit("person:"), "customer_unique_id").alias("link")
    )
    by_review = reviews.where(F.col("review_id").isNotNull() & F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("node"), F.concat(F.lit("review:"), "review_id").alias("link")
    )
    comp = connected_components(nodes, by_person.unionByName(by_review))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, on="component").select(
        F.col("node").alias("order_id"), F.col("component").alias("component_id"), "component_size"
    )


# -- queries over a snapshot folder -------------------------------------------


def customers_deduplicated_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers_deduplicated(read_sources(spark, source_dir, "customers")["customers"])


def orders_current_version_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_current_version(read_sources(spark, source_dir, "shop_orders")["shop_orders"])


def customer_repeat_purchase_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers", "order_payments")
    return customer_repeat_purchase(t["shop_orders"], t["customers"], t["order_payments"])


def rfm_segments_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers", "order_payments")
    return rfm_segments(t["shop_orders"], t["customers"], t["order_payments"])


def cohort_retention_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers")
    return cohort_retention(t["shop_orders"], t["customers"])


def approx_distinct_buyers_by_state_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers")
    return approx_distinct_buyers_by_state(t["shop_orders"], t["customers"])


def order_components_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "shop_orders", "customers", "order_reviews")
    return order_components(t["shop_orders"], t["customers"], t["order_reviews"])


# -- reference SQL (DuckDB) ----------------------------------------------------

_CLEAN_CITY_SQL = "nullif(strip_accents(lower(trim(regexp_replace(customer_city, '\\s+', ' ', 'g')))), '')"
_CLEAN_STATE_SQL = "nullif(upper(trim(regexp_replace(customer_state, '\\s+', ' ', 'g'))), '')"

CUSTOMERS_DEDUPLICATED_SQL = f"""
WITH c AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
           {_CLEAN_CITY_SQL} AS customer_city, {_CLEAN_STATE_SQL} AS customer_state
    FROM customers WHERE customer_id IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_state NULLS LAST,
               customer_city NULLS LAST, customer_zip_code_prefix NULLS LAST, customer_unique_id NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY customer_id) AS rows
    FROM c
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, rows FROM r WHERE rn = 1
"""

_PERSON_ROWS_SQL = f"""
person_rows AS (
    SELECT c.customer_unique_id, o.order_id, o.order_status, {time_sql('o.order_purchase_timestamp')} AS purchase
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_id IS NOT NULL AND c.customer_unique_id IS NOT NULL
)"""

CUSTOMER_REPEAT_PURCHASE_SQL = f"""
WITH {_PERSON_ROWS_SQL},
totals AS (SELECT order_id, round(sum(payment_value), 2) AS v FROM order_payments GROUP BY order_id),
paid AS (
    SELECT p.customer_unique_id, sum(t.v)::DECIMAL(38,2) AS paid
    FROM (SELECT DISTINCT customer_unique_id, order_id FROM person_rows) p JOIN totals t ON p.order_id = t.order_id
    GROUP BY ALL
)
SELECT r.customer_unique_id, count(DISTINCT r.order_id) AS orders, min(r.purchase) AS first_purchase,
       max(r.purchase) AS last_purchase, any_value(paid.paid) AS paid, count(DISTINCT r.order_id) > 1 AS repeat
FROM person_rows r LEFT JOIN paid ON r.customer_unique_id = paid.customer_unique_id
GROUP BY r.customer_unique_id
"""

COHORT_RETENTION_SQL = f"""
WITH {_PERSON_ROWS_SQL},
m AS (SELECT DISTINCT customer_unique_id, date_trunc('month', purchase)::DATE AS month FROM person_rows WHERE purchase IS NOT NULL),
f AS (SELECT customer_unique_id, min(month) AS cohort_month FROM m GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY ALL),
a AS (
    SELECT f.cohort_month, ((year(m.month) * 12 + month(m.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)))::INTEGER
               AS months_since, count(*) AS active
    FROM m JOIN f USING (customer_unique_id) GROUP BY ALL
)
SELECT a.cohort_month, a.months_since, a.active, s.cohort_size, a.active / s.cohort_size AS retention
FROM a JOIN s USING (cohort_month)
"""

RFM_SEGMENTS_SQL = f"""
WITH {_PERSON_ROWS_SQL},
d AS (SELECT * FROM person_rows WHERE order_status = 'delivered'),
totals AS (SELECT order_id, round(sum(payment_value), 2) AS v FROM order_payments GROUP BY order_id),
paid AS (
    SELECT p.customer_unique_id, sum(t.v) AS paid
    FROM (SELECT DISTINCT customer_unique_id, order_id FROM d) p JOIN totals t ON p.order_id = t.order_id GROUP BY ALL
),
b AS (
    SELECT d.customer_unique_id, count(DISTINCT d.order_id) AS frequency, max(d.purchase) AS last_purchase,
           coalesce(any_value(paid.paid), 0)::DECIMAL(38,2) AS monetary
    FROM d LEFT JOIN paid ON d.customer_unique_id = paid.customer_unique_id GROUP BY d.customer_unique_id
),
m AS (
    SELECT customer_unique_id,
           date_diff('day', last_purchase::DATE, (SELECT max(purchase) FROM d)::DATE)::INTEGER AS recency_days,
           frequency, monetary
    FROM b
),
s AS (
    SELECT *, (ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_unique_id))::INTEGER AS r_score,
              (ntile(5) OVER (ORDER BY frequency, customer_unique_id))::INTEGER AS f_score,
              (ntile(5) OVER (ORDER BY monetary, customer_unique_id))::INTEGER AS m_score
    FROM m
)
SELECT *, r_score * 100 + f_score * 10 + m_score AS rfm FROM s
"""

ORDERS_CURRENT_VERSION_SQL = f"""
WITH r AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY ({' + '.join(f"({time_sql(c)} IS NOT NULL)::INT" for c in TIME_TEXT_COLUMNS["shop_orders"])}) DESC,
                 {time_sql('order_delivered_customer_date')} DESC NULLS LAST,
                 lower(trim(order_status, E' \\t\\n\\r\\x0b\\x0c')) DESC NULLS LAST,
                 {', '.join(f"{c} DESC NULLS LAST" for c in ORDER_COLUMNS)}) AS rn,
           count(*) OVER (PARTITION BY order_id) AS versions
    FROM shop_orders WHERE order_id IS NOT NULL
)
SELECT {', '.join(ORDER_COLUMNS)}, versions FROM r WHERE rn = 1
"""
