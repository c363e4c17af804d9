"""What was known about a seller when an order was placed.

Comparing an order with its seller's mean score of today would look ahead: most of that
score was not known yet.  Here each order gets the mean of the reviews answered before it.

A seller may hold a large share of all orders, so no seller's history is sorted in one
task.  Purchases and answers are grouped by seller and hour.  A running total over a
seller's hours (at most one row for each hour of the calendar) covers the hours before the
purchase, and a running total within the hour covers the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.timestamps import parse_time_text
from mercato.plans.customers import ORDERS_CURRENT_VERSION_SQL, orders_current_version
from mercato.plans.reference_sql import time_sql
from mercato.session import ensure_checkpoint_dir
from mercato.sources.tables import read_sources


def seller_reviews(sold: DataFrame, reviews: DataFrame) -> DataFrame:
    """(seller_id, at, score): each scored and answered review once for every seller of its
    order.  Exact copies of a review row count once; ``sold`` holds distinct pairs of
    order_id and seller_id."""
    different = reviews.where(F.col("review_score").isNotNull()).select(
        "review_id",
        "order_id",
        "review_score",
        "review_creation_date",
        "review_answer_timestamp",
        F.md5("review_comment_title"),  # digests tell copies apart without moving long texts
        F.md5("review_comment_message"),
    )
    answered = different.distinct().select(
        "order_id", parse_time_text("review_answer_timestamp").alias("at"), F.col("review_score").cast("long").alias("score")
    )
    return answered.where("at is not null").join(sold, "order_id").select("seller_id", "at", "score")


def seller_score_at_purchase(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per order with a purchase time and seller of its items: ``prior_reviews``
    answered strictly before the purchase and their mean ``prior_score`` (NULL if none)."""
    ensure_checkpoint_dir(orders.sparkSession)
    sold = items.where("order_id is not null and seller_id is not null").select("order_id", "seller_id").distinct()
    bought = orders_current_version(orders).select("order_id", parse_time_text("order_purchase_timestamp").alias("at"))
    purchases = sold.join(bought.where("at is not null"), "order_id").select("seller_id", "at", F.lit(None).cast("long").alias("score"), "order_id")
    answers = seller_reviews(sold, reviews).withColumn("order_id", F.lit(None).cast("string"))
    events = purchases.unionByName(answers).withColumn("hour", F.date_trunc("hour", "at")).checkpoint(eager=True)

    earlier_hours = Window.partitionBy("seller_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("seller_id", "hour").agg(F.count("score").alias("n"), F.sum("score").alias("total")).select(
        "seller_id", "hour", F.sum("n").over(earlier_hours).alias("hours_n"), F.sum("total").over(earlier_hours).alias("hours_total")
    )
    # Purchases sort before answers of the same second, which are not known yet.
    so_far = Window.partitionBy("seller_id", "hour").orderBy("at", F.col("score").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = events.select(
        "*", F.count("score").over(so_far).alias("n"), F.sum("score").over(so_far).alias("total")
    ).where("order_id is not null")
    count = F.coalesce("hours_n", F.lit(0)) + F.col("n")
    total = F.coalesce("hours_total", F.lit(0)) + F.coalesce("total", F.lit(0))
    return within.join(hours, ["seller_id", "hour"]).select(
        "order_id",
        "seller_id",
        F.col("at").alias("purchased_at"),
        count.alias("prior_reviews"),
        F.when(count > 0, total / count).alias("prior_score"),
    )


def seller_score_at_purchase_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return seller_score_at_purchase(*read_sources(spark, source_dir, "shop_orders", "order_items", "order_reviews").values())


# -- reference SQL (DuckDB) ----------------------------------------------------

SELLER_SCORE_AT_PURCHASE_SQL = f"""
WITH current_orders AS ({ORDERS_CURRENT_VERSION_SQL}),
sold AS (SELECT DISTINCT order_id, seller_id FROM order_items WHERE order_id IS NOT NULL AND seller_id IS NOT NULL),
bought AS (
    SELECT s.order_id, s.seller_id, {time_sql('o.order_purchase_timestamp')} AS purchased_at
    FROM sold s JOIN current_orders o ON s.order_id = o.order_id
),
answered AS (
    SELECT s.seller_id, r.review_score, {time_sql('r.review_answer_timestamp')} AS answered_at
    FROM (SELECT DISTINCT * FROM order_reviews) r JOIN sold s ON r.order_id = s.order_id
)
SELECT b.order_id, b.seller_id, b.purchased_at, count(a.review_score) AS prior_reviews, avg(a.review_score) AS prior_score
FROM bought b LEFT JOIN answered a ON a.seller_id = b.seller_id AND a.answered_at < b.purchased_at
WHERE b.purchased_at IS NOT NULL
GROUP BY ALL
"""
