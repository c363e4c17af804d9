"""Review streams: one current review per order, and seller satisfaction kept
current as reviews arrive.

Both reduce each micro-batch to per-order partial aggregates whose merge is
associative (a maximum by a total-order key; sums and counts), so the published
tables do not depend on how the stream was cut into batches or on arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.timestamps import parse_time_text, seconds_between
from mercato.plans.gold import seller_satisfaction
from mercato.plans.silver import orders_enriched
from mercato.session import ensure_checkpoint_dir
from mercato.sources.schemas import SOURCE_COLUMNS, source_schema
from mercato.streaming.incremental import file_stream, read_published, run_incremental

REVIEW_COLUMNS = tuple(n for n, _ in SOURCE_COLUMNS["order_reviews"])
_EPOCH = dt.datetime(1970, 1, 1)


def review_version_key() -> F.Column:
    """The current review of an order has the greatest key: latest parsed answer,
    then latest parsed creation, then greatest review id, score, title, message and
    raw times; NULL always loses.  The key holds all columns of the review but its order id."""

    def secs(c: str) -> F.Column:
        return seconds_between(F.lit(_EPOCH).cast("timestamp_ntz"), parse_time_text(c))

    parts = [secs("review_answer_timestamp"), secs("review_creation_date")] + [
        F.col(c)
        for c in (
            "review_id",
            "review_score",
            "review_comment_title",
            "review_comment_message",
            "review_answer_timestamp",
            "review_creation_date",
        )
    ]
    key = []
    for p in parts:
        key += [p.isNotNull(), p]
    return F.struct(*key)


def latest_review_contribution(reviews: DataFrame) -> DataFrame:
    """Per order id (NULL skipped): the key of the best review of these rows, and the
    rows seen."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .select("order_id", review_version_key().alias("_key"))
        .groupBy("order_id")
        .agg(F.max("_key").alias("_key"), F.count(F.lit(1)).alias("reviews"))
    )


def combine_latest_reviews(contributions: DataFrame) -> DataFrame:
    """Merge contributions into one row per order id (the best review's key, rows)."""
    return contributions.groupBy("order_id").agg(
        F.max("_key").alias("_key"), F.sum("reviews").cast("long").alias("reviews")
    )


def unpack_latest_reviews(per_order: DataFrame) -> DataFrame:
    """The columns of each order's best review, from one contribution per order id."""
    stored = [F.col(f"_key.{c}").alias(c) for c in REVIEW_COLUMNS if c != "order_id"]
    return per_order.select("order_id", *stored, "reviews")


def latest_review_per_order(reviews: DataFrame) -> DataFrame:
    """The batch result over a whole review table."""
    return unpack_latest_reviews(latest_review_contribution(reviews))


def stream_latest_reviews(spark: SparkSession, reviews_folder: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Upsert streamed reviews into the one-review-per-order table; resumes from
    ``checkpoint_dir``."""
    stream = file_stream(spark, reviews_folder, source_schema("order_reviews"))
    run_incremental(
        stream,
        latest_review_contribution,
        combine_latest_reviews,
        unpack_latest_reviews,
        out_dir,
        checkpoint_dir,
        "latest_reviews",
    )
    return read_published(spark, out_dir)


def score_contribution(reviews: DataFrame) -> DataFrame:
    """Per order id: sum and count of the non-NULL scores of these review rows."""
    return reviews.groupBy("order_id").agg(
        F.sum("review_score").cast("long").alias("score_sum"), F.count("review_score").alias("score_rows")
    )


def combine_scores(contributions: DataFrame) -> DataFrame:
    """Merge score contributions into one row per order id."""
    return contributions.groupBy("order_id").agg(
        F.sum("score_sum").cast("long").alias("score_sum"), F.sum("score_rows").cast("long").alias("score_rows")
    )


def seller_satisfaction_from_scores(
    scores: DataFrame, silver: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Seller satisfaction with the mean score of each order of ``silver`` taken from one
    (order, score sum, score rows) row per order."""
    scored = scores.where(F.col("score_rows") > 0)
    means = scored.select("order_id", (F.col("score_sum") / F.col("score_rows")).alias("review_score"))
    return seller_satisfaction(silver.join(means, on="order_id", how="left"), items, sellers)


def stream_seller_satisfaction(
    reviews_folder: str,
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Keep seller satisfaction current while reviews stream in; the other tables
    are complete beforehand, so what they contribute is computed once per run."""
    spark = orders.sparkSession
    ensure_checkpoint_dir(spark)
    silver = orders_enriched(orders, customers, None, None).select("order_id")
    sold = items.select("order_id", "seller_id")
    fixed = [df.checkpoint(eager=True) for df in (silver, sold, sellers)]
    stream = file_stream(spark, reviews_folder, source_schema("order_reviews"))
    run_incremental(
        stream,
        score_contribution,
        combine_scores,
        lambda c: seller_satisfaction_from_scores(c, *fixed),
        out_dir,
        checkpoint_dir,
        "seller_satisfaction_stream",
    )
    return read_published(spark, out_dir)
