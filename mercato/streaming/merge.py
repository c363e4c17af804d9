"""Keyed incremental merge of order batches into the Silver orders table.

Each batch of raw order rows is reduced to its best version per order id and
merged with the keyed state of all earlier batches: the state is a table of one
row per order id holding the current version, its sort key and its version
count.  The merge is a ``unionByName`` + ``groupBy`` (an upsert that can never
duplicate an id), and because "best by key" and "sum of versions" are
associative, the state after the last batch is the same whatever the cut.

State ``k`` is written to ``<out>/state/batch=<k>`` and is complete once its
``_SUCCESS`` marker exists; a rerun resumes after the last complete state.  The
enriched table ``<out>/orders_enriched`` is rebuilt from the state after every
batch: order columns from the current version, customer state and city from the
de-duplicated customers, payment and review figures from their per-order
roll-ups, times and delay parsed as in the Silver table.  Customers and roll-ups are
computed once per run, as only the orders change between batches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.timestamps import day_difference, parse_time_text
from mercato.operators.rollups import payment_rollup, review_rollup
from mercato.plans.customers import best_versions, customers_deduplicated, merge_best_versions, unpack_versions
from mercato.plans.silver import ORDERS_ENRICHED_COLUMNS
from mercato.session import ensure_checkpoint_dir
from mercato.sources.files import path_exists, published_path, replace_published

log = logging.getLogger(__name__)


def order_references(customers: DataFrame, payments: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What orders are enriched with: the place of each customer id, and the payment and
    review figures of each order id."""
    located = customers_deduplicated(customers).select("customer_id", "customer_state", "customer_city")
    paid, rated = payment_rollup(payments).drop("payment_rows"), review_rollup(reviews).drop("review_rows")
    return located, paid.join(rated, on="order_id", how="full")


def enrich_current_orders(current: DataFrame, located: DataFrame, figures: DataFrame) -> DataFrame:
    """The keyed Silver orders table from one current version per order and its
    :func:`order_references`."""
    parsed = current.select(
        "order_id",
        "customer_id",
        "order_status",
        parse_time_text("order_purchase_timestamp").alias("order_purchase_timestamp"),
        parse_time_text("order_delivered_customer_date").alias("order_delivered_customer_date"),
        parse_time_text("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
    ).withColumn(
        "delivery_delay_days", day_difference("order_delivered_customer_date", "order_estimated_delivery_date")
    )
    return (
        parsed.join(located, on="customer_id", how="left")
        .join(figures, on="order_id", how="left")
        .select(*ORDERS_ENRICHED_COLUMNS)
    )


def _state_path(out_dir: str, k: int) -> str:
    return f"{out_dir}/state/batch={k}"


def last_complete_batch(spark: SparkSession, out_dir: str, batches: int) -> int:
    """Index of the last batch whose merged state is completely written, or -1."""
    done = -1
    for k in range(batches):
        if path_exists(spark, f"{_state_path(out_dir, k)}/_SUCCESS"):
            done = k
        else:
            break
    return done


def merge_order_batches(
    batches: Sequence[DataFrame],
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    out_dir: str,
    after_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Merge ``batches`` in order into the keyed state, resuming after the last
    complete batch of an earlier run, and publish the enriched table after each
    batch.  Returns the published table."""
    spark = customers.sparkSession
    start = last_complete_batch(spark, out_dir, len(batches)) + 1
    ensure_checkpoint_dir(spark)
    references = [df.checkpoint(eager=True) for df in order_references(customers, payments, reviews)]

    def publish(k: int) -> None:
        current = unpack_versions(spark.read.parquet(_state_path(out_dir, k)))
        replace_published(enrich_current_orders(current, *references), f"{out_dir}/orders_enriched")

    if start:
        log.info("resuming after batch %d", start - 1)
        # The earlier run may have stopped between writing the state and publishing it.
        publish(start - 1)
    for k in range(start, len(batches)):
        part = best_versions(batches[k])
        state = part if k == 0 else merge_best_versions(spark.read.parquet(_state_path(out_dir, k - 1)), part)
        state.write.mode("overwrite").option("compression", "zstd").parquet(_state_path(out_dir, k))
        publish(k)
        log.info("merged batch %d", k)
        if after_batch:
            after_batch(k)
    return spark.read.parquet(published_path(f"{out_dir}/orders_enriched"))


def rebuilt_orders_enriched(orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """What the merged table equals: the same table built from scratch."""
    return enrich_current_orders(unpack_versions(best_versions(orders)), *order_references(customers, payments, reviews))
