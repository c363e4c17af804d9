"""Order streams: revenue by state and daily order counts kept current while
order rows arrive as files, late rows included.

Reference tables (customers, payments) are complete beforehand; they are reduced
once per run (payments to one row per order, customers to their rows per id),
checkpointed, and joined to every micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.numbers import mean_half_away
from mercato.functions.timestamps import parse_time_text, seconds_between
from mercato.plans.silver import orders_enriched
from mercato.session import ensure_checkpoint_dir
from mercato.sources.files import replace_published
from mercato.sources.schemas import source_schema
from mercato.streaming.incremental import file_stream, read_published, run_incremental

DELIVERED = "delivered"
_EPOCH = dt.datetime(1970, 1, 1)


def _fixed(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def revenue_contribution(batch: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per (customer_state, order_id) of a batch of order rows: payment sum and
    rows over delivered, paid Silver order rows."""
    enriched = orders_enriched(batch, customers, payments, None)
    paid = enriched.where((F.col("order_status") == DELIVERED) & F.col("payment_value").isNotNull())
    return paid.groupBy("customer_state", "order_id").agg(
        F.sum("payment_value").alias("revenue"), F.count(F.lit(1)).alias("rows")
    )


def combine_revenue(contributions: DataFrame) -> DataFrame:
    """Merge revenue contributions into one row per (customer_state, order_id)."""
    return contributions.groupBy("customer_state", "order_id").agg(
        F.sum("revenue").alias("revenue"), F.sum("rows").alias("rows")
    )


def revenue_by_state_from_orders(per_order: DataFrame) -> DataFrame:
    """Revenue by state from one contribution per (customer_state, order_id): revenue,
    distinct orders and the exact half-away-rounded mean payment per row."""
    per_state = per_order.groupBy("customer_state").agg(
        F.sum("revenue").alias("_total"), F.count(F.lit(1)).alias("order_count"), F.sum("rows").alias("_rows")
    )
    return per_state.select(
        "customer_state",
        F.round("_total", 2).cast("decimal(38,2)").alias("revenue"),
        "order_count",
        mean_half_away("_total", "_rows", 2).alias("avg_order_value"),
    )


def stream_revenue_by_state(
    orders_folder: str, customers: DataFrame, payments: DataFrame, out_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Process every order file in ``orders_folder`` not yet processed under
    ``checkpoint_dir`` and return the published revenue by state."""
    spark = customers.sparkSession
    cust = _fixed(customers.select("customer_id", "customer_state", "customer_city"))
    pays = _fixed(payments.select("order_id", "payment_sequential", "payment_type", "payment_value"))
    stream = file_stream(spark, orders_folder, source_schema("shop_orders"))
    run_incremental(
        stream,
        lambda b: revenue_contribution(b, cust, pays),
        combine_revenue,
        revenue_by_state_from_orders,
        out_dir,
        checkpoint_dir,
        "orders_revenue_by_state",
    )
    return read_published(spark, out_dir)


def daily_contribution(batch: DataFrame) -> DataFrame:
    """Per (purchase_date, order_id) of a batch: rows and whether one of them is
    exactly 'delivered'."""
    dated = batch.where(F.col("order_id").isNotNull()).select(
        parse_time_text("order_purchase_timestamp").cast("date").alias("purchase_date"),
        "order_id",
        (F.col("order_status") == DELIVERED).alias("_delivered"),
    )
    return (
        dated.where(F.col("purchase_date").isNotNull())
        .groupBy("purchase_date", "order_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(F.coalesce("_delivered", F.lit(False))).alias("delivered"))
    )


def combine_daily(contributions: DataFrame) -> DataFrame:
    """Merge daily contributions into one row per (purchase_date, order_id)."""
    return contributions.groupBy("purchase_date", "order_id").agg(
        F.sum("rows").alias("rows"), F.max("delivered").alias("delivered")
    )


def daily_counts_from_orders(per_order: DataFrame) -> DataFrame:
    """Daily counts from one contribution per (purchase_date, order_id)."""
    return per_order.groupBy("purchase_date").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if("delivered").alias("delivered"),
    )


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """The batch result over a whole order table (what the stream converges to)."""
    return daily_counts_from_orders(daily_contribution(orders))


def stream_daily_counts(spark, orders_folder: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Daily rows, orders and delivered orders by purchase date, late rows for
    any earlier date included; resumes from ``checkpoint_dir``."""
    stream = file_stream(spark, orders_folder, source_schema("shop_orders"))
    run_incremental(
        stream, daily_contribution, combine_daily, daily_counts_from_orders, out_dir, checkpoint_dir, "orders_daily_counts"
    )
    return read_published(spark, out_dir)


def stream_daily_with_watermark(
    spark, orders_folder: str, out_dir: str, checkpoint_dir: str, delay: str = "7 days"
) -> DataFrame:
    """Daily order rows and (approximately) distinct orders by purchase date, where
    a row whose purchase time is older than the latest seen purchase time minus
    ``delay`` is dropped as too late.

    Spark's stateful window aggregation keeps one small state per open day and
    evicts days once the watermark passes them.  Each micro-batch emits the days
    it changed with their running totals; the published table keeps, per day,
    the totals of the latest batch that changed it.
    """
    stream = file_stream(spark, orders_folder, source_schema("shop_orders"))
    # Event time must be an instant: the wall-clock purchase time is read as UTC
    # (epoch seconds counted without any zone), and days are turned back into
    # dates the same way, so the session time zone never shifts a day.
    wall = parse_time_text("order_purchase_timestamp")
    timed = stream.where(F.col("order_id").isNotNull()).select(
        F.timestamp_seconds(seconds_between(F.lit(_EPOCH).cast("timestamp_ntz"), wall)).alias("purchase_ts"), "order_id"
    ).where(F.col("purchase_ts").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int"))
    daily = (
        timed.withWatermark("purchase_ts", delay)
        .groupBy(F.window("purchase_ts", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("order_id", 0.01).alias("orders"))
        .select(day.alias("purchase_date"), "rows", "orders")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch_id={batch_id}")
        updates = batch.sparkSession.read.parquet(f"{out_dir}/updates")
        latest = updates.groupBy("purchase_date").agg(
            F.max_by(F.struct("rows", "orders"), "batch_id").alias("_t")
        )
        replace_published(latest.select("purchase_date", "_t.rows", "_t.orders"), f"{out_dir}/published")

    query = (
        daily.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_published(spark, out_dir)
