"""Delivery promises: days within which a new order should arrive, learned from past
deliveries.

The estimate stored with each order is so cautious that most orders arrive weeks before
it.  A promise is closer, and still kept for a chosen share of orders:

1. Half of the past deliveries teach a regression tree which orders take equally long,
   from what is known at purchase: the stored estimate, where customer and sellers are,
   and the number of items.
2. The other half says how long the orders of each of the tree's groups really took.  The
   promise is the number of days within which the chosen share of them had arrived.

Orders bought shortly before the cut-off day teach nothing, because only their fast
deliveries are known by then.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.text import clean_state
from mercato.functions.timestamps import parse_time_text
from mercato.plans.customers import customers_deduplicated, orders_current_version
from mercato.session import ensure_checkpoint_dir
from mercato.sources.tables import read_sources

log = logging.getLogger(__name__)

#: First day of the orders that get a promise; deliveries of earlier days are learned from.
CUT_OFF = dt.date(2018, 7, 1)

#: Days after which nearly all orders have arrived.
SETTLED_DAYS = 60

#: Promise where there is neither a past delivery nor a stored estimate.
UNKNOWN_DAYS = 30

_FEATURES = ("estimated_days", "customer_days", "seller_days", "items")


def _date(column: str):
    return parse_time_text(column).cast("date")


def order_facts(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per current order with a purchase time: its dates, states and items."""
    dated = orders_current_version(orders).select(
        "order_id",
        "customer_id",
        _date("order_purchase_timestamp").alias("purchased"),
        _date("order_delivered_customer_date").alias("delivered"),
        _date("order_estimated_delivery_date").alias("estimated"),
    )
    places = sellers.groupBy("seller_id").agg(F.min(clean_state("seller_state")).alias("seller_state"))
    # One row per order and seller before sellers are looked up, so a large seller's rows are few.
    sold = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("items")).join(places, "seller_id", "left")
    basket = sold.groupBy("order_id").agg(F.sum("items").alias("items"), F.collect_set("seller_state").alias("seller_states"))
    located = customers_deduplicated(customers).select("customer_id", "customer_state")
    return dated.where("purchased is not null").join(located, "customer_id", "left").join(basket, "order_id", "left")


def _with_features(rows: DataFrame, past: DataFrame) -> DataFrame:
    """Numbers for the tree.  A state counts as the mean days of past orders from or to it."""
    overall = past.agg(F.avg("days")).first()[0]
    to = past.groupBy("customer_state").agg(F.avg("days").alias("customer_days"))
    sent = past.select("days", F.explode("seller_states").alias("state")).groupBy("state").agg(F.avg("days").alias("days"))
    by_state = sent.agg(F.map_from_entries(F.collect_list(F.struct("state", "days"))).alias("by_state"))  # a row for each state at most
    slowest = F.array_max(F.transform("seller_states", lambda s: F.coalesce(F.col("by_state")[s], F.lit(overall))))
    joined = rows.join(F.broadcast(to), rows["customer_state"].eqNullSafe(to["customer_state"]), "left").drop(to["customer_state"])
    return joined.join(F.broadcast(by_state)).select(
        "order_id",
        "days",
        F.coalesce(F.datediff("estimated", "purchased"), F.lit(-1)).cast("double").alias("estimated_days"),
        F.coalesce("customer_days", F.lit(overall)).alias("customer_days"),
        F.coalesce(slowest, F.lit(overall)).alias("seller_days"),
        F.coalesce("items", F.lit(0)).cast("double").alias("items"),
    )


def delivery_promises(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    cut_off: dt.date = CUT_OFF,
    kept_share: float = 0.9,
    group_orders: int = 200,
) -> DataFrame:
    """(order_id, promised_days) for every order bought on or after ``cut_off``, so that
    about ``kept_share`` of them arrive in time.  Groups of similar orders hold at least
    ``group_orders`` past ones.  Without past deliveries, the stored estimate is promised."""
    ensure_checkpoint_dir(orders.sparkSession)
    facts = order_facts(orders, customers, items, sellers).withColumn("days", F.datediff("delivered", "purchased")).checkpoint(eager=True)
    new = facts.where(F.col("purchased") >= F.lit(cut_off))
    estimate = F.greatest(F.coalesce(F.datediff("estimated", "purchased"), F.lit(UNKNOWN_DAYS)), F.lit(0))
    settled = F.col("purchased") < F.lit(cut_off - dt.timedelta(days=SETTLED_DAYS))
    past = facts.where(settled & (F.col("delivered") < F.lit(cut_off)) & (F.col("days") >= 0))
    first_half = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    if past.where(first_half).isEmpty() or past.where(~first_half).isEmpty():
        return new.select("order_id", estimate.cast("int").alias("promised_days"))
    features = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    learned = features.transform(_with_features(past.where(first_half), past.where(first_half)))
    tree = DecisionTreeRegressor(labelCol="days", leafCol="leaf", maxDepth=5, minInstancesPerNode=group_orders // 2, seed=1).fit(learned)

    def grouped(rows: DataFrame) -> DataFrame:
        return tree.transform(features.transform(_with_features(rows, past.where(first_half)))).select("order_id", "days", "leaf")

    held = grouped(past.where(~first_half))
    within = F.ceil(F.percentile("days", F.lit(kept_share))).cast("int")
    overall = held.agg(within).first()[0]
    promises = held.groupBy("leaf").agg(within.alias("promised_days"))
    return grouped(new).join(F.broadcast(promises), "leaf", "left").select(
        "order_id", F.coalesce("promised_days", F.lit(overall)).alias("promised_days")
    )


def promise_quality(promises: DataFrame, orders: DataFrame) -> DataFrame:
    """One row over promised orders with a delivered and an estimated time: their number,
    the share that arrived in time, and the mean days promised and estimated."""
    purchased, delivered, estimated = (
        _date(f"order_{c}") for c in ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date")
    )
    known = orders_current_version(orders).select(
        "order_id", F.datediff(delivered, purchased).alias("days"), F.datediff(estimated, purchased).alias("estimated_days")
    )
    return promises.join(known.where("days is not null and estimated_days is not null"), "order_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg((F.col("days") <= F.col("promised_days")).cast("double")).alias("in_time"),
        F.avg("promised_days").alias("mean_promised"),
        F.avg("estimated_days").alias("mean_estimated"),
    )


def delivery_promise_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promises for all orders of a folder since the cut-off day; logs how well they held."""
    t = read_sources(spark, source_dir, "shop_orders", "customers", "order_items", "sellers")
    promises = delivery_promises(*t.values()).checkpoint(eager=True)
    log.info("promises: %s", promise_quality(promises, t["shop_orders"]).first())
    return promises
