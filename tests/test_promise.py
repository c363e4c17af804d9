"""Delivery promises: kept often enough, closer than the estimate, and without looking ahead."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.plans import promise
from mercato.sources.tables import read_sources

TABLES = ("shop_orders", "customers", "order_items", "sellers")


def test_promises_are_kept_and_closer_than_estimates(spark, sf01):
    t = read_sources(spark, sf01, *TABLES)
    promises = promise.delivery_promises(*t.values()).checkpoint()
    bought = t["shop_orders"].where("order_id is not null and try_cast(order_purchase_timestamp as date) >= '2018-07-01'")
    assert promises.count() == promises.select("order_id").distinct().count()
    # Only times that strict casts read differently may set the two apart.
    assert abs(promises.count() - bought.select("order_id").distinct().count()) <= 10
    assert promises.where("promised_days is null or promised_days < 0").count() == 0
    quality = promise.promise_quality(promises, t["shop_orders"]).first()
    assert quality["orders"] >= 500
    assert 0.85 <= quality["in_time"] <= 0.95
    assert quality["mean_promised"] <= quality["mean_estimated"] - 2


def test_later_events_change_no_promise(spark, sf01):
    t = read_sources(spark, sf01, *TABLES)
    late = F.col("order_purchase_timestamp") >= "2018-07-01"
    hidden = {c: F.when(late, F.lit(None)).otherwise(F.col(c)) for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")}
    hidden["order_status"] = F.when(late, F.lit("created")).otherwise(F.col("order_status"))
    once = t["shop_orders"].groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("order_id")
    orders = t["shop_orders"].join(once, "order_id", "left_semi").select(*t["shop_orders"].columns)
    rest = [t[x] for x in TABLES[1:]]
    seen = promise.delivery_promises(orders, *rest).collect()
    assert sorted(seen) == sorted(promise.delivery_promises(orders.withColumns(hidden), *rest).collect())


@pytest.mark.parametrize("estimate", ["2018-07-20 00:00:00", None])
def test_without_past_deliveries_the_estimate_is_promised(spark, sf01, estimate):
    t = read_sources(spark, sf01, *TABLES)
    row = ("o", "c", "created", "2018-07-10 11:00:00", None, None, None, estimate)
    orders = spark.createDataFrame([row], t["shop_orders"].schema)
    found = promise.delivery_promises(orders, *[t[x].limit(0) for x in TABLES[1:]]).collect()
    assert [tuple(r) for r in found] == [("o", 10 if estimate else promise.UNKNOWN_DAYS)]
