"""KPIs, the empty-mart warning and listings against reference SQL, plus the
position operator against a brute-force ranking."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.operators.ranking import with_position
from mercato.plans import reports
from tests.support import assert_same_rows, duck_for

CASES = [
    (reports.dashboard_kpis_query, reports.DASHBOARD_KPIS_SQL),
    (reports.gold_empty_warning_query, reports.GOLD_EMPTY_WARNING_SQL),
    (reports.top_categories_query, reports.TOP_CATEGORIES_SQL),
    (reports.top_sellers_query, reports.TOP_SELLERS_SQL),
    (reports.sellers_by_score_query, reports.SELLERS_BY_SCORE_SQL),
    (reports.states_by_delay_query, reports.STATES_BY_DELAY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path), sql)


def test_position_spans_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    got = with_position(df.repartition(5), [F.col("v").desc()]).collect()
    assert sorted((r.position, r.v) for r in got) == [(i + 1, 4999 - i) for i in range(5000)]


def test_empty_marts_give_defaults(spark):
    by_state = spark.createDataFrame([], "customer_state string, revenue decimal(38,2), order_count bigint, avg_order_value decimal(38,2)")
    by_cat = spark.createDataFrame([], "product_category_name_english string, revenue decimal(38,2), items_sold bigint")
    delay = spark.createDataFrame([], "customer_state string, avg_delay_days double, delivered_orders bigint")
    sellers = spark.createDataFrame([], "seller_id string, seller_state string, avg_score double, review_count bigint, order_count bigint")
    row = reports.dashboard_kpis(by_state, by_cat, delay, sellers).collect()[0]
    assert (float(row.total_revenue), row.order_count, row.avg_order_value, row.avg_delay, row.avg_score) == (0.0, 0, 0.0, 0.0, 0.0)
    assert (row.best_state, row.best_category) == ("N/A", "N/A")
    warn = reports.gold_empty_warning(by_state, by_cat, delay, sellers).collect()[0]
    assert warn.any_empty and list(warn.empty_tables) == [
        "revenue_by_state", "revenue_by_category", "delivery_delay_by_state", "seller_satisfaction"]


def test_null_state_can_win(spark):
    by_state = spark.createDataFrame(
        [(None, 50, 1), ("SP", 40, 2), ("RJ", 50, 1)], "customer_state string, revenue int, order_count long"
    ).select("customer_state", F.col("revenue").cast("decimal(38,2)").alias("revenue"), "order_count",
             F.lit(None).cast("decimal(38,2)").alias("avg_order_value"))
    by_cat = spark.createDataFrame([("b", 5, 1), ("a", 5, 1)], "product_category_name_english string, revenue int, items_sold long") \
        .withColumn("revenue", F.col("revenue").cast("decimal(38,2)"))
    delay = spark.createDataFrame([("SP", 1.0, 1)], "customer_state string, avg_delay_days double, delivered_orders long")
    sellers = spark.createDataFrame([("s", "SP", 4.0, 1, 1)], "seller_id string, seller_state string, avg_score double, review_count long, order_count long")
    row = reports.dashboard_kpis(by_state, by_cat, delay, sellers).collect()[0]
    assert row.best_state is None and row.best_category == "a"
    assert row.order_count == 4 and float(row.total_revenue) == 140.0
