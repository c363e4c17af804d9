"""The dashboard page, served from the published Gold tables.

Every figure and chart row comes from the tables as they are stored, so the page
changes only when Gold is published again, and opening it recomputes nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.ranking import with_position
from mercato.plans import reports
from mercato.plans.refresh import EmptyResult, Warehouse, bronze_snapshot, fresh_warehouse, gold_refresh, read_gold, silver_refresh
from mercato.sources.tables import read_source

log = logging.getLogger(__name__)

#: Gold tables and the columns that the page shows.
SHOWN = {
    "revenue_by_state": "customer_state string, revenue decimal(38,2), order_count bigint",
    "revenue_by_category": "product_category_name_english string, revenue decimal(38,2)",
    "delivery_delay_by_state": "customer_state string, avg_delay_days double",
    "seller_satisfaction": "seller_id string, seller_state string, avg_score double, review_count bigint",
}
KPIS = ("total_revenue", "order_count", "avg_order_value", "avg_delay", "avg_score")


def stored_marts(spark: SparkSession, wh: Warehouse) -> list[DataFrame]:
    """The four stored Gold tables; one that is missing counts as empty.  Logs a
    warning for each without rows."""
    marts, stored = [], read_gold(spark, wh)
    for table, schema in SHOWN.items():
        mart = stored[table]
        if mart is None or mart.isEmpty():
            log.warning("gold.%s is missing or empty; the page shows nothing of it", table)
        marts.append(spark.createDataFrame([], schema) if mart is None else mart)
    return marts


def dashboard_page(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per figure shown: (panel, position, label, value)."""
    by_state, by_category, delay, sellers = stored_marts(spark, wh)
    figures = [
        F.struct(F.lit(i).alias("position"), F.lit(k).alias("label"), F.col(k).cast("double").alias("value"))
        for i, k in enumerate(KPIS, start=1)
    ]
    kpis = reports.dashboard_kpis(by_state, by_category, delay, sellers).select(F.inline(F.array(*figures)))

    def panel(name: str, rows: DataFrame, label: str = "label", value: str = "value") -> DataFrame:
        shown = (F.col("position").cast("int"), F.col(label), F.col(value).cast("double"))
        return rows.select(F.lit(name).alias("panel"), *[c.alias(n) for c, n in zip(shown, ("position", "label", "value"))])

    states = with_position(by_state, [F.col("revenue").desc_nulls_last(), F.col("customer_state").asc_nulls_last()])
    return (
        panel("kpi", kpis)
        .union(panel("revenue_by_state", states, "customer_state", "revenue"))
        .union(panel("top_categories", reports.top_categories(by_category), "product_category_name_english", "revenue"))
        .union(panel("states_by_delay", reports.states_by_delay(delay), "customer_state", "avg_delay_days"))
        .union(panel("top_sellers", reports.top_sellers(sellers), "seller_id", "avg_score"))
    )


def published_dashboard_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish Gold from a folder of source tables, then read the page from it."""
    wh = fresh_warehouse(spark, "dashboard", with_database=False)
    try:
        bronze_snapshot(spark, lambda t: read_source(spark, source_dir, t), wh)
        silver_refresh(spark, wh)
        gold_refresh(spark, wh)
    except EmptyResult as stopped:
        log.warning("%s", stopped)
    return dashboard_page(spark, wh)
