"""Distinct buyers of any period from small stored daily summaries.

Distinct counts of days do not add up, as the same person may buy on several of them.
Summaries (HyperLogLog sketches) do merge: one is stored per purchase date, at most 16 KB
each whatever the number of orders, and the orders are not read again.

Merging twice changes nothing.  So summaries of 2, 4, 8, ... days are made by merging
two of half the length, and a period of any length is covered by two of these that overlap.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.customers import person_orders
from mercato.plans.reference_sql import time_sql
from mercato.session import new_run_dir
from mercato.sources.tables import read_sources

#: Each summary has 2 to this power counters; the standard error is about 0.8%.
SUMMARY_BITS = 14

PERIODS = (7, 30, 90, 365)


def daily_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(day, summary): the persons with a purchase on each date, in any order status."""
    bought = person_orders(orders, customers).where("purchase is not null")
    return bought.groupBy(F.col("purchase").cast("date").alias("day")).agg(
        F.hll_sketch_agg("customer_unique_id", SUMMARY_BITS).alias("summary")
    )


def _with_later(summaries: DataFrame, shift: int) -> DataFrame:
    """Merge each day's summary with that of ``shift`` days before."""
    days = F.array("day", F.date_add("day", shift))
    return summaries.select(F.explode(days).alias("day"), "summary").groupBy("day").agg(F.hll_union_agg("summary").alias("summary"))


def buyers_in_periods(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """(to_date, days, buyers_estimate): estimated distinct buyers of the periods of so many
    ``days`` that end on each summarised day, from the summaries alone."""

    def of_length(days: int) -> DataFrame:
        merged, covered = summaries, 1
        while 2 * covered <= days:
            merged, covered = _with_later(merged, covered), 2 * covered
        if covered < days:
            merged = _with_later(merged, days - covered)
        return merged.join(summaries.select("day"), "day", "left_semi").select(
            F.col("day").alias("to_date"), F.lit(days).alias("days"), F.hll_sketch_estimate("summary").cast("double").alias("buyers_estimate")
        )

    return reduce(DataFrame.unionAll, map(of_length, periods))


def buyers_in_any_period_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the summaries of a folder's orders, then answer all periods from the stored ones."""
    stored = new_run_dir(spark, "daily-buyers")
    daily_buyers(*read_sources(spark, source_dir, "shop_orders", "customers").values()).write.parquet(stored)
    return buyers_in_periods(spark.read.parquet(stored))


# -- reference SQL (DuckDB) ----------------------------------------------------

# Exact counts, to hold the estimates against.
BUYERS_IN_PERIODS_SQL = f"""
WITH bought AS (
    SELECT DISTINCT c.customer_unique_id, {time_sql('o.order_purchase_timestamp')}::DATE AS day
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_id IS NOT NULL AND c.customer_unique_id IS NOT NULL AND {time_sql('o.order_purchase_timestamp')} IS NOT NULL
)
SELECT e.day AS to_date, p.days, count(DISTINCT b.customer_unique_id) AS buyers
FROM (SELECT DISTINCT day FROM bought) e CROSS JOIN (SELECT unnest([7, 30, 90, 365]) AS days) p
JOIN bought b ON b.day <= e.day AND b.day > e.day - p.days::INTEGER
GROUP BY ALL
"""
