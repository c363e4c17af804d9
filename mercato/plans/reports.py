"""Dashboard figures and listings computed from the (already rounded) Gold marts.

The headline KPIs and the empty-mart warning read all four marts in one
aggregation: the marts are tagged, stacked with ``unionByName`` and reduced by a
single ``agg`` with conditional aggregates, so no join (and no cross join) is
needed to put seven figures side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.ranking import top_n, with_position
from mercato.plans import gold
from mercato.plans.silver import orders_enriched, products_translated
from mercato.sources.schemas import GOLD_TABLES, SOURCE_TABLES
from mercato.sources.tables import read_sources

NOT_AVAILABLE = "N/A"


def _tagged(df: DataFrame, tag: int, name=None, money=None, count=None, value=None) -> DataFrame:
    def pick(c, t):
        return (F.col(c) if c else F.lit(None)).cast(t)

    return df.select(
        F.lit(tag).alias("_mart"),
        pick(name, "string").alias("_name"),
        pick(money, "decimal(38,2)").alias("_money"),
        pick(count, "long").alias("_count"),
        pick(value, "double").alias("_value"),
    )


def _stack(by_state: DataFrame, by_category: DataFrame, delay: DataFrame, sellers: DataFrame) -> DataFrame:
    return (
        _tagged(by_state, 1, name="customer_state", money="revenue", count="order_count")
        .unionByName(_tagged(by_category, 2, name="product_category_name_english", money="revenue"))
        .unionByName(_tagged(delay, 3, value="avg_delay_days"))
        .unionByName(_tagged(sellers, 4, value="avg_score"))
    )


def _best_name(mart: int) -> F.Column:
    """Name with the highest revenue in one mart; ties by name ascending (NULL
    first).  A winning NULL name stays NULL; no rows gives 'N/A'."""
    mine = F.col("_mart") == mart
    rank_key = F.when(mine, F.struct(F.col("_money").isNull(), -F.col("_money"), F.col("_name")))
    best = F.min_by(F.when(mine, F.struct(F.col("_name").alias("n"))), rank_key)
    return F.when(F.count_if(mine) > 0, best["n"]).otherwise(F.lit(NOT_AVAILABLE))


def dashboard_kpis(by_state: DataFrame, by_category: DataFrame, delay: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row of seven figures.

    total_revenue and order_count sum the state mart (NULL state included);
    avg_order_value divides them (0 without orders, not rounded); avg_delay and
    avg_score are plain, unweighted means of the per-state and per-seller means;
    best_state and best_category have the highest revenue.  Empty marts give 0
    and 'N/A'.
    """
    stacked = _stack(by_state, by_category, delay, sellers)

    def on(mart: int):
        return F.col("_mart") == mart

    totals = stacked.agg(
        F.coalesce(F.sum(F.when(on(1), F.col("_money"))), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"),
        F.coalesce(F.sum(F.when(on(1), F.col("_count"))), F.lit(0)).cast("long").alias("order_count"),
        F.coalesce(F.avg(F.when(on(3), F.col("_value"))), F.lit(0.0)).alias("avg_delay"),
        F.coalesce(F.avg(F.when(on(4), F.col("_value"))), F.lit(0.0)).alias("avg_score"),
        _best_name(1).alias("best_state"),
        _best_name(2).alias("best_category"),
    )
    aov = F.when(
        F.col("order_count") > 0, F.col("total_revenue").cast("double") / F.col("order_count").cast("double")
    ).otherwise(F.lit(0.0))
    return totals.select(
        "total_revenue",
        "order_count",
        aov.alias("avg_order_value"),
        "avg_delay",
        "avg_score",
        "best_state",
        "best_category",
    )


def gold_empty_warning(by_state: DataFrame, by_category: DataFrame, delay: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row: whether any Gold mart is empty and which, in publishing order."""
    stacked = _stack(by_state, by_category, delay, sellers)
    counts = stacked.agg(*[F.count_if(F.col("_mart") == i).alias(f"_n{i}") for i in range(1, 5)])
    names = F.array(
        *[F.when(F.col(f"_n{i}") == 0, F.lit(t)) for i, t in enumerate(gold_tables(), start=1)]
    )
    empty = F.filter(names, lambda x: x.isNotNull())
    return counts.select((F.size(empty) > 0).alias("any_empty"), empty.alias("empty_tables"))


def gold_tables() -> tuple[str, ...]:
    return GOLD_TABLES


# -- listings --------------------------------------------------------------------


def category_order():
    return [F.col("revenue").desc_nulls_last(), F.col("product_category_name_english").asc_nulls_last()]


def seller_order():
    return [
        F.col("avg_score").desc_nulls_last(),
        F.col("review_count").desc_nulls_last(),
        F.col("seller_id").asc_nulls_last(),
        F.col("seller_state").asc_nulls_last(),
    ]


def delay_order():
    return [F.col("avg_delay_days").asc_nulls_last(), F.col("customer_state").asc_nulls_last()]


def top_categories(by_category: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the most item revenue, ties by name."""
    return top_n(by_category, category_order(), n)


def top_sellers(sellers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-rated sellers: mean score, then scored item rows, then id
    and state; no minimum review count."""
    return top_n(sellers, seller_order(), n)


def sellers_by_score(sellers: DataFrame) -> DataFrame:
    """Every seller-and-state group with its position in the top-sellers order."""
    ranked = with_position(sellers, seller_order())
    return ranked.withColumn("position", F.col("position").cast("int"))


def states_by_delay(delay: DataFrame) -> DataFrame:
    """Every customer state from earliest to latest mean delivery."""
    ranked = with_position(delay, delay_order())
    return ranked.withColumn("position", F.col("position").cast("int"))


# -- queries over a snapshot folder -------------------------------------------


def _marts(spark: SparkSession, source_dir: str):
    """The four marts over one Silver orders plan, so their common scans and
    shuffles are planned once and reused."""
    t = read_sources(spark, source_dir, *SOURCE_TABLES)
    oe = orders_enriched(t["shop_orders"], t["customers"], t["order_payments"], t["order_reviews"])
    products = products_translated(t["products"], t["product_category_name_translation"])
    return (
        gold.revenue_by_state(oe),
        gold.revenue_by_category(gold.delivered_multiplicity_from_silver(oe), t["order_items"], products),
        gold.delivery_delay_by_state(oe),
        gold.seller_satisfaction(oe, t["order_items"], t["sellers"]),
    )


def dashboard_kpis_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard_kpis(*_marts(spark, source_dir))


def gold_empty_warning_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_empty_warning(*_marts(spark, source_dir))


def top_categories_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_categories(gold.revenue_by_category_query(spark, source_dir))


def top_sellers_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_sellers(gold.seller_satisfaction_query(spark, source_dir))


def sellers_by_score_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sellers_by_score(gold.seller_satisfaction_query(spark, source_dir))


def states_by_delay_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return states_by_delay(gold.delivery_delay_by_state_query(spark, source_dir))


# -- reference SQL (DuckDB) ----------------------------------------------------

DASHBOARD_KPIS_SQL = f"""
WITH s AS ({gold.REVENUE_BY_STATE_SQL}),
     c AS ({gold.REVENUE_BY_CATEGORY_SQL}),
     d AS ({gold.DELIVERY_DELAY_BY_STATE_SQL}),
     q AS ({gold.SELLER_SATISFACTION_SQL}),
     t AS (SELECT coalesce(sum(revenue), 0)::DECIMAL(38,2) AS total_revenue,
                  coalesce(sum(order_count), 0)::BIGINT AS order_count FROM s)
SELECT t.total_revenue, t.order_count,
       CASE WHEN t.order_count > 0 THEN t.total_revenue::DOUBLE / t.order_count ELSE 0 END AS avg_order_value,
       coalesce((SELECT avg(avg_delay_days) FROM d), 0)::DOUBLE AS avg_delay,
       coalesce((SELECT avg(avg_score) FROM q), 0)::DOUBLE AS avg_score,
       CASE WHEN (SELECT count(*) FROM s) = 0 THEN 'N/A' ELSE
           (SELECT customer_state FROM s ORDER BY revenue DESC NULLS LAST, customer_state NULLS FIRST LIMIT 1)
       END AS best_state,
       CASE WHEN (SELECT count(*) FROM c) = 0 THEN 'N/A' ELSE
           (SELECT product_category_name_english FROM c
            ORDER BY revenue DESC NULLS LAST, product_category_name_english NULLS FIRST LIMIT 1)
       END AS best_category
FROM t
"""

GOLD_EMPTY_WARNING_SQL = f"""
WITH n AS (
    SELECT (SELECT count(*) FROM ({gold.REVENUE_BY_STATE_SQL})) AS n1,
           (SELECT count(*) FROM ({gold.REVENUE_BY_CATEGORY_SQL})) AS n2,
           (SELECT count(*) FROM ({gold.DELIVERY_DELAY_BY_STATE_SQL})) AS n3,
           (SELECT count(*) FROM ({gold.SELLER_SATISFACTION_SQL})) AS n4
), l AS (
    SELECT list_filter([CASE WHEN n1 = 0 THEN 'revenue_by_state' END,
                        CASE WHEN n2 = 0 THEN 'revenue_by_category' END,
                        CASE WHEN n3 = 0 THEN 'delivery_delay_by_state' END,
                        CASE WHEN n4 = 0 THEN 'seller_satisfaction' END], lambda x: x IS NOT NULL) AS empty_tables
    FROM n
)
SELECT len(empty_tables) > 0 AS any_empty, empty_tables FROM l
"""

TOP_CATEGORIES_SQL = f"""
SELECT * FROM (
    SELECT (row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_category_name_english NULLS LAST))::INTEGER
               AS position, *
    FROM ({gold.REVENUE_BY_CATEGORY_SQL})
) WHERE position <= 10
"""

SELLER_ORDER_SQL = "avg_score DESC NULLS LAST, review_count DESC NULLS LAST, seller_id NULLS LAST, seller_state NULLS LAST"

SELLERS_BY_SCORE_SQL = f"""
SELECT (row_number() OVER (ORDER BY {SELLER_ORDER_SQL}))::INTEGER AS position, *
FROM ({gold.SELLER_SATISFACTION_SQL})
"""

TOP_SELLERS_SQL = f"SELECT * FROM ({SELLERS_BY_SCORE_SQL}) WHERE position <= 10"

STATES_BY_DELAY_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_delay_days NULLS LAST, customer_state NULLS LAST))::INTEGER AS position, *
FROM ({gold.DELIVERY_DELAY_BY_STATE_SQL})
"""
