"""Sets of products that the same people buy, to offer them as bundles."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.customers import person_orders
from mercato.session import ensure_checkpoint_dir
from mercato.sources.tables import read_sources


def product_sets(orders: DataFrame, customers: DataFrame, items: DataFrame, min_buyers: int = 3) -> DataFrame:
    """(products, buyers, share): every set of two or more products that at least
    ``min_buyers`` persons have all bought, in one order or several.

    ``products`` is sorted, ``share`` relates to all persons with a product.  Products with
    fewer buyers cannot be in a set and are dropped first, so each person's list is short.
    The pattern trees are spread over the cluster; only the ids of the products that are
    left pass through the driver.  Without any set, the result is empty."""
    ensure_checkpoint_dir(orders.sparkSession)
    placed = person_orders(orders, customers).select("customer_unique_id", "order_id").distinct()
    sold = items.where("product_id is not null").select("order_id", "product_id").distinct()
    bought = placed.join(sold, "order_id").select("customer_unique_id", "product_id").distinct().checkpoint(eager=True)
    persons = bought.select("customer_unique_id").distinct().count()
    popular = bought.groupBy("product_id").count().where(F.col("count") >= min_buyers)
    baskets = (
        bought.join(popular, "product_id", "left_semi")
        .groupBy("customer_unique_id")
        .agg(F.collect_list("product_id").alias("items"))
        .where(F.size("items") > 1)
        .select("items")
        .checkpoint(eager=True)
    )
    lists = baskets.count()
    if lists < min_buyers:
        return orders.sparkSession.createDataFrame([], "products array<string>, buyers bigint, share double")
    # Half a person less, so that rounding the share never asks for one buyer more.
    found = FPGrowth(itemsCol="items", minSupport=(min_buyers - 0.5) / lists).fit(baskets).freqItemsets
    return found.where(F.size("items") > 1).select(
        F.sort_array("items").alias("products"), F.col("freq").alias("buyers"), (F.col("freq") / F.lit(persons)).alias("share")
    )


def product_sets_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_sets(*read_sources(spark, source_dir, "shop_orders", "customers", "order_items").values())
