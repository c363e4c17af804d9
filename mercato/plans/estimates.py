"""Estimates: the best-selling products, and category revenue from a sample.

Best sellers come from Spark's frequent-items sketch, whose memory is fixed by the
number of items it tracks: every task sends one sketch, not a row per product.  A
count is off by at most about 2 / ``tracked`` of all counted rows.

The revenue sample is stratified by price within each category: the category's
items, ordered by price, are cut into consecutive blocks of ten and one item is
drawn from each block at random (a seeded hash of category and block picks it),
so every item has inclusion probability 1/10 -- 1/m in a last, shorter block of
m items, which always yields one draw.  The Horvitz-Thompson estimate weighs each
draw by its block's size.  Its variance is estimated by collapsing neighbouring
blocks (successive differences of the sampled prices), which over-states the
variance of a one-per-stratum design and keeps the interval on the safe side.
Positions come from a global range sort (no category is gathered in one task)
and neighbouring blocks are paired by an equi-join on the block number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.ranking import with_position
from mercato.plans.silver import delivered_order_multiplicity, products_translated
from mercato.sources.tables import read_source, read_sources

Z_95 = 1.959963984540054


def approx_top_products(items: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` products on most item rows: (rank, product_id, items_estimate),
    ranked by estimated count descending, then product id.  Items without a product
    are not counted."""
    top = items.where(F.col("product_id").isNotNull()).agg(F.expr(f"approx_top_k(product_id, {k}, {tracked})").alias("top"))
    ordered = F.array_sort(F.transform("top", lambda r: F.struct((-r["count"]).alias("_less"), r["item"].alias("product_id"))))
    return top.select(F.posexplode(ordered).alias("_place", "_row")).select(
        (F.col("_place") + 1).alias("rank"), "_row.product_id", (-F.col("_row._less")).alias("items_estimate")
    )


def category_item_units(delivered: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(category, price) per population unit: each item of a delivered order once
    per delivered Silver row of its order, with a known English category (the
    items revenue by category sums)."""
    named = products.where(F.col("product_category_name_english").isNotNull()).select(
        "product_id", F.col("product_category_name_english").alias("category")
    )
    joined = items.select("order_id", "product_id", "price").join(delivered, on="order_id").join(named, on="product_id")
    # repeat each item once per delivered order row (a handful at most)
    return joined.select("category", "price", F.explode(F.sequence(F.lit(1), F.col("multiplicity"))).alias("_copy")).drop(
        "_copy"
    )


def sampled_category_revenue(units: DataFrame, step: int = 10, seed: int = 7) -> DataFrame:
    """Revenue per category estimated from one unit per block of ``step`` units in
    price order, with a 95% confidence interval and the number of sampled units."""
    valued = units.select("category", F.coalesce(F.col("price"), F.lit(0)).cast("double").alias("y"))
    positioned = with_position(valued, [F.col("category").asc(), F.col("y").asc()], "_pos")
    starts = positioned.groupBy("category").agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_units")
    )
    rel = F.col("_pos") - F.col("_start")
    block = F.floor(rel / step)
    size = F.least(F.lit(step), F.col("_units") - block * step)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("category"), block), size)
    sample = (
        positioned.join(starts, on="category")
        .where(F.pmod(rel, F.lit(step)) == offset)
        .select("category", "y", "_units", block.alias("_j"), size.alias("_w"))
    )
    prev = sample.select("category", (F.col("_j") + 1).alias("_j"), F.col("y").alias("_prev"))
    paired = sample.join(prev, on=["category", "_j"], how="left")
    per_cat = paired.groupBy("category").agg(
        F.count(F.lit(1)).alias("sampled_items"),
        F.sum(F.col("y") * F.col("_w")).alias("_estimate"),
        F.sum(F.pow(F.col("y") - F.col("_prev"), 2)).alias("_sd2"),
        F.max("_units").alias("_units"),
    )
    n = F.col("sampled_items").cast("double")
    estimate = F.col("_estimate")
    # collapsed-strata variance from successive differences of neighbouring blocks
    variance = F.when(
        n > 1,
        F.pow(F.col("_units"), 2) * (1 - 1.0 / step) / n * F.coalesce(F.col("_sd2"), F.lit(0.0)) / (2 * (n - 1)),
    ).otherwise(F.lit(0.0))
    half = F.lit(Z_95) * F.sqrt(variance)
    return per_cat.select(
        F.col("category").alias("product_category_name_english"),
        estimate.alias("revenue_estimate"),
        (estimate - half).alias("ci_low"),
        (estimate + half).alias("ci_high"),
        "sampled_items",
    )


# -- queries over a snapshot folder -------------------------------------------


def approx_top_products_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_products(read_source(spark, source_dir, "order_items"))


def approx_category_revenue_sample_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(
        spark, source_dir, "shop_orders", "customers", "order_items", "products", "product_category_name_translation"
    )
    units = category_item_units(
        delivered_order_multiplicity(t["shop_orders"], t["customers"]),
        t["order_items"],
        products_translated(t["products"], t["product_category_name_translation"]),
    )
    return sampled_category_revenue(units)
