"""Geography: zip-prefix centroids, state-to-state item flows and
customer-to-seller distances.

Items are reduced per (seller, customer location) before seller attributes are
attached, so the seller holding a tenth of all items reaches the seller join as
a handful of rows.  Great-circle distances are computed on those reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.numbers import guarded_ratio, money
from mercato.functions.text import clean_state
from mercato.operators.rollups import asc_nulls_last, first_by
from mercato.plans.customers import customers_deduplicated, orders_current_version
from mercato.sources.tables import read_sources

EARTH_RADIUS_KM = 6371.0
# Coordinates outside this box are not in the country and are dropped.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One coordinate per zip prefix: means over its distinct in-country samples,
    with the most frequent state among them (ties: smallest, NULL last).
    Samples without a prefix locate nothing and are left out."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    samples = geolocation.distinct().where(
        lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE) & F.col("geolocation_zip_code_prefix").isNotNull()
    )
    zip_col = F.col("geolocation_zip_code_prefix")
    means = samples.groupBy(zip_col.alias("zip_code_prefix")).agg(
        F.count(F.lit(1)).alias("samples"),
        # exact decimal sums divided once in double (no intermediate rounding)
        (F.sum(lat).cast("double") / F.count(lat)).alias("lat"),
        (F.sum(lng).cast("double") / F.count(lng)).alias("lng"),
    )
    per_state = samples.groupBy(zip_col.alias("zip_code_prefix"), "geolocation_state").agg(F.count(F.lit(1)).alias("_n"))
    mode = per_state.groupBy("zip_code_prefix").agg(
        F.min_by(
            "geolocation_state",
            F.struct(-F.col("_n"), F.col("geolocation_state").isNull(), F.col("geolocation_state")),
        ).alias("state")
    )
    return means.join(mode, on="zip_code_prefix", how="left")


def order_locations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(order_id, customer_state, customer_zip): the current version of each order
    and the cleaned, de-duplicated row of its customer (unknown: NULL)."""
    current = orders_current_version(orders).select("order_id", "customer_id")
    located = customers_deduplicated(customers).select(
        "customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("customer_zip")
    )
    return current.join(located, on="customer_id", how="left").drop("customer_id")


def seller_locations(sellers: DataFrame) -> DataFrame:
    """(seller_id, seller_state, seller_zip): the smallest cleaned non-empty state
    of the seller's rows, and the smallest zip among rows with that state."""
    cleaned = sellers.where(F.col("seller_id").isNotNull()).select(
        "seller_id", clean_state("seller_state").alias("seller_state"), F.col("seller_zip_code_prefix").alias("seller_zip")
    )
    return first_by(
        cleaned, ["seller_id"], asc_nulls_last("seller_state") + asc_nulls_last("seller_zip"), ["seller_state", "seller_zip"]
    )


def state_flow_matrix(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items, revenue and freight flowing from each seller state to each customer
    state."""
    per_seller = (
        items.select("order_id", "seller_id", "price", "freight_value")
        .join(order_locations(orders, customers).select("order_id", "customer_state"), on="order_id", how="left")
        .groupBy("seller_id", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("price").alias("_price"),
            F.sum("freight_value").alias("_freight"),
        )
    )
    flows = (
        per_seller.join(seller_locations(sellers).select("seller_id", "seller_state"), on="seller_id", how="left")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("_n").cast("long").alias("items"),
            money(F.sum("_price")).alias("revenue"),
            money(F.sum("_freight")).alias("freight"),
        )
    )
    same = F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False))
    return flows.select("seller_state", "customer_state", "items", "revenue", "freight", same.alias("same_state"))


def great_circle_km(lat1, lng1, lat2, lng2) -> F.Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def customer_seller_distance(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Per customer state: items whose customer and seller both have coordinates,
    their mean and largest great-circle distance, mean freight and freight per
    100 km."""
    reduced = (
        items.select("order_id", "seller_id", "freight_value")
        .join(order_locations(orders, customers), on="order_id", how="left")
        .groupBy("seller_id", "customer_state", "customer_zip")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("freight_value").alias("_freight"),
            F.count("freight_value").alias("_freight_n"),
        )
    )
    centroids = zip_centroids(geolocation).select("zip_code_prefix", "lat", "lng")
    cust = centroids.select(F.col("zip_code_prefix").alias("customer_zip"), F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    sell = centroids.select(F.col("zip_code_prefix").alias("seller_zip"), F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    located = (
        reduced.join(seller_locations(sellers).select("seller_id", "seller_zip"), on="seller_id", how="inner")
        .join(cust, on="customer_zip", how="inner")
        .join(sell, on="seller_zip", how="inner")
        .withColumn("_km", great_circle_km(F.col("_clat"), F.col("_clng"), F.col("_slat"), F.col("_slng")))
    )
    per_state = located.groupBy("customer_state").agg(
        F.sum("_n").cast("long").alias("items"),
        F.sum(F.col("_km") * F.col("_n")).alias("_km_sum"),
        F.max("_km").alias("max_km"),
        F.sum("_freight").alias("_freight"),
        F.sum("_freight_n").alias("_freight_n"),
    )
    return per_state.select(
        "customer_state",
        "items",
        (F.col("_km_sum") / F.col("items")).alias("avg_km"),
        "max_km",
        guarded_ratio("_freight", "_freight_n").alias("avg_freight"),
        guarded_ratio(F.col("_freight").cast("double"), F.col("_km_sum") / 100.0).alias("freight_per_100km"),
    )


# -- queries over a snapshot folder -------------------------------------------


def zip_centroids_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_centroids(read_sources(spark, source_dir, "geolocation")["geolocation"])


def state_flow_matrix_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "order_items", "shop_orders", "customers", "sellers")
    return state_flow_matrix(t["order_items"], t["shop_orders"], t["customers"], t["sellers"])


def customer_seller_distance_query(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_sources(spark, source_dir, "order_items", "shop_orders", "customers", "sellers", "geolocation")
    return customer_seller_distance(t["order_items"], t["shop_orders"], t["customers"], t["sellers"], t["geolocation"])


# -- reference SQL (DuckDB) ----------------------------------------------------

ZIP_CENTROIDS_SQL = """
WITH d AS (
    SELECT DISTINCT * FROM geolocation
    WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34
), s AS (
    SELECT geolocation_zip_code_prefix AS z, geolocation_state AS st, count(*) AS n FROM d GROUP BY ALL
), m AS (
    SELECT z, st, row_number() OVER (PARTITION BY z ORDER BY n DESC, st NULLS LAST) AS rn FROM s
)
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS samples,
       avg(geolocation_lat)::DOUBLE AS lat, avg(geolocation_lng)::DOUBLE AS lng,
       any_value(m.st) AS state
FROM d JOIN m ON m.z = d.geolocation_zip_code_prefix AND m.rn = 1
GROUP BY geolocation_zip_code_prefix
"""

SELLER_LOCATIONS_SQL = """
sl AS (
    SELECT seller_id, st AS seller_state, zip AS seller_zip FROM (
        SELECT seller_id, st, zip, row_number() OVER (PARTITION BY seller_id ORDER BY st NULLS LAST, zip NULLS LAST) AS rn
        FROM (SELECT seller_id, nullif(upper(trim(regexp_replace(seller_state, '\\s+', ' ', 'g'))), '') AS st,
                     seller_zip_code_prefix AS zip
              FROM sellers WHERE seller_id IS NOT NULL)
    ) WHERE rn = 1
)"""


def _order_locations_sql() -> str:
    from mercato.plans.customers import CUSTOMERS_DEDUPLICATED_SQL, ORDERS_CURRENT_VERSION_SQL

    return f"""
cv AS ({ORDERS_CURRENT_VERSION_SQL}),
cd AS ({CUSTOMERS_DEDUPLICATED_SQL}),
ol AS (
    SELECT cv.order_id, cd.customer_state, cd.customer_zip_code_prefix AS customer_zip
    FROM cv LEFT JOIN cd ON cv.customer_id = cd.customer_id
)"""


STATE_FLOW_MATRIX_SQL = f"""
WITH {_order_locations_sql()}, {SELLER_LOCATIONS_SQL}
SELECT sl.seller_state, ol.customer_state, count(*) AS items, sum(i.price)::DECIMAL(38,2) AS revenue,
       sum(i.freight_value)::DECIMAL(38,2) AS freight,
       coalesce(sl.seller_state = ol.customer_state, false) AS same_state
FROM order_items i LEFT JOIN ol ON i.order_id = ol.order_id LEFT JOIN sl ON i.seller_id = sl.seller_id
GROUP BY sl.seller_state, ol.customer_state
"""

CUSTOMER_SELLER_DISTANCE_SQL = f"""
WITH {_order_locations_sql()}, {SELLER_LOCATIONS_SQL},
zc AS ({ZIP_CENTROIDS_SQL}),
j AS (
    SELECT ol.customer_state, i.freight_value,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin(radians(s.lat - c.lat) / 2), 2)
               + cos(radians(c.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - c.lng) / 2), 2)))) AS km
    FROM order_items i
    JOIN ol ON i.order_id = ol.order_id
    JOIN sl ON i.seller_id = sl.seller_id
    JOIN zc c ON c.zip_code_prefix = ol.customer_zip
    JOIN zc s ON s.zip_code_prefix = sl.seller_zip
)
SELECT customer_state, count(*) AS items, avg(km) AS avg_km, max(km) AS max_km,
       avg(freight_value)::DOUBLE AS avg_freight,
       CASE WHEN sum(km) <> 0 THEN sum(freight_value)::DOUBLE / (sum(km) / 100) END AS freight_per_100km
FROM j GROUP BY customer_state
"""
