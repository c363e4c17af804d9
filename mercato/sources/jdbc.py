"""Database tables through JDBC: parallel range scans and whole-table replacement.

A plain ``spark.read.jdbc`` reads a table through one connection in one task.
``scan`` splits it into ranges of a numeric column instead, one task and one
connection per range, with the bounds taken from the database itself.

The database is named by a JDBC URL.  Queries over a snapshot folder take it from
the session setting ``spark.mercato.jdbc.url``; a local-mode session without it
gets a private in-memory Derby database (Derby ships with Spark), which only the
session's own JVM can see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

URL_KEY = "spark.mercato.jdbc.url"
DRIVER_KEY = "spark.mercato.jdbc.driver"
DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
DERBY_MAX_PRECISION = 31


def database_url(spark: SparkSession) -> str:
    """The JDBC URL of the database copy of published tables."""
    url = spark.conf.get(URL_KEY, None)
    if url:
        return url
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{URL_KEY} is not set; name the database that receives published tables")
    return f"jdbc:derby:memory:mercato_{uuid.uuid4().hex[:12]};create=true"


def connection_properties(spark: SparkSession, url: str, **extra: str) -> dict[str, str]:
    props = {}
    driver = spark.conf.get(DRIVER_KEY, None)
    if driver:
        props["driver"] = driver
    elif url.startswith("jdbc:derby:"):
        props["driver"] = DERBY_DRIVER
    if url.startswith("jdbc:derby:"):
        # Derby stores text as CLOB, which cannot be compared in a pushed-down filter
        props["pushDownPredicate"] = "false"
    props["preferTimestampNTZ"] = "true"
    props.update(extra)
    return props


def overwrite(df: DataFrame, url: str, table: str, batch_size: int = 10_000, **extra: str) -> None:
    """Drop, recreate and fill a database table from ``df`` (one connection per task)."""
    spark = df.sparkSession
    props = connection_properties(spark, url, batchsize=str(batch_size), **extra)
    if url.startswith("jdbc:derby:"):
        # Derby decimals hold at most 31 digits and Spark's default mapping for
        # wider ones drops the scale; declare them with their scale kept.
        wide = [
            f"{f.name} DECIMAL({DERBY_MAX_PRECISION},{f.dataType.scale})"
            for f in df.schema.fields
            if isinstance(f.dataType, T.DecimalType) and f.dataType.precision > DERBY_MAX_PRECISION
        ]
        if wide:
            props["createTableColumnTypes"] = ", ".join(wide)
    df.write.mode("overwrite").jdbc(url, table, properties=props)


def read(spark: SparkSession, url: str, table: str, **extra: str) -> DataFrame:
    """A whole database table in one task (small tables only)."""
    return spark.read.jdbc(url, table, properties=connection_properties(spark, url, **extra))


def scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table in ``num_partitions`` parallel ranges of a numeric column.

    The column's bounds come from one ``MIN``/``MAX`` query; rows outside them (and
    NULLs) still land in the first or last range, so no row is lost.  The column
    name is quoted as Spark's writer quotes it when it creates a table.
    """
    props = connection_properties(spark, url, fetchsize=str(fetch_size))
    bounds = spark.read.jdbc(
        url,
        f'(SELECT MIN("{partition_column}") AS lo, MAX("{partition_column}") AS hi FROM {table}) b',
        properties=props,
    ).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
