"""Reading the source tables of one snapshot folder.

A snapshot folder holds one Parquet table per source, named after the table
(``<folder>/<table>.parquet``).  Reads are lazy: Catalyst prunes the columns a
query uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.schemas import source_schema


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, casting only where types differ.

    Missing columns raise; extra columns are dropped.  Casts use ``try_cast`` so a
    value that does not fit becomes NULL instead of failing the job.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in actual:
            raise ValueError(f"column {field.name!r} is missing")
        c = F.col(field.name)
        if actual[field.name] != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One source table of a snapshot folder, with its declared column types."""
    return conform(spark.read.parquet(table_path(folder, table)), source_schema(table))


def read_sources(spark: SparkSession, folder: str, *tables: str) -> dict[str, DataFrame]:
    """Several source tables of a snapshot folder, keyed by table name."""
    return {t: read_source(spark, folder, t) for t in tables}
