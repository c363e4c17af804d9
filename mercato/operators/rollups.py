"""Per-key reductions that run before a join so they cannot multiply rows.

Each reduction is one ``groupBy`` with partial aggregation on the map side, so a
key with many rows costs one partial row per input partition in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def payment_rollup(payments: DataFrame) -> DataFrame:
    """One row per ``order_id`` of the payments (NULL forms one row).

    ``payment_value``: sum of non-NULL values, rounded half away from zero to
    cents, NULL when no value is known.  ``payment_type``: type of the first
    payment by ``payment_sequential`` then type, NULLs first (may be NULL).
    ``payment_rows``: rows of the order.
    """
    first_key = F.struct(F.col("payment_sequential"), F.col("payment_type"))
    return payments.groupBy("order_id").agg(
        F.round(F.sum("payment_value"), 2).cast("decimal(38,2)").alias("payment_value"),
        F.min_by("payment_type", first_key).alias("payment_type"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """One row per ``order_id`` of the reviews (NULL forms one row): the unrounded
    mean of its non-NULL scores (each review row counted) and its row count."""
    return reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("review_score"),
        F.count(F.lit(1)).alias("review_rows"),
    )


def key_multiplicity(df: DataFrame, key: str, name: str = "multiplicity") -> DataFrame:
    """Rows per key value: how many times a join on ``key`` repeats a partner row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep one row per key: the first by ``order`` (a list of sort expressions,
    compared as a struct, so NULL fields sort first unless wrapped).

    Implemented as an aggregate (``min_by`` over a struct) rather than a window,
    so it aggregates partially before the shuffle and a hot key never has to be
    sorted inside one task.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    key_struct = F.struct(*order)
    aggs = [F.min_by(payload, key_struct).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_first.{c}").alias(c) for c in columns if c not in keys]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Sort-key fields for ascending order with NULLs last inside a struct key."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col]


def desc_nulls_last(c: Column | str) -> list[Column]:
    """Sort-key fields for descending order with NULLs last inside a struct key
    (numeric columns only)."""
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), -col]
