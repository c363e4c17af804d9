"""Ordered listings: top-N cuts and 1-based positions over a global order.

A position over a whole table must not pull the table into one task (what a
window without ``partitionBy`` does).  ``with_position`` instead range-sorts the
table across all tasks, stamps each row with its partition and a per-partition
increasing id, checkpoints that so the stamps are computed exactly once, and
adds each partition's row offset.  Only one small row per partition (bounded by
the partition count, not by the data) is aggregated into the offsets table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import ensure_checkpoint_dir


def top_n(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position 1..n.

    ``orderBy().limit()`` plans as a per-task top-N followed by a merge of at most
    ``n`` rows per task, so only ``n`` rows ever meet in one place; the position
    window then runs over those ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).alias(name), *df.columns)


def with_position(
    df: DataFrame, order: Sequence[Column], name: str = "position", total_as: str | None = None
) -> DataFrame:
    """Every row of ``df`` with its 1-based position (a long) in ``order`` (and,
    with ``total_as``, the table's row count).

    ``order`` must be a total order (ties broken down to a key) for positions to
    be repeatable.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stamped = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = stamped.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        "_first_id",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    # offsets has one row per partition, so broadcasting it is bounded by the
    # partition count whatever the data size.
    joined = stamped.join(F.broadcast(offsets), on="_part", how="inner")
    position = (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).cast("long")
    extra = [F.col("_total").alias(total_as)] if total_as else []
    return joined.select(position.alias(name), *df.columns, *extra)


def ntile(df: DataFrame, order: Sequence[Column], n: int, name: str) -> DataFrame:
    """Split rows in ``order`` into ``n`` groups numbered 1..n whose sizes differ by
    at most one, larger groups first (SQL ``ntile``), without a single-task window."""
    ranked = with_position(df, order, "_pos", total_as="_total")
    q = F.floor(F.col("_total") / n)
    r = F.col("_total") - q * n
    big = r * (q + 1)
    group = F.when(F.col("_pos") <= big, F.floor((F.col("_pos") - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((F.col("_pos") - big - 1) / q) + 1
    )
    return ranked.select(*df.columns, group.cast("int").alias(name))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (``<=>``); the keys appear once."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{k}" for k in keys])


def dense_rank_within(
    df: DataFrame, groups: Sequence[str], value: str, descending: bool = True, name: str = "rank"
) -> DataFrame:
    """Add the dense rank of ``value`` within each group (NULL values last).

    A window per group would put a whole group -- one state may hold 40% of the
    sellers -- into one task.  Instead the distinct (group, value) pairs get a
    global position, each group's first position is subtracted, and the rank is
    joined back on (group, value)."""
    values = df.select(*groups, value).distinct()
    v = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    positioned = with_position(values, [*(F.col(g).asc_nulls_first() for g in groups), v], "_pos")
    starts = positioned.groupBy(*groups).agg(F.min("_pos").alias("_start"))
    ranks = join_null_safe(positioned, starts, list(groups)).select(
        *groups, value, (F.col("_pos") - F.col("_start") + 1).cast("int").alias(name)
    )
    return join_null_safe(df, ranks, [*groups, value])
