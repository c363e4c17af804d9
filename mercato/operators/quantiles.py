"""Exact and approximate quantiles per group.

Exact quantiles reduce rows to (group, value, count) first -- partial
aggregation, so a group holding a third of all rows adds one row per distinct
value and task to the shuffle -- and then accumulate counts over each group's
*distinct values*.  The work per group is bounded by the value domain (delay days,
seconds of a waiting time), not by the number of rows.

``q``-quantile here is the smallest value ``d`` with at least ``q * n`` of the
group's ``n`` values ``<= d`` (the value at position ``ceil(q * n)``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    extremes: bool = False,
) -> DataFrame:
    """One row per group: ``n`` and one column per named quantile (and
    ``min_value``/``max_value`` with ``extremes``).  NULL values are ignored."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    acc = counts.select(
        *groups,
        value,
        F.sum("_c").over(upto).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    aggs = [F.max("_n").alias("n")]
    for name, q in quantiles.items():
        aggs.append(F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col(value))).alias(name))
    if extremes:
        aggs += [F.min(value).alias("min_value"), F.max(value).alias("max_value")]
    return acc.groupBy(*groups).agg(*aggs)


def approx_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """One row per group: exact ``n`` and approximate quantiles from Spark's
    bounded-memory quantile summary; rank error is at most ``n / accuracy``."""
    qs = list(quantiles.values())
    approx = F.percentile_approx(value, qs, accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), approx.alias("_q")
    )
    return out.select(*groups, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])
