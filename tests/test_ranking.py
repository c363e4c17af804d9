"""Ranks, quintiles and quantiles over built rows with a hot group, NULLs and
ties, against brute-force Python."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from mercato.operators.quantiles import exact_quantiles
from mercato.operators.ranking import dense_rank_within, ntile


def _rows():
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        # one group holds a third of the rows; NULL group and NULL values included
        g = "hot" if i % 3 == 0 else rng.choice(["a", "b", None])
        v = None if i % 97 == 0 else rng.randint(-20, 60)
        rows.append((f"id{i:05d}", g, v))
    return rows


def test_dense_rank_within_groups(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, g string, v int").repartition(7)
    got = {r.id: r.rank for r in dense_rank_within(df, ["g"], "v", descending=True, name="rank").collect()}
    for g in {r[1] for r in rows}:
        values = sorted({r[2] for r in rows if r[1] == g and r[2] is not None}, reverse=True)
        has_null = any(r[2] is None for r in rows if r[1] == g)
        rank = {v: i + 1 for i, v in enumerate(values)}
        if has_null:
            rank[None] = len(values) + 1
        for r in rows:
            if r[1] == g:
                assert got[r[0]] == rank[r[2]]


def test_ntile_sizes_and_order(spark):
    rows = [(f"p{i:04d}", i % 17) for i in range(1003)]
    df = spark.createDataFrame(rows, "id string, m int").repartition(5)
    got = {r.id: r.q for r in ntile(df, [F.col("m").asc(), F.col("id").asc()], 5, "q").collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    sizes = [201, 201, 201, 200, 200]
    expected, k = {}, 0
    for q, size in enumerate(sizes, start=1):
        for r in ordered[k : k + size]:
            expected[r[0]] = q
        k += size
    assert got == expected


def test_exact_quantiles_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, g string, v int")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in {r[1] for r in rows}:
        vals = sorted(r[2] for r in rows if r[1] == g and r[2] is not None)
        n = len(vals)
        assert got[g].n == n
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            assert got[g][name] == vals[math.ceil(q * n) - 1]
