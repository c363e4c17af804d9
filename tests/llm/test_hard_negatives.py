"""Hard negatives against scoring all rows in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def made_rows(seed: int, dim: int) -> list[tuple]:
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 0.3) for _ in range(dim)] for _ in range(3)]
    rows = []
    for i in range(700):
        centre = centres[i % 3]
        rows.append((i, [c + draw.gauss(0.1, 0.15) for c in centre], draw.randrange(4), "x"))
    rows += [(1000 + i, rows[20][1], i % 2, "hot") for i in range(300)]
    rows += [(2000, [-c for c in rows[0][1]], 77, "alone"), (2010, [0.0] * dim, 1, "nothing"), (2020, None, 1, "x"), (2030, rows[1][1], None, "x")]
    rows += [(2040, [float("nan")] * dim, 1, "x"), (2050, [None] * dim, 1, "x"), (None, rows[1][1], 1, "x"), (2060, [1.0], 1, "x")]
    return rows + rows[:15]


def plain(rows: list[tuple], step: int) -> list[tuple]:
    dim = len(rows[0][1])
    known = {i: (label, [math.floor(256 * float(np.float32(c))) for c in v]) for i, v, label, _ in rows if i is not None and label is not None and v and len(v) == dim and all(c is not None and math.isfinite(c) for c in v)}
    out = []
    for a in known:
        if a % step:
            continue
        label, x = known[a]
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in known.items() if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out += [(a, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize(("dim", "anchor_bytes"), [(18, 1 << 24), (64, 30_000)])
def test_rows_equal_scoring_all(spark, dim, anchor_bytes):
    rows = made_rows(dim, dim)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, anchor_bytes=anchor_bytes).collect()
    want = plain(rows, 10)
    assert len(want) > 500
    assert sorted(map(tuple, got)) == want


def test_tables_without_pairs(spark):
    for rows in ([], [(1, None, 1, "x")], [(1, [1.0, 2.0], 1, "x")], [(1, [1.0, 2.0], 1, "x"), (2, [1.0, 2.0], 2, "x")]):
        assert hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.lit(True)).count() == 0
