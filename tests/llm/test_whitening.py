"""Whitened vectors against an eigendecomposition in exact and high-precision numbers."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from mercato.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def made_rows(seed: int, dim: int, scales: list[float]) -> list[tuple]:
    draw = random.Random(seed)
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]
    rows = [(i, [float(c) for c in turn @ [draw.gauss(0.5, s) for s in scales]], "a") for i in range(400)]
    rows += [(1000 + i, rows[0][1], "b") for i in range(300)]  # a hot vector
    rows += [(None, rows[3][1], "c"), rows[4], (2000, None, "d"), (2001, [float("nan")] * dim, "e"), (2002, [None] * dim, "f")]
    return rows + [(2003, [float("inf")] * dim, "g"), (2004, [1.0], "h"), (2005, [], "i")]


def plain(rows: list[tuple], dim: int) -> tuple[dict, np.ndarray, np.ndarray]:
    kept = [(i, v) for i, v, _ in rows if v and len(v) == dim and all(c is not None and np.isfinite(c) for c in v)]
    grid = [(i, tuple(int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v)) for i, v in kept]
    fit = sorted({x for _, x in grid})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    mean = [Fraction(s, n) for s in sums]
    centred = [[c - m for c, m in zip(x, mean)] for x in fit]
    cov = np.array([[float(sum(r[a] * r[b] for r in centred) / n) for b in range(dim)] for a in range(dim)])
    values, vectors = np.linalg.eigh(cov)
    out = sorted(((str(i), n, sum((n * c - s) ** 2 for c, s in zip(x, sums)), [float(c - m) for c, m in zip(x, mean)]) for i, x in grid), key=lambda r: r[:3])
    return out, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize(("dim", "scales"), [(5, [9, 4, 2, 1, 0.3]), (20, [2000.0, *[1.5 + i / 10 for i in range(19)]])])
def test_rows_equal_eigendecomposition(spark, dim, scales):
    rows = made_rows(dim, dim, scales)
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    want, values, vectors = plain(rows, dim)
    used = min(dim, 16)
    assert len(got) == len(want) * used and max(r["identity_error"] for r in got) < 1e-9
    for k in range(used):
        own = sorted((r for r in got if r["component"] == k + 1), key=lambda r: (str(r["vec_id"]), r["n"], r["deviation"]))
        assert [(str(r["vec_id"]), r["n"], r["deviation"]) for r in own] == [w[:3] for w in want]
        assert own[0]["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-8)
        white = np.array([r["whitened"] for r in own])
        expected = np.array([w[3] for w in want]) @ vectors[:, k] / np.sqrt(values[k])
        assert np.allclose(white * np.sign(white[0]), expected * np.sign(expected[0]), atol=1e-6)


def test_directions_without_variance_have_no_component(spark):
    draw = random.Random(1)
    rows = [(i, [a, 2 * a, 0.5, b, a], "x") for i in range(200) for a, b in [(draw.randint(-9, 9) / 1.0, draw.randint(-9, 9) / 1.0)]]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component"] for r in got} == {1, 2} and len(got) == 400
    assert got[0]["identity_error"] < 1e-9


def test_tables_without_variance_are_empty(spark):
    for rows in ([], [(1, None, "x")], [(1, [1.0, 2.0], "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
