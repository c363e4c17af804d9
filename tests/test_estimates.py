"""Estimates against the exact figures they approximate."""

from __future__ import annotations

from mercato.plans import estimates, gold
from tests.support import duck_for


def test_top_products_bound(spark, sf01):
    con = duck_for(sf01)
    counts = dict(con.execute("SELECT product_id, count(*) FROM order_items WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    got = estimates.approx_top_products_query(spark, sf01).collect()
    assert [r["rank"] for r in got] == list(range(1, 21))
    for r in got:
        assert abs(r.items_estimate - counts[r.product_id]) <= 0.001 * n
    must = {p for p, c in counts.items() if c > c20 + 0.002 * n}
    assert must <= {r.product_id for r in got}


def test_top_products_small_and_empty(spark):
    items = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",), (None,), (None,)], "product_id string")
    got = estimates.approx_top_products(items, k=5)
    assert dict(got.dtypes) == {"rank": "int", "product_id": "string", "items_estimate": "bigint"}
    assert [tuple(r) for r in got.collect()] == [(1, "c", 2), (2, "a", 1), (3, "b", 1)]
    assert estimates.approx_top_products(items.where("product_id IS NULL")).count() == 0


def test_category_sample_covers_exact(spark):
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = {r[0]: (float(r[1]), r[2]) for r in gold.revenue_by_category_query(spark, path).collect()}
    got = {r[0]: r for r in estimates.approx_category_revenue_sample_query(spark, path).collect()}
    big = [c for c, (_, items) in exact.items() if items >= 1000]
    assert big
    covered = sum(got[c].ci_low <= exact[c][0] <= got[c].ci_high for c in big)
    assert covered >= 0.9 * len(big)
    for c in big:
        assert abs(got[c].revenue_estimate - exact[c][0]) <= 0.1 * exact[c][0]
        assert 0.08 * exact[c][1] <= got[c].sampled_items <= 0.12 * exact[c][1]
