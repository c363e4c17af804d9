"""Buyers of periods, revenue on all levels, and sets of products bought by the same people."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from mercato.plans import bundles, buyers
from mercato.plans.customers import person_orders
from mercato.sources.tables import read_sources
from tests.support import duck_for


@pytest.mark.parametrize("folder", ["odd_dir", "sf01"])
def test_buyers_of_periods_are_close_to_exact_counts(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {(d, n): count for d, n, count in duck_for(path).execute(buyers.BUYERS_IN_PERIODS_SQL).fetchall()}
    found = {(r["to_date"], r["days"]): r["buyers_estimate"] for r in buyers.buyers_in_any_period_query(spark, path).collect()}
    assert found.keys() == exact.keys()
    errors = sorted(abs(found[k] / exact[k] - 1) for k in exact)
    assert errors[int(0.95 * len(errors))] <= 0.05 and errors[-1] <= 0.1


def _sets_by_enumeration(baskets, min_buyers=3):
    counts = Counter()
    for basket in baskets:
        for n in range(2, len(basket) + 1):
            counts.update(combinations(sorted(basket), n))
    return {s: n for s, n in counts.items() if n >= min_buyers}


def test_product_sets_equal_enumeration(spark, sf01):
    t = read_sources(spark, sf01, "shop_orders", "customers", "order_items")
    links = person_orders(t["shop_orders"], t["customers"]).join(t["order_items"], "order_id").where("product_id is not null")
    baskets = {}
    for r in links.select("customer_unique_id", "product_id").distinct().collect():
        baskets.setdefault(r["customer_unique_id"], set()).add(r["product_id"])
    found = bundles.product_sets(*t.values()).collect()
    assert {tuple(r["products"]): r["buyers"] for r in found} == _sets_by_enumeration(baskets.values())
    assert all(r["share"] == r["buyers"] / len(baskets) for r in found)


def test_sets_of_any_size(spark):
    baskets = {"p1": "abcd", "p2": "abcd", "p3": "abc", "p4": "ab", "p5": "e", "p6": "cd"}
    orders = spark.createDataFrame([(f"{p}-{x}", p, None) for p, xs in baskets.items() for x in xs] * 2, "order_id string, customer_id string, order_purchase_timestamp string")
    customers = spark.createDataFrame([(p, p) for p in baskets], "customer_id string, customer_unique_id string")
    items = spark.createDataFrame([(f"{p}-{x}", x) for p, xs in baskets.items() for x in xs] * 2 + [("p1-a", None)], "order_id string, product_id string")
    found = bundles.product_sets(orders, customers, items).collect()
    assert {tuple(r["products"]): r["buyers"] for r in found} == _sets_by_enumeration(baskets.values())
    assert bundles.product_sets(orders, customers, items.limit(0)).collect() == []
