"""Customer analytics against reference SQL and brute-force checks."""

from __future__ import annotations

import pytest

from mercato.plans import customers
from tests.support import assert_same_rows, duck_for

CASES = [
    (customers.customers_deduplicated_query, customers.CUSTOMERS_DEDUPLICATED_SQL),
    (customers.orders_current_version_query, customers.ORDERS_CURRENT_VERSION_SQL),
    (customers.customer_repeat_purchase_query, customers.CUSTOMER_REPEAT_PURCHASE_SQL),
    (customers.cohort_retention_query, customers.COHORT_RETENTION_SQL),
    (customers.rfm_segments_query, customers.RFM_SEGMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path), sql)


def test_distinct_buyers_within_five_percent(spark, sf01):
    con = duck_for(sf01)
    exact = dict(
        con.execute(
            "SELECT customer_state, count(DISTINCT customer_unique_id) FROM customers "
            "WHERE customer_unique_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM shop_orders) "
            "GROUP BY customer_state"
        ).fetchall()
    )
    got = customers.approx_distinct_buyers_by_state_query(spark, sf01).collect()
    assert {r.customer_state for r in got} == set(exact)
    for r in got:
        assert abs(r.buyers_estimate - exact[r.customer_state]) <= 0.05 * exact[r.customer_state]


def test_order_components_match_union_find(spark, sf001):
    con = duck_for(sf001)
    nodes = [r[0] for r in con.execute("SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL").fetchall()]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = con.execute(
        "SELECT o.order_id, 'p' || c.customer_unique_id FROM shop_orders o JOIN customers c USING (customer_id) "
        "WHERE o.order_id IS NOT NULL AND c.customer_unique_id IS NOT NULL "
        "UNION ALL SELECT order_id, 'r' || review_id FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL"
    ).fetchall()
    first = {}
    for node, link in links:
        if node not in parent:
            continue
        if link in first:
            a, b = find(node), find(first[link])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[link] = node
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.order_id: (r.component_id, r.component_size) for r in customers.order_components_query(spark, sf001).collect()}
    assert got == want
