"""Orders under way and delivery times against counting every day by itself."""

from __future__ import annotations

import pytest

from mercato.plans import open_orders
from tests.support import assert_same_rows, duck_for

CASES = [
    (open_orders.open_orders_per_day_query, open_orders.OPEN_ORDERS_PER_DAY_SQL),
    (open_orders.delivery_time_with_open_orders_query, open_orders.DELIVERY_TIME_CURVES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir", "sf01"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path), sql)


def test_waiting_share_never_rises(spark, sf01):
    last = {}
    rows = open_orders.delivery_time_with_open_orders_query(spark, sf01).orderBy("days").collect()
    for r in rows:
        route = r["seller_state"], r["customer_state"]
        assert 0 <= r["waiting_share"] <= last.get(route, 1.0)
        last[route] = r["waiting_share"]
