"""Delivery analytics against reference SQL; approximate quantiles against the
exact ranks they promise."""

from __future__ import annotations

import math

import pytest

from mercato.plans import delivery
from tests.support import assert_same_rows, duck_for

CASES = [
    (delivery.late_delivery_rate_by_state_query, delivery.LATE_DELIVERY_RATE_BY_STATE_SQL),
    (delivery.delivery_stage_durations_query, delivery.DELIVERY_STAGE_DURATIONS_SQL),
    (delivery.seller_delivery_performance_query, delivery.SELLER_DELIVERY_PERFORMANCE_SQL),
    (delivery.delivery_delay_percentiles_query, delivery.DELIVERY_DELAY_PERCENTILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path), sql)


def test_approx_quantiles_within_one_percent_of_rank(spark, sf01):
    from mercato.plans.gold import lean_orders_enriched
    from pyspark.sql import functions as F

    orders = lean_orders_enriched(spark, sf01, payments=False, reviews=False)
    rows = orders.where((F.col("order_status") == "delivered") & F.col("delivery_delay_days").isNotNull())
    values = {}
    for r in rows.select("customer_state", "delivery_delay_days").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in delivery.approx_delay_quantiles_query(spark, sf01).collect():
        vals = sorted(values[r.customer_state])
        n = len(vals)
        assert r.n == n
        for name, q in delivery.PERCENTILES.items():
            got = r[name]
            lo_rank = vals.index(got) + 1
            hi_rank = n - vals[::-1].index(got)
            # some tie position of the returned value lies within q*n +/- 0.01*n; ranks
            # are whole numbers, so a small group also accepts the nearest rank
            slack = max(0.01 * n, 1.0)
            assert hi_rank >= q * n - slack - 1e-9 and lo_rank <= q * n + slack + 1e-9, (name, got)
            assert not math.isnan(got)
