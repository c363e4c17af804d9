"""Silver and Gold tables against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from mercato.plans import gold, silver
from tests.support import assert_same_rows, duck_for

CASES = [
    (silver.orders_enriched_query, silver.ORDERS_ENRICHED_SQL),
    (silver.products_translated_query, silver.PRODUCTS_TRANSLATED_SQL),
    (silver.order_payment_rollup_query, silver.ORDER_PAYMENT_ROLLUP_SQL),
    (silver.order_review_rollup_query, silver.ORDER_REVIEW_ROLLUP_SQL),
    (silver.parse_order_timestamps_query, silver.PARSE_ORDER_TIMESTAMPS_SQL),
    (gold.revenue_by_state_query, gold.REVENUE_BY_STATE_SQL),
    (gold.revenue_by_state_row_count_query, gold.REVENUE_BY_STATE_ROW_COUNT_SQL),
    (gold.delivery_delay_by_state_query, gold.DELIVERY_DELAY_BY_STATE_SQL),
    (gold.delivery_delay_by_state_row_count_query, gold.DELIVERY_DELAY_BY_STATE_ROW_COUNT_SQL),
    (gold.revenue_by_category_query, gold.REVENUE_BY_CATEGORY_SQL),
    (gold.seller_satisfaction_query, gold.SELLER_SATISFACTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path), sql)
