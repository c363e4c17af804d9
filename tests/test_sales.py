"""Sales analytics against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from mercato.plans import sales
from tests.support import assert_same_rows, duck_for

CASES = [
    (sales.monthly_revenue_by_state_query, sales.MONTHLY_REVENUE_BY_STATE_SQL),
    (sales.monthly_category_revenue_query, sales.MONTHLY_CATEGORY_REVENUE_SQL),
    (sales.weekday_hour_orders_query, sales.WEEKDAY_HOUR_ORDERS_SQL),
    (sales.payment_type_mix_query, sales.PAYMENT_TYPE_MIX_SQL),
    (sales.installments_by_state_query, sales.INSTALLMENTS_BY_STATE_SQL),
    (sales.freight_ratio_by_category_query, sales.FREIGHT_RATIO_BY_CATEGORY_SQL),
    (sales.seller_revenue_rank_query, sales.SELLER_REVENUE_RANK_SQL),
    (sales.seller_sales_trend_query, sales.SELLER_SALES_TREND_SQL),
    (sales.basket_category_pairs_query, sales.BASKET_CATEGORY_PAIRS_SQL),
    (sales.city_revenue_normalized_query, sales.CITY_REVENUE_NORMALIZED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path), sql)
