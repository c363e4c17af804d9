"""Physical plans: filters and column pruning reach the scans, no Python runs per
row, and no job pairs rows with a Cartesian product."""

from __future__ import annotations

import contextlib
import io

import pytest

from mercato.plans import customers, delivery, geo, gold, reports, sales, silver


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_revenue_by_state_pushes_and_prunes(spark, sf001):
    plan = formatted_plan(gold.revenue_by_state_query(spark, sf001))
    assert "EqualTo(order_status,delivered)" in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,order_status:string>" in plan
    assert "ReadSchema: struct<order_id:string,payment_value:decimal(10,2)>" in plan
    assert "order_approved_at" not in plan


QUERIES = [
    silver.orders_enriched_query,
    gold.revenue_by_category_query,
    gold.seller_satisfaction_query,
    reports.dashboard_kpis_query,
    reports.top_sellers_query,
    sales.basket_category_pairs_query,
    sales.seller_sales_trend_query,
    sales.seller_revenue_rank_query,
    delivery.delivery_delay_percentiles_query,
    customers.cohort_retention_query,
    geo.customer_seller_distance_query,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_cartesian_or_python(spark, sf001, query):
    plan = formatted_plan(query(spark, sf001))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan


def test_top_n_uses_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in formatted_plan(reports.top_categories_query(spark, sf001))
