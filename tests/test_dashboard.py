"""The dashboard page reads the stored Gold tables and nothing else."""

from __future__ import annotations

import pytest

from mercato.plans import dashboard, gold, reports
from mercato.plans.refresh import Warehouse


def test_page_shows_stored_tables_only(spark, tmp_path, caplog):
    wh = Warehouse(str(tmp_path))
    states = [("SP", 30, 2), (None, 30, 1), ("RJ", 30, 1)]
    frame = spark.createDataFrame(states, "customer_state string, revenue int, order_count bigint")
    frame.selectExpr("customer_state", "cast(revenue as decimal(38,2)) revenue", "order_count").write.parquet(wh.path("gold", "revenue_by_state"))
    rows = {(r["panel"], r["position"]): (r["label"], r["value"]) for r in dashboard.dashboard_page(spark, wh).collect()}
    assert rows == {
        ("kpi", 1): ("total_revenue", 90.0), ("kpi", 2): ("order_count", 4.0), ("kpi", 3): ("avg_order_value", 22.5),
        ("kpi", 4): ("avg_delay", 0.0), ("kpi", 5): ("avg_score", 0.0),
        ("revenue_by_state", 1): ("RJ", 30.0), ("revenue_by_state", 2): ("SP", 30.0), ("revenue_by_state", 3): (None, 30.0),
    }
    assert sum("missing or empty" in r.message for r in caplog.records) == 3


def test_page_agrees_with_the_reports(spark, sf001):
    rows = dashboard.published_dashboard_query(spark, sf001).collect()
    figures = {r["label"]: r["value"] for r in rows if r["panel"] == "kpi"}
    kpis = reports.dashboard_kpis_query(spark, sf001).first()
    assert figures == pytest.approx({k: float(kpis[k]) for k in dashboard.KPIS})
    shown = {r["label"]: r["value"] for r in rows if r["panel"] == "revenue_by_state"}
    assert shown == {r["customer_state"]: float(r["revenue"]) for r in gold.revenue_by_state_query(spark, sf001).collect()}
