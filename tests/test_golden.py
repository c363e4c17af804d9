"""Hand-sized marketplace data (made up for the test) through the Silver and Gold
tables, the KPIs and the completeness counts, with the expected values worked
out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.plans import gold, quality, reports, silver
from mercato.sources.schemas import source_schema


def _table(spark, name, rows):
    schema = source_schema(name)
    full = []
    for r in rows:
        values = dict(r)
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def golden(spark):
    from decimal import Decimal as D

    orders = [
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-08 23:59:59", "2018-01-10 00:00:00"),
        ("o2", "c2", "delivered", "2018-01-02 11:00:00", "2018-01-13 00:00:01", "2018-01-10 23:59:59"),
        ("o3", "c3", "delivered", "2018-01-03 12:00:00", "2018-01-12 18:00:00", "2018-01-12 00:00:00"),
        ("o4", "c1", "canceled", "2018-01-04 13:00:00", None, "2018-01-20 00:00:00"),
        ("o5", "c9", "delivered", "2018-01-05 14:00:00", "not-a-date", "2018-01-15 00:00:00"),
        ("o6", "c2", "Delivered", "2018-01-06 15:00:00", "2018-01-09 09:00:00", "2018-01-16 00:00:00"),
        (None, "c1", "delivered", "2018-01-07 16:00:00", "2018-01-09 09:00:00", "2018-01-17 00:00:00"),
    ]
    t = {
        "shop_orders": _table(spark, "shop_orders", [
            dict(order_id=o, customer_id=c, order_status=s, order_purchase_timestamp=p,
                 order_delivered_customer_date=d, order_estimated_delivery_date=e)
            for o, c, s, p, d, e in orders]),
        "customers": _table(spark, "customers", [
            dict(customer_id="c1", customer_city="sao paulo", customer_state="SP"),
            dict(customer_id="c2", customer_city="rio de janeiro", customer_state="RJ"),
            dict(customer_id="c3", customer_city="campinas", customer_state="SP")]),
        "order_payments": _table(spark, "order_payments", [
            dict(order_id=o, payment_sequential=s, payment_type=t_, payment_value=D(v))
            for o, s, t_, v in [("o1", 2, "voucher", "20.00"), ("o1", 1, "credit_card", "100.00"),
                                ("o2", 1, "boleto", "55.50"), ("o4", 1, "credit_card", "30.00"),
                                ("o5", 1, "boleto", "10.00"), ("o6", 1, "boleto", "40.00")]]),
        "order_reviews": _table(spark, "order_reviews", [
            dict(order_id=o, review_score=s)
            for o, s in [("o1", 5), ("o1", 4), ("o2", 2), ("o3", 5), ("o4", 1), ("o6", None)]]),
        "order_items": _table(spark, "order_items", [
            dict(order_id=o, order_item_id=i, product_id=p, seller_id=s, price=D(v))
            for o, i, p, s, v in [("o1", 1, "p1", "s1", "50.00"), ("o1", 2, "p1", "s1", "50.00"),
                                  ("o2", 1, "p2", "s1", "45.50"), ("o3", 1, "p2", "s2", "70.00"),
                                  ("o3", 2, "p3", "s9", "15.00"), ("o4", 1, "p1", "s2", "25.00"),
                                  ("o5", 1, "p9", "s2", "8.00"), ("o6", 1, "p4", "s2", "35.00"),
                                  ("o9", 1, "p1", "s1", "99.00")]]),
        "products": _table(spark, "products", [
            dict(product_id=p, product_category_name=c, product_weight_g=None if w is None else D(w))
            for p, c, w in [("p1", "beleza", "200"), ("p1", "beleza", "250"), ("p2", "esporte", "900"),
                            ("p3", "sem_traducao", "50"), ("p4", None, None)]]),
        "product_category_name_translation": _table(spark, "product_category_name_translation", [
            dict(product_category_name="beleza", product_category_name_english="beauty"),
            dict(product_category_name="esporte", product_category_name_english="sports")]),
        "sellers": _table(spark, "sellers", [dict(seller_id="s1", seller_state="SP"), dict(seller_id="s2", seller_state="MG")]),
    }
    return t


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_orders_enriched(golden):
    t = golden
    oe = silver.orders_enriched(t["shop_orders"], t["customers"], t["order_payments"], t["order_reviews"])
    got = _rows(oe, ["order_id", "delivery_delay_days", "customer_state", "payment_value", "payment_type", "review_score"])
    want = sorted([
        ("o1", -2, "SP", 120.0, "credit_card", 4.5), ("o2", 3, "RJ", 55.5, "boleto", 2.0),
        ("o3", 0, "SP", None, None, 5.0), ("o4", None, "SP", 30.0, "credit_card", 1.0),
        ("o5", None, None, 10.0, "boleto", None), ("o6", -7, "RJ", 40.0, "boleto", None),
    ], key=str)
    assert [(a, b, c, None if d is None else float(d), e, f) for a, b, c, d, e, f in got] == want


def test_products_translated(golden):
    pt = silver.products_translated(golden["products"], golden["product_category_name_translation"])
    got = _rows(pt, ["product_id", "product_category_name", "product_category_name_english", "product_weight_g"])
    assert [(a, b, c, None if d is None else float(d)) for a, b, c, d in got] == sorted([
        ("p1", "beleza", "beauty", 200.0), ("p2", "esporte", "sports", 900.0),
        ("p3", "sem_traducao", None, 50.0), ("p4", None, None, None)], key=str)


def _marts(t):
    oe = silver.orders_enriched(t["shop_orders"], t["customers"], t["order_payments"], t["order_reviews"])
    pt = silver.products_translated(t["products"], t["product_category_name_translation"])
    return oe, (
        gold.revenue_by_state(oe),
        gold.revenue_by_category(gold.delivered_multiplicity_from_silver(oe), t["order_items"], pt),
        gold.delivery_delay_by_state(oe),
        gold.seller_satisfaction(oe, t["order_items"], t["sellers"]),
    )


def test_gold_marts(golden):
    _, (rbs, rbc, delay, sat) = _marts(golden)
    assert [(a, float(b), c, float(d)) for a, b, c, d in _rows(rbs, rbs.columns)] == sorted(
        [("SP", 120.0, 1, 120.0), ("RJ", 55.5, 1, 55.5), (None, 10.0, 1, 10.0)], key=str)
    assert [(a, float(b), c) for a, b, c in _rows(rbc, rbc.columns)] == sorted(
        [("sports", 115.5, 2), ("beauty", 100.0, 2)], key=str)
    assert _rows(delay, delay.columns) == sorted([("RJ", 3.0, 1), ("SP", -1.0, 2)], key=str)
    assert _rows(sat, sat.columns) == sorted(
        [("s9", None, 5.0, 1, 1), ("s1", "SP", 3.67, 3, 2), ("s2", "MG", 3.0, 2, 2)], key=str)


def test_kpis_and_completeness(golden):
    oe, marts = _marts(golden)
    k = reports.dashboard_kpis(*marts).collect()[0]
    assert float(k.total_revenue) == 185.5 and k.order_count == 3
    assert round(k.avg_order_value, 2) == 61.83 and round(k.avg_delay, 2) == 1.0 and round(k.avg_score, 2) == 3.89
    assert (k.best_state, k.best_category) == ("SP", "sports")
    q3 = quality.orders_completeness(oe).collect()[0]
    assert (q3.orders, q3.without_payment, q3.without_score) == (6, 1, 2)
    pt = silver.products_translated(golden["products"], golden["product_category_name_translation"])
    q4 = quality.products_completeness(pt).collect()[0]
    assert (q4.products, q4.without_english) == (4, 2)


def test_repeated_customer_multiplies_orders(golden):
    t = dict(golden)
    t["customers"] = golden["customers"].unionByName(golden["customers"].where(F.col("customer_id") == "c2"))
    oe = silver.orders_enriched(t["shop_orders"], t["customers"], t["order_payments"], t["order_reviews"])
    assert oe.count() == 8
    def rj(df):
        return [r for r in _rows(df, df.columns) if r[0] == "RJ"][0]

    assert [float(x) if i in (1, 3) else x for i, x in enumerate(rj(gold.revenue_by_state(oe)))] == ["RJ", 111.0, 1, 55.5]
    assert [float(x) if i in (1, 3) else x for i, x in enumerate(rj(gold.revenue_by_state(oe, count_rows=True)))] == ["RJ", 111.0, 2, 55.5]
    assert rj(gold.delivery_delay_by_state(oe)) == ("RJ", 3.0, 1)
    assert rj(gold.delivery_delay_by_state(oe, count_rows=True)) == ("RJ", 3.0, 2)
