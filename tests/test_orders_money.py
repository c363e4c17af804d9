"""Order stages, causes of delay, and the money of orders, items and routes."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from mercato.plans import geo, orders_money
from tests.support import assert_same_rows, duck_for

CASES = [
    (orders_money.order_status_funnel_query, orders_money.ORDER_STATUS_FUNNEL_SQL),
    (orders_money.payment_installment_value_bands_query, orders_money.PAYMENT_INSTALLMENT_VALUE_BANDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path), sql)


def test_payments_are_spread_to_the_cent(spark):
    items = "order_id string, order_item_id int, product_id string, seller_id string, price decimal(10,2), freight_value decimal(10,2)"
    one, none = Decimal("1.00"), Decimal("0.00")
    rows = [("a", i, "p", "s", one, None) for i in (1, 2, 3)] + [("b", 1, "p", "s", none, none), ("b", 2, "p", "s", -one, none)]
    rows += [("c", 1, "p", "s", one, one), (None, 1, "p", "s", one, one)]
    paid = [("a", 1, "card", 1, Decimal("0.50")), ("a", 2, "card", 1, Decimal("0.50")), ("b", 1, "card", 1, Decimal("0.05")), ("d", 1, "card", 1, one)]
    payments = spark.createDataFrame(paid, "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value decimal(10,2)")
    found = orders_money.item_payment_allocation(spark.createDataFrame(rows, items), payments).collect()
    assert {(r["order_id"], r["order_item_id"]): r["paid"] and int(r["paid"] * 100) for r in found} == {
        ("a", 1): 34, ("a", 2): 33, ("a", 3): 33, ("b", 1): 3, ("b", 2): 2, ("c", 1): None, ("d", None): 100,
    }


def test_spread_payments_add_up(spark, odd_dir):
    paid, rows = defaultdict(Decimal), orders_money.item_payment_allocation_query(spark, odd_dir).collect()
    for r in rows:
        if r["paid"] is not None:
            paid[r["order_id"]] += r["paid"]
    sql = "SELECT order_id, sum(payment_value) FROM order_payments WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(payment_value) > 0"
    assert dict(paid) == dict(duck_for(odd_dir).execute(sql).fetchall())


def test_late_orders_by_cause(spark):
    order = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, order_approved_at string, " \
        "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string"
    day = "2018-01-{:02d} 10:00:00".format
    orders = [(i, "c", "delivered", day(1), day(1), handed, day(20), day(due)) for i, handed, due in
              (("late seller", day(9), 15), ("late carrier", day(3), 15), ("no time", None, 15), ("in time", day(9), 20))]
    items = [(o[0], 1, "p", "s", day(limit)) for o in orders for limit in (5, 6)]
    found = orders_money.late_delivery_cause(
        spark.createDataFrame(orders, order),
        spark.createDataFrame(items, "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string"),
    )
    assert [tuple(r) for r in found.collect()] == [("s", 3, 1, 1, 1, 0.5)]


def test_product_classes_follow_running_revenue(spark, sf001, monkeypatch):
    monkeypatch.setattr(orders_money, "_BLOCK", 7)
    rows = sorted(orders_money.product_abc_classes_query(spark, sf001).collect(), key=lambda r: (-r["revenue"], r["product_id"]))
    total, before = sum(r["revenue"] for r in rows), Decimal(0)
    assert rows and [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert r["abc_class"] == ("A" if before * 100 < total * 80 else "B" if before * 100 < total * 95 else "C")
        before += r["revenue"]
        assert r["cumulative_share"] == pytest.approx(float(before / total))


def test_freight_routes_hold_all_items(spark, odd_dir):
    routes = {(r["seller_state"], r["customer_state"]): r for r in orders_money.seller_freight_share_query(spark, odd_dir).collect()}
    flows = geo.state_flow_matrix_query(spark, odd_dir).collect()
    assert {k: (r["items"], r["price_total"], r["freight_total"]) for k, r in routes.items()} == {
        (r["seller_state"], r["customer_state"]): (r["items"], r["revenue"], r["freight"]) for r in flows
    }
