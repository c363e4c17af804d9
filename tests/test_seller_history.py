"""Seller scores at purchase equal a plain comparison of all times."""

from __future__ import annotations

import pytest

from mercato.plans import seller_history
from tests.support import assert_same_rows, duck_for


@pytest.mark.parametrize("folder", ["sf001", "odd_dir", "sf01"])
def test_matches_comparing_all_times(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(seller_history.seller_score_at_purchase_query(spark, path), duck_for(path), seller_history.SELLER_SCORE_AT_PURCHASE_SQL)


def test_answers_of_the_same_second_are_not_known_yet(spark):
    bought = "2018-05-01 10:30:00"
    times = {"a": "2018-05-01 10:30:00", "b": "2018-05-01 10:29:59", "c": "2018-04-01 00:00:00", "d": None, "e": "2018-05-01 10:30:01"}
    columns = "order_status", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"
    orders = spark.createDataFrame([("x", "p", bought)], "order_id string, customer_id string, order_purchase_timestamp string")
    for c in columns:
        orders = orders.selectExpr("*", f"cast(null as string) as {c}")
    items = spark.createDataFrame([("x", "s"), ("x", "s")] + [(o, "s") for o in times] * 2, "order_id string, seller_id string")
    schema = "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, review_creation_date string, review_answer_timestamp string"
    scores = {"a": 1, "b": 5, "c": 2, "d": 1, "e": 1}
    reviews = spark.createDataFrame([(o, o, scores[o], None, "text", None, t) for o, t in times.items()] * 3, schema)
    found = seller_history.seller_score_at_purchase(orders, items, reviews).collect()
    assert [(r["order_id"], r["seller_id"], r["prior_reviews"], r["prior_score"]) for r in found] == [("x", "s", 2, 3.5)]
