"""Matching two streams equals joining the complete tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mercato.sources.tables import read_source
from mercato.streaming import order_payments
from tests.support import assert_same_rows, duck_for


def land(df, folder, parts, which):
    """Write some of ``parts`` shares of a table as one file each."""
    for k in which:
        share = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == k)
        share.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize(("orders_first", "payments_first", "files"), [(4, 0, (1, 2)), (0, 4, (3, 1)), (2, 3, (10, 10))])
def test_matches_equal_joined_tables(spark, odd_dir, tmp_path, orders_first, payments_first, files):
    orders, payments = (read_source(spark, odd_dir, t) for t in ("shop_orders", "order_payments"))
    folders = [str(tmp_path / name) for name in ("orders", "payments", "out", "progress")]
    # Empty folders cannot be read as streams, so each gets an empty file first.
    for df, folder in zip((orders, payments), folders):
        df.limit(0).write.parquet(folder)
    for first in (True, False):
        for df, folder, split in zip((orders, payments), folders, (orders_first, payments_first)):
            land(df, folder, 4, range(split) if first else range(split, 4))
        query = order_payments.start_matching(spark, *folders, files_per_batch=files)
        query.awaitTermination()
    assert_same_rows(order_payments.read_matches(spark, folders[2]), duck_for(odd_dir), order_payments.ORDER_PAYMENT_MATCHES_SQL)


def test_stop_in_the_middle_loses_and_repeats_nothing(spark, sf001, tmp_path):
    folders = [str(tmp_path / name) for name in ("orders", "payments", "out", "progress")]
    for table, folder in zip(("shop_orders", "order_payments"), folders):
        land(read_source(spark, sf001, table), folder, 6, range(6))
    query = order_payments.start_matching(spark, *folders)
    while query.isActive and not query.recentProgress:
        query.awaitTermination(0.2)
    query.stop()
    order_payments.start_matching(spark, *folders).awaitTermination()
    assert_same_rows(order_payments.read_matches(spark, folders[2]), duck_for(sf001), order_payments.ORDER_PAYMENT_MATCHES_SQL)


def test_batches_save_only_changes_of_the_state(spark, sf001, tmp_path):
    folders = [str(tmp_path / name) for name in ("orders", "payments", "out", "progress")]
    for table, folder in zip(("shop_orders", "order_payments"), folders):
        land(read_source(spark, sf001, table), folder, 1, range(1))
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    order_payments.start_matching(spark, *folders).awaitTermination()
    assert list((tmp_path / "progress" / "state").rglob("*.changelog"))
    assert spark.conf.get(setting) == before
