"""Daily order counts of a stream with a watermark."""

import datetime as dt

from mercato.session import new_run_dir
from mercato.sources.schemas import source_schema
from mercato.streaming.orders_stream import stream_daily_with_watermark


def _land(spark, folder, *rows):
    """Made-up orders of the given ids and purchase times, as one file."""
    columns = source_schema("shop_orders")
    given = [tuple({"order_id": i, "order_purchase_timestamp": t}.get(c) for c in columns.names) for i, t in rows]
    spark.createDataFrame(given, columns).coalesce(1).write.mode("append").parquet(folder)


def test_watermark_counts_are_published_and_drop_late_rows(spark):
    root = new_run_dir(spark, "test-watermark")
    args = (spark, f"{root}/orders", f"{root}/out", f"{root}/progress")
    _land(spark, args[1], ("a", "2018-03-01 10:00:00"), ("b", "2018-03-01 23:59:59"), ("c", "2018-03-20 08:00:00"))
    stream_daily_with_watermark(*args)
    _land(spark, args[1], ("d", "2018-03-01 11:00:00"), ("e", "2018-03-20 09:00:00"))
    got = {(r["purchase_date"], r["rows"], r["orders"]) for r in stream_daily_with_watermark(*args).collect()}
    assert got == {(dt.date(2018, 3, 1), 2, 2), (dt.date(2018, 3, 20), 2, 2)}
