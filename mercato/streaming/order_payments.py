"""Match orders with their payments while both arrive as streams.

Either side may come first, by any time, so all rows of both streams stay in the join's
state: a payment that arrives a month after its order still finds it.  The state grows
with the rows of both streams.  It lies in RocksDB on the executors' disks, with
snapshots in the checkpoint folder, and holds only the columns of the result.

Spark commits each batch's matches, its progress and its state together.  After a stop,
the same call continues with the first batch that was not committed, and the result is
the same as that of joining the two complete tables, whatever the batches were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.sources.schemas import source_schema
from mercato.streaming.incremental import file_stream

_STATE = "spark.sql.streaming.stateStore"
#: State in RocksDB.  A batch saves only its changes, not all files again, and rows are
#: not counted, which would look up each key once more before it is written.
_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}

ORDER_PAYMENT_MATCHES_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value
FROM shop_orders o JOIN order_payments p ON o.order_id = p.order_id
"""


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per pair of an order row and a payment row with equal order id.  Works on
    two streams as well as on two tables; repeated rows pair each time."""
    left = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    right = payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
    return left.where(F.col("order_id").isNotNull()).join(right, "order_id")


def start_matching(
    spark: SparkSession,
    orders_folder: str,
    payments_folder: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: tuple[int, int] = (1, 1),
    available_now: bool = True,
) -> StreamingQuery:
    """Append the matches of files that arrive in two folders to the table ``out_dir``.

    ``files_per_batch``: how many files of orders and of payments a batch takes.  With
    ``available_now`` the query ends by itself once it has read all files that are there."""
    orders, payments = (
        file_stream(spark, folder, source_schema(table), files)
        for folder, table, files in zip((orders_folder, payments_folder), ("shop_orders", "order_payments"), files_per_batch)
    )
    writer = match_payments(orders, payments).writeStream.format("parquet").outputMode("append")
    writer = writer.option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = {key: spark.conf.get(key, None) for key in _SETTINGS}
    for key, value in _SETTINGS.items():  # a query keeps the settings that it starts with
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All matches that were committed so far."""
    return spark.read.parquet(out_dir)
