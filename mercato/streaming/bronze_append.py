"""Appending newly arrived source files to Bronze exactly once.

Each source table has an incoming folder that new export files land in.  A
Structured Streaming file source per table lists the folder, and its checkpoint
remembers which files it has handed out, so a restarted job only sees new
files.  Every micro-batch is written to ``<bronze>/<table>/batch_id=<n>``,
replacing that folder: a batch replayed after a crash overwrites its own first
attempt, so each file's rows land exactly once.  The files of each batch are
recorded next to it (``<bronze>/_files/<table>/batch_id=<n>``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.files import try_read_parquet
from mercato.sources.schemas import source_schema
from mercato.streaming.incremental import file_stream

log = logging.getLogger(__name__)


def append_new_files(
    spark: SparkSession, table: str, incoming: str, bronze_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> None:
    """Append every not-yet-loaded file of ``incoming`` to the Bronze table."""
    stream = file_stream(spark, incoming, source_schema(table), files_per_batch).withColumn("_file", F.input_file_name())

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.drop("_file").write.mode("overwrite").parquet(f"{bronze_dir}/{table}/batch_id={batch_id}")
        batch.select(F.col("_file").alias("file")).distinct().write.mode("overwrite").parquet(
            f"{bronze_dir}/_files/{table}/batch_id={batch_id}"
        )
        log.info("bronze %s: batch %d appended", table, batch_id)

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{checkpoint_dir}/{table}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def bronze_table(spark: SparkSession, table: str, bronze_dir: str) -> DataFrame | None:
    """The appended Bronze copy with its declared columns (batch folders hidden)."""
    df = try_read_parquet(spark, f"{bronze_dir}/{table}")
    return None if df is None else df.drop("batch_id")


def files_loaded(spark: SparkSession, table: str, bronze_dir: str) -> int:
    files = try_read_parquet(spark, f"{bronze_dir}/_files/{table}")
    return 0 if files is None else files.select("file").distinct().count()
