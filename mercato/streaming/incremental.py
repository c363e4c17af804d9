"""Exactly-once incremental tables fed by Structured Streaming.

A stream of raw rows (files arriving in a folder) is processed with
``foreachBatch``.  Each micro-batch is reduced to its *contribution*: a small,
per-key partial aggregate that is associative, so contributions from any batch
boundaries add up to the same result.  The contribution is merged (``combine``)
with the keyed state left by the previous batch, and the new state of batch
``n`` is written to ``<out>/state/batch_id=<n>``, replacing that folder: a batch
replayed after a crash recomputes the same state from the same previous state
instead of adding to it.  The state holds one row per key, so it grows with the
keys, not with the number of batches.  Spark's checkpoint records which input
files each batch read, so a restarted query resumes after the last committed
batch and never reads a file twice or skips one.

After each batch the published table ``<out>/published`` is rebuilt from the
state with the same logic as the static marts, so a late row for an old date or
order simply changes the affected groups.  The state has one row per key, so
``publish`` need not merge it again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.files import path_exists, published_path, replace_published, try_read_parquet

log = logging.getLogger(__name__)

Contribute = Callable[[DataFrame], DataFrame]
Combine = Callable[[DataFrame], DataFrame]
Publish = Callable[[DataFrame], DataFrame]


def state_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/state/batch_id={batch_id}"


def _previous_state(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    # batches without new files are skipped by the source, so look back to the
    # latest state written before this batch
    for earlier in range(batch_id - 1, -1, -1):
        if path_exists(spark, f"{state_path(out_dir, earlier)}/_SUCCESS"):
            return spark.read.parquet(state_path(out_dir, earlier))
    return None


def run_incremental(
    stream: DataFrame,
    contribute: Contribute,
    combine: Combine,
    publish: Publish,
    out_dir: str,
    checkpoint_dir: str,
    name: str,
    available_now: bool = True,
):
    """Start the streaming query; with ``available_now`` process every file that
    is there and stop.  Returns the streaming query (already finished when
    ``available_now``)."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = contribute(batch)
        previous = _previous_state(spark, out_dir, batch_id)
        merged = combine(part if previous is None else previous.unionByName(part))
        merged.write.mode("overwrite").option("compression", "zstd").parquet(state_path(out_dir, batch_id))
        state = spark.read.parquet(state_path(out_dir, batch_id))
        replace_published(publish(state), f"{out_dir}/published")
        log.info("%s: batch %d published", name, batch_id)

    # no fixed query name: two runs of the same job may be active at once
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_published(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return try_read_parquet(spark, published_path(f"{out_dir}/published"))


def file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a declared schema,
    oldest first, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )
