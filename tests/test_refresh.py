"""The refresh end to end: publishing, gates, resumption and the database copy."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from mercato.plans import gold, refresh
from mercato.plans.refresh import EmptyResult, Warehouse
from mercato.sources import jdbc
from mercato.sources.files import published_path, replace_published


def _wh(tmp_path, name="wh"):
    return Warehouse(str(tmp_path / name), f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true")


def test_empty_result_leaves_old_copy(spark, tmp_path):
    wh = Warehouse(str(tmp_path / "w"))
    refresh.publish(spark.range(3), wh, "gold", "t")
    with pytest.raises(EmptyResult):
        refresh.publish(spark.range(3).where(F.col("id") < 0), wh, "gold", "t")
    assert spark.read.parquet(wh.path("gold", "t")).count() == 3


def test_validation_fails_on_missing_gold(spark, tmp_path):
    with pytest.raises(refresh.CheckFailed):
        refresh.output_validation(spark, Warehouse(str(tmp_path / "none")))


def test_write_audit_and_dual_sink(spark, sf001):
    audit = refresh.write_audit_query(spark, sf001).collect()
    types = {(r.table_name, r.column_name): r.data_type for r in audit}
    assert types[("orders_enriched", "order_purchase_timestamp")] == "timestamp_ntz"
    assert types[("orders_enriched", "payment_value")] == "decimal(38,2)"
    assert len(audit) == 16
    sinks = refresh.dual_sink_publish_query(spark, sf001).collect()
    assert {r.sink for r in sinks} == {"parquet", "database"} and all(r.equal for r in sinks)


def test_second_refresh_publishes_changed_sources(spark, sf001, odd_dir, tmp_path):
    wh = refresh.Warehouse(str(tmp_path / "wh"))
    refresh.full_refresh(spark, sf001, wh)
    report = refresh.full_refresh(spark, odd_dir, wh).collect()
    for r in report:
        if r["layer"] == "bronze":
            assert r["row_count"] == spark.read.parquet(f"{odd_dir}/{r['table_name']}.parquet").count()
        assert r["row_count"] == spark.read.parquet(wh.path(r["layer"], r["table_name"])).count()


def test_failed_write_leaves_the_old_copy(spark, tmp_path):
    folder = str(tmp_path / "table")
    assert replace_published(spark.range(100), folder) == 100
    failing = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        replace_published(failing, folder)
    assert spark.read.parquet(published_path(folder)).count() == 100
    assert replace_published(spark.range(7), folder) == 7
    assert spark.read.parquet(published_path(folder)).columns == ["id"]
    assert spark.read.parquet(published_path(folder)).count() == 7
    assert replace_published(spark.range(0), folder) == 0
    assert spark.read.parquet(published_path(folder)).count() == 0
