"""The refresh: sources -> Bronze -> Silver -> Gold -> validation.

Layout: every published table is a Parquet folder below ``<root>/<layer>/<table>``,
replaced only once its new rows are completely written; with a database URL the same
rows also go to ``<LAYER>.<table>`` in the database.

Publishing computes a result once: it is checkpointed into the shared folder
(``spark.checkpoint.dir``) while its row count and completeness figures are
observed, refused if empty (the old copies then stay), and only then written to
Parquet and to the database, both from the checkpointed rows, so the two copies
cannot differ.  Gold reads the *written* Silver tables, which cuts lineage and
gives all four marts one consistent snapshot.

Each run records a fingerprint of its sources, and each step its report, under
``<root>/_progress/run-<number>``.  If the last run over the same root stopped early and
the sources are still the same, a rerun skips its finished steps and redoes the
unfinished one.  In any other case all steps run anew, so what earlier runs left never
ends up in the tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.plans import gold
from mercato.plans.quality import CheckFailed, count_report, gate, source_readiness
from mercato.plans.silver import orders_enriched, products_translated
from mercato.session import ensure_checkpoint_dir, new_run_dir
from mercato.sources import jdbc
from mercato.sources.files import files_fingerprint, path_exists, published_path, replace_published, try_read_parquet
from mercato.sources.schemas import GOLD_TABLES, SILVER_TABLES, SOURCE_TABLES
from mercato.sources.tables import read_source, table_path

log = logging.getLogger(__name__)

#: Every table that a full refresh publishes.
LAYERS = {"bronze": SOURCE_TABLES, "silver": SILVER_TABLES, "gold": GOLD_TABLES}

PublishHook = Callable[[str, str], None]


class EmptyResult(ValueError):
    """A result that should be published has no rows; nothing was written."""


@dataclass(frozen=True)
class Warehouse:
    """Where a refresh publishes: a Parquet root and optionally a database."""

    root: str
    database_url: str | None = None

    def path(self, layer: str, table: str) -> str:
        return published_path(self.folder(layer, table))

    def folder(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def db_table(self, layer: str, table: str) -> str:
        return f"{layer.upper()}.{table}"

    def marker(self, step: str) -> str:
        return f"{self.root}/_progress/{step}"


def publish(
    df: DataFrame,
    wh: Warehouse,
    layer: str,
    table: str,
    figures: dict[str, F.Column] | None = None,
    on_publish: PublishHook | None = None,
) -> dict[str, int]:
    """Compute ``df`` once, refuse it if empty, then replace its Parquet copy and
    its database copy.  Returns the observed row count and ``figures``."""
    ensure_checkpoint_dir(df.sparkSession)
    seen = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")] + [c.alias(n) for n, c in (figures or {}).items()]
    rows_once = df.observe(seen, *metrics).checkpoint(eager=True)
    observed = {k: int(v) for k, v in seen.get.items()}
    if observed["rows"] == 0:
        raise EmptyResult(f"{layer}.{table} is empty; the published copies were left as they were")
    if wh.database_url:
        # the two sinks read the same checkpointed rows and are written at the
        # same time, so the database copy does not wait for the Parquet copy
        with ThreadPoolExecutor(max_workers=2) as pool:
            writes = [
                pool.submit(replace_published, rows_once, wh.folder(layer, table)),
                pool.submit(jdbc.overwrite, rows_once, wh.database_url, wh.db_table(layer, table)),
            ]
            for w in writes:
                w.result()
    else:
        replace_published(rows_once, wh.folder(layer, table))
    log.info("published %s.%s: %d rows; %s", layer, table, observed["rows"], rows_once.dtypes)
    if on_publish:
        on_publish(layer, table)
    return observed


# -- progress markers -----------------------------------------------------------

FIRST_STEP, LAST_STEP = "source_readiness", "output_validation"


def _finished(spark: SparkSession, wh: Warehouse, step: str) -> DataFrame | None:
    done = path_exists(spark, f"{wh.marker(step)}/_SUCCESS")
    return spark.read.parquet(wh.marker(step)) if done else None


def _finish(spark: SparkSession, wh: Warehouse, step: str, report: DataFrame) -> DataFrame:
    # the report is one row per table, so a single small file
    report.coalesce(1).write.mode("overwrite").parquet(wh.marker(step))
    return spark.read.parquet(wh.marker(step))


def _begin_run(spark: SparkSession, wh: Warehouse, sources: str, resume: bool) -> int:
    """The number of the last run, if it stopped early over the same sources and is to be
    resumed, or else of a new one.  Markers of earlier runs stay, as a record."""
    last = 0
    while path_exists(spark, f"{wh.marker(f'run-{last + 1}/sources')}/_SUCCESS"):
        last += 1
    if last and resume and not path_exists(spark, f"{wh.marker(f'run-{last}/{LAST_STEP}')}/_SUCCESS"):
        if spark.read.parquet(wh.marker(f"run-{last}/sources")).first()["fingerprint"] == sources:
            return last
    _finish(spark, wh, f"run-{last + 1}/sources", spark.createDataFrame([(sources,)], "fingerprint string"))
    return last + 1


# -- steps ----------------------------------------------------------------------

BRONZE_REPORT = "table_name string, row_count bigint"


def bronze_snapshot(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    wh: Warehouse,
    tables=SOURCE_TABLES,
) -> DataFrame:
    """Copy each source unchanged (declared types, repeated rows, white space and
    all) to ``<root>/bronze/<table>``, counting rows while copying.  The first read
    or write error stops the step; tables already copied stay."""
    rows = []
    for t in tables:
        rows.append((t, replace_published(read_table(t), wh.folder("bronze", t))))
        log.info("bronze %s: %d rows", t, rows[-1][1])
    return spark.createDataFrame(rows, BRONZE_REPORT)


SILVER_REPORT = (
    "table_name string, row_count bigint, missing_payment bigint, missing_score bigint, missing_english bigint"
)


def silver_refresh(spark: SparkSession, wh: Warehouse, on_publish: PublishHook | None = None) -> DataFrame:
    """Build, check and publish the two Silver tables from Bronze.

    Each table is refused before writing when empty.  Missing payments, scores
    and translations are counted while the table is computed and only warned
    about."""

    def bronze(t: str) -> DataFrame:
        return spark.read.parquet(wh.path("bronze", t))

    oe = orders_enriched(bronze("shop_orders"), bronze("customers"), bronze("order_payments"), bronze("order_reviews"))
    o = publish(
        oe,
        wh,
        "silver",
        "orders_enriched",
        {
            "missing_payment": F.count_if(F.col("payment_value").isNull()),
            "missing_score": F.count_if(F.col("review_score").isNull()),
        },
        on_publish,
    )
    log.warning("orders_enriched: %d without payment, %d without review score", o["missing_payment"], o["missing_score"])
    pt = products_translated(bronze("products"), bronze("product_category_name_translation"))
    p = publish(
        pt,
        wh,
        "silver",
        "products_translated",
        {"missing_english": F.count_if(F.col("product_category_name_english").isNull())},
        on_publish,
    )
    log.warning("products_translated: %d without English category", p["missing_english"])
    return spark.createDataFrame(
        [
            ("orders_enriched", o["rows"], o["missing_payment"], o["missing_score"], None),
            ("products_translated", p["rows"], None, None, p["missing_english"]),
        ],
        SILVER_REPORT,
    )


def gold_marts(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    """The four Gold marts over the published Silver tables and Bronze items and
    sellers (one snapshot)."""
    oe = spark.read.parquet(wh.path("silver", "orders_enriched"))
    pt = spark.read.parquet(wh.path("silver", "products_translated"))
    items = spark.read.parquet(wh.path("bronze", "order_items"))
    sellers = spark.read.parquet(wh.path("bronze", "sellers"))
    return {
        "revenue_by_state": gold.revenue_by_state(oe),
        "revenue_by_category": gold.revenue_by_category(gold.delivered_multiplicity_from_silver(oe), items, pt),
        "delivery_delay_by_state": gold.delivery_delay_by_state(oe),
        "seller_satisfaction": gold.seller_satisfaction(oe, items, sellers),
    }


def gold_refresh(spark: SparkSession, wh: Warehouse, on_publish: PublishHook | None = None) -> DataFrame:
    """Publish the four Gold marts one at a time; refuse to start on empty Silver
    orders and refuse each empty mart before writing it."""
    oe = try_read_parquet(spark, wh.path("silver", "orders_enriched"))
    if oe is None or oe.isEmpty():
        raise EmptyResult("silver.orders_enriched is missing or empty; Gold was not refreshed")
    rows = []
    for name, mart in gold_marts(spark, wh).items():
        rows.append((name, publish(mart, wh, "gold", name, on_publish=on_publish)["rows"]))
    return spark.createDataFrame(rows, BRONZE_REPORT)


def read_gold(spark: SparkSession, wh: Warehouse, from_database: bool = False) -> dict[str, DataFrame | None]:
    """The four published Gold tables, from Parquet or from the database copy; None for a
    table that was never published."""
    if from_database:
        return {t: jdbc.read(spark, wh.database_url, wh.db_table("gold", t)) for t in GOLD_TABLES}
    return {t: try_read_parquet(spark, wh.path("gold", t)) for t in GOLD_TABLES}


def output_validation(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Count the Gold tables as stored; fail on a missing or empty one."""
    return gate(count_report(spark, read_gold(spark, wh)), "output validation")


FULL_REPORT = "layer string, table_name string, row_count bigint"


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    wh: Warehouse,
    on_publish: PublishHook | None = None,
    resume: bool = True,
) -> DataFrame:
    """Sources -> Bronze -> Silver -> Gold -> validation, stopping at the first
    failed step.  Returns (layer, table_name, row_count) for the 15 published
    tables.  With ``resume``, a run continues the last one over the same root if
    that stopped early and the sources' files are still the same, skipping its finished
    steps; otherwise every step runs anew."""
    there = [p for t in SOURCE_TABLES if path_exists(spark, p := table_path(source_dir, t))]
    number = _begin_run(spark, wh, files_fingerprint(spark, *there) if there else "", resume)

    def step(name: str, run: Callable[[], DataFrame]) -> DataFrame:
        name = f"run-{number}/{name}"
        done = _finished(spark, wh, name)
        if done is not None:
            log.info("step %s already finished; skipping", name)
            return done
        return _finish(spark, wh, name, run())

    step(FIRST_STEP, lambda: source_readiness(spark, source_dir))
    bronze = step("bronze", lambda: bronze_snapshot(spark, lambda t: read_source(spark, source_dir, t), wh))
    silver = step("silver", lambda: silver_refresh(spark, wh, on_publish))
    golds = step("gold", lambda: gold_refresh(spark, wh, on_publish))
    step(LAST_STEP, lambda: output_validation(spark, wh))
    return (
        bronze.select(F.lit("bronze").alias("layer"), "table_name", "row_count")
        .unionByName(silver.select(F.lit("silver").alias("layer"), "table_name", "row_count"))
        .unionByName(golds.select(F.lit("gold").alias("layer"), "table_name", "row_count"))
    )


def published_tables(spark: SparkSession, wh: Warehouse) -> dict[tuple[str, str], DataFrame]:
    """Every table a full refresh publishes, read back from Parquet."""
    out = {}
    for layer, tables in LAYERS.items():
        for t in tables:
            out[(layer, t)] = spark.read.parquet(wh.path(layer, t))
    return out


# -- queries over a snapshot folder: each run publishes into a fresh root ------


def fresh_warehouse(spark: SparkSession, label: str, with_database: bool = True) -> Warehouse:
    return Warehouse(new_run_dir(spark, label), jdbc.database_url(spark) if with_database else None)


def bronze_snapshot_query(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "bronze", with_database=False)
    return bronze_snapshot(spark, lambda t: read_source(spark, source_dir, t), wh)


def silver_refresh_query(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "silver")
    bronze_snapshot(spark, lambda t: read_source(spark, source_dir, t), wh)
    return silver_refresh(spark, wh)


def gold_refresh_query(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "gold")
    bronze_snapshot(spark, lambda t: read_source(spark, source_dir, t), wh)
    silver_refresh(spark, wh)
    return gold_refresh(spark, wh)


def output_validation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "validation")
    bronze_snapshot(spark, lambda t: read_source(spark, source_dir, t), wh)
    silver_refresh(spark, wh)
    gold_refresh(spark, wh)
    return output_validation(spark, wh)


def full_refresh_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return full_refresh(spark, source_dir, fresh_warehouse(spark, "refresh"))


def write_audit(spark: SparkSession, wh: Warehouse, silver_report: DataFrame) -> DataFrame:
    """Per column of each published Silver table: its position and Spark type
    name, and the rows written to the table."""
    written = {r["table_name"]: r["row_count"] for r in silver_report.collect()}
    rows = []
    for t in SILVER_TABLES:
        for i, (name, dtype) in enumerate(spark.read.parquet(wh.path("silver", t)).dtypes, start=1):
            rows.append((t, name, i, dtype, written[t]))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string, row_count bigint")


def write_audit_query(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark, "audit")
    bronze_snapshot(spark, lambda t: read_source(spark, source_dir, t), wh)
    return write_audit(spark, wh, silver_refresh(spark, wh))


def dual_sink_publish(df: DataFrame, wh: Warehouse, layer: str, table: str) -> DataFrame:
    """Publish ``df`` to Parquet and the database from the same computed rows,
    then read both copies back: (sink, row_count, equal)."""
    from mercato.operators.checksums import fingerprints
    from mercato.sources.tables import conform

    spark = df.sparkSession
    publish(df, wh, layer, table)
    parquet_copy = spark.read.parquet(wh.path(layer, table))
    db_copy = conform(jdbc.read(spark, wh.database_url, wh.db_table(layer, table)), parquet_copy.schema)
    prints = {r["name"]: r for r in fingerprints({"parquet": parquet_copy, "database": db_copy}).collect()}
    same = all(prints["parquet"][k] == prints["database"][k] for k in ("rows", "h1", "h2"))
    return spark.createDataFrame(
        [(sink, prints[sink]["rows"], same) for sink in ("parquet", "database")],
        "sink string, row_count bigint, equal boolean",
    )


def dual_sink_publish_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return dual_sink_publish(gold.revenue_by_state_query(spark, source_dir), fresh_warehouse(spark, "publish"), "gold", "revenue_by_state")


__all__ = ["CheckFailed", "EmptyResult", "Warehouse", "full_refresh", "publish"]
