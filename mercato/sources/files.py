"""Files: Parquet table folders and CSV exports.

Published tables live in one Parquet folder each, ``<root>/<layer>/<table>``,
replaced as a whole on every publish.  CSV exports are read with their declared
schema, so zip prefixes keep their leading zeros and money stays decimal.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.sources.schemas import source_schema
from mercato.sources.tables import conform

log = logging.getLogger(__name__)

# CSV dialect of the exports: RFC 4180 quoting (a quote inside a field is doubled),
# NULL as an empty unquoted field, empty text as "", white space kept as is.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# Writing: NULL as nothing, empty text as "".  Reading: Spark turns an unquoted empty
# field into NULL by itself, if no other text stands for NULL and "" stands for empty text.
CSV_WRITE_OPTIONS = CSV_OPTIONS | {"nullValue": ""}
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\u0001", "emptyValue": ""}

# Tables whose free text may hold line breaks inside quoted fields.  Such files
# must be read whole (one task per file), so only they pay for it.
MULTI_LINE_TABLES = frozenset({"order_reviews"})


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, lengths and modification times of all files below ``paths``.
    It changes when a file is written, replaced or removed; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    row = F.xxhash64("path", "length", "modificationTime")
    found = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(row), F.sum(row.cast("decimal(38,0)"))).first()
    return "-".join(str(x or 0) for x in found)


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it does not exist."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


#: Folder in which a published table keeps its rows.
_CURRENT = ("copy", "current")


def published_path(folder: str) -> str:
    """Where the rows of the table that ``replace_published`` keeps in ``folder`` lie."""
    return f"{folder}/{'='.join(_CURRENT)}"


def replace_published(df: DataFrame, folder: str) -> int:
    """Replace a published table only once all new rows are written; returns their number.

    The rows form one partition of ``folder``, which Spark writes aside and exchanges when
    the write succeeds.  If it fails half-way, readers keep the old copy.  Tables hold many
    ids of random digits, which zstd stores in half the space of the default codec."""
    seen = Observation()
    column, value = _CURRENT
    rows = df.observe(seen, F.count(F.lit(1)).alias("rows")).withColumn(column, F.lit(value))
    writer = rows.write.mode("overwrite").options(partitionOverwriteMode="dynamic", compression="zstd")
    writer.partitionBy(column).parquet(folder)
    count = int(seen.get["rows"])
    if not count:
        # A partition without rows is not written, so the old one would stay.
        overwrite_parquet(df, published_path(folder))
    return count


def read_csv(
    spark: SparkSession,
    path: str,
    table: str | None = None,
    multi_line: bool | None = None,
    infer: bool = False,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV export with a header.

    With ``table`` the declared schema of that source is applied; with ``infer``
    Spark infers types instead (zip prefixes then lose leading zeros); with
    neither, every column is text.  Extra
    ``null_tokens`` (such as ``NA``) become NULL in text columns.
    """
    if multi_line is None:
        multi_line = table in MULTI_LINE_TABLES
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(bool(multi_line)).lower())
    if table is not None and not infer:
        df = reader.schema(source_schema(table)).csv(path)
    else:
        df = reader.option("inferSchema", str(bool(infer)).lower()).csv(path)
    for token in null_tokens:
        df = df.select(
            *[
                F.when(F.col(c) != F.lit(token), F.col(c)).alias(c) if t == "string" else F.col(c)
                for c, t in df.dtypes
            ]
        )
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV part files in the exports' dialect (replacing ``path``)."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


@dataclass(frozen=True)
class ManifestEntry:
    path: str
    table: str


class LoadFailed(RuntimeError):
    """Some manifest files could not be loaded; ``report`` lists every file."""

    def __init__(self, failed: Sequence[str], report: DataFrame):
        super().__init__(f"could not load: {', '.join(failed)}")
        self.failed = list(failed)
        self.report = report


def load_manifest(
    spark: SparkSession,
    manifest: Sequence[ManifestEntry],
    target_dir: str,
    sentinels: Sequence[str] = ("shop_orders",),
) -> DataFrame:
    """Load CSV exports into source tables (``<target_dir>/<table>.parquet``).

    When every sentinel table already has rows, nothing is read or written and the
    report is empty.  Otherwise each manifest entry is loaded with its table's
    declared schema and replaces that table; a missing or unreadable file is
    recorded and the load carries on.  The report is (table_name, status,
    row_count); if any file failed, :class:`LoadFailed` is raised after all
    files were tried, carrying the report.
    """
    schema = "table_name string, status string, row_count bigint"
    if sentinels and all(_has_rows(spark, f"{target_dir}/{s}.parquet") for s in sentinels):
        log.info("sources already loaded; skipping the load")
        return spark.createDataFrame([], schema)
    outcomes, failed = [], []
    for entry in manifest:
        try:
            if not path_exists(spark, entry.path):
                raise FileNotFoundError(entry.path)
            df = conform(read_csv(spark, entry.path, entry.table), source_schema(entry.table))
            rows = _write_counted(df, f"{target_dir}/{entry.table}.parquet")
            outcomes.append((entry.table, "loaded", rows))
            log.info("loaded %s from %s: %d rows", entry.table, entry.path, rows)
        except Exception as exc:  # any read or write problem of one file
            log.warning("could not load %s: %s", entry.path, exc)
            outcomes.append((entry.table, "failed", None))
            failed.append(entry.path)
    report = spark.createDataFrame(outcomes, schema)
    if failed:
        raise LoadFailed(failed, report)
    return report


def _has_rows(spark: SparkSession, path: str) -> bool:
    df = try_read_parquet(spark, path)
    return df is not None and not df.isEmpty()


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to ``path`` (replacing it) and return the rows written,
    counted during the write."""
    seen = Observation()
    overwrite_parquet(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return int(seen.get["rows"])
