"""A content-addressed archive of web pages with exact WARC record headers.

An archive is a folder of two Parquet tables.  ``payloads`` stores every
different payload once under its SHA-256 digest.  ``headers`` stores one record
per page: the header block as a WARC 1.1 file would hold it, and the digest.
Of records with equal payloads of at least ``revisit_bytes``, the one with the
largest page id is the response and the others are revisits that refer to it;
shorter payloads are cheap enough to always be responses.  Readers join the two
tables, and reading fails where a payload does not match its digest.

Edge cases: a NULL html is an empty payload; a NULL url leaves out the target URI;
NULL ids come after all others; of repeated rows with the largest id one is the
response; an empty table makes an empty archive; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.texts import read_table
from mercato.session import new_run_dir

_END = "\r\n"


def _line(name: str, value: Column) -> Column:
    """One header line; nothing where the value is NULL."""
    return F.concat(F.lit(f"{name}: "), value, F.lit(_END))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 1000) -> None:
    """Archive a table of (page_id, url, html) in a new folder; ``date`` is the time
    of capture that the headers state."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    stored = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
    stored.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{folder}/payloads")

    rows = pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), F.sha1(payload).alias("sha1"), F.length(payload).alias("bytes"))
    latest = rows.groupBy("digest").agg(F.max("page_id").alias("_latest"))
    repeats = Window.partitionBy("digest", "page_id").orderBy("url")
    rows = rows.withColumn("_nth", F.row_number().over(repeats)).join(latest, "digest")
    original = F.col("page_id").eqNullSafe(F.col("_latest")) & (F.col("_nth") == 1)
    response = original | (F.col("bytes") < revisit_bytes)

    def record_id(page: Column, nth: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), nth.cast("string"), F.lit(">"))

    # White space and control characters cannot stand in a header, so they are written as in a URL.
    url = F.col("url")
    for code in (*range(33), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _line("WARC-Type", F.when(response, "response").otherwise("revisit")),
        _line("WARC-Record-ID", record_id(F.col("page_id"), F.col("_nth"))),
        _line("WARC-Date", F.lit(date)),
        F.coalesce(_line("WARC-Target-URI", url), F.lit("")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(response, F.lit("")).otherwise(
            F.concat(
                _line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                _line("WARC-Refers-To", record_id(F.col("_latest"), F.lit(1))),
            )
        ),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(response, F.col("bytes")).otherwise(0).cast("string")),
        F.lit(_END),
    )
    rows.select(header.alias("header"), "digest").write.parquet(f"{folder}/headers")


def _field(name: str, pattern: str) -> Column:
    """A value of the header block, NULL where the line is missing."""
    found = F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def _parsed() -> list[Column]:
    return [
        _field("WARC-Record-ID", r"<urn:page:(-?\d*):\d+>").cast("bigint").alias("page_id"),
        _field("WARC-Type", r"(\w+)").alias("record_type"),
        _field("WARC-Refers-To", r"<urn:page:(-?\d*):\d+>").cast("bigint").alias("refers_to"),
    ]


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads, each checked against its digest."""
    damaged = F.concat(F.lit("damaged payload "), F.col("digest"))
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(F.raise_error(damaged))
    return spark.read.parquet(f"{folder}/payloads").select("digest", checked.alias("payload"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: (page_id, payload_bytes, payload_digest, record_type,
    refers_to), from the headers and the full payload that each stands for."""
    sizes = _payloads(spark, folder).select(
        "digest", F.length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    records = spark.read.parquet(f"{folder}/headers").select("digest", *_parsed())
    return records.join(sizes, "digest").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Original records: (page_id, html, record), where ``record`` holds the bytes of
    the WARC record and ``html`` the full payload, for revisits too."""
    records = spark.read.parquet(f"{folder}/headers").select("digest", "header", *_parsed())
    block = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.join(_payloads(spark, folder), "digest").select(
        "page_id",
        F.decode("payload", "UTF-8").alias("html"),
        F.concat(F.encode("header", "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"),
    )


def archive_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder, then list the records read back."""
    archive = new_run_dir(spark, "warc")
    write_archive(read_table(spark, folder, "pages").select("page_id", "url", "html"), archive)
    return read_index(spark, archive)
