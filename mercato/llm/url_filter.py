"""Allow or block pages by URL rules, and carry decisions over to aliases.

A rule names a host and the beginning of a path.  It fits the host and all its
subdomains; of several fitting rules the longest decides.  Pages without a rule
may still be aliases of a judged URL: redirects, canonical links and spellings
that servers redirect (http to https, a closing slash, a fragment) link URLs into
groups, found as connected components.  A group with an allowed URL is allowed; if
it has none but a blocked one, it is blocked; all other pages are allowed.

Edge cases: a URL that is NULL or has no ``://`` has an empty host and path and is
allowed; repeated rows get equal verdicts; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.texts import read_table
from mercato.operators.graph import component_labels, settled
from mercato.session import ensure_checkpoint_dir


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"\A([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The decision for each different (host, path) of ``urls`` that a rule of
    (verdict, host, path) fits: (host, path, rule, ruling)."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = urls.select("host", "path").where("host != ''").distinct().withColumn("_end", F.explode(ends))
    given = rules.select(F.col("verdict").alias("_verdict"), F.col("host").alias("_host"), F.col("path").alias("_start"))
    fits = asked.join(given, (F.col("_end") == F.col("_host")) & F.col("path").startswith(F.col("_start")))
    name = F.concat("_host", "_start")
    best = F.max(F.struct(F.length(name).alias("length"), name.alias("rule"), F.col("_verdict").alias("ruling")))
    return fits.groupBy("host", "path").agg(best.alias("_best")).select("host", "path", "_best.rule", "_best.ruling")


def plain_url(url: Column) -> Column:
    """The spelling to which a server redirects the others."""
    scheme = F.regexp_replace(F.translate(F.substring_index(url, "://", 1), _UPPER, _LOWER), r"\Ahttp\z", "https")
    path = F.regexp_replace(url_path(url), r"/+\z", "")
    query = F.regexp_extract(_after_scheme(url), r"\A[^?#]*(\?[^#]*)", 1)
    return F.concat(scheme, F.lit("://"), url_host(url), path, query)


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs of URLs that name one page: (url, alias)."""
    url, html = F.col("url"), F.col("html")
    canonical = F.regexp_extract(html, r"""(?i)(<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>)""", 1)
    refresh = F.regexp_extract(html, r"""(?i)(<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>)""", 1)
    targets = F.array(
        F.regexp_extract(canonical, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
        F.regexp_extract(refresh, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1),
    )
    found = pages.where(F.instr(url, "://") > 0).select("url", F.explode(F.array_append(targets, plain_url(url))).alias("_to"))
    base = F.concat(F.substring_index(url, "://", 1), F.lit("://"), url_host(url))
    to = F.col("_to")
    whole = (
        F.when(F.instr(to, "://") > 0, to)
        .when(to.startswith("//"), F.concat(F.substring_index(url, "://", 1), F.lit(":"), to))
        .when(to.startswith("/"), F.concat(base, to))
        .when(to != "", F.concat(base, F.regexp_extract(url_path(url), r"\A(.*/)", 1), to))
    )
    linked = found.select("url", whole.alias("alias")).where("alias is not null")
    return linked.union(linked.select("alias", plain_url(F.col("alias")))).distinct()


def filter_urls(pages: DataFrame, rules: Sequence[Rule] | DataFrame = RULES) -> DataFrame:
    """Judge a table of (page_id, url, html): (page_id, host, path, rule, verdict)."""
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), "verdict string, host string, path string")
    place = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    ensure_checkpoint_dir(pages.sparkSession)
    links, _ = settled(alias_links(pages))  # the pages' html is searched once
    groups = component_labels(links)
    known = links.select("url").union(links.select("alias")).distinct().join(
        groups.withColumnRenamed("node", "url"), "url", "left"
    ).withColumn("component", F.coalesce("component", "url"))
    judged = known.withColumns(place)
    decided = judged.join(ruled(judged, rules), ["host", "path"]).groupBy("component").agg(
        F.when(F.bool_or(F.col("ruling") == "allow"), "allow").otherwise("block").alias("_group_verdict")
    )
    inherited = known.join(decided, "component").select("url", "_group_verdict")
    placed = pages.select("page_id", "url").withColumns(place)
    return (
        placed.join(ruled(placed, rules), ["host", "path"], "left")
        .join(inherited, "url", "left")
        .select("page_id", "host", "path", "rule", F.coalesce("ruling", "_group_verdict", F.lit("allow")).alias("verdict"))
    )


def url_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all pages of a folder."""
    return filter_urls(read_table(spark, folder, "pages").select("page_id", "url", "html"))
