"""Allowing and blocking pages by URL rules and by a list of blocked pages.

Rules name a host and a path prefix; the longest rule that fits decides.  The
rest is looked up in a list of canonical URLs, which may be large: a blocked
Bloom filter of bounded size passes the few possible hits to an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.bloom import bloom_filter, with_possible_hits
from starloom.llm.tables import keep


class UrlRule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: Query parameters that say where a visitor came from, not which page it is.
TRACKING_PARAMETERS = ("ref", "fbclid", "gclid", "utm_source", "utm_medium", "utm_campaign", "utm_term", "utm_content")
#: Host labels of mirrors that serve the same pages.
MIRROR_LABELS = ("www", "m", "mobile", "amp")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z as a-z; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host and path of the page, with the query parameters that choose it in order; null without a host."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^(?>.*?://)[^?#]*\?([^#]*)", 1)
    named = F.sort_array(F.filter(F.split(query, "&"), lambda p: (p != "") & ~F.split(p, "=")[0].isin(
        *TRACKING_PARAMETERS)))
    host = F.regexp_replace(host_of(url), f"^({'|'.join(MIRROR_LABELS)})\\.(?=.*\\.)", "")
    path = F.regexp_replace(path_of(url), "/+$", "")
    return F.when(host != "", F.concat(host, path, F.when(F.size(named) > 0, F.concat(F.lit("?"), F.array_join(named, "&")))
                                       .otherwise(F.lit(""))))


def _fits(rule: UrlRule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], listed: DataFrame, id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """One row per page: id, host, path, rule, verdict.

    ``rule`` is the longest fitting rule, written host then path; its verdict
    holds.  Where none fits, a page is blocked if its canonical URL is that of
    an entry in ``listed`` (one column of URLs), else allowed.  A null URL or
    one without ``://`` has an empty host and path and is allowed.  Repeated
    entries and repeated pages do no harm.
    """
    host, path = F.col("host"), F.col("path")
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    choice = F.coalesce(*[F.when(_fits(r, host, path), F.struct(F.lit(r.host + r.path).alias("rule"),
                                                                F.lit(r.verdict).alias("verdict"))) for r in ordered],
                        F.lit(None).cast("struct<rule: string, verdict: string>"))
    url = F.col(url_column).cast("string")
    judged = (pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
                           canonical_url(url).alias("canonical"))
              .withColumn("choice", choice))
    blocked = keep(listed.select(canonical_url(F.col(listed.columns[0]).cast("string")).alias("canonical"))
                   .where("canonical is not null").distinct())
    rows, blocks = bloom_filter(blocked, blocked.count())
    tested = with_possible_hits(judged, F.when(F.col("choice").isNull(), F.col("canonical")), "possible", rows, blocks)
    sure = tested.where(~F.col("possible")).withColumn("hit", F.lit(False))
    looked_up = (tested.where("possible").join(blocked.withColumn("found", F.lit(True)), "canonical", "left")
                 .withColumn("hit", F.coalesce("found", F.lit(False))).drop("found"))
    return (sure.unionByName(looked_up)
            .select(F.col("id").alias(id_column), "host", "path", F.col("choice.rule").alias("rule"),
                    F.coalesce("choice.verdict", F.when(F.col("hit"), "block").otherwise("allow")).alias("verdict")))
