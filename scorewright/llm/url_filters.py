"""Allow or block web pages by rules for hosts and paths, aliases included.

A blocked page is often reachable under other addresses. Redirects and canonical links
connect the addresses of one page; the connected components of these links are the pages, and
a decision for one address holds for all. Where rules disagree within a page, an allow rule
has precedence.
"""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scorewright.llm.components import connected_components
from scorewright.workspace import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Query parameters that only say where a visitor came from.
TRACKING = r"(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to /, ?, # or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(
        url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def usual_address(url: Column) -> Column:
    """The address that web servers usually redirect a url to; null without a host.

    https, no www. or m. before the host, no fragment, no tracking parameters, and a path
    without a closing slash, index page or .html.
    """
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(?:/index)?(?:\.html?)?/*$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, f"(?<![^&]){TRACKING}", ""), "^&+|&+$|&+(?=&)",
                             "")
    return F.when(host != "", F.concat(F.lit("https://"), host, path, F.when(
        query != "", F.concat(F.lit("?"), query)).otherwise("")))


@F.arrow_udf(StringType())
def resolved(urls: pa.Array, targets: pa.Array) -> pa.Array:
    """The full addresses of link targets as written in the markup of the pages at ``urls``;
    null for one that can't be read."""
    def join(url: str, target: str) -> str | None:
        try:
            return urljoin(url, unescape(target))
        except ValueError:
            return None
    return pa.array(map(join, urls.to_pylist(), targets.to_pylist()), pa.string())


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target): the canonical links and redirects that the pages' own markup states.

    Targets may be relative to the page's url. Those that aren't web addresses are left out.
    """
    head = F.coalesce("html", F.lit(""))
    canonical = [r"""(?is)<link\b[^>]*\brel=["']?canonical\b[^>]*\bhref=["']?([^"'\s>]+)""",
                 r"""(?is)<link\b[^>]*\bhref=["']?([^"'\s>]+)["']?[^>]*\brel=["']?canonical\b""",
                 r"""(?is)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*\burl=["']?([^"'\s>]+)"""]
    targets = F.array(*[F.regexp_extract(head, c, 1) for c in canonical])
    found = pages.select("url", F.explode(targets).alias("target")).where(
        (F.col("target") != "") & F.col("url").contains("://"))
    return (found.select("url", resolved("url", "target").alias("target"))
            .where(F.col("target").contains("://")))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each url, if there is one: (url, rule, verdict).

    urls: a column ``url`` of distinct values. rules: (host, path, verdict). A rule fits its host
    and all subdomains where the url's path starts with the rule's. Of rules for the same host
    and path, an allow rule wins.
    """
    parts = F.split(url_host(F.col("url")), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    asked = urls.select("url", url_path(F.col("url")).alias("at"), F.explode(domains).alias("host"))
    length = F.length("host") + F.length("path")
    best = F.max(F.struct(length.alias("length"), (F.col("verdict") == "allow").alias("allow"),
                          F.concat("host", "path").alias("rule"), F.col("verdict")))
    return (asked.join(rules, "host").where(F.col("at").startswith(F.col("path")))
            .groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Decide for every page whether its url is allowed.

    pages: page_id, url. rules: (host, path, verdict) with verdict allow or block, no nulls.
    links: (url, target) of known redirects and canonical links, null or repeated ones included.
    Every url is also linked with its usual address.

    Returns (page_id, host, path, rule, verdict) for every row. A url with a rule of its own gets
    that rule's verdict. Another one gets allow if a rule allows one of its aliases, else block if
    a rule blocks one, else allow. So does a null url or one without ``://``, which has no alias.
    """
    job = "urls"
    urls = pages.select("url").where("url is not null").distinct()
    if links is not None:
        links = stored(links.toDF("url", "target").where("url is not null and target is not null")
                       .distinct(), job)
        urls = urls.union(links.select("url")).union(links.select("target")).distinct()
    ruled = matching_rules(urls, rules)
    known = stored(urls.join(ruled, "url", "left")
                   .withColumn("page", F.coalesce(usual_address(F.col("url")), "url")), job)
    if links is None:
        known = known.withColumn("root", F.col("page"))
    else:
        # Usual addresses stand for their urls, so only links between different ones remain.
        far = links.select(F.coalesce(usual_address(F.col("url")), "url").alias("a"),
                           F.coalesce(usual_address(F.col("target")), "target").alias("b"))
        roots = connected_components(far).withColumnRenamed("node", "page")
        known = known.join(roots, "page", "left").withColumn("root", F.coalesce("root", "page"))
    decided = stored(known.groupBy("root").agg(F.min("verdict").alias("alias_verdict")), job)
    judged = stored(known.join(decided, "root").select(
        "url", "rule", F.coalesce("verdict", "alias_verdict").alias("verdict")), job)
    return pages.select("page_id", "url").join(judged, "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))
