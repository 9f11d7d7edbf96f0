"""Allow or block pages by their address, and carry the decision to aliases of a page.

Rules name a host, with its subdomains, and the start of a path.  Pages that no
rule fits take the decision of the pages they are equivalent to: a canonical
link, a redirect in the page, and the redirects that sites make by convention
(to the bare host, without a trailing slash or `.html`) connect addresses, and
an explicit allow anywhere among them outweighs every block.  Everything is
DataFrame work; nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from launchlens.operators.components import components

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL_TAG = r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
REFRESH_TAG = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=([^"'\s>]+)"""


HAS_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:"


class Rule(NamedTuple):
    """`verdict` (allow or block) for a host, its subdomains, and paths that start with `path`."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between `://` and the next of / ? #, in lower case; empty without `://` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, AFTER_SCHEME, 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without `://` or for null."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    out = F.lit(None).cast("struct<text: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # the last one wins
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("text"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def linked_address(link: Column, host: Column, path: Column) -> Column:
    """Host and path that a link leads to from a page with `host` and `path`; empty for an empty link or one to no page.

    Relative links start from the page's folder, or with a slash from its host.
    """
    own = F.regexp_extract(link, "^[^?#]*", 0)
    folder = F.concat(F.regexp_extract(path, "(?s)^(.*)/", 1), F.lit("/"))
    full = F.when(own == "", path).when(F.startswith(own, F.lit("/")), own).otherwise(F.concat(folder, own))
    steps = F.aggregate(F.split(full, "/"), F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))))
    return (F.when(link == "", "").when(link.rlike(HAS_SCHEME), F.concat(host_of(link), path_of(link)))
            .when(F.startswith(link, F.lit("//")), F.concat(host_of(F.concat(F.lit("http:"), link)), path_of(F.concat(F.lit("http:"), link))))
            .otherwise(F.concat(host, F.when(full.contains("/."), F.concat_ws("/", steps)).otherwise(full))))


def settled(host: Column, path: Column) -> Column:
    """Where a site sends an address by convention: the bare host, no trailing slash, index page or `.html`."""
    return F.concat(F.regexp_replace(host, r"^(www|m|amp)\.", ""), F.regexp_replace(path, r"(/index)?(\.html?|/)?$", ""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of `pages` (page_id, url, html).

    Without a rule of its own, a page is allowed if an equivalent address is
    allowed by a rule, else blocked if one is blocked, else `otherwise`.  A null
    url, or one without `://`, has an empty host and path and no equivalents.
    Repeated rows are all returned.  Other columns of `pages` are left out.
    """
    url = F.col("url")
    seen = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"),
                        F.array(*(F.regexp_extract("html", tag, 1) for tag in (CANONICAL_TAG, REFRESH_TAG))).alias("sent"))
    seen = seen.withColumns({"address": F.when(F.col("host") != "", F.concat("host", "path")),
                             "own": fitting_rule(rules, F.col("host"), F.col("path"))})
    sent = F.filter(F.transform("sent", lambda x: linked_address(x, F.col("host"), F.col("path"))), lambda x: x != "")
    links = seen.select(F.col("address").alias("a"), F.explode(F.concat(
        F.array(settled(F.col("host"), F.col("path"))), F.coalesce(sent, F.array()))).alias("b"))
    groups = components(links)

    address = seen.select("page_id", "host", "path", "address", "own")
    decided = (address.where("own is not null").groupBy("address").agg(F.min("own.verdict").alias("verdict"))
               .join(groups, F.col("address") == F.col("node"))
               .groupBy("component").agg(F.min("verdict").alias("inherited")))  # "allow" comes before "block"
    known = groups.join(decided, "component").select(F.col("node").alias("address"), "inherited")
    return address.join(known, "address", "left").select(
        "page_id", "host", "path", F.col("own.text").alias("rule"),
        F.coalesce("own.verdict", "inherited", F.lit(otherwise)).alias("verdict"))
