"""Allow and block rules for page addresses, spread along redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.common import stored
from ledgerlark.llm.components import connected_components

#: (verdict, host, path): a rule holds for its host, all subdomains and paths that start with its path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def own_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    ordered = sorted(rules, key=lambda rule: len(rule[1] + rule[2]), reverse=True)
    fitting = [
        F.when(((host == name) | host.endswith("." + name)) & path.startswith(start),
               F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, start in ordered]
    return F.coalesce(*fitting)


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source, target`` of the canonical links and refresh redirects in the pages' HTML.

    Only absolute targets count.
    """
    canonical = F.regexp_extract(html, r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*>""", 0)
    targets = F.array(F.regexp_extract(canonical, r"""(?i)\bhref=["']?([a-z]+://[^"'\s>]+)""", 1),
                      F.regexp_extract(refresh, r"""(?i)\burl=["']?([a-z]+://[^"'\s>]+)""", 1))
    return (pages.select(F.col(url).alias("source"), F.explode(targets).alias("target"))
            .filter(F.col("source").isNotNull() & (F.col("target") != "")))


def judge_pages(pages: DataFrame, links: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES,
                page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict ``allow`` or ``block`` for every page.

    A page's own rule decides.  Pages without one share the fate of their
    aliases, the addresses connected to them by ``links`` (``source, target``):
    they are blocked if a rule blocks one of these, unless a rule allows another.
    Without either they are allowed.  Addresses that are only linked count too.

    Returns one row per input row: ``page_id, host, path, rule, verdict``.  Null
    addresses have no host, no path and no aliases.
    """
    judged = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                          url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("own", own_rule(F.col("host"), F.col("path"), rules))
    aliases = stored(connected_components(links, "source", "target"), "page-aliases")
    ruling = own_rule(url_host(F.col("node")), url_path(F.col("node")), rules)["verdict"]
    blocked = (aliases.groupBy("component")
               .agg(F.count_if(ruling == "block").alias("blocks"), F.count_if(ruling == "allow").alias("allows"))
               .filter("blocks > 0 and allows = 0").select("component"))
    spread = aliases.join(blocked, "component").select(F.col("node").alias("url"), F.lit("block").alias("spread"))
    return judged.join(spread, "url", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "spread", F.lit("allow")).alias("verdict"))
