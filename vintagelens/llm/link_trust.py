"""Allow or block URLs by rules, and by the trust that hosts pass on in links.

Rules decide the URLs they fit. For the others, trust starts at hosts whose
pages the rules mostly allow and flows along links; distrust starts at hosts
whose pages they mostly block and flows against links, to those who point
there. Both are personalised PageRanks over host edges, worked out in Spark with
its own functions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelens.llm.stored import stored

#: (verdict, host, path): a rule fits its host and all subdomains, where the path starts with its own.
Rule = tuple[str, str, str]

DAMPING = 0.85
#: Rank still moving when propagation stops, as a share of all trust and distrust.
SETTLED = 0.01
#: A host is blocked from this share of distrust in all that reached it.
BLOCKED_FROM = 0.5

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Start of a link, and the host of an absolute address in what follows it, read once from its start.
_LINK = r"(?i)<a(?=\s)"
_LINK_HOST = r"""(?i)^[^>]*?\shref\s*+=\s*+["']?+(?:[a-z][a-z0-9+.-]*+:)?+//([^/?#"'\s>]++)"""


def host_of(url: Column) -> Column:
    """What follows the first ://, up to /, ? or #, with A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as struct (verdict, rule); null if none fits."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, site, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(site + start).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (source, target) between different hosts, from pages (host, html)."""
    after = F.slice(F.split("html", _LINK), 2, 1 << 30)
    targets = F.array_remove(F.array_distinct(F.transform(after, lambda x: F.regexp_extract(x, _LINK_HOST, 1))), "")
    links = pages.filter("host != ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    links = links.select("source", F.translate("target", ascii_uppercase, ascii_lowercase).alias("target"))
    return links.filter("source != target").distinct()


def _flow(ranks: DataFrame, links: DataFrame, rank: str, start: str, end: str) -> DataFrame:
    """Per host what its neighbours pass to it, each an equal part to every link."""
    degree = links.groupBy(F.col(start).alias("host")).agg(F.count("*").alias("degree"))
    parts = ranks.join(degree, "host").select(F.col("host").alias(start), (F.col(rank) / F.col("degree")).alias("part"))
    return links.join(parts, start).groupBy(F.col(end).alias("host")).agg(F.sum("part").alias(f"{rank}_in"))


def propagate_trust(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """Per host of seeds (host, trusted, distrusted) and links: host, trust, distrust.

    Rounds go on until no more than a share of settled moves in one. What a
    host without links would pass on is lost.
    """
    hosts = links.select(F.col("source").alias("host")).union(links.select("target")).union(seeds.select("host")).distinct()
    seeded = hosts.join(seeds, "host", "left").fillna(0.0, ["trusted", "distrusted"])
    totals = seeded.agg(F.sum("trusted").alias("t"), F.sum("distrusted").alias("d")).first()
    shares = [(F.col(c) / F.lit(float(total or 0) or 1.0)).alias(c) for c, total in (("trusted", totals.t), ("distrusted", totals.d))]
    seeded = seeded.select("host", *shares).transform(stored)
    ranks = seeded.select("host", "trusted", "distrusted", F.col("trusted").alias("trust"), F.col("distrusted").alias("distrust"))
    if links.isEmpty():
        return ranks.select("host", "trust", "distrust")
    moving = 2.0
    while moving > settled:
        trust = _flow(ranks, links, "trust", "source", "target")
        distrust = _flow(ranks, links, "distrust", "target", "source")
        moved = ranks.join(trust, "host", "left").join(distrust, "host", "left")
        kept = lambda seed, flow: (1 - damping) * F.col(seed) + damping * F.coalesce(F.col(flow), F.lit(0.0))
        after = {"trust": kept("trusted", "trust_in"), "distrust": kept("distrusted", "distrust_in")}
        change = sum(F.abs(new - F.col(old)) for old, new in after.items())
        ranks = moved.select("host", "trusted", "distrusted", *(new.alias(old) for old, new in after.items()), change.alias("change")).transform(stored)
        moving = ranks.agg(F.sum("change")).first()[0] or 0.0
    return ranks.select("host", "trust", "distrust")


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], blocked_from: float = BLOCKED_FROM, id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Per page: id, host, path, rule, verdict, trust, distrust.

    rule is the rule that decided, or null. Without one, a host is blocked if
    distrust makes up at least blocked_from of what reached it, and allowed if
    nothing did. Null URLs and those without :// have an empty host and path and
    are allowed. Null html has no links; repeated rows are judged alike.
    """
    rows = pages.select(F.col(id).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    rows = rows.withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    share = lambda verdict: F.avg(F.coalesce(F.col("found.verdict") == verdict, F.lit(False)).cast("double"))
    hosts = rows.filter("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    most = lambda c: F.when(F.col(c) > 0.5, F.col(c)).otherwise(0.0)
    seeds = hosts.select("host", most("allowed").alias("trusted"), most("blocked").alias("distrusted"))
    links = host_links(pages.select(host_of(F.col(url)).alias("host"), F.col(html).alias("html"))).transform(stored)
    ranks = propagate_trust(seeds, links)
    reached = F.col("trust") + F.col("distrust")
    by_links = F.when((reached > 0) & (F.col("distrust") >= blocked_from * reached), "block").otherwise("allow")
    judged = rows.join(ranks, "host", "left")
    return judged.select(
        F.col("id").alias(id), "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_links).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
