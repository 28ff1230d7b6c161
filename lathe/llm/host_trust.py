"""Allowing and blocking web pages by rules, and by trust that spreads over links between hosts.

Trust starts at hosts with allowed pages and follows links: what a trusted host
links to is likely good.  Distrust starts at blocked hosts and follows links
backwards: who links to a blocked host is likely bad, however many others link there too.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lathe.llm.common import stored

#: (verdict, host and path).  A rule fits its host and all below it, for paths that start with its own.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: Hosts named in a link with a host, or after the @ of an address.
LINKED = r"(?://|@)([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for a null url and one without ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return tuple(F.coalesce(c, F.lit("")) for c in (ascii_lower(F.regexp_extract(url, whole, 1)), F.regexp_extract(url, whole, 2)))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def spread(edges: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85, shared_by: Column | None = None) -> DataFrame:
    """Personalised PageRank from several sets of seeds at once: (walk, host, value).

    ``edges``: (walk, source, target), ``seeds``: (walk, host), both distinct.
    Each seed starts with 1 - damping, so values do not shrink with the number
    of hosts.  What reaches a host without links ends there.  An edge passes on
    ``damping`` divided by the number of edges with the same ``shared_by``, which
    is the source unless another host is given.
    """
    edges = edges.withColumn("_by", F.col("source") if shared_by is None else shared_by)
    out = edges.groupBy("walk", "_by").agg(F.count("target").alias("_links"))
    edges = stored(edges.join(out, ["walk", "_by"]).select("walk", "source", "target", (damping / F.col("_links")).alias("part")), "host-links")
    start = stored(seeds.select("walk", "host", F.lit(1 - damping).alias("value")), "host-seeds")
    values = start
    for done in range(1, rounds + 1):
        passed = edges.join(values.withColumnRenamed("host", "source"), ["walk", "source"]).select("walk", F.col("target").alias("host"), (F.col("value") * F.col("part")).alias("value"))
        values = passed.union(start).groupBy("walk", "host").agg(F.sum("value").alias("value"))
        if done % 3 == 0:
            values = stored(values, "host-values")
    return values


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) added.

    A page follows the longest rule that fits.  Others are blocked if their
    host's distrust is over its trust; a host that no link ties to any seed is
    allowed, as are pages without a host.  Hosts with an allowed page are
    trusted; blocked are those that a block rule covers from the root path,
    with pages here or only linked to.  Null pages link nowhere.

    In both directions a link counts as its share of all links of the host that
    has it.  So distrust is the mean over what a host links to, and stays the
    same when more hosts link to the same blocked one.
    """
    host, path = host_and_path(F.col(url))
    named = pages.select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")], host.alias("host"), path.alias("path"))
    judged = named.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    # Links name hosts without user and port.
    sited = judged.withColumn("_site", F.regexp_extract("host", r"([^@:]*)(?::[0-9]*)?$", 1))
    kind = {rule: verdict for verdict, rule in rules}
    allowed, whole = [r for r, v in kind.items() if v == "allow"], [r for r, v in kind.items() if v == "block" and r.endswith("/") and r.count("/") == 1]
    seeds = sited.filter(F.col("rule").isin(allowed + whole)).select(F.when(F.col("rule").isin(allowed), "trust").otherwise("distrust").alias("walk"), F.col("_site").alias("host"))
    links = sited.filter("_site != ''").select(F.col("_site").alias("host"), F.explode(F.array_distinct(F.regexp_extract_all(F.col(html), F.lit(LINKED), F.lit(1)))).alias("_to"))
    links = stored(links.select("host", ascii_lower(F.col("_to")).alias("to")).filter("host != to").distinct(), "links")
    targets = links.filter(fitting_rule(F.col("to"), F.lit("/"), rules).isin(whole)).select(F.lit("distrust").alias("walk"), F.col("to").alias("host"))
    seeds = seeds.union(targets).distinct()
    edges = links.select(F.lit("trust").alias("walk"), F.col("host").alias("source"), F.col("to").alias("target")).union(
        links.select(F.lit("distrust"), "to", "host"))
    linking = F.when(F.col("walk") == "trust", F.col("source")).otherwise(F.col("target"))
    values = spread(edges, seeds, shared_by=linking).groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("walk") == w, F.col("value"))), F.lit(0.0)).alias(w) for w in ("trust", "distrust")])
    bad = values.filter(F.col("distrust") > F.col("trust")).select(F.col("host").alias("_site"), F.lit(True).alias("_bad"))
    by_rule = F.when(F.col("rule").isin(allowed), "allow").when(F.col("rule").isNotNull(), "block")
    return sited.join(bad, "_site", "left").select(
        *judged.columns, F.coalesce(by_rule, F.when(F.col("_bad"), "block"), F.lit("allow")).alias("verdict"))
