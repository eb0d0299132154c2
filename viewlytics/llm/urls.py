"""URL filter: rules decide first, and personalised PageRank over the links between hosts decides the rest.

Trust starts at hosts whose pages the rules allow and follows the links;
distrust starts at hosts whose pages they block and goes against the links, to
those that link there.  A host divides its rank over its links.  The same walk
started at every host tells how much rank a host gets in all, so a host is
judged by the share of its rank that comes from blocked or allowed ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.operators.components import with_lookup
from viewlytics.session import cut_lineage, stored

#: (host, path prefix, verdict); a rule covers the host and its subdomains, and the longest that fits wins.
Rules = list[tuple[str, str, str]]

DAMPING = 0.85
#: Ranks are final when a step changes none by more than this; every host starts with 1.
TOLERANCE = 1e-3
STEPS_STORED = 4
#: A host is blocked if at least this share of its rank comes from blocked hosts, and more than from allowed ones.
BLOCKED_SHARE = 0.5


def url_host(url: Column) -> Column:
    """Lower-case (A-Z) host of a URL; empty for null or where there is no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _fits(rule: tuple[str, str, str], host: Column) -> Column:
    return (host == rule[0]) | host.endswith("." + rule[0])


def rule_column(host: Column, path: Column, rules: Rules, value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    longest = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    return F.coalesce(*(F.when(_fits(r, host) & path.startswith(r[1]), value(r)) for r in longest), F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links (src, dst, weight) between the hosts of pages (host, html).

    A link is an absolute ``href`` to another host.  Links are summed per page
    host before they are shuffled.
    """
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^/?#"'\s>]+)"""), F.lit(1))
    hrefs = pages.where("host <> ''").select(F.col("host").alias("src"), F.explode(targets).alias("target"))
    absolute = F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target")).otherwise(F.col("target"))
    return hrefs.select("src", url_host(absolute).alias("dst")).where("src <> dst and dst <> ''").groupBy("src", "dst").agg(F.count("*").alias("weight"))


def ranks(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Personalised PageRank: rows (host, rank, whole) for all hosts of ``starts`` (host, start).

    A walk begins at each host as often as ``start`` says and goes on with
    probability DAMPING, by the weights of the links (src, dst, weight); it
    ends at a host without links.  ``rank`` is the expected number of visits,
    and ``whole`` that of walks which begin once at every host.
    """
    total = links.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = cut_lineage(links.join(total, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")))
    starts = cut_lineage(starts.select("host", F.col("start").cast("double").alias("start")))
    state, change = starts.select("host", F.col("start").alias("rank"), F.lit(1.0).alias("whole")), 0.0 if shares.isEmpty() else 1.0
    while change > TOLERANCE:
        for _ in range(STEPS_STORED):
            before = state
            moved = shares.join(state.withColumnRenamed("host", "src"), "src").groupBy(F.col("dst").alias("host")).agg(
                *(F.sum(F.col(c) * F.col("share")).alias(f"to_{c}") for c in ("rank", "whole"))
            )
            got = lambda c: DAMPING * F.coalesce(f"to_{c}", F.lit(0.0))
            state = starts.join(moved, "host", "left").select("host", (F.col("start") + got("rank")).alias("rank"), (1 + got("whole")).alias("whole"))
        both = state.join(before.select("host", F.col("whole").alias("old")), "host").select(*state.columns, "old")
        both = cut_lineage(both)
        change, state = both.agg(F.max(F.abs(F.col("whole") - F.col("old")))).first()[0], both.drop("old")
    return state


def host_trust(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Rows (host, trust, distrust): the shares of each host's rank that come from allowed and from blocked hosts.

    ``seeds`` (host, allowed, blocked) tells which part of every host's pages
    the rules allow and block.  A host's own pages only count where the rules
    judge some of them.
    """
    reverse = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    own = ((F.col("allowed") > 0) | (F.col("blocked") > 0)).cast("double")
    of = lambda edges, kind, name: ranks(edges, seeds.select("host", F.col(kind).alias("start"))).select(
        "host", F.col("rank").alias(f"{name}_rank"), (F.col("whole") - 1).alias(f"{name}_got")
    )
    both = seeds.join(of(links, "allowed", "trust"), "host").join(of(reverse, "blocked", "distrust"), "host")
    share = lambda name: F.coalesce(F.try_divide(F.col(f"{name}_rank"), F.col(f"{name}_got") + own), F.lit(0.0)).alias(name)
    return both.select("host", share("trust"), share("distrust"))


def judge_urls(pages: DataFrame, rules: Rules) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict) for all pages (page_id, url, html).

    Where no rule fits, a host is blocked if BLOCKED_SHARE or more of its rank
    comes from blocked hosts, and more than from allowed ones, and else allowed;
    so are pages without a host.  An address without a path counts as the host's
    first page.  Repeated rows are judged as often as they occur.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    host, path = F.col("host"), F.col("path")
    verdict = lambda path: rule_column(host, path, rules, lambda r: F.lit(r[2]))
    part = lambda of, kind: F.when(of == kind, 1.0).otherwise(0.0)
    share = lambda kind: F.avg(part(verdict(F.when(path == "", "/").otherwise(path)), kind))
    hosts = stored(parts.groupBy("host").agg(F.count("*").alias("pages"), share("allow").alias("allowed"), share("block").alias("blocked")), "hosts")
    links = cut_lineage(host_links(parts))
    # hosts that are only linked to are judged by their first page
    linked = links.select(F.col("dst").alias("host")).distinct().join(hosts, "host", "left_anti")
    first = linked.select("host", part(verdict(F.lit("/")), "allow").alias("allowed"), part(verdict(F.lit("/")), "block").alias("blocked"))
    trust = host_trust(links, cut_lineage(hosts.where("host <> ''").select("host", "allowed", "blocked").union(first)))
    bad = (F.col("distrust") >= BLOCKED_SHARE) & (F.col("distrust") > F.col("trust"))
    judged = hosts.join(trust, "host", "left").select("host", "pages", F.when(bad, "block").otherwise("allow").alias("linked"))
    return with_lookup(parts.drop("html"), stored(judged, "judged-hosts"), "host", "pages").select(
        "page_id", "host", "path",
        rule_column(host, path, rules, lambda r: F.lit(r[0] + r[1])).alias("rule"),
        F.coalesce(rule_column(host, path, rules, lambda r: F.lit(r[2])), "linked").alias("verdict"),
    )
