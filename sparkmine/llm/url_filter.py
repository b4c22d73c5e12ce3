"""Allow or block urls: by rules where one fits, else by how trust and distrust spread over links between hosts.

Both spread as personalised PageRank.  Trust starts at allowed pages and follows links forward; distrust
starts at blocked pages and follows links backward, to the hosts that point at them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.session import cut_lineage


def host_of(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rules(rows: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``verdict`` of the longest rule that fits (host, path); both null if none does.

    A rule is (text, verdict), where the text is a host and the start of a path, like ``example.net/en/``.
    It fits its host and all subdomains.  Of equally long rules the first one wins.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rows.withColumns({"rule": rule, "verdict": verdict})


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target, links) between different hosts, from absolute links in the pages' anchors."""
    links = F.regexp_extract_all(html, F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), 1)
    found = pages.select(host_of(F.col(url)).alias("source"), F.explode(links).alias("link"))
    found = found.select("source", host_of(F.when(F.startswith("link", F.lit("//")), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))).alias("target"))
    return found.where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.7, tolerance: float = 1e-3) -> DataFrame:
    """(host, trust, distrust) that hosts receive over links, until less than ``tolerance`` of the mass can still move.

    ``seeds`` has (host, trust, distrust) start masses; what a host starts with isn't part of what it receives.
    Hosts without links pass nothing on.
    """
    forward = links.select(F.lit("trust").alias("kind"), "source", "target", "links")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links")
    edges = forward.unionByName(backward)
    totals = edges.groupBy("kind", "source").agg(F.sum("links").alias("total"))
    edges = cut_lineage(edges.join(totals, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (damping * F.col("links") / F.col("total")).alias("share")))
    start = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "mass")).where("mass > 0")
    sums = start.groupBy("kind").agg(F.sum("mass").alias("all"))
    start = cut_lineage(start.join(F.broadcast(sums), "kind").select("kind", "host", ((1 - damping) * F.col("mass") / F.col("all")).alias("mass")))
    score, moving = start, 1.0
    while moving > tolerance and not edges.isEmpty():
        old = score
        passed = score.join(edges, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("mass") * F.col("share")).alias("mass"))
        score = cut_lineage(passed.unionByName(start).groupBy("kind", "host").agg(F.sum("mass").alias("mass")), replaces=[] if old is start else [old])
        moving *= damping
    received = score.unionByName(start.withColumn("mass", -F.col("mass")))
    return received.groupBy("host").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("mass"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of every page.

    A host's pages that no rule fits are blocked if it receives more distrust than trust, and allowed otherwise;
    so hosts that no link ties to others are allowed.  Rules for some paths of a host don't judge its other paths.  A null url, or one without ``://``, has an empty host and path.
    Null html has no links.  Repeated pages count each; an empty table gives no rows; other columns are ignored.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = match_rules(rows, rules)
    seeds = ruled.where("host <> ''").groupBy("host").agg(*[F.count_if(F.col("verdict") == v).cast("double").alias(k) for k, v in (("trust", "allow"), ("distrust", "block"))])
    scores = spread(host_links(pages, url, html), seeds)
    judged = ruled.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("distrust") > F.col("trust") + 1e-12, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
