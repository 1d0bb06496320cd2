"""URL filter: hand-written rules first, then trust and distrust spread over the host graph.

Hosts of pages that a rule allows seed a personalised PageRank along links (who trusted hosts link
to is trusted). Hosts of pages that a rule blocks seed a second one against the links (who links to
blocked hosts is distrusted). A page without a rule gets the verdict of its host: blocked when
distrust makes up more than a threshold of what reached the host.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm import work

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path, verdict): a rule covers its host with all subdomains, below its path.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """Host of a url, A-Z in lower case; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of a url up to its query or fragment; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that covers the page; null when none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, below, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        covers = ((host == name) | host.endswith("." + name)) & path.startswith(below)
        found = F.when(covers, F.struct(F.lit(name + below).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links between different hosts (src, dst) that pages hold as absolute addresses."""
    targets = F.regexp_extract_all(F.coalesce(F.col(html), F.lit("")), F.lit(r"""(?i)\bhref\s*=\s*["']?(https?://[^"'\s>]+)"""), F.lit(1))
    links = pages.select(host_of(F.col(url)).alias("src"), F.explode(targets).alias("to"))
    return links.select("src", host_of(F.col("to")).alias("dst")).where("src != dst and src != '' and dst != ''")


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int | None = None, tolerance: float = 1e-4) -> DataFrame:
    """Trust and distrust per host (host, trust, distrust), each summing to 1 over all hosts.

    links: (src, dst), repeats count as weight. seeds: (host, trust, distrust), masses of any scale.
    Each round passes ``damping`` of a host's score on, in shares of its links, and gives the seeds
    their part anew. What hosts without links would pass on goes back to the seeds, which only
    scales the scores, so the final division covers it. Rounds go on until every host that a seed
    reaches has a score and four rounds change the scores by at most ``tolerance`` in sum, or until
    ``rounds`` are done if given. No seeds: an empty result.
    """
    pairs = links.groupBy("src", "dst").count()
    out = pairs.groupBy("src").agg(F.sum("count").alias("total"))
    into = pairs.groupBy("dst").agg(F.sum("count").alias("total"))
    edges = work.settled(
        pairs.join(out, "src").select(F.lit("trust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("next"), (F.col("count") / F.col("total")).alias("share"))
        .unionByName(pairs.join(into, "dst").select(F.lit("distrust").alias("kind"), F.col("dst").alias("host"), F.col("src").alias("next"), (F.col("count") / F.col("total")).alias("share"))))
    start = (
        seeds.select("host", F.explode(F.create_map(F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "mass"))
        .where("mass > 0").groupBy("kind", "host").agg(F.sum("mass").cast("double").alias("score"))
    )
    totals = start.groupBy("kind").agg(F.sum("score").alias("total"))
    start = work.settled(start.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("score") / F.col("total")).alias("score")))
    scores, settled, again = start, start, start.withColumn("score", F.col("score") * (1 - damping))
    for done in count(1):
        passed = scores.join(edges, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        scores = passed.unionByName(again).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if done % 4 == 0 or done == rounds:
            scores = work.settled(scores)
            both = scores.unionByName(settled.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("change"), F.count("*").alias("n"))
            change, new = both.agg(F.sum(F.abs("change")), F.max((F.col("n") == 1))).first()
            if done == rounds or not new and (change or 0.0) <= tolerance:
                break
            settled = scores
    totals = scores.groupBy("kind").agg(F.sum("score").alias("total"))
    share = scores.join(F.broadcast(totals), "kind").withColumn("score", F.col("score") / F.col("total"))
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return share.groupBy("host").agg(of("trust"), of("distrust"))


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, threshold: float = 0.6,
          page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Verdict per page: (page_id, host, path, rule, verdict, trust, distrust).

    A page without a rule is blocked when distrust / (trust + distrust) of its host is above
    ``threshold``; hosts that neither reaches are allowed. Null urls have an empty host and path and
    are allowed. Repeated pages are judged one by one; other columns of ``pages`` are not read.
    """
    found = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    found = found.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    seen = lambda verdict: F.sum((F.col("found.verdict") == verdict).cast("double"))
    seeds = found.where("found is not null and host != ''").groupBy("host").agg(seen("allow").alias("trust"), seen("block").alias("distrust"))
    hosts = spread(links, seeds)
    share = F.col("distrust") / (F.col("trust") + F.col("distrust"))
    verdict = F.when(F.coalesce(share, F.lit(0.0)) > threshold, "block").otherwise("allow")
    return found.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(F.col("found.verdict"), verdict).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
