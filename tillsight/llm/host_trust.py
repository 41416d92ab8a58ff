"""Allow or block web pages by a rule list and by the company their hosts keep.

Rules settle the pages that they fit. The others are judged by host. The hosts whose pages the
rules allow or block are seeds of two rankings over the links between hosts. Trust follows the links
(personalised PageRank): whom a trusted host links to gains. Distrust goes against them: who links
to a blocked host loses. Each ranking runs beside one seeded with all pages, so a host's trust or
distrust is the share of its rank that comes from the seeds, between 0 and 1 whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.joins import broadcast_if_small
from tillsight.llm.text import lower_ascii
from tillsight.session import new_state_dir

DAMPING = 0.85
# After this many steps less than 1 % of a ranking is still on its way.
STEPS = 30
MIN_DISTRUST = 0.5

# The host of a link that names one; all other links stay on their page's host.
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
SMALL_BYTES = 8 * 1024 * 1024


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, with A-Z lower-cased; empty
    for a null url or one without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The path from its first slash up to the query or fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _spread(links: DataFrame, seeds: DataFrame, damping: float, steps: int) -> DataFrame:
    """Rank ``host`` by ``part`` and ``whole`` of ``seeds`` along ``links`` (source, target,
    share). Returns ``host`` and ``score``, the share of its rank that comes from ``part``."""
    start = seeds.select("host", *[(F.col(c) * (1 - damping)).alias(c) for c in ("part", "whole")])
    ranks = start
    for step in range(1, steps + 1):
        # Hosts with many links are split by adaptive execution; sums are combined before they move.
        passed = (links.join(ranks, links["source"] == ranks["host"]).groupBy("target").agg(*[
            F.sum(F.col(c) * F.col("share") * damping).alias(c) for c in ("part", "whole")]))
        ranks = start.unionByName(passed.withColumnRenamed("target", "host")).groupBy("host").agg(
            F.sum("part").alias("part"), F.sum("whole").alias("whole"))
        if step % 5 == 0:
            ranks = ranks.checkpoint()
    return ranks.select("host", F.try_divide("part", "whole").alias("score"))


def _shares(links: DataFrame, source: str, target: str) -> DataFrame:
    out = links.groupBy(F.col(source).alias("source")).agg(F.sum("n").alias("total"))
    return links.select(F.col(source).alias("source"), F.col(target).alias("target"), "n").join(
        out, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share"))


def host_scores(hosts: DataFrame, links: DataFrame, damping: float = DAMPING,
                steps: int = STEPS) -> DataFrame:
    """``trust`` and ``distrust`` of every host, from 0 to 1.

    ``hosts`` holds ``host`` and its ``pages``, ``allowed`` and ``blocked`` pages; ``links`` distinct
    pairs of hosts, ``source`` and ``target``, with their number ``n``.
    """
    trust, distrust = (hosts.select("host", F.col(c).alias("part"), F.col("pages").alias("whole"))
                       for c in ("allowed", "blocked"))
    if links.isEmpty():
        # Without links every rank stays where it starts.
        steps = 0
    forward = _spread(_shares(links, "source", "target"), trust, damping, steps)
    backward = _spread(_shares(links, "target", "source"), distrust, damping, steps)
    return forward.withColumnRenamed("score", "trust").join(
        backward.withColumnRenamed("score", "distrust"), "host", "full").fillna(
        0.0, ["trust", "distrust"])


def _fitting_rules(hosts: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """The rules of each ``host`` and of the domains that it lies in."""
    listed = hosts.sparkSession.createDataFrame(
        [(h.lower(), p, v) for h, p, v in rules], "domain string, rule_path string, rule_verdict string")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    return (hosts.select("host", F.explode(domains).alias("domain"))
            .join(F.broadcast(listed), "domain").groupBy("host").agg(F.collect_set(F.struct(
                F.char_length(F.concat("domain", "rule_path")).alias("length"),
                F.char_length("domain").alias("domain_length"),
                F.concat("domain", "rule_path").alias("rule"), "rule_path", "rule_verdict"))
                .alias("rules")))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], damping: float = DAMPING,
               steps: int = STEPS, min_distrust: float = MIN_DISTRUST, id_col: str = "page_id",
               url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Each page's id, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``rules`` are (host, path, verdict). A rule fits its host and all subdomains where the page's
    path starts with the rule's; the longest that fits counts, and among those of one length the one with
    the longest host. Pages without a rule are blocked where their host's distrust is
    at least ``min_distrust`` and above its trust.

    A null url, or one without a host, fits no rule and is allowed. A null ``html`` has no links.
    Repeated rows are each judged. Very long urls and pages are read whole.
    """
    spark = pages.sparkSession
    folder = new_state_dir(spark, "url-verdicts")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    url = F.col(url_col)
    urls = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"))
    named = F.when(F.contains(F.col(html_col), F.lit("//")),
                   F.array_distinct(F.regexp_extract_all(html_col, F.lit(LINKED_HOST), 1)))
    links = stored(
        pages.select(url_host(url).alias("source"), F.explode(named).alias("target"))
        .select("source", lower_ascii(F.col("target")).alias("target"))
        .filter("source <> '' AND source <> target").groupBy("source", "target")
        .agg(F.count(F.lit(1)).alias("n")), "links")

    rules_of = stored(_fitting_rules(urls.select("host").filter("host <> ''").distinct(), rules), "rules")
    fits = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["rule_path"])))
    ruled = stored(urls.join(broadcast_if_small(rules_of, SMALL_BYTES), "host", "left").select(
        id_col, "host", "path", fits.alias("fit")).select(
        id_col, "host", "path", "fit.rule", F.col("fit.rule_verdict").alias("rule_verdict")), "ruled")

    hosts = ruled.filter("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("rule_verdict") == "allow").alias("allowed"),
        F.count_if(F.col("rule_verdict") == "block").alias("blocked"))
    scores = host_scores(hosts, links, damping, steps)
    bad = stored(scores.filter((F.col("distrust") >= min_distrust)
                               & (F.col("distrust") > F.col("trust")))
                 .select("host", F.lit("block").alias("host_verdict")), "blocked")
    return ruled.join(broadcast_if_small(bad, SMALL_BYTES), "host", "left").select(
        id_col, "host", "path", "rule",
        F.coalesce("rule_verdict", "host_verdict", F.lit("allow")).alias("verdict"))
