"""Allow or block pages by url rules and, where no rule fits, by the web around their host.

Trust starts at hosts whose pages the rules allow and follows their links, as a
good host rarely links to a bad one.  Distrust starts at hosts whose pages the
rules block and follows links backwards, to whoever links there.  Both are
personalised PageRanks over the graph of hosts, computed with joins alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigflow.llm.storage import held, released, saved, small_side

#: Share of a host's rank that its links pass on.
DAMPING = 0.85
#: Ranks are settled when no host's changes by more than this.
SETTLED = 0.001
#: A host is blocked if its distrust exceeds its trust by this; a host all of whose pages rules block has 1.
BLOCK_AT = 0.5
#: Tables of hosts travel to the pages up to this many rows; beyond that both sides are shuffled.
SENT_HOSTS = 100_000
#: Shared by all links in a page's markup.
LINK = r"""(?i)href\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What lies between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the next ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _linked_host(link: Column) -> Column:
    """Host of a link; one that begins with // names its host and takes the page's scheme."""
    return host_of(F.when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link)).otherwise(link))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For every host the rules of its domain and all domains above it, longest first."""
    labels = F.split("host", r"\.")
    domains = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))).alias("domain"))
    return domains.join(rules, "domain").groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct(F.length("rule").alias("size"), "verdict", "rule", "start")), asc=False).alias("rules"))


def _spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Rank of every host reached from ``seeds`` (host, rank) over ``links`` (a, b, share)."""
    ranks = seeds
    while True:
        passed = ranks.join(links, ranks.host == links.a).select(F.col("b").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        new = saved(seeds.union(passed).groupBy("host").agg(F.sum("rank").alias("rank")), "ranks")
        change = new.join(ranks.withColumnRenamed("rank", "old"), "host", "left").agg(
            F.max(F.abs(F.col("rank") - F.coalesce("old", F.lit(0.0))))).first()[0]
        ranks = new
        if (change or 0) <= SETTLED:
            return ranks


def _shares(links: DataFrame) -> DataFrame:
    """Links (a, b, n) with the share of a's links that each makes up."""
    total = links.groupBy("a").agg(F.sum("n").alias("total"))
    return links.join(total, "a").select("a", "b", (F.col("n") / F.col("total")).alias("share"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to ``pages`` (url, html).

    ``rules`` are (verdict, rule) pairs such as ("block", "example.com/en/").  A
    rule holds for its host and all subdomains where the path starts with the
    rule's; the longest one wins, and "block" among equals.  Pages without a
    fitting rule (``rule`` is null) are blocked if their host's distrust exceeds
    its trust by half, else allowed.  Null urls and urls without :// have an
    empty host and path and are allowed.  Links that name no host stay on their
    page's and do not count.  All other columns stay; input columns with these names are
    replaced.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame(
        [(rule.partition("/")[0], "/" + rule.partition("/")[2], rule, verdict) for verdict, rule in rules],
        "domain string, start string, rule string, verdict string")
    own = ["host", "path", "rule", "verdict", "trust", "distrust"]
    used, columns = ["url", "html"], [c for c in pages.columns if c not in own]
    located = held(pages.select(*columns), used).withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    hosts = saved(located.groupBy("host").count(), "hosts")
    by_host = saved(_rules_by_host(hosts.where("host <> ''"), table), "rules-by-host")
    ruled = located.join(small_side(by_host, SENT_HOSTS), "host", "left").withColumn(
        "fit", F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])), F.lit(0))).drop("rules")

    kinds = saved(ruled.where("fit is not null").groupBy("host", F.col("fit.verdict").alias("verdict")).agg(
        F.count("*").alias("n")), "kinds")
    shares = kinds.join(hosts, "host").select("host", "verdict", (F.col("n") / F.col("count")).alias("rank"))
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = saved(
        located.where("contains(html, '//')").select("host", target.alias("link")).select(
            F.col("host").alias("a"), _linked_host(F.col("link")).alias("b")
        ).where("a <> b and a <> '' and b <> ''").groupBy("a", "b").agg(F.count("*").alias("n")), "links")
    trust = _spread(shares.where("verdict = 'allow'").select("host", "rank"), _shares(links))
    distrust = _spread(shares.where("verdict = 'block'").select("host", "rank"), _shares(links.selectExpr("b a", "a b", "n")))
    ranks = saved(
        trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full"), "host-ranks")
    return (
        ruled.join(small_side(ranks, SENT_HOSTS), "host", "left")
        .withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust")})
        .withColumn("rule", F.col("fit.rule"))
        .withColumn("verdict", F.coalesce("fit.verdict", F.when(
            F.col("distrust") - F.col("trust") >= BLOCK_AT, "block").otherwise("allow")))
        .select(*released(columns, used), *own)
    )


__all__ = ["host_of", "judge_urls", "path_of"]
