"""Filter for page addresses: fixed rules first, then the standing of each host in the link graph.

Hosts whose pages the rules allow are trusted and hand trust on along links; hosts whose pages they block are
distrusted, and distrust runs against the links, from a bad host to those that link to it. Both are personalised
PageRanks over the same edges. A host is blocked if its distrust exceeds its trust by more than half of what an
average host has.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.texts import staged
from tillwright.llm.urls import LOWER, UPPER, url_host, url_path
from tillwright.operators.dims import bounded_broadcast

ALLOW, BLOCK = "allow", "block"

DAMPING = 0.75             # share of its standing that a host hands on
ROUNDS = 12                # leaves out less than 0.75 ** 12, about 3 %, of all standing
STAGED_ROUNDS = 4          # rounds between two written tables
MAX_DISTRUST = 0.5         # distrust less trust above which a host is blocked, in average hosts' shares

# Host of each link that names one, with or without a scheme.
LINKED_HOST = r"""(?i)<a\s[^<>]*?href\s*=\s*["']?\s*(?:https?:)?//([^"'\s<>/?#]+)"""


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", ALLOW),
    Rule("example.com", "/en/", BLOCK),
    Rule("www.example.com", "/en/", ALLOW),
    Rule("net", "/es/", BLOCK),
    Rule("net", "/fr/", BLOCK),
)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of the longest rule that fits an address, as text, and its verdict; NULL if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fitting = [F.when(((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
                      F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
               for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_edges(pages: DataFrame) -> DataFrame:
    """Weighted edges between hosts (``source``, ``target``, ``weight``) of pages with ``host`` and ``html``.

    A link to another host counts once for each page that has it. A subdomain and its parent domain, down to two
    labels, vouch for each other with the weight of one link.
    """
    linked = F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)))
    links = pages.select(F.col("host").alias("source"), F.explode(linked).alias("target")) \
        .withColumn("target", F.translate("target", UPPER, LOWER)).where("source != '' AND source != target") \
        .groupBy("source", "target").agg(F.count("*").alias("weight"))
    links = staged(links, "host-links")
    hosts = pages.select("host").distinct().union(links.select("target"))
    steps = F.expr("""transform(sequence(3, greatest(3, size(split(host, '[.]')))),
                                k -> struct(substring_index(host, '.', -k) AS low, substring_index(host, '.', 1 - k) AS high))""")
    family = hosts.select(F.explode(steps).alias("step")).select("step.*").where("low != high").distinct()
    one = F.lit(1).cast("long").alias("weight")
    return links.union(family.select("low", "high", one)).union(family.select("high", "low", one)) \
        .groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def host_standing(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of each host that either reaches.

    ``seeds`` has the share of each host's pages that rules allow and block (``host``, ``allowed``, ``blocked``).
    What a host without edges would hand on is lost.
    """
    flows = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker"), "weight") \
        .union(edges.select(F.lit("distrust"), "target", "source", "weight"))
    totals = flows.groupBy("kind", "giver").agg(F.sum("weight").alias("total"))
    flows = staged(flows.join(totals, ["kind", "giver"])
                   .select("kind", "giver", "taker", (F.col("weight") / F.col("total")).alias("share")), "host-flows")
    sums = seeds.agg(F.sum("allowed").alias("trust"), F.sum("blocked").alias("distrust")).first()
    parts = [seeds.where(f"{column} > 0").select(F.lit(kind).alias("kind"), "host", (F.col(column) / (sums[kind] or 1)).alias("mass"))
             for kind, column in (("trust", "allowed"), ("distrust", "blocked"))]
    start = staged(parts[0].union(parts[1]), "host-seeds")
    standing = start
    for step in range(1, ROUNDS + 1):
        handed = standing.withColumnRenamed("host", "giver").join(flows, ["kind", "giver"]) \
            .select("kind", F.col("taker").alias("host"), (F.col("mass") * F.col("share") * DAMPING).alias("mass"))
        standing = start.withColumn("mass", F.col("mass") * (1 - DAMPING)).union(handed) \
            .groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        if step % STAGED_ROUNDS == 0:
            standing = staged(standing, "host-standing")
    mass = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
    return standing.groupBy("host").agg(mass("trust"), mass("distrust"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, page_id: str = "page_id", url: str = "url",
                html: str = "html") -> DataFrame:
    """Verdict on each page's address: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` is a short list; the longest one that fits decides. Where none does, the page's host is judged by its
    standing, and hosts that neither trust nor distrust reaches are allowed, as are addresses without a host. Repeated
    rows are judged each.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    read = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
    judged = read.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.coalesce(F.col("fit.verdict") == verdict, F.lit(False)).cast("double"))
    seeds = judged.where("host != ''").groupBy("host").agg(share(ALLOW).alias("allowed"), share(BLOCK).alias("blocked"))
    seeds = staged(seeds, "host-pages")
    limit = MAX_DISTRUST / max(1, seeds.count())
    bad = staged(host_standing(host_edges(read), seeds).where(F.col("distrust") - F.col("trust") > limit)
                 .select("host", F.lit(BLOCK).alias("by_links")), "distrusted-hosts")
    return judged.drop("html").join(bounded_broadcast(bad), "host", "left") \
        .select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", "by_links", F.lit(ALLOW)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page may be used, by its address and its host's standing."""
    return judge_pages(spark.read.parquet(f"{tables}/pages.parquet"))
