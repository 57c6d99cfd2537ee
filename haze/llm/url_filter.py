"""URL filters: block and allow rules, extended over the link graph.

A rule decides the urls of its host and subdomains below its path. What no
rule decides depends on the host. Hosts most of whose pages are allowed by
rules are trusted seeds, those most of whose pages are blocked are distrusted.
Trust follows the links between hosts; distrust runs against them, for who
links to a blocked host is suspect. Both are personalised PageRanks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.llm.tables import staged
from haze.sources.tables import read_table

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

FOLLOWED = 0.85  # the share of a host's score that its links pass on
SETTLED = 1e-3  # scores that change by less are final
DISTRUSTED = 0.05  # a host needs this much distrust, and more of it than trust, to be blocked
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a url; both empty if it is null or has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, URL, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path")


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """host and its ``rules``, longest first: those for it or a domain above it.

    ``rules`` has verdict, host and path. Of two rules for one host and path,
    the one that allows counts.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("domain"), F.struct(
        (-F.char_length("host") - F.char_length("path")).alias("order"), "verdict", F.concat("host", "path").alias("rule"), "path").alias("r"))
    return (hosts.select("host", F.explode(F.array_distinct(domains)).alias("domain")).join(named, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_set("r")).alias("rules")))


def host_links(pages: DataFrame) -> DataFrame:
    """source, target and number of links between different hosts."""
    return (pages.select(url_parts(F.col("url"))[0].alias("source"),
                          F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1))).alias("target"))
             .withColumn("target", F.translate("target", UPPER, LOWER)).filter("source <> '' and source <> target")
             .groupBy("source", "target").agg(F.count("*").alias("links")))


def _walks(links: DataFrame) -> DataFrame:
    """Steps of both walks: trust along the links, distrust against them."""
    both = links.select(F.lit("trust").alias("walk"), "source", "target", "links").union(
        links.select(F.lit("distrust"), "target", "source", "links"))
    all_links = both.groupBy("walk", "source").agg(F.sum("links").alias("all"))
    return both.join(all_links, ["walk", "source"]).select("walk", "source", "target", (F.col("links") / F.col("all")).alias("share"))


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """walk, host and score of every host that trust or distrust reaches.

    ``seeds`` has walk ('trust' or 'distrust') and host. Each seed feeds in the
    same amount, however many there are, so a host's score depends on its
    surroundings and not on the size of the graph.
    """
    steps = staged(_walks(links), "host-steps")
    start = seeds.select("walk", "host", F.lit(1 - FOLLOWED).alias("score"))
    scores = staged(start, "host-scores")
    while True:
        passed = scores.join(steps, (scores.walk == steps.walk) & (scores.host == steps.source)).select(
            scores.walk, F.col("target").alias("host"), (F.col("score") * F.col("share") * FOLLOWED).alias("score"))
        new = staged(start.union(passed).groupBy("walk", "host").agg(F.sum("score").alias("score")), "host-scores")
        old = scores.withColumnRenamed("score", "old")
        change = new.join(old, ["walk", "host"], "left").agg(F.max(F.col("score") - F.coalesce("old", F.lit(0.0)))).first()[0]
        scores = new
        if change is None or change < SETTLED:
            return scores


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict ('allow' or 'block') of every row of ``pages``.

    ``pages`` has page_id, url and html. The longest fitting rule decides; else
    a host with more distrust than trust is blocked, and all others, also pages
    without a host, are allowed. Repeated rows are judged alike.
    """
    urls = pages.select("page_id", *url_parts(F.col("url")))
    hosts = staged(urls.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    decided = staged(host_rules(hosts, rules), "host-rules")
    fitting = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    ruled = urls.join(decided, "host", "left").select("page_id", "host", "path", fitting.alias("fit"))

    votes = ruled.filter("fit is not null").groupBy("host", "fit.verdict").agg(F.count("*").alias("votes"))
    seeds = votes.join(hosts, "host").filter(F.col("votes") * 2 > F.col("pages")).select(
        F.when(F.col("verdict") == "allow", "trust").otherwise("distrust").alias("walk"), "host")
    scores = propagate(staged(seeds, "host-seeds"), host_links(pages))
    score = lambda walk: F.coalesce(F.sum(F.when(F.col("walk") == walk, F.col("score"))), F.lit(0.0))
    suspects = staged(scores.groupBy("host").agg(score("trust").alias("trust"), score("distrust").alias("distrust"))
                      .filter((F.col("distrust") > F.col("trust")) & (F.col("distrust") >= DISTRUSTED))
                      .select("host", F.lit("block").alias("suspect")), "suspect-hosts")
    return ruled.join(suspects, "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "suspect", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages may be used, by RULES and the links between their hosts."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
