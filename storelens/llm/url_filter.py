"""Filtering URLs by rules and by the reputation of their hosts.

Rules name a host and the start of a path; the longest rule that fits decides.  Other URLs
are judged by empirical Bayes: the share of bad pages seen on a host is shrunk towards
that of its registered domain, which is shrunk towards that of its suffix, which is shrunk
towards that of all pages.  How strongly is estimated from how much hosts, domains and
suffixes really differ.  A suffix is one under which anybody can register a name, like "com",
"co.uk" or "github.io", by the Public Suffix List in ``public_suffixes.txt``.  A host is blocked only if even the lower bound of its posterior
share of bad pages is above a limit, so hosts seen rarely keep the benefit of the doubt.

Defined results for odd input: a null URL or one without "://" has an empty host and path,
fits no rule and is judged with all others of the kind as one host; repeated pages are
judged alike; null outcomes count as unseen; without outcomes everything no rule blocks is
allowed; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored

MAX_BAD_SHARE = 0.5
# Standard deviations between the posterior mean and its bound: 95 % one-sided.
BOUND_DEVIATIONS = 1.645
# The prior may count for this many pages, at least and at most.
PRIOR_PAGES = (1.0, 1000.0)

# (verdict, host and path) for the corpus' own pages.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_host(url: str = "url") -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def url_path(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _parents() -> Column:
    """The host and all domains above it."""
    labels = F.split("host", r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def with_domains(hosts: DataFrame) -> DataFrame:
    """Add each ``host``'s public ``suffix`` and its registered ``domain``, which has one label more."""
    lines = (files("storelens.llm") / "public_suffixes.txt").read_text("utf-8").splitlines()
    listed = F.lit("\n".join(line for line in lines if line and not line.startswith("//")))
    rules = hosts.sparkSession.range(1).select(F.explode(F.split(listed, "\n")).alias("listed")).select(
        F.regexp_replace("listed", r"^(\*\.|!)", "").alias("parent"),
        F.size(F.split("listed", r"\.")).alias("labels"), F.startswith("listed", F.lit("!")).alias("exception"),
    )
    # An exception's suffix is what stands above it; it outranks longer rules.
    sizes = (
        hosts.select("host", F.size(F.split("host", r"\.")).alias("host_labels"), F.explode(_parents()).alias("parent"))
        .join(rules, "parent").where("labels <= host_labels")
        .groupBy("host").agg(F.coalesce(F.max(F.when(F.col("exception"), F.col("labels") - 1)), F.max("labels")).alias("suffix_labels"))
    )
    parts, size = F.split("host", r"\."), F.coalesce("suffix_labels", F.lit(1))
    last = lambda count: F.array_join(F.slice(parts, F.greatest(F.size(parts) - count + 1, F.lit(1)), count), ".")
    return hosts.join(sizes, "host", "left").withColumn("suffix", last(size)).withColumn("domain", last(size + 1)).drop("suffix_labels")


def host_rules(hosts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``host`` and its fitting ``rules`` (an array of length, rule, path and verdict)."""
    rows = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        rows.append(F.struct(
            F.lit(host).alias("rule_host"), F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
            F.lit(slash + path).alias("start"), F.lit(verdict).alias("verdict"),
        ))
    table = hosts.sparkSession.range(1).select(F.inline(F.array(*rows)))
    return (
        hosts.select("host", F.explode(_parents()).alias("rule_host")).join(table, "rule_host")
        .groupBy("host").agg(F.collect_list(F.struct("length", "rule", "start", "verdict")).alias("rules"))
    )


def _prior_pages(groups: DataFrame) -> float:
    """How many pages the parent's share counts for, from groups with ``seen``, ``bad`` and ``parent_share``.

    The method of moments: what groups differ from their parents beyond chance is the
    variance of a beta distribution.
    """
    expected = F.col("parent_share") * (1 - F.col("parent_share"))
    row = groups.where("seen > 0").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("seen").alias("seen"), F.sum(F.col("seen") * F.col("seen")).alias("squares"),
        F.sum(F.col("seen") * F.pow(F.col("bad") / F.col("seen") - F.col("parent_share"), F.lit(2))).alias("spread"),
        F.avg(expected).alias("expected"),
    ).first()
    low, high = PRIOR_PAGES
    if row["groups"] < 2 or not row["expected"]:
        return high
    room = row["seen"] - row["squares"] / row["seen"]
    variance = (row["spread"] - (row["groups"] - 1) * row["expected"]) / room if room > 0 else 0.0
    return min(max(row["expected"] / variance - 1, low), high) if variance > 0 else high


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host`` with the posterior ``bad_share`` of its pages and the bound ``bad_share_low``.

    ``outcomes`` has a row for each page: its ``host`` and ``bad`` (boolean, or null if unknown).
    """
    hosts = stored(
        with_domains(outcomes.groupBy("host").agg(F.count("bad").alias("seen"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))),
        "host-outcomes",
    )
    total = hosts.agg(F.sum("seen"), F.sum("bad")).first()
    counts = [F.sum("seen").alias("seen"), F.sum("bad").alias("bad")]
    shrunk = lambda pages: (F.col("bad") + pages * F.col("parent_share")) / (F.col("seen") + pages)

    overall = (total[1] or 0) / total[0] if total[0] else 0.0
    suffixes = hosts.groupBy("suffix").agg(*counts).withColumn("parent_share", F.lit(float(overall)))
    suffixes = suffixes.select("suffix", shrunk(_prior_pages(suffixes)).alias("parent_share"))
    domains = hosts.groupBy("domain", "suffix").agg(*counts).join(suffixes, "suffix")
    domains = domains.select("domain", shrunk(_prior_pages(domains)).alias("parent_share"))
    shared = hosts.join(domains, "domain")
    pages = _prior_pages(shared)
    share, weight = shrunk(pages), F.col("seen") + pages
    deviation = F.sqrt(F.greatest(F.col("bad_share") * (1 - F.col("bad_share")), F.lit(0.0)) / (F.col("weight") + 1))
    return shared.select("host", "seen", share.alias("bad_share"), weight.alias("weight")).select(
        "host", "seen", "bad_share", (F.col("bad_share") - BOUND_DEVIATIONS * deviation).alias("bad_share_low")
    )


def judged_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES, max_bad_share: float = MAX_BAD_SHARE
) -> DataFrame:
    """Every page with ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict``.

    ``pages`` has ``page_id`` and ``url``; ``outcomes`` is as for ``host_reputation`` and
    covers the hosts of all pages.
    """
    reputation = host_reputation(outcomes)
    known = stored(reputation.join(host_rules(reputation.select("host"), rules), "host", "left"), "judged-hosts")
    fitting = F.array_max(F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["start"])))
    own = F.when(F.col("bad_share_low") > max_bad_share, "block").otherwise("allow")
    return (
        pages.select("page_id", url_host().alias("host"), url_path().alias("path")).join(known, "host", "left")
        .withColumn("best", fitting)
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", own).alias("verdict"), "bad_share", "bad_share_low")
    )


def run_url_filter(spark: SparkSession, location: str) -> DataFrame:
    """Verdict for every page's URL.

    A page shows the document whose number its path names; the page counts as bad where
    that document is labelled as toxic or of low quality.
    """
    pages = read_table(spark, location, "pages")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, location, "labels").groupBy("doc_id").agg(F.max(bad).alias("bad"))
    shown = F.regexp_extract(url_path(), r"^/[^/]+/(\d{1,18})", 1)
    outcomes = pages.select(url_host().alias("host"), F.when(shown != "", shown).cast("bigint").alias("doc_id"))
    return judged_urls(pages, outcomes.join(labels, "doc_id", "left"))
