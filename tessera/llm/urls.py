"""URL rules, and host reputation for the pages that no rule judges.

Pages judged by a rule are the labelled outcomes: allowed ones are good, blocked
ones bad.  The share of good pages is shrunk down a hierarchy: a host's rate
towards that of its registered domain, this towards its suffix, and this towards
all pages.  Each level's beta-binomial prior takes its strength from how much
the groups of that level differ.  A page is blocked if even the upper bound of
its host's posterior lies below the threshold.

A null url, or one without ``://``, has an empty host and path, fits no rule and
is judged by the overall rate.  Without any labelled page everything is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import load
from tessera.operators.lineage import materialize

# A host with more than one page in so many is joined by broadcast; there can't be more such hosts than this.
HOT_SHARE = 1000

# Second levels below which many countries register domains.
SECOND_LEVELS = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "mil", "ne", "net", "nom", "or", "org", "sch")
# Numeric hosts: four numbers, or an address in brackets.
ADDRESS = r"^(\d+(\.\d+){3}|\[.*\])$"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


# The rules of the standard page filter.
PAGE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A url's lower-case host, and its path without query and fragment."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], string.ascii_uppercase, string.ascii_lowercase), part[1]


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits the host or a parent of it and starts the path, and its verdict; else nulls."""
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in longest]
    none = F.lit(None).cast("string")
    return (F.coalesce(none, *(F.when(f, r.host + r.path) for f, r in zip(fits, longest))),
            F.coalesce(none, *(F.when(f, r.verdict) for f, r in zip(fits, longest))))


def registered_domain(host: Column) -> Column:
    """The host's last two labels, or three below a country's shared second level such as ``co.uk``; an address stays whole."""
    name = F.regexp_replace(host, r"^.*@|:\d*$", "")
    shared = "|".join(SECOND_LEVELS)
    domain = F.regexp_extract(name, rf"([^.]+\.(?:(?:{shared})\.[^.]{{2}}|[^.]+)|[^.]*)\.?$", 1)
    return F.when(name.rlike(ADDRESS), name).otherwise(domain)


def suffix(domain: Column) -> Column:
    """What follows the first label of a registered domain; empty for an address."""
    return F.when(domain.rlike(ADDRESS), "").otherwise(F.regexp_extract(domain, r"^[^.]*\.(.*)$", 1))


def prior_strength(groups: DataFrame, mean: float) -> float:
    """Pseudo-pages of a beta prior for groups with ``n`` outcomes and ``good`` ones, by the method of moments.

    The more the groups' rates differ beyond what chance gives, the weaker the prior.
    """
    n, rate = F.col("n"), F.col("good") / F.col("n")
    row = groups.where("n > 0").agg(F.count("*").alias("groups"), F.sum(n).alias("n"), F.sum(n * n).alias("squares"),
                                    F.sum(n * (rate - mean) ** 2).alias("spread")).first()
    chance, freedom = mean * (1 - mean), row.groups - 1
    room = chance * (row.n - row.squares / row.n - freedom) if row.n else 0
    alike = min(0.99, max(0.01, (row.spread - chance * freedom) / room)) if room > 0 else 0.5
    return 1 / alike - 1


def host_reputation(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """``rate`` and its ``lower`` and ``upper`` posterior bounds for each ``host`` of ``outcomes``.

    ``outcomes`` has a row for each page: ``host``, and ``good``: 1, 0 or null if unknown.
    """
    counts = [F.count("*").alias("pages"), F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")]
    sums = [F.sum(c).alias(c) for c in ("n", "good")]
    hosts = materialize(outcomes.groupBy("host").agg(*counts).withColumn("domain", registered_domain(F.col("host"))))
    domains = hosts.groupBy("domain").agg(*sums).withColumn("suffix", suffix(F.col("domain")))
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    mean = total.good / total.n if total.n else 1.0

    def shrunk(groups: DataFrame, towards: Column, name: str) -> DataFrame:
        strength = prior_strength(groups, mean)
        return groups.withColumn(name, (F.col("good") + strength * towards) / (F.col("n") + strength)).withColumn("strength", F.lit(strength))

    suffixes = shrunk(suffixes, F.lit(mean), "suffix_rate").select("suffix", "suffix_rate")
    domains = shrunk(domains.join(suffixes, "suffix"), F.col("suffix_rate"), "domain_rate").select("domain", "domain_rate")
    hosts = shrunk(hosts.join(domains, "domain"), F.col("domain_rate"), "rate")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + F.col("strength") + 1))
    return hosts.select("host", "pages", "rate", F.greatest(F.lit(0.0), F.col("rate") - z * deviation).alias("lower"),
                        F.least(F.lit(1.0), F.col("rate") + z * deviation).alias("upper"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", threshold: float = 0.5) -> DataFrame:
    """Each page's key, ``host``, ``path``, fitting ``rule`` or null, ``verdict``, and its host's posterior bound.

    A few busy hosts may hold most pages; theirs are joined by broadcast, and
    only the others are shuffled by host.
    """
    host, path = host_and_path(F.col(url))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
              .select("*", rule.alias("rule"), verdict.alias("ruled")))
    good = F.when(F.col("ruled") == "allow", 1).when(F.col("ruled") == "block", 0)
    hosts = host_reputation(judged.select("host", good.alias("good")))
    busy = F.col("pages") > pages.count() / HOT_SHARE
    upper = F.col("upper")
    judged = judged.join(F.broadcast(hosts.where(busy).select("host", upper.alias("busy_upper"))), "host", "left")
    # Pages that have their bound already get a key of their own, so that they spread over the tasks of the second join.
    spread = F.concat(F.lit("/"), F.xxhash64("key", "path").cast("string"))
    rest = hosts.where(~busy).select(F.col("host").alias("rest"), upper)
    judged = judged.withColumn("rest", F.when(F.col("busy_upper").isNull(), F.col("host")).otherwise(spread)).join(rest, "rest", "left")
    bound = F.coalesce("busy_upper", "upper")
    return judged.select(F.col("key").alias(key), "host", "path", "rule",
                         F.coalesce("ruled", F.when(bound < threshold, "block").otherwise("allow")).alias("verdict"),
                         bound.alias("good_rate_bound"))


def run_page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(load(spark, folder, "pages"), PAGE_RULES)
