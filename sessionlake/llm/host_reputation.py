"""Filtering pages by URL rules and, where no rule fits, by their host's record.

A host with few judged pages says little, so its share of good pages is shrunk
towards that of its registered domain, the domain's towards its suffix's and
the suffix's towards that of all pages. Each level's beta prior has the
posterior mean of the level above and a strength fitted to how much the groups
of that level differ (by moments). A page passes if the lower bound of its
host's posterior is high enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.llm.tables import ascii_lower
from sessionlake.sources.workdir import saved

#: Common suffixes of two labels under which names are registered; others have one.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "gov.uk", "org.uk")

LEVELS = ("suffix", "domain", "host")
MIN_STRENGTH, MAX_STRENGTH = 2.0, 200.0

#: (allow or block, host and path) of each rule
Rules = list[tuple[str, str]]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path; empty if there is none."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """The path from its first slash, without query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule for the host or a domain above it whose path starts the page's; else NULL."""

    def fits(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        return on_host & path.startswith(slash + rule_path)

    longest_first = sorted((rule for _, rule in rules), key=len, reverse=True)
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def host_posteriors(outcomes: DataFrame, two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """The beta posterior (good, bad) of every host.

    ``outcomes`` has host and good (true, false, or NULL for pages nobody
    judged). A host without judged pages gets its domain's posterior mean with
    the prior's strength. Hosts are names without a port.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count_if("good").alias("host_good"), F.count("good").alias("host_n")
    )
    labels = F.split("host", r"\.")
    two = F.array_join(F.slice(labels, -2, 2), ".")
    suffix_size = F.when((F.size(labels) > 1) & two.isin(*two_label_suffixes), 2).otherwise(1)

    def last(n: Column) -> Column:
        return F.array_join(F.slice(labels, -F.least(n, F.size(labels)), F.least(n, F.size(labels))), ".")

    hosts = saved(hosts.select("*", last(suffix_size).alias("suffix"), last(suffix_size + 1).alias("domain")), "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(
        F.sum("host_good").alias("domain_good"), F.sum("host_n").alias("domain_n")
    )
    suffixes = domains.groupBy("suffix").agg(
        F.sum("domain_good").alias("suffix_good"), F.sum("domain_n").alias("suffix_n")
    )
    total = suffixes.agg(((F.sum("suffix_good") + 1) / (F.sum("suffix_n") + 2)).alias("mean")).first()
    known = hosts.join(domains, ["suffix", "domain"]).join(suffixes, "suffix").withColumn("mean", F.lit(total["mean"]))
    for level, groups in zip(LEVELS, (suffixes, domains, hosts), strict=True):
        strength = _strength(groups, level)
        prior = F.col("mean") * strength
        known = known.withColumn("good", prior + F.col(f"{level}_good")).withColumn(
            "bad", strength - prior + F.col(f"{level}_n") - F.col(f"{level}_good")
        )
        known = known.withColumn("mean", F.col("good") / (F.col("good") + F.col("bad")))
    return known.select("host", "suffix", "domain", "good", "bad")


def _strength(groups: DataFrame, level: str) -> float:
    """The pseudo-count of the level's prior, from the spread of its groups' shares."""
    n, good = F.col(f"{level}_n"), F.col(f"{level}_good")
    sums = groups.where(n > 0).agg(
        F.count("*").alias("groups"),
        F.sum(n).alias("pages"),
        F.sum(good).alias("good"),
        F.sum(good * good / n).alias("squares"),
        (F.sum(n * n) / F.sum(n)).alias("mean_size"),
    ).first()
    if sums["groups"] < 2 or sums["pages"] <= sums["mean_size"]:
        return MIN_STRENGTH
    mean = sums["good"] / sums["pages"]
    noise = mean * (1 - mean)
    between = sums["squares"] - sums["pages"] * mean**2 - (sums["groups"] - 1) * noise
    spread = between / (sums["pages"] - sums["mean_size"])
    return min(MAX_STRENGTH, max(MIN_STRENGTH, noise / spread - 1)) if spread > 0 else MAX_STRENGTH


def judge_urls(
    pages: DataFrame,
    good: Column,
    rules: Rules,
    least_share: float = 0.5,
    deviations: float = 1.645,
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """One row per row of ``pages`` with its verdict, ``allow`` or ``block``.

    ``good`` is the labelled outcome of a page, such as a column joined from a table
    of labels, and NULL for pages without one. All ports of a host share its
    record. A host whose last two labels are among ``two_label_suffixes`` is
    registered under both. Columns:
    page_id, host, path, rule (NULL where none fits), verdict, and the share
    of good pages expected of the host with its lower bound, the mean less
    ``deviations`` standard deviations. Pages without a host are judged as one
    host with an empty name.
    """
    parts = pages.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), good.alias("good")
    )
    a, b = F.col("good"), F.col("bad")
    mean = a / (a + b)
    bound = mean - deviations * F.sqrt(mean * (1 - mean) / (a + b + 1))
    parts = parts.withColumn("site", F.regexp_replace("host", r":\d*$", ""))
    outcomes = parts.select(F.col("site").alias("host"), "good")
    known = host_posteriors(outcomes, two_label_suffixes).select(F.col("host").alias("site"), mean.alias("good_share"), bound.alias("good_share_bound"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.create_map(*[F.lit(x) for action, name in rules for x in (name, action)]) if rules else None
    by_record = F.when(F.col("good_share_bound") >= least_share, "allow").otherwise("block")
    verdict = F.coalesce(by_rule[F.col("rule")], by_record) if rules else by_record
    return (
        parts.drop("good")
        .join(known, "site")
        .withColumn("rule", rule)
        .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "good_share", "good_share_bound")
    )
