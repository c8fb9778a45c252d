"""Judging urls by rules and by empirical-Bayes host reputation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlens.llm.tables import join_groups, written

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Second-level labels that belong to the suffix under two-letter country domains, as in co.uk.
_COUNTRY_SECOND = r"^(co|com|org|net|ac|edu|gov)$"


def host_of(url: Column) -> Column:
    """The lower-case host: what follows the first ``://``; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule, a text such as ``example.com/news/``, that fits a host or its parents and starts the path.

    ``rules`` is a short list of (verdict, rule); long lists belong in a join.
    """
    fits = []
    for _, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        site, slash, start = rule.partition("/")
        ours = (host == site) | host.endswith("." + site)
        fits.append(F.when(ours & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host."""
    parts = F.split(host, r"\.")
    country = (F.length(F.element_at(parts, -1)) == 2) & (F.size(parts) > 2) & F.get(parts, F.size(parts) - 2).rlike(
        _COUNTRY_SECOND)
    n = F.when(country, 2).otherwise(1)
    last = lambda k: F.array_join(F.slice(parts, F.greatest(F.size(parts) - k + 1, F.lit(1)), k), ".")
    return last(n + 1), last(n)


def _shrunk(groups: DataFrame, parent: str, name: str) -> DataFrame:
    """Adds the posterior ``name``: a struct of beta parameters around the parent's mean.

    The prior's strength comes from the groups themselves: the more their bad
    shares scatter around their parents' beyond binomial noise, the weaker it is.
    """
    m = F.least(F.greatest(F.col(parent), F.lit(1e-3)), F.lit(1 - 1e-3))
    noise = m * (1 - m)
    row = groups.where("labelled > 0").agg(
        F.sum(F.pow(F.col("bad") / F.col("labelled") - m, 2) * F.col("labelled")).alias("scatter"),
        F.sum(noise).alias("noise"), F.sum(noise * (F.col("labelled") - 1)).alias("more")).first()
    likeness = ((row.scatter - row.noise) / row.more) if row.more else 0.5
    strength = 1 / min(max(likeness, 0.01), 0.9) - 1
    return groups.withColumn(name, F.struct((F.col("bad") + m * strength).alias("a"),
                                            (F.col("labelled") - F.col("bad") + (1 - m) * strength).alias("b")))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Posterior share of bad pages per host, shrunk from host to registered domain to suffix to all hosts.

    ``outcomes`` has ``host`` and ``bad`` (true, false, or null for a page
    without label). Returns one row per host: ``pages``, ``labelled``, ``bad``,
    ``bad_share`` (the posterior mean) and ``least_bad``, its lower bound by
    ``z`` standard deviations. Hosts without labels take their domain's share,
    and an empty table gives an empty result.
    """
    domain, suffix = _levels(F.col("host"))
    hosts = written(outcomes.groupBy("host").agg(
        F.count(F.lit(1)).alias("pages"), F.count("bad").alias("labelled"),
        F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")).withColumns(
            {"domain": domain, "suffix": suffix}), "host_outcomes")
    total = hosts.agg(F.sum("labelled").alias("n"), F.sum("bad").alias("k")).first()
    root = ((total.k or 0) + 0.5) / ((total.n or 0) + 1)
    mean = lambda c: F.col(c).a / (F.col(c).a + F.col(c).b)
    up = lambda *keys: hosts.groupBy(*keys).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    suffixes = _shrunk(up("suffix").withColumn("root", F.lit(root)), "root", "p").select(
        "suffix", mean("p").alias("suffix_share"))
    domains = _shrunk(up("domain", "suffix").join(suffixes, "suffix"), "suffix_share", "p").select(
        "domain", mean("p").alias("domain_share"))
    p = _shrunk(hosts.join(domains, "domain"), "domain_share", "p")
    a, b = F.col("p").a, F.col("p").b
    sd = F.sqrt(a * b / (a + b + 1)) / (a + b)
    return p.select("host", "pages", "labelled", "bad", mean("p").alias("bad_share"),
                    F.greatest(mean("p") - z * sd, F.lit(0.0)).alias("least_bad"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], outcomes: DataFrame, key: str = "page_id", url: str = "url",
               bad_above: float = 0.5) -> DataFrame:
    """Allow or block each page's url.

    A page that a rule fits gets the rule's verdict. Any other page is blocked if
    its host's share of bad pages surely, by the posterior's lower bound, exceeds ``bad_above``.
    ``outcomes`` labels some of the pages (``key``, at most once each, and boolean
    ``bad``). Urls without ``://``, null ones included, share the empty host. One row per input row.
    """
    rows = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    labelled = rows.select(key, "host").join(outcomes.select(key, "bad"), key, "left").select("host", "bad")
    hosts = written(host_reputation(labelled), "host_reputation")
    judged = join_groups(rows, hosts.drop("labelled", "bad"), "host", "pages", key)
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([r for v, r in rules if v == "block"])
    verdict = F.when(F.coalesce(blocked, F.col("least_bad") > bad_above), "block").otherwise("allow")
    return judged.select(key, "host", "path", "rule", verdict.alias("verdict"), "bad_share", "least_bad")
