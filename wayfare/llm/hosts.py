"""URL filters: rules for hosts and paths, and the reputation of hosts for pages that no rule decides.

The reputation is the share of bad pages of a host as a beta distribution. Its prior comes from the
host's registered domain, that one's from the public suffix, and how much a prior counts is learnt
from how far hosts differ within domains, and domains within suffixes. A page is blocked when the lower
bound of that share is over the limit, so a host with few pages isn't judged by them alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.sources.sinks import write_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Allow or block pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, query or fragment, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the host to the query or fragment; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The public suffix: the last label, with a general one such as co or com before a country's."""
    return F.regexp_extract(host, r"((?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2})|[^.]*)\z", 1)


def domain_of(host: Column) -> Column:
    """The registered domain: the public suffix and the label before it."""
    return F.regexp_extract(host, r"([^.]*\.?(?:(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2})|[^.]*))\z", 1)


def apply_rules(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add rule (its host and path) and verdict of the longest rule that fits; null where none does."""
    choices = []
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        choices.append(F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    chosen = F.coalesce(*choices, F.lit(None).cast("struct<rule:string,verdict:string>"))
    return pages.withColumn("chosen", chosen).select(*pages.columns, "chosen.rule", "chosen.verdict")


def _strength(groups: DataFrame, of: str, prior: Column, name: str) -> DataFrame:
    """One row: how many pages the prior of these groups counts for, at least one, by their spread around it."""
    pages, bad, even = F.col(f"{of}_pages"), F.col(f"{of}_bad"), prior * (1 - prior)
    spread = F.sum((bad - pages * prior) ** 2 - pages * even)
    share = F.coalesce(F.try_divide(spread, F.sum(pages * (pages - 1) * even)), F.lit(0.5))
    return groups.agg((1 / F.greatest(F.lit(0.001), F.least(F.lit(0.5), share)) - 1).alias(name))


def reputations(outcomes: DataFrame, z: float = 1.64) -> DataFrame:
    """(host, pages, bad_share, at_least) from (host, bad): the posterior mean and its lower bound.

    The prior of a host leaves out its own pages, and that of a domain its own, so no page counts twice.
    Rows with a null outcome aren't counted; an empty table gives no rows.
    """
    hosts = outcomes.where("bad is not null").groupBy("host").agg(F.count("*").alias("host_pages"), F.sum(F.col("bad").cast("double")).alias("host_bad"))
    # the priors read these counts several times
    hosts = write_table(hosts, "host-outcomes")
    hosts = hosts.withColumn("domain", domain_of(F.col("host"))).withColumn("suffix", suffix_of(F.col("host")))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("host_pages").alias("domain_pages"), F.sum("host_bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_pages").alias("suffix_pages"), F.sum("domain_bad").alias("suffix_bad"))
    overall = suffixes.agg(((F.sum("suffix_bad") + 0.5) / (F.sum("suffix_pages") + 1)).alias("overall"))
    suffixes = suffixes.crossJoin(F.broadcast(overall))
    domains = domains.join(suffixes, "suffix")
    joined = hosts.join(domains.drop("suffix"), "domain")
    for groups, of, prior in (
        (suffixes, "suffix", F.col("overall")),
        (domains, "domain", F.col("suffix_bad") / F.col("suffix_pages")),
        (joined, "host", F.col("domain_bad") / F.col("domain_pages")),
    ):
        joined = joined.crossJoin(F.broadcast(_strength(groups, of, prior, f"{of}_strength")))

    def shrunk(of: str, own: str, prior: Column) -> tuple[Column, Column]:
        """Mean of a group without one of its members, and the pages that this mean is worth."""
        pages = F.col(f"{of}_pages") - F.col(f"{own}_pages") + F.col(f"{of}_strength")
        return (F.col(f"{of}_bad") - F.col(f"{own}_bad") + F.col(f"{of}_strength") * prior) / pages, pages

    suffix_mean, _ = shrunk("suffix", "domain", F.col("overall"))
    prior, worth = shrunk("domain", "host", suffix_mean)
    strength = F.col("host_strength") * worth / (F.col("host_strength") + worth)
    total = F.col("host_pages") + strength
    mean = (F.col("host_bad") + strength * prior) / total
    error = F.sqrt(F.greatest(F.lit(0.0), mean * (1 - mean)) / (total + 1))
    return joined.select("host", F.col("host_pages").alias("pages"), mean.alias("bad_share"), F.greatest(F.lit(0.0), mean - z * error).alias("at_least"))


def is_thin(html: Column, words: int = 50) -> Column:
    """Whether a page has fewer than so many words outside its tags; null for a null page."""
    return F.regexp_count(F.regexp_replace(html, r"<[^<>]*>", " "), F.lit(r"[^\x20\x09-\x0D]+")) < words


def judge(pages: DataFrame, rules: list[Rule], bad: Column, limit: float = 0.5, url_col: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and at_least to ``pages``: by rule, else by the host's reputation.

    ``bad`` says of each page whether it turned out worthless, null if that isn't known; a host with mostly such
    pages loses all that no rule allows. Rules say nothing about a host's other pages, so they are no outcome. Columns of ``pages`` with the names that are added are replaced. A null URL has
    an empty host, which is judged like any other.
    """
    added = ["host", "path", "rule", "verdict", "at_least"]
    url = F.col(url_col)
    split = pages.withColumn("__bad", bad.cast("int")).withColumns({"host": host_of(url), "path": path_of(url)}).drop("rule", "verdict", "at_least")
    ruled = apply_rules(split, rules)
    known = reputations(ruled.select("host", F.col("__bad").alias("bad")))
    judged = ruled.join(known.select("host", "at_least"), "host", "left")
    by_host = F.when(F.col("at_least") > limit, F.lit("block")).otherwise(F.lit("allow"))
    kept = [c for c in pages.columns if c not in added]
    return judged.withColumn("verdict", F.coalesce("verdict", by_host)).select(*kept, *added)
