"""Judge URLs by rules and by the reputation of their hosts."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.beta_prior import lower_bound, prior_weight, shrunk
from jobpulse.llm.storage import store

_LEVELS = ("suffix", "domain", "host")


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, where the path begins with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1)).otherwise(url)
    rest = F.coalesce(F.substr(url, F.length(after) + 4), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[Rule], field: str) -> Column:
    """The longest rule that fits, as its text (``field`` = "rule") or its verdict; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, rule.host + rule.path if field == "rule" else rule.verdict).otherwise(found)
    return found


def host_reputation(outcomes: DataFrame, suffixes: tuple[str, ...] = (), deviations: float = 1.64) -> DataFrame:
    """Failure rates of hosts from pages: ``host`` (text), ``bad`` (boolean, null without a label).

    Hosts belong to registered domains, and those to suffixes: the last label, or
    a longer one of ``suffixes`` under which sites register.  Each level's rates
    shrink towards the rate of the level above, the more so the fewer labels there
    are.  A host without labels has the rate of the closest level with some, and a
    wider margin for how much hosts and domains differ.  Returns ``host``,
    ``domain``, ``suffix``, ``n_labelled``, ``n_bad``, ``bad_rate`` and
    ``bad_rate_at_least``, the posterior bound.  Rates are null if nothing is
    labelled.  Rows without host don't count.
    """
    longer = "".join(f"{re.escape(s)}|" for s in sorted(suffixes, key=len, reverse=True))
    hosts = store(
        outcomes.where("host != ''")
        .groupBy("host")
        .agg(F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad"))
        .withColumn("domain", F.regexp_extract("host", rf"([^.]+\.)?(?:{longer}[^.]*)$", 0))
        .withColumn("suffix", F.regexp_extract("host", rf"(?:^|\.)({longer}[^.]*)$", 1)),
        "hosts",
    )
    overall, labels = hosts.agg(F.try_divide(F.sum("n_bad"), F.sum("n_labelled")), F.sum("n_labelled")).first()
    above = None
    for depth, level in enumerate(_LEVELS, 1):
        keys = _LEVELS[:depth]
        sums = hosts.groupBy(*keys).agg(F.sum("n_labelled").alias("n_labelled"), F.sum("n_bad").alias("n_bad"))
        if above is None:
            sums = sums.withColumns({"above": F.lit(overall).cast("double"), "above_worth": F.lit(labels).cast("double")})
        else:
            sums = sums.join(above.select(*keys[:-1], F.col("bad_rate").alias("above"), F.col("worth").alias("above_worth")), list(keys[:-1]))
        sums = store(sums, level)
        weight = F.lit(sums.where("n_labelled > 0").agg(prior_weight("n_bad", "n_labelled", "above")).first()[0])
        # How many outcomes the rate is worth.  Without labels, the variance of the level above adds to this one's.
        unlabelled = 1 / (1 / (F.col("above_worth") + 1) + 1 / (weight + 1)) - 1
        worth = F.when(F.col("n_labelled") > 0, F.col("n_labelled") + weight).otherwise(unlabelled)
        above = sums.withColumns({"bad_rate": shrunk(F.col("n_bad"), F.col("n_labelled"), F.col("above"), weight), "worth": worth})
    bound = lower_bound(F.col("bad_rate"), F.col("worth"), F.lit(0), deviations)
    return above.select("host", "domain", "suffix", "n_labelled", "n_bad", "bad_rate", bound.alias("bad_rate_at_least"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], suffixes: tuple[str, ...] = (), most_bad: float = 0.5) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_rate``.

    A rule decides where one fits.  Elsewhere a page is blocked if its host's
    failure rate surely exceeds ``most_bad``.  ``outcomes`` has ``page_id`` and
    ``bad`` of labelled pages; a host without labels is judged by its domain, suffix
    or all pages.  New columns replace any of the same name.  A null URL has an empty host and is allowed.
    """
    new = ("host", "path", "rule", "verdict", "bad_rate")
    host, path = url_parts(F.col("url"))
    parted = pages.select(*[c for c in pages.columns if c not in new], host.alias("host"), path.alias("path"))
    labelled = parted.select("page_id", "host").join(outcomes.select("page_id", "bad"), "page_id").select("host", "bad")
    every_host = parted.select("host").distinct().withColumn("bad", F.lit(None).cast("boolean"))
    reputation = host_reputation(labelled.unionByName(every_host), suffixes).select("host", "bad_rate", "bad_rate_at_least")
    # Stored, so that a host with very many pages is split among tasks by the join.
    judged = parted.join(store(reputation, "reputation"), "host", "left")
    by_host = F.when(F.col("bad_rate_at_least") > most_bad, "block").otherwise("allow")
    return judged.select(
        *[c for c in pages.columns if c not in new],
        "host",
        "path",
        matching_rule(F.col("host"), F.col("path"), rules, "rule").alias("rule"),
        F.coalesce(matching_rule(F.col("host"), F.col("path"), rules, "verdict"), by_host).alias("verdict"),
        "bad_rate",
    )
