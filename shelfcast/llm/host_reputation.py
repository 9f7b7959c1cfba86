"""Empirical-Bayes reputation of hosts, from pages labelled good or bad, in built-in functions only.

A host's rate of bad pages has a beta prior centred on its registered domain's rate, the domain's
on its suffix's, and the suffix's on the overall rate. How strong each prior is follows from how
much siblings differ at that level. A host with few labels so borrows its neighbours' reputation,
and one with many speaks for itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.hot_groups import join_by_key
from shelfcast.sources.workspace import materialize

# Common public suffixes of more than one label. Callers can pass a complete list instead.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)
# A prior counts as at least and at most so many pages.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 200.0
# The strength of a level whose siblings are too few to be compared.
DEFAULT_PRIOR_STRENGTH = 10.0

_LEVELS = ("host", "domain", "suffix", "everything")


def host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """One row per ``host`` of either table, with its posterior rate of bad pages.

    Returns ``host``, ``domain``, ``suffix``, its ``labelled`` pages, the posterior mean
    ``bad_rate``, and ``bad_rate_bound``, which the rate exceeds with the given confidence (by the
    normal approximation to the beta posterior). Every outcome counts, repeated ones too, unless
    it is null. Without any outcomes, all rates are 1/2.

    Args:
        hosts: Rows with a ``host`` that is not null.
        outcomes: One row per labelled page, with its ``host`` and whether it was ``bad``.
    """
    unlabelled = hosts.select("host", F.lit(None).cast("boolean").alias("bad"))
    counts = (
        outcomes.select("host", F.col("bad").cast("boolean"))
        .union(unlabelled)
        .groupBy("host")
        .agg(
            F.count("bad").cast("double").alias("n"),
            F.count_if("bad").cast("double").alias("y"),
        )
    )
    nodes = materialize(
        counts.withColumns(_extract_domain_and_suffix(F.col("host"), compound_suffixes))
    )
    levels = []
    for depth in range(1, len(_LEVELS)):
        strength = prior_strength(nodes, _LEVELS[depth])
        levels.append((nodes, _LEVELS[depth - 1], _LEVELS[depth], strength))
        nodes = materialize(_pool_child_counts(nodes, _LEVELS[depth:], strength))

    posterior = nodes.withColumn("bad_rate", (F.col("y") + 0.5) / (F.col("n") + 1))
    for nodes, own, parent, strength in reversed(levels):
        priors = posterior.select(parent, F.col("bad_rate").alias("prior"))
        weight = strength + F.col("n")
        mean = (strength * F.col("prior") + F.col("y")) / weight
        deviation = F.sqrt(mean * (1 - mean) / (weight + 1))
        bound = F.greatest(
            mean - NormalDist().inv_cdf(confidence) * deviation, F.lit(0.0)
        )
        posterior = join_by_key(nodes, priors, parent, spread_by=own).withColumns(
            {"bad_rate": mean, "bad_rate_bound": bound}
        )
    labelled = F.col("n").cast("bigint").alias("labelled")
    return posterior.select(
        "host", "domain", "suffix", labelled, "bad_rate", "bad_rate_bound"
    )


def prior_strength(nodes: DataFrame, parent: str) -> float:
    """The beta-binomial's ``alpha + beta`` for nodes with ``y`` bad of ``n`` pages.

    It follows from the correlation of outcomes within a node, which an analysis of variance
    estimates from the spread between the children of each parent.
    """
    n, y = F.col("n"), F.col("y")
    families = nodes.filter(n > 0).groupBy(parent)
    totals = families.agg(
        F.count("*").alias("children"),
        F.sum(y * y / n).alias("squares"),
        F.sum(n * n).alias("squared_sizes"),
        F.sum(n).alias("n"),
        F.sum(y).alias("y"),
    )
    between, between_freedom, within, within_freedom, size = totals.agg(
        F.sum(F.col("squares") - y * y / n),
        F.sum(F.col("children") - 1),
        F.sum(y - F.col("squares")),
        F.sum(n - F.col("children")),
        F.sum(n - F.col("squared_sizes") / n),
    ).first()
    if not between_freedom or within_freedom < 1:
        return DEFAULT_PRIOR_STRENGTH
    noise = within / within_freedom
    spread = (between - noise * between_freedom) / size
    return (
        min(max(noise / spread, MIN_STRENGTH), MAX_STRENGTH)
        if spread > 0
        else MAX_STRENGTH
    )


def _pool_child_counts(
    nodes: DataFrame, ancestors: Sequence[str], strength: float
) -> DataFrame:
    """The parents' counts. A child's pages are correlated, so a huge child counts as few."""
    share = (strength + 1) / (strength + F.col("n"))
    return nodes.groupBy(*ancestors).agg(
        *(F.sum(share * F.col(c)).alias(c) for c in ("n", "y"))
    )


def _extract_domain_and_suffix(
    host: Column, compound_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Domain and suffix, without user, port and final dot. An IP address is its own domain."""
    name = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_address = name.rlike(r"(\]|(\A|\.)[0-9]*)\z")
    labels = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        listed = F.substring_index(name, ".", -count).isin(*compound_suffixes)
        labels = F.when(listed, count).otherwise(labels)

    def last(count: Column) -> Column:
        return F.call_function("substring_index", name, F.lit("."), -count)

    return {
        "domain": F.when(is_address, name).otherwise(last(labels + 1)),
        "suffix": F.when(is_address, "").otherwise(last(labels)),
        "everything": F.lit(0),
    }
