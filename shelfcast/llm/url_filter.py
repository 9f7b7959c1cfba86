"""URL filtering using curated rules, with host reputation as the fallback."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.host_reputation import COMPOUND_SUFFIXES, host_reputation
from shelfcast.llm.hot_groups import join_by_key

ALLOW, BLOCK = "allow", "block"
# All rules compile into a single expression, which only suits a small, manually maintained list.
MAX_RULES = 1_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def classify_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each row's ``url``, adding a ``verdict`` and the columns that explain it.

    These are ``host``, ``path``, the longest matching ``rule`` (host plus path, or null), and the
    host's ``bad_rate`` and ``bad_rate_bound``. Existing columns with these names are overwritten.
    Ties between rules of equal length go to the first one. If no rule matches, a page is blocked
    when the bound exceeds ``max_bad_rate``. Null URLs and URLs without ``://`` get an empty host
    and path, and share a single reputation. Duplicate rows get the same verdict, and URLs are
    never truncated.

    Args:
        outcomes_df: Labelled pages, with a ``url`` column and a ``bad`` flag.
    """
    url = F.col("url")
    parsed_df = pages_df.select(
        F.struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    labelled_df = outcomes_df.select(url_host(url).alias("host"), "bad")
    reputation_df = host_reputation(
        parsed_df, labelled_df, confidence, compound_suffixes
    )
    rates_df = reputation_df.select("host", "bad_rate", "bad_rate_bound")
    # Salt on the whole row cast to a string, to handle skew even from a single URL or null URLs.
    joined_df = join_by_key(
        parsed_df, rates_df, "host", spread_by=F.col("page").cast("string")
    )
    rule = _longest_matching_rule(rules)
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    new_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], reputation_verdict),
        "bad_rate": F.col("bad_rate"),
        "bad_rate_bound": F.col("bad_rate_bound"),
    }
    page_cols = [
        F.col("page")[name].alias(name)
        for name in pages_df.columns
        if name.lower() not in new_cols
    ]
    return joined_df.select(
        *page_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if len(rules) > MAX_RULES or any(
        rule.verdict not in (ALLOW, BLOCK) for rule in rules
    ):
        raise ValueError(f"expected at most {MAX_RULES} rules that {ALLOW} or {BLOCK}")
    dotted_host = F.concat(F.lit("."), "host")
    cases = [
        F.when(
            dotted_host.endswith(f".{host}") & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("name"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))
