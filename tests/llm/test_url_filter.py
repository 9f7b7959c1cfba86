"""Tests for URL rules and host reputation. All hosts are fake."""

import numpy as np
import pytest

from shelfcast.llm.host_reputation import host_reputation, prior_strength
from shelfcast.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from shelfcast.sources.small_tables import create_local_dataframe
from tests.llm.corpus import uses_python_workers, with_conflicting_columns

RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
]
OUTCOME_SCHEMA = "url string, bad boolean"


def make_outcomes(counts: dict[str, tuple[int, int]], prefix: str = "") -> list[tuple]:
    """Expand per-host ``(bad, total)`` page counts into one labelled row per page."""
    return [
        (prefix + host, page < bad)
        for host, (bad, n) in counts.items()
        for page in range(n)
    ]


def test_uses_longest_matching_rule_and_falls_back_to_reputation(spark, either_join):
    expected = {
        "http://Example.COM/en/a?x=/b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://junk.com/": ("junk.com", "/", "com/", ALLOW),
        "http://junk.com": ("junk.com", "", None, BLOCK),
        "x://JUNK.org?u=http://a.com/": ("junk.org", "", None, BLOCK),
        "://fine.org#/a": ("fine.org", "", None, ALLOW),
        "http://É.org/a\nb": ("É.org", "/a\nb", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    counts = {
        "junk.com": (30, 30),
        "junk.org": (28, 30),
        "fine.org": (1, 40),
        "a.com": (0, 40),
    }
    labelled_df = create_local_dataframe(
        spark, [*make_outcomes(counts, "http://"), (None, None)], OUTCOME_SCHEMA
    )
    pages = create_local_dataframe(
        spark, [(url,) for url in expected] * 2, "url string"
    )
    pages = with_conflicting_columns(pages, "host", "verdict", "page", "bad")

    classified_df = classify_urls(pages, labelled_df, RULES)

    rows = classified_df.collect()
    assert len(rows) == 2 * len(expected) and not uses_python_workers(classified_df)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict) == expected[row.url]
        assert row.page == row.bad == "mine"


def test_hosts_with_few_labels_shrink_towards_domain_and_suffix_rates(spark):
    counts = {f"h{n}.mill.co.uk": (19, 20) for n in range(12)}
    counts |= {f"h{n}.shop{d}.co.uk": (1, 20) for n in range(4) for d in range(6)}
    counts |= {f"site{n}.zip": (17, 20) for n in range(12)}
    counts |= {"once.shop1.co.uk": (1, 1), "honest.mill.co.uk": (0, 300)}
    unseen = [
        "me@new.mill.co.uk.:8080",
        "new.shop1.co.uk",
        "new.zip",
        "new.co.uk",
        "10.0.0.1",
    ]
    hosts = create_local_dataframe(spark, [(host,) for host in unseen], "host string")
    labelled_df = create_local_dataframe(
        spark, make_outcomes(counts), "host string, bad boolean"
    )

    reputations = {
        row.host: row for row in host_reputation(hosts, labelled_df).collect()
    }

    bad_rates = {host: row.bad_rate for host, row in reputations.items()}
    assert reputations[unseen[0]][1:4] == ("mill.co.uk", "co.uk", 0)
    assert reputations["10.0.0.1"][1:3] == ("10.0.0.1", "")
    assert bad_rates[unseen[0]] > 0.7 > 0.2 > bad_rates["new.shop1.co.uk"]
    assert bad_rates["new.zip"] > 0.6 > 0.4 > bad_rates["new.co.uk"]
    assert bad_rates["new.shop1.co.uk"] < bad_rates["once.shop1.co.uk"] < 0.5
    assert bad_rates["honest.mill.co.uk"] < 0.05
    assert all(0 <= row.bad_rate_bound < row.bad_rate for row in reputations.values())
    assert (
        reputations["h0.mill.co.uk"].bad_rate_bound
        > reputations[unseen[0]].bad_rate_bound
    )


def reference_posteriors(
    counts: dict[str, tuple[int, int]], strengths: list[float]
) -> dict:
    """Return each host's posterior mean and lower bound. Hosts must have three DNS labels."""

    def get_effective_counts(name: str, depth: int) -> np.ndarray:
        if depth == 3:
            return np.array(counts[name], float)
        children = {h.split(".", 2 - depth)[-1] for h in counts if h.endswith(name)}
        child_counts = [get_effective_counts(child, depth + 1) for child in children]
        strength = strengths[2 - depth]
        return sum(
            pages * (strength + 1) / (strength + pages[1]) for pages in child_counts
        )

    posteriors, (total_bad, total_pages) = {}, get_effective_counts("", 0)
    for host in counts:
        mean = (total_bad + 0.5) / (total_pages + 1)
        for depth, strength in enumerate(reversed(strengths), start=1):
            bad, pages = get_effective_counts(host.split(".", 3 - depth)[-1], depth)
            alpha = strength * mean + bad
            beta = strength * (1 - mean) + pages - bad
            mean = alpha / (alpha + beta)
        variance = alpha * beta / (alpha + beta) ** 2 / (alpha + beta + 1)
        posteriors[host] = pytest.approx(
            (mean, max(mean - 1.644853627 * variance**0.5, 0))
        )
    return posteriors


@pytest.fixture(scope="module")
def simulated() -> tuple[dict, dict]:
    """Per-host true bad-page rates, sampled around the domain mean, and ``(bad, total)`` counts."""
    rng = np.random.default_rng(4)
    domains = {f"d{n:02d}.s{n % 3}": rng.choice([0.05, 0.9]) for n in range(24)}
    means = {
        f"h{n}.{domain}": mean for domain, mean in domains.items() for n in range(8)
    }
    rates = {host: rng.beta(30 * mean, 30 * (1 - mean)) for host, mean in means.items()}
    page_counts = {host: int(rng.choice([0, 0, 1, 5, 30])) for host in rates}
    return rates, {
        host: (rng.binomial(n, rates[host]), n) for host, n in page_counts.items()
    }


def test_posteriors_match_three_level_reference(spark, simulated, monkeypatch):
    counts, strengths = simulated[1], []

    def prior_strength_spy(*args) -> float:
        strengths.append(prior_strength(*args))
        return strengths[-1]

    monkeypatch.setattr(
        "shelfcast.llm.host_reputation.prior_strength", prior_strength_spy
    )
    hosts = create_local_dataframe(spark, [(host,) for host in counts], "host string")
    reputation_df = host_reputation(
        hosts,
        create_local_dataframe(
            spark, make_outcomes(counts), "host string, bad boolean"
        ),
    )
    assert {
        row.host: row[-2:] for row in reputation_df.collect()
    } == reference_posteriors(counts, strengths)


def test_unlabelled_hosts_are_classified_by_domain_reputation(spark, simulated):
    rates, counts = simulated
    unseen = [(f"http://{host}/",) for host, (_, pages) in counts.items() if not pages]
    labelled_df = create_local_dataframe(
        spark, make_outcomes(counts, "http://"), OUTCOME_SCHEMA
    )
    classified_rows = classify_urls(
        create_local_dataframe(spark, unseen, "url string"), labelled_df
    ).collect()
    assert (
        np.mean(
            [
                (row.verdict == BLOCK) == (rates[row.host] > 0.5)
                for row in classified_rows
            ]
        )
        > 0.9
    )


def test_first_rule_wins_length_tie_on_very_long_url(spark):
    host = "w." * 100_000 + "a.org"
    path = "/x/" + "y" * 1_000_000
    rules = [Rule(BLOCK, "org", "/x/"), Rule(ALLOW, "a.org", "/")]
    pages = create_local_dataframe(
        spark, [(f"http://{host}{path}?{path}",)], "url string"
    )
    for ordered_rules in (rules, rules[::-1]):
        [row] = classify_urls(
            pages, create_local_dataframe(spark, [], OUTCOME_SCHEMA), ordered_rules
        ).collect()
        assert (row.host, row.path, row.verdict) == (
            host,
            path,
            ordered_rules[0].verdict,
        )


def test_recovers_prior_strength_from_simulated_hosts(spark):
    rng, strength = np.random.default_rng(2), 20
    parents = np.arange(6000) % 3
    page_counts = rng.integers(1, 60, 6000)
    means = np.array([0.2, 0.4, 0.7])[parents]
    bad_counts = rng.binomial(
        page_counts, rng.beta(strength * means, strength * (1 - means))
    )
    rows = zip(parents.tolist(), page_counts.tolist(), bad_counts.tolist())
    nodes = create_local_dataframe(spark, rows, "domain int, n double, y double")
    assert prior_strength(nodes, "domain") == pytest.approx(strength, rel=0.1)


@pytest.mark.parametrize("urls", [[], [("http://a.org/",)]])
def test_allows_all_urls_without_labelled_outcomes(spark, urls):
    classified_df = classify_urls(
        create_local_dataframe(spark, urls, "url string"),
        create_local_dataframe(spark, [], OUTCOME_SCHEMA),
    )
    assert [(row.verdict, row.bad_rate) for row in classified_df.collect()] == [
        (ALLOW, 0.5)
    ] * len(urls)
