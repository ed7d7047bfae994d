"""Tests for URL filtering. All hosts and pages are synthetic."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import collect_by_id
from tierline.llm import url_filter
from tierline.llm.queries import URL_RULES, url_verdicts
from tierline.sources.tables import read_input


def outcomes(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"https://{host}/{page}", page < bad_count)
        for host, (page_count, bad_count) in counts.items()
        for page in range(page_count)
    ]
    return spark.createDataFrame(
        [*rows, (None, True), ("nonsense", True), ("http://a.test/", None)],
        "url string, bad boolean",
    )


def run_url_filter(spark, urls, reputations_df, rules=()):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages_df = pages_df.withColumns(
        {
            name: lit("mine")
            for name in ("host", "verdict", "host_name", "alpha", "level")
        }
    )
    rows = (
        url_filter.classify_urls(pages_df, reputations_df, rules)
        .orderBy("page_id")
        .collect()
    )
    assert all((row.host_name, row.alpha, row.level) == ("mine",) * 3 for row in rows)
    return rows


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "p" * 500_000
    expected = {
        "HTTPS://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "http://É.com/de/\nx#": ("É.com", "/de/\nx", "com/de/", "block"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        f"http://a.net{long_path}": ("a.net", long_path, None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(
        spark,
        [*expected, None],
        url_filter.fit_reputations(outcomes(spark, {})),
        URL_RULES,
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *expected.values(),
        expected[None],
    ]


def test_host_reputation_follows_domain_prior_until_host_has_enough_data(spark):
    counts = {f"h{n}.good.com": (40, n % 3) for n in range(8)} | {
        f"h{n}.bad.co.uk": (40, 30 + n) for n in range(8)
    }
    counts |= {
        "fine.co.uk": (60, 1),
        "once.good.com": (1, 1),
        "rotten.good.com": (300, 240),
        "other.com": (50, 2),
    }
    hosts = [
        "rotten.good.com",
        "user@Rotten.good.com.:8080",
        "once.good.com",
        "new.bad.co.uk",
        "new.co.uk",
        "new.example",
    ]
    rows = run_url_filter(
        spark,
        [f"http://{host}/" for host in hosts],
        url_filter.fit_reputations(outcomes(spark, counts)),
    )
    assert [row.judged_by for row in rows] == [
        "host",
        "host",
        "host",
        "domain",
        "suffix",
        "all",
    ]
    assert [row.verdict for row in rows[:4]] == ["block", "block", "allow", "block"]
    assert all(0 < row.bad_rate_bound < row.bad_rate < 1 for row in rows)


def test_shrinkage_recovers_prior_strength_and_has_lower_mse_than_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 8, 600)
    counts = {
        f"h{n}.site.com": (12, int(rng.binomial(12, rate)))
        for n, rate in enumerate(true_rates)
    }
    hosts = {
        row.name: row
        for row in url_filter.fit_reputations(outcomes(spark, counts))
        .filter("level = 'host'")
        .collect()
    }
    assert hosts["h0.site.com"].alpha + hosts["h0.site.com"].beta - 12 == pytest.approx(
        10, rel=0.3
    )
    posterior_means = np.array(
        [hosts[host].alpha / (hosts[host].alpha + hosts[host].beta) for host in counts]
    )
    raw_rates = np.array(
        [bad_count / page_count for page_count, bad_count in counts.values()]
    )
    assert np.mean((posterior_means - true_rates) ** 2) < 0.7 * np.mean(
        (raw_rates - true_rates) ** 2
    )


def reference_posteriors(
    pages: list[tuple[str, bool]],
) -> dict[str, tuple[float, float]]:
    """Return each host's posterior (alpha, beta), fitted top-down: last DNS label, last two labels, full hostname."""
    bad_count = sum(is_bad for _, is_bad in pages)
    posteriors, parent_by_host = {
        "": (bad_count + 0.5, len(pages) - bad_count + 0.5)
    }, {host: "" for host, _ in pages}
    for depth in (1, 2, 99):
        groups_by_parent = defaultdict(lambda: defaultdict(list))
        name_by_host = {
            host: ".".join(host.split(".")[-depth:]) for host in parent_by_host
        }
        for host, is_bad in pages:
            groups_by_parent[parent_by_host[host]][name_by_host[host]].append(
                float(is_bad)
            )
        ss_between = ss_within = effective_size = dof_between = dof_within = 0
        for siblings in (
            list(map(np.array, siblings.values()))
            for siblings in groups_by_parent.values()
            if len(siblings) > 1
        ):
            pooled = np.concatenate(siblings)
            ss_between += sum(
                len(group) * (group.mean() - pooled.mean()) ** 2 for group in siblings
            )
            ss_within += sum(len(group) * group.var() for group in siblings)
            effective_size += len(pooled) - sum(
                len(group) ** 2 for group in siblings
            ) / len(pooled)
            dof_between = dof_between + len(siblings) - 1
            dof_within = dof_within + len(pooled) - len(siblings)
        prior_strength = 2
        if dof_between and dof_within:
            between_variance = (
                ss_between - dof_between * ss_within / dof_within
            ) / effective_size
            prior_strength = (
                np.clip(ss_within / dof_within / between_variance, 1, 1_000)
                if between_variance > 0
                else 1_000
            )
        prior_means = {
            name: alpha / (alpha + beta) for name, (alpha, beta) in posteriors.items()
        }
        posteriors = {
            name: (
                prior_strength * prior_means[parent] + sum(group),
                prior_strength * (1 - prior_means[parent]) + len(group) - sum(group),
            )
            for parent, siblings in groups_by_parent.items()
            for name, group in siblings.items()
        }
        parent_by_host = name_by_host
    return posteriors


def test_sample_verdicts_match_reference_rules_and_posteriors(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    rng = np.random.default_rng(0)
    pages = (
        read_input(spark, data_dir, "pages")
        .withColumn("bad", url_filter.is_low_quality(col("html")))
        .drop("html")
    )
    pages, actual = collect_by_id(pages, "page_id"), collect_by_id(
        url_verdicts(spark, data_dir), "page_id"
    )
    url_parts = {
        page_id: re.search(r"://([^/?#]*)([^?#]*)", page.url).groups()
        for page_id, page in pages.items()
    }
    posteriors = reference_posteriors(
        [(host.lower(), pages[page_id].bad) for page_id, (host, _) in url_parts.items()]
    )
    quantiles = {
        host: np.quantile(rng.beta(*shape, 20_000), 0.05)
        for host, shape in posteriors.items()
    }
    assert actual.keys() == pages.keys()
    for page_id, (host, path) in url_parts.items():
        row, host = actual[page_id], host.lower()
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        verdict = (
            rule.verdict if rule else "block" if quantiles[host] > 0.3 else "allow"
        )
        assert (row.host, row.path, row.rule, row.verdict) == (
            host,
            path,
            rule and rule.host + rule.path,
            verdict,
        )
        assert row.bad_rate == pytest.approx(
            posteriors[host][0] / sum(posteriors[host])
        )
        # The bound approximates the quantile and is least accurate near 1, but it yields the same verdicts.
        assert row.bad_rate_bound == pytest.approx(quantiles[host], abs=0.05)


def test_block_takes_precedence_among_equal_length_rules(spark):
    rules = [
        url_filter.UrlRule("allow", "a.test", "/"),
        url_filter.UrlRule("block", "test", "/xy"),
    ]
    (row,) = run_url_filter(
        spark,
        ["http://a.test/xy"],
        url_filter.fit_reputations(outcomes(spark, {})),
        rules,
    )
    assert (row.rule, row.verdict) == ("test/xy", "block")


def test_weak_labels_and_empty_input(spark):
    pages_df = spark.createDataFrame(
        [("Best CASINO",), ("a!! b!! c!! ",), ("Alphabets are fine!",), (None,)],
        "html string",
    )
    assert [
        row[0]
        for row in pages_df.select(url_filter.is_low_quality(col("html"))).collect()
    ] == [True, True, False, None]
    assert (
        run_url_filter(
            spark, [], url_filter.fit_reputations(outcomes(spark, {}).limit(0))
        )
        == []
    )
