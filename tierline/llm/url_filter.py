"""URL filtering with explicit rules and empirical-Bayes host reputation, using built-in Spark functions.

Each level of a hostname, from public suffix to registered domain to host, has a beta prior on its
bad-page rate. The prior mean is the parent's posterior mean, and the prior strength is estimated from
overdispersion among siblings. A host with few labelled pages is therefore shrunk towards its domain, one
with many is dominated by its own data, and an unseen host falls back to its nearest ancestor.
"""

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from tierline.llm.corpus import materialize, unique_column_name, expand_struct
from tierline.operators.frames import join_totals

# Common two-label public suffixes. Pass the full public suffix list where accuracy matters.
TWO_LABEL_SUFFIXES = (
    "co.uk",
    "org.uk",
    "ac.uk",
    "gov.uk",
    "com.au",
    "net.au",
    "co.nz",
    "co.jp",
    "co.in",
    "com.br",
    "com.cn",
    "co.za",
)

# Terms that mark a page as spam, used by `is_low_quality`.
SPAM_TERMS = (
    "casino",
    "betting",
    "bets",
    "poker",
    "viagra",
    "pills",
    "porn",
    "payday loan",
)

LEVELS = ("suffix", "domain", "host")

# Minimum and maximum prior strength, in pages, and the default when there are no siblings to compare.
WEAKEST, STRONGEST, UNINFORMED = 1.0, 1_000.0, 2.0


class UrlRule(NamedTuple):
    """Allow or block a host and all its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?`, `#` or the end, lowercasing A-Z. Empty if no match."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?`, `#` or the end. Empty if no match."""
    return _extract_url_part(url, 2)


def is_low_quality(html: Column, spam_terms: Sequence[str] = SPAM_TERMS) -> Column:
    """Flag pages with spam terms or excessive symbol runs such as `!!!`, as a weak label for unlabelled crawls."""
    has_spam = (
        lower(html).rlike(rf"\b(?:{'|'.join(spam_terms)})\b")
        if spam_terms
        else lit(False)
    )
    noise_count = regexp_count(html, lit(r"[!*#$%&]{2,} "))
    return has_spam | (noise_count * 50 > octet_length(html))


def fit_reputations(
    labels: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
) -> DataFrame:
    """Fit a beta posterior (`alpha` for bad, `beta` for good) for each observed `level` and `name`.

    `labels` has `url` and the boolean `bad`. Every row is counted, including duplicates, unless `bad`
    is null or the URL has no host. The level `all`, with an empty name, holds the global posterior.
    """
    hosts = labels.select(
        _normalize_host(extract_host(col("url"))).alias("host"),
        col("bad").cast("int").alias("bad"),
    )
    counts = (
        hosts.filter((col("host") != "") & isnotnull("bad"))
        .groupBy("host")
        .agg(count("*").alias("pages"), F.sum("bad").alias("bad"))
    )
    counts = materialize(
        counts.withColumns(
            {"all": lit(""), **_extract_domain_and_suffix(col("host"), suffixes)}
        )
    )

    page_count, bad_count = (
        coalesce(F.sum(column), lit(0)) for column in ("pages", "bad")
    )
    level_posteriors = materialize(
        counts.agg(
            lit("").alias("name"),
            (bad_count + 0.5).alias("alpha"),
            (page_count - bad_count + 0.5).alias("beta"),
        )
    )
    reputations = level_posteriors.withColumn("level", lit("all"))
    for parent_level, level in zip(("all", *LEVELS), LEVELS):
        group_counts = counts.groupBy(
            col(parent_level).alias("parent"), col(level).alias("name")
        ).agg(page_count.alias("pages"), bad_count.alias("bad"))
        strength = _estimate_prior_strength(group_counts)
        priors = level_posteriors.select(
            col("name").alias("parent"),
            (col("alpha") / (col("alpha") + col("beta"))).alias("mean"),
        )
        level_posteriors = materialize(
            join_totals(group_counts, priors, "parent").select(
                "name",
                (strength * col("mean") + col("bad")).alias("alpha"),
                (strength * (1 - col("mean")) + col("pages") - col("bad")).alias(
                    "beta"
                ),
            )
        )
        reputations = reputations.unionByName(
            level_posteriors.withColumn("level", lit(level))
        )
    return reputations


def classify_urls(
    pages: DataFrame,
    reputations: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict`, `bad_rate`, `bad_rate_bound` and `judged_by`.

    The longest matching rule applies, with `block` taking precedence on ties. If no rule matches, a page is blocked
    when its host's bad-page rate exceeds `max_bad_rate` with the given `confidence`, based on the lower
    bound of the posterior from `fit_reputations`. `judged_by` is the level that supplied the posterior.

    All rows are preserved, including duplicates, and existing columns with the output names are replaced. A null or
    malformed URL has an empty host and path, and falls back to the global posterior. URLs are never
    truncated, and empty input gives empty output.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is allow or block")
    df = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    normalized_host = _normalize_host(col("host"))
    names_by_level = {
        "host": normalized_host,
        **_extract_domain_and_suffix(normalized_host, suffixes),
    }
    alpha, beta = (
        reputations.filter(col("level") == "all").select("alpha", "beta").first()
    )
    posteriors, temp_cols = [], []
    for level in reversed(LEVELS):
        join_key = unique_column_name(df, f"{level}_name")
        posterior_col = unique_column_name(df, f"{level}_posterior")
        level_posteriors = reputations.filter(col("level") == level).select(
            col("name").alias(join_key),
            struct("level", "alpha", "beta").alias(posterior_col),
        )
        df = df.withColumn(join_key, names_by_level[level]).join(
            level_posteriors, join_key, "left"
        )
        posteriors.append(col(posterior_col))
        temp_cols += [join_key, posterior_col]
    posterior = coalesce(
        *posteriors,
        struct(
            lit("all").alias("level"),
            lit(alpha).alias("alpha"),
            lit(beta).alias("beta"),
        ),
    )

    lower_bound = _wilson_lower_bound(
        posterior["alpha"], posterior["beta"], NormalDist().inv_cdf(confidence)
    )
    rule = _match_longest_rule(col("host"), col("path"), rules)
    classification = struct(
        rule["name"].alias("rule"),
        coalesce(
            rule["verdict"],
            when(lower_bound > max_bad_rate, "block").otherwise("allow"),
        ).alias("verdict"),
        (posterior["alpha"] / (posterior["alpha"] + posterior["beta"])).alias(
            "bad_rate"
        ),
        lower_bound.alias("bad_rate_bound"),
        posterior["level"].alias("judged_by"),
    )
    return expand_struct(df, classification).drop(*temp_cols)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), lit(""))


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host, since they don't identify a different site."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _extract_domain_and_suffix(
    host: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract a host's registered domain and public suffix. An IP address is its own domain, with the suffix `ip`."""
    is_ip_address = host.rlike(r"^(\d+(\.\d+){3}|\[.*\])\z")
    last_two_labels = substring_index(host, ".", -2)
    has_two_label_suffix = last_two_labels.isin(*suffixes) if suffixes else lit(False)
    return {
        "domain": when(is_ip_address, host)
        .when(has_two_label_suffix, substring_index(host, ".", -3))
        .otherwise(last_two_labels),
        "suffix": when(is_ip_address, "ip")
        .when(has_two_label_suffix, last_two_labels)
        .otherwise(substring_index(host, ".", -1)),
    }


def _estimate_prior_strength(group_counts: DataFrame) -> float:
    """Estimate a level's prior strength by the method of moments, using one-way ANOVA within each parent.

    The intraclass correlation between pages in the same group is 1 / (strength + 1).
    """
    parent_stats = group_counts.groupBy("parent").agg(
        count("*").alias("groups"),
        F.sum("pages").alias("pages"),
        F.sum("bad").alias("bad"),
        F.sum(F.pow("bad", 2) / col("pages")).alias("explained"),
        F.sum(F.pow("pages", 2)).alias("squared_sizes"),
    )
    ms_between, ms_within, group_size = (
        parent_stats.filter("groups > 1")
        .selectExpr(
            "try_divide(sum(explained - pow(bad, 2) / pages), sum(groups - 1))",
            "try_divide(sum(bad - explained), sum(pages - groups))",
            "try_divide(sum(pages - squared_sizes / pages), sum(groups - 1))",
        )
        .first()
    )
    if ms_between is None or ms_within is None:
        return UNINFORMED
    return (
        STRONGEST
        if ms_between <= ms_within
        else min(
            max(group_size * ms_within / (ms_between - ms_within), WEAKEST), STRONGEST
        )
    )


def _wilson_lower_bound(alpha: Column, beta: Column, z: float) -> Column:
    """Approximate a lower quantile of a beta distribution with the Wilson score bound, which stays within [0, 1]."""
    total = alpha + beta
    return (alpha + z * z / 2 - z * sqrt(alpha * beta / total + z * z / 4)) / (
        total + z * z
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
