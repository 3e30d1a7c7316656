"""Allow or block pages using explicit rules, falling back to host reputation when none matches.

A reputation is an empirical Bayes estimate of a host's bad-page rate. The model is hierarchical
(host, registered domain, public suffix, global), with a beta prior at each level whose strength is
fitted to the labeled pages. Hosts with few labels are shrunk toward their parent's rate, while
hosts with many labels stay close to their observed rate. Everything runs as Spark expressions over
per-host counts.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.operators.joins import broadcast_if_small, join_lookup
from marketgauge.sources.scratch import Workspace, stage

# Common multi-label public suffixes. For any other hostname, the suffix is the last label.
MULTI_LABEL_SUFFIXES = (
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz co.jp ne.jp or.jp co.kr com.cn com.tw "
    "com.hk com.sg co.in co.id com.br com.mx com.ar com.tr com.ua co.za github.io blogspot.com"
).split()

# Hostnames are limited to 253 characters; longer ones are invalid and share one reputation.
MAX_HOST_LENGTH = 253
LEVELS = ("site", "domain", "suffix", "web")
# Bounds on the prior strength, and the fallback if it can't be fitted, as pseudo-counts of pages.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 200.0
DEFAULT_STRENGTH = 10.0


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path; both empty if null or missing ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, uppercase, uppercase.lower()), path


def classify_urls(
    pages: DataFrame,
    labeled_urls: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation per page.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page
    is blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the given confidence.
    See ``host_reputations`` for the schema of ``labeled_urls``; if it is empty, only rules block.
    Every row of ``pages`` gets a verdict, including duplicates and null ids. Null or malformed
    URLs map to the empty host. Columns other than ``page_id`` and ``url`` are ignored.
    """
    unlabeled_urls = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    all_urls = labeled_urls.select("url", F.col("bad").cast("boolean")).unionByName(
        unlabeled_urls
    )
    reputations = host_reputations(
        all_urls, confidence=confidence, long_suffixes=long_suffixes
    )
    reputations = broadcast_if_small(
        reputations.select("site", "bad_rate", "bad_rate_low")
    )

    host, path = split_url(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    with_rules = parsed.withColumns(
        {"site": _normalize_host(F.col("host")), "fit": _longest_matching_rule(rules)}
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    return join_lookup(with_rules, reputations, "site").select(
        *parsed.columns,
        "fit.rule",
        F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_low",
    )


def host_reputations(
    labeled_urls: DataFrame,
    *,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate the reputation of each ``site`` (a host without userinfo, port or trailing dot).

    ``labeled_urls`` has a ``url`` and a boolean ``bad`` label. A row with a null label adds its
    site to the output without contributing evidence. The result has ``domain``, ``suffix``, the
    ``labelled`` page count, the posterior mean ``bad_rate`` and its lower bound ``bad_rate_low``,
    from a normal approximation.
    """
    site_counts = labeled_urls.groupBy(
        _normalize_host(split_url(F.col("url"))[0]).alias("site")
    ).agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
    with Workspace(labeled_urls.sparkSession) as workspace:
        posteriors = _with_posteriors(
            site_counts.withColumns(_ancestors(long_suffixes)), LEVELS, workspace
        )
        mean = F.col("alpha") / F.col("total")
        stddev = F.sqrt(mean * (1 - mean) / (F.col("total") + 1))
        lower_bound = F.greatest(
            mean - NormalDist().inv_cdf(confidence) * stddev, F.lit(0.0)
        )
        rates = mean.alias("bad_rate"), lower_bound.alias("bad_rate_low")
        return stage(posteriors.select(*LEVELS[:-1], "labelled", *rates), "reputations")


def _with_posteriors(
    counts: DataFrame, levels: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Add the beta posterior parameters ``alpha`` and ``total`` to the lowest-level counts."""
    labeled_count = F.col("labelled")
    bad_count = F.col("bad")
    if len(levels) == 1:
        return counts.withColumns({"alpha": bad_count + 1, "total": labeled_count + 2})
    counts = workspace.stage(counts, levels[0])
    parent_levels = levels[1:]
    strength = _fit_prior_strength(counts, parent_levels[0])

    # Pages within a child are correlated, so its effective sample size in the parent is capped at
    # ``strength + 1``. This prevents one very large host from dominating the parent's estimate.
    weight = (strength + 1) / (strength + F.greatest(labeled_count, F.lit(1)))
    weighted_sums = F.sum(labeled_count * weight).alias("labelled"), F.sum(
        bad_count * weight
    ).alias("bad")
    parents = _with_posteriors(
        counts.groupBy(*parent_levels).agg(*weighted_sums), parent_levels, workspace
    )

    # The prior is the parent's posterior excluding this child's pages, to avoid double counting.
    leave_one_out_total = F.col("total") - labeled_count * weight
    prior_mean = (F.col("alpha") - bad_count * weight) / leave_one_out_total
    prior_total = strength * leave_one_out_total / (strength + leave_one_out_total + 1)
    return join_lookup(
        counts, parents.select(*parent_levels, "alpha", "total"), parent_levels
    ).withColumns(
        {
            "alpha": prior_mean * prior_total + bad_count,
            "total": prior_total + labeled_count,
        }
    )


def _fit_prior_strength(counts: DataFrame, parent_column: str) -> float:
    """Estimate the prior strength from overdispersion among siblings (method of moments)."""
    labeled_count = F.col("labelled").cast("double")
    bad_count = F.col("bad").cast("double")
    num_pages = F.sum(labeled_count)
    rate = F.sum(bad_count) / F.sum(labeled_count)
    dof = F.count("*") - 1
    sum_squares = F.sum(bad_count * bad_count / labeled_count) - num_pages * rate * rate
    variance = rate * (1 - rate)
    sibling_stats = (
        counts.filter(labeled_count > 0)
        .groupBy(parent_column)
        .agg(
            (sum_squares - variance * dof).alias("excess"),
            (
                variance
                * (num_pages - F.sum(labeled_count * labeled_count) / num_pages - dof)
            ).alias("scale"),
        )
    )
    excess, scale = sibling_stats.agg(F.sum("excess"), F.sum("scale")).first()
    if scale is None or scale < 1:
        return DEFAULT_STRENGTH
    correlation = max(excess / scale, 1 / (MAX_STRENGTH + 1))
    return max(1 / correlation - 1, MIN_STRENGTH)


def _normalize_host(host: Column) -> Column:
    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")
    return F.when(F.length(hostname) <= MAX_HOST_LENGTH, hostname).otherwise("")


def _ancestors(long_suffixes: Sequence[str]) -> dict[str, Column]:
    """Return a site's ancestor columns. An IP address is its own domain, with an empty suffix."""
    site = F.col("site")
    suffix = F.substring_index(site, ".", -1)
    domain = F.substring_index(site, ".", -2)
    for num_labels in sorted({name.count(".") + 1 for name in long_suffixes}):
        candidate_suffix = F.substring_index(site, ".", -num_labels)
        is_listed = candidate_suffix.isin(list(long_suffixes))
        suffix = F.when(is_listed, candidate_suffix).otherwise(suffix)
        domain = F.when(
            is_listed, F.substring_index(site, ".", -num_labels - 1)
        ).otherwise(domain)
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")
    return {
        "domain": F.when(is_ip_address, site).otherwise(domain),
        "suffix": F.when(is_ip_address, "").otherwise(suffix),
        "web": F.lit(""),
    }


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )
