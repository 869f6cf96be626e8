"""Filter pages by URL, using explicit rules first and then the host's empirical Bayes reputation.

Pages are labelled good or bad. A host's bad-page rate is drawn from a beta distribution centred on its
registered domain's rate, a domain's on its suffix's rate, and a suffix's on the global rate. Dispersion
among siblings is estimated at each level. Hosts with few labels therefore shrink towards the prior, while
those with many stay close to their observed rate. Only three correlation estimates are collected to the driver.
"""

import re
import string
from collections.abc import Collection, Iterable, Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bathecast.llm.tables import (
    alias_columns,
    pack_record,
    unpack_record,
    salted_left_join,
)
from bathecast.runtime import checkpoint

# Common two-label public suffixes. For a web crawl, load the full list with ``parse_suffix_rules``.
COMPOUND_SUFFIXES = tuple(
    "ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr gov.uk org.uk".split()
)

# Bounds on the intraclass correlation, and the default when there are too few labels to estimate it.
_LEAST_CORRELATION = 0.001
_MOST_CORRELATION = 0.5
_ASSUMED_CORRELATION = 0.1


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_suffix_rules(lines: Iterable[str]) -> list[str]:
    """Parse lines in Public Suffix List format into rules to pass as ``suffixes``.

    A rule is a plain suffix, a wildcard (``*.``) or an exception to a wildcard (``!``). Non-ASCII rules are
    also returned in Punycode.
    """
    rules = {
        line.split()[0].lower()
        for line in lines
        if line.strip() and not line.lstrip().startswith("//")
    }
    return sorted(
        rules
        | {
            re.sub(r"[^.!*]*[^\x00-\x7F][^.]*", _encode_punycode, rule)
            for rule in rules
        }
    )


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Mark each page's ``url`` as allowed or blocked, given ``labelled_pages`` with ``url`` and ``is_bad``.

    Adds ``host``, ``path``, the longest matching ``rule`` (ties go to the first block rule), ``verdict``,
    and the host's ``bad_rate`` with its lower bound ``bad_rate_bound``. If no rule matches, a page is
    blocked when that bound exceeds ``max_bad_rate``.

    A URL that is null or lacks ``://`` has an empty host, which matches no rule and is scored like any
    other host. Null labels are ignored and duplicate labels each count; with no labels, only rules block.
    Duplicate pages are preserved, long URLs are not truncated, and empty input gives an empty result.
    Output columns overwrite input columns of the same name.
    """
    if any(rule.verdict not in ("allow", "block") or not rule.host for rule in rules):
        raise ValueError("A rule needs a host, and the verdict allow or block.")
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("is_bad"))
    hosts = compute_host_reputation(
        labelled_pages.select("url", "is_bad").union(unlabelled), confidence, suffixes
    )
    parsed = pack_record(
        pages,
        host=extract_host("url"),
        path=extract_path("url"),
        salt=F.xxhash64("url"),
    )
    scored = salted_left_join(
        parsed,
        hosts.select("host", "bad_rate", "bad_rate_bound"),
        "host",
        salt_by="salt",
    )
    rule = _best_matching_rule(rules)
    host_verdict = F.when(F.col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    classified = scored.withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], host_verdict)}
    )
    return unpack_record(
        classified, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def compute_host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each ``host`` in ``pages`` with its ``domain``, ``labelled`` and ``bad`` page counts, and posterior.

    ``bad_rate`` is the posterior mean, and the rate exceeds ``bad_rate_bound`` with probability ``confidence``.
    """
    counts = alias_columns(
        n=F.count("is_bad").cast("double"), bad=F.count_if("is_bad").cast("double")
    )
    hosts = pages.groupBy(extract_host("url").alias("name")).agg(*counts)
    hosts = _HierarchyLevel(hosts, _extract_registered_domain(F.col("name"), suffixes))
    domains = _HierarchyLevel(hosts.pooled(), _extract_suffix(F.col("name")))
    public_suffixes = _HierarchyLevel(domains.pooled(), F.lit(""))

    flat_prior = public_suffixes.pooled().withColumns(
        {"prior_n": F.lit(2.0), "prior_bad": F.lit(1.0)}
    )
    host_priors = hosts.with_priors(
        domains.with_priors(public_suffixes.with_priors(flat_prior))
    )
    posterior_bad = F.col("prior_bad") + F.col("bad")
    posterior_n = F.col("prior_n") + F.col("n")
    return host_priors.select(
        *alias_columns(
            host=F.col("name"), domain=F.col("parent"), labelled=F.col("n").cast("long")
        ),
        *alias_columns(
            bad=F.col("bad").cast("long"), bad_rate=posterior_bad / posterior_n
        ),
        beta_lower_bound(posterior_bad, posterior_n - posterior_bad, confidence).alias(
            "bad_rate_bound"
        ),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the value a beta variable exceeds with probability ``confidence``, using Paulson's approximation.

    At 95% it is about 0.01 too low for the uniform distribution, and the error shrinks with more observations.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("The confidence must be at least 0.5 and below 1.")
    z = NormalDist().inv_cdf(confidence)
    # The approximation requires beta >= 1. Clamping is conservative because it lowers the bound.
    beta = F.greatest(beta, F.lit(1.0))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    margin = mean_a**2 - z**2 * var_a
    cube_root = margin / (
        mean_a * mean_b + z * F.sqrt(var_a * mean_b**2 + var_b * margin)
    )
    odds = alpha / beta * cube_root**3
    return F.when((mean_a > 0) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


class _HierarchyLevel:
    """The groups at one hierarchy level, each with a ``name``, a ``parent`` and page counts ``n`` and ``bad``."""

    def __init__(self, groups: DataFrame, parent: Column) -> None:
        checkpointed = checkpoint(groups.withColumn("parent", parent))
        self._correlation = _correlation(checkpointed)
        # Pages within a group are correlated, so its effective sample size levels off as the group grows.
        weight = 1 / (1 + F.greatest(F.col("n") - 1, F.lit(0.0)) * self._correlation)
        self._groups = checkpointed.withColumns(
            {"told_n": weight * F.col("n"), "told_bad": weight * F.col("bad")}
        )

    def pooled(self) -> DataFrame:
        """Aggregate the effective counts to the parent level."""
        parents = self._groups.groupBy(F.col("parent").alias("name"))
        return parents.agg(*alias_columns(n=F.sum("told_n"), bad=F.sum("told_bad")))

    def with_priors(self, parents: DataFrame) -> DataFrame:
        """Add leave-one-out ``prior_n`` and ``prior_bad``, derived from the parent's prior and the sibling groups."""
        parent_stats = parents.selectExpr(
            "name AS parent", "prior_n", "prior_bad", "n AS all_n", "bad AS all_bad"
        )
        groups = salted_left_join(self._groups, parent_stats, "parent", salt_by="name")
        parent_n = F.col("prior_n") + F.greatest(
            F.col("all_n") - F.col("told_n"), F.lit(0.0)
        )
        parent_bad = F.col("prior_bad") + F.greatest(
            F.col("all_bad") - F.col("told_bad"), F.lit(0.0)
        )
        # Uncertainty in the parent's rate adds to the variance among its children.
        strength = (
            1 / (self._correlation + (1 - self._correlation) / (parent_n + 1)) - 1
        )
        return checkpoint(
            groups.withColumns(
                {"prior_n": strength, "prior_bad": strength * parent_bad / parent_n}
            )
        )


def _correlation(groups: DataFrame) -> float:
    """Estimate the beta-binomial correlation (overdispersion among siblings) by the method of moments."""
    parent_stats = (
        groups.filter(F.col("n") > 0)
        .groupBy("parent")
        .agg(
            *alias_columns(children=F.count("*"), n=F.sum("n"), bad=F.sum("bad")),
            *alias_columns(
                n_squares=F.sum(F.expr("n * n")),
                rate_squares=F.sum(F.expr("bad * bad / n")),
            ),
        )
    )
    variance = F.expr("bad / n * (1 - bad / n)")
    excess = F.expr("rate_squares - bad * bad / n") - variance * (F.col("children") - 1)
    max_excess = variance * F.expr("n - n_squares / n - (children - 1)")
    total_excess, total_max_excess = parent_stats.agg(
        F.sum(excess), F.sum(max_excess)
    ).first()
    if total_max_excess is None or total_max_excess < 1:
        return _ASSUMED_CORRELATION
    return min(
        _MOST_CORRELATION,
        max(_LEAST_CORRELATION, round(total_excess / total_max_excess, 9)),
    )


def _extract_registered_domain(host: Column, suffixes: Collection[str]) -> Column:
    """Return the longest public suffix plus one label, or the IP address. Strips user info, port and trailing dot."""
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    domain = F.when(hostname.rlike(r"^(\[.*|[0-9.]+)\z"), hostname)
    exceptions = {rule[1:] for rule in suffixes if rule.startswith("!")}
    wildcards = {rule[2:] for rule in suffixes if rule.startswith("*.")}
    max_labels = max((rule.count(".") + 1 for rule in suffixes), default=1)

    def last_labels(n_labels: int) -> Column:
        return F.substring_index(hostname, ".", -n_labels)

    def has_suffix(candidates: Collection[str], n_labels: int) -> Column:
        return last_labels(n_labels).isin(
            [suffix for suffix in candidates if suffix.count(".") + 1 == n_labels]
        )

    for n_labels in range(max_labels, 1, -1):
        domain = domain.when(has_suffix(exceptions, n_labels), last_labels(n_labels))
    for n_labels in range(max_labels, 1, -1):
        domain = domain.when(
            has_suffix(suffixes, n_labels) | has_suffix(wildcards, n_labels - 1),
            last_labels(n_labels + 1),
        )
    return domain.otherwise(last_labels(2))


def _encode_punycode(label: re.Match) -> str:
    return f"xn--{label[0].encode('punycode').decode()}"


def _extract_suffix(domain: Column) -> Column:
    """Strip the first label from a registered domain. IP addresses and single-label names get an empty suffix."""
    return F.regexp_extract(domain, r"^[^.]*\.(.*[^0-9\]])\z", 1)


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-priority rule matching ``host`` and ``path``, or null."""
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    ):
        matches = F.concat(F.lit("."), "host").endswith(
            f".{rule.host.lower()}"
        ) & F.col("path").startswith(rule.path)
        candidates.append(
            F.when(
                matches,
                F.struct(
                    *alias_columns(name=F.lit(rule.name), verdict=F.lit(rule.verdict))
                ),
            )
        )
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name: string, verdict: string>")
    )
