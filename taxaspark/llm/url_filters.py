"""URL filtering based on allow/block rules and host reputation.

Reputation uses a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centered on its registered
domain's rate, the domain's on its public suffix's, and the suffix's on the global rate. Each level's prior strength is
estimated from the labelled pages. Hosts with few labels shrink toward the prior; hosts with many rely on their own data.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    translate,
    when,
)

from taxaspark.llm.frames import stored
from taxaspark.workspace import prepare_lookup_table

ALLOW, BLOCK = "allow", "block"
MAX_BAD_RATE = 0.5

# The most common multi-label public suffixes. Any other host's suffix is its last label.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

# Prior strength is a pseudo-count of pages. The default applies when no node has a sibling.
_MIN_STRENGTH = 1.0
_DEFAULT_STRENGTH = 10.0
_MAX_STRENGTH = 200.0

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LEVELS = ("root", "suffix", "domain", "host")
_INHERITED_BOUNDS = {"domain": "new_host_low", "suffix": "new_domain_low"}


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column | str) -> Column:
    """Extract the text from after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _with_domain_hierarchy(
    hosts: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Add each host's registered ``domain``, its ``suffix`` and the ``root``. An IP address is its own domain."""
    hostname = regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    is_ip = hostname.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    # The leftmost match is the longest suffix.
    suffix = "|".join([*map(re.escape, public_suffixes), "[^.]*"])
    return hosts.withColumns(
        {
            "domain": when(is_ip, hostname).otherwise(
                regexp_extract(hostname, rf"(?<![^.])([^.]*\.)?({suffix})$", 0)
            ),
            "suffix": when(is_ip, "").otherwise(
                regexp_extract(hostname, rf"(?<![^.])({suffix})$", 0)
            ),
            "root": lit(0),
        }
    )


@dataclass(frozen=True)
class _HierarchyLevel:
    """The nodes of one hierarchy level, with their ``n_pages`` and ``n_bad`` counts and their prior strength."""

    name: str
    parent: str
    nodes: DataFrame
    strength: float

    def passed_up(self, count_col: str) -> Column:
        """Return the effective count that a node contributes to its parent, which is always below ``strength``."""
        return col(count_col) * self.strength / (self.strength + col("n_pages"))


def _estimate_prior_strength(nodes: DataFrame, parent_col: str) -> float:
    """Estimate prior strength from the overdispersion of sibling rates by the method of moments (Kleinman 1973)."""
    n_pages, n_bad = col("n_pages"), col("n_bad")
    by_parent = nodes.filter(n_pages > 0).groupBy(parent_col)
    sums = by_parent.agg(
        count("*").alias("n_children"),
        F.sum(n_pages).alias("n_pages"),
        F.sum(n_bad).alias("n_bad"),
        F.sum(n_pages * n_pages).alias("pages_squared"),
        F.sum(n_bad * n_bad / n_pages).alias("bad_squared"),
    )
    variance = n_bad / n_pages * (1 - n_bad / n_pages)
    dof = col("n_children") - 1
    excess = col("bad_squared") - n_bad * n_bad / n_pages - variance * dof
    max_excess = variance * (n_pages - col("pages_squared") / n_pages - dof)
    total_excess, total_max_excess = (
        sums.filter(dof > 0).agg(F.sum(excess), F.sum(max_excess)).first()
    )
    if total_max_excess is None or total_max_excess < 1e-9:
        return _DEFAULT_STRENGTH
    return min(
        max(total_max_excess / max(total_excess, 1e-12) - 1, _MIN_STRENGTH),
        _MAX_STRENGTH,
    )


def _wilson_bound(rate: Column, sample_size: Column, z_score: float) -> Column:
    """Return the Wilson score bound, approximating ``z_score`` standard deviations above a beta distribution's mean."""
    correction = z_score**2 / sample_size
    return (
        rate
        + correction / 2
        + z_score * sqrt((rate * (1 - rate) + correction / 4) / sample_size)
    ) / (1 + correction)


def compute_host_reputation(
    page_labels: DataFrame,
    z_score: float = 1.645,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Compute one reputation row per host from ``url`` and ``is_bad``, which is null for unlabelled pages.

    ``n_pages`` and ``n_bad`` count the host's labelled rows, including duplicates. ``bad_rate`` is the posterior mean,
    with bounds ``bad_rate_low`` and ``bad_rate_high`` at ``z_score`` standard deviations. ``new_host_low`` is the lower
    bound for an unseen host in the same domain, and ``new_domain_low`` for one that shares only the suffix.
    """
    by_host = page_labels.groupBy(extract_host("url").alias("host"))
    counts = by_host.agg(
        count("is_bad").alias("n_pages"), count_if("is_bad").alias("n_bad")
    )
    nodes = _with_domain_hierarchy(counts, public_suffixes)
    levels = []
    for depth in (3, 2, 1):
        nodes = stored(nodes)
        level = _HierarchyLevel(
            _LEVELS[depth],
            _LEVELS[depth - 1],
            nodes,
            _estimate_prior_strength(nodes, _LEVELS[depth - 1]),
        )
        effective_counts = (
            F.sum(level.passed_up(name)).alias(name) for name in ("n_pages", "n_bad")
        )
        nodes = nodes.groupBy(*_LEVELS[:depth]).agg(*effective_counts)
        levels.append(level)

    # The root's prior is uniform. A posterior has ``alpha`` bad pages out of ``mass``, including prior pseudo-counts.
    posteriors = nodes.withColumns(
        {"alpha": col("n_bad") + 1, "mass": col("n_pages") + 2}
    )
    rate = col("alpha") / col("mass")
    ancestor_cols = []
    for level in reversed(levels):
        ancestor_cols.append(f"{level.parent}_rate")
        parents = posteriors.withColumn(ancestor_cols[-1], rate).select(
            level.parent, "alpha", "mass", *ancestor_cols
        )
        # Subtract the node's own contribution from its parent's posterior to avoid double counting.
        prior_mean = (col("alpha") - level.passed_up("n_bad")) / (
            col("mass") - level.passed_up("n_pages")
        )
        posteriors = level.nodes.join(
            prepare_lookup_table(parents), level.parent
        ).withColumns(
            {
                "alpha": level.strength * prior_mean + col("n_bad"),
                "mass": level.strength + col("n_pages"),
            }
        )

    prior_strength = lit(levels[0].strength)
    return posteriors.select(
        *("host", "domain", "suffix", "n_pages", "n_bad"),
        rate.alias("bad_rate"),
        _wilson_bound(rate, col("mass"), -z_score).alias("bad_rate_low"),
        _wilson_bound(rate, col("mass"), z_score).alias("bad_rate_high"),
        _wilson_bound(col("domain_rate"), prior_strength, -z_score).alias(
            "new_host_low"
        ),
        _wilson_bound(col("suffix_rate"), prior_strength, -z_score).alias(
            "new_domain_low"
        ),
    )


def _lookup_lower_bounds(
    hosts: DataFrame, reputation: DataFrame, public_suffixes: Sequence[str]
) -> DataFrame:
    """Look up each host's ``bad_rate_low``. Unseen hosts fall back to their domain, then their suffix, then null."""
    joined = _with_domain_hierarchy(hosts, public_suffixes).join(
        reputation.select("host", "bad_rate_low"), "host", "left"
    )
    for ancestor, bound in _INHERITED_BOUNDS.items():
        joined = joined.join(
            prepare_lookup_table(
                reputation.groupBy(ancestor).agg(F.min(bound).alias(bound))
            ),
            ancestor,
            "left",
        )
    return joined.select(
        "host",
        coalesce("bad_rate_low", *_INHERITED_BOUNDS.values()).alias("bad_rate_low"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``. Ties go to the first rule."""
    host, path = col("host"), col("path")
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    public_suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Add or overwrite the ``host``, ``path``, ``rule``, ``bad_rate_low`` and ``verdict`` columns.

    The longest matching rule takes precedence. If none matches, a page is blocked when the lower bound of its host's
    rate exceeds ``max_bad_rate``, and allowed otherwise. Hosts missing from ``reputation`` fall back to their domain,
    then their suffix, so a new subdomain cannot evade a bad reputation. If neither is known, the page is allowed.
    A null or malformed ``url`` yields an empty host and path.
    """
    parsed = pages.drop("bad_rate_low").withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    bounds = _lookup_lower_bounds(
        parsed.select("host").distinct(), reputation, public_suffixes
    )
    scored = parsed.join(prepare_lookup_table(bounds), "host", "left")
    rule = _match_longest_rule(rules)
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], reputation_verdict)}
    )
