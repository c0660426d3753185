"""Empirical Bayes reputation scores for web hosts, based on pages labeled good or bad.

Bad-page rates use hierarchical beta priors: a host shrinks toward its registered domain, a domain toward its
public suffix, and a suffix toward the global rate. Prior strength is estimated from the variance between groups
at each level. This limits the impact of a single bad page and lets a new host inherit the rate of related hosts.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    substring_index,
    when,
)

from boomerang.llm.beta import beta_quantile
from boomerang.llm.frames import numeric_udf, stage
from boomerang.operators.joins import lookup

# Common multi-label public suffixes. Pass the full Public Suffix List for a production crawl.
COMPOUND_SUFFIXES = (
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
# Default (min, max) prior strength in pages. With few groups, an unbounded estimate can be 0 or infinite.
PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    strengths: tuple[float, float] = PRIOR_STRENGTH_BOUNDS,
) -> DataFrame:
    """Estimate the bad-page rate per `site` from pages with a boolean `bad` label (null if unlabeled).

    Returns `site`, `domain`, `suffix`, `n_pages`, `n_bad`, the posterior mean `bad_rate`, and `bad_rate_bound`,
    the lower credible bound at the given confidence. Each prior excludes the group's own pages to avoid double
    counting. Prior strength, in pages, is estimated from the data and clamped to `strengths`. Input rows are
    not deduplicated.
    """
    site_counts = outcomes.groupBy("site").agg(
        count("bad").alias("n_pages"), count_if("bad").alias("n_bad")
    )
    sites = stage(_with_domain_and_suffix(site_counts, compound_suffixes))
    sum_exprs = [F.sum(name).alias(name) for name in ("n_pages", "n_bad")]
    global_rate = sites.agg(
        expr("(nvl(sum(n_bad), 0) + 1) / (nvl(sum(n_pages), 0) + 2)")
    ).first()[0]

    suffixes = stage(
        sites.groupBy("suffix").agg(*sum_exprs).withColumn("prior", lit(global_rate))
    )
    domains = _with_parent_prior(
        sites.groupBy("domain", "suffix").agg(*sum_exprs), suffixes, "suffix", strengths
    )
    sites = _with_parent_prior(sites, domains, "domain", strengths)

    strength = estimate_prior_strength(sites, strengths)
    alpha = col("n_bad") + strength * col("prior")
    beta = col("n_pages") - col("n_bad") + strength * (1 - col("prior"))
    lower_bound_udf = numeric_udf(
        partial(beta_quantile, level=1 - confidence), "double"
    )
    rate_cols = (alpha / (alpha + beta)).alias("bad_rate"), lower_bound_udf(
        alpha, beta
    ).alias("bad_rate_bound")
    return stage(
        sites.select("site", "domain", "suffix", "n_pages", "n_bad", *rate_cols)
    )


def estimate_prior_strength(
    level: DataFrame, strengths: tuple[float, float] = PRIOR_STRENGTH_BOUNDS
) -> float:
    """Estimate the effective sample size of the groups' `prior`, in pages, by the method of moments.

    Under a beta prior of strength s, the intraclass correlation is 1 / (s + 1). All groups with at least two
    pages are weighted equally, so a very large group cannot dominate the estimate.
    """
    sum_squares = "n_bad * pow(1 - prior, 2) + (n_pages - n_bad) * pow(prior, 2)"
    covariance = (
        f"(pow(n_bad - n_pages * prior, 2) - ({sum_squares})) / n_pages / (n_pages - 1)"
    )
    correlation = (
        level.filter("n_pages > 1")
        .agg(expr(f"sum({covariance}) / sum(prior * (1 - prior))"))
        .first()[0]
    )
    min_strength, max_strength = strengths
    return max(1 / max(correlation or 0, 1 / (max_strength + 1)) - 1, min_strength)


def _with_parent_prior(
    children: DataFrame, parents: DataFrame, key: str, strengths: tuple[float, float]
) -> DataFrame:
    """Add a leave-one-out `prior` to each child: its parent's posterior mean, excluding the child's own pages."""
    strength = estimate_prior_strength(parents, strengths)
    parent_counts = parents.select(
        key,
        (col("n_bad") + strength * col("prior")).alias("parent_bad"),
        (col("n_pages") + strength).alias("parent_pages"),
    )
    prior = expr("(parent_bad - n_bad) / (parent_pages - n_pages)")
    # Clamp so that floating-point rounding cannot produce a prior of exactly 0 or 1.
    clamped_prior = least(greatest(prior, lit(1e-9)), lit(1 - 1e-9))
    return stage(
        lookup(children, parent_counts, key).select(
            *children.columns, clamped_prior.alias("prior")
        )
    )


def _with_domain_and_suffix(
    sites: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add the public `suffix` and registered `domain`. An IP address is its own domain and has an empty suffix."""

    def get_last_labels(n_labels: int) -> Column:
        return substring_index("site", ".", -n_labels)

    suffix = get_last_labels(1)
    domain = get_last_labels(2)
    for n_labels in sorted({name.count(".") + 1 for name in compound_suffixes}):
        is_compound = get_last_labels(n_labels).isin(list(compound_suffixes))
        suffix = when(is_compound, get_last_labels(n_labels)).otherwise(suffix)
        domain = when(is_compound, get_last_labels(n_labels + 1)).otherwise(domain)
    is_ip = col("site").rlike(r"^(\[.*|[0-9.]+)$")
    suffix = when(is_ip, "").otherwise(suffix)
    domain = when(is_ip, col("site")).otherwise(domain)
    return sites.withColumns({"suffix": suffix, "domain": domain})
