"""Tests for URL rules and host reputation using hand-computed cases and simulated hosts. All URLs are synthetic."""

import html
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from boomerang.llm import jobs
from boomerang.llm.beta import beta_quantile
from boomerang.llm.host_reputation import host_reputation, estimate_prior_strength
from boomerang.llm.quality_ranker import fit_quality_model, with_features
from boomerang.llm.tables import read_table
from boomerang.llm.url_filter import (
    Rule,
    filter_urls,
    label_page_quality,
    extract_visible_text,
)
from tests.llm.support import checked_rows, generate_prose, with_conflicting_columns
from tests.support import get_sample_data_dir, collect_records, read_sample_rows


def pages(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(
            [(url, "old") for url in urls], "url string, verdict string"
        )
    )


def make_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_pages) in host_counts.items()
        for i in range(n_pages)
    ]
    return spark.createDataFrame([*rows, (None, None)], "url string, bad boolean")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/#://x": ("net", "/", "net/", "block"),
        "://É.magnet/\n": ("É.magnet", "/\n", None, "allow"),
        "https://example.com?/de/": ("example.com", "", None, "allow"),
        "https://example.com/de/"
        + "x"
        * 10**5: ("example.com", "/de/" + "x" * 10**5, "example.com/de/", "block"),
        "https://tie.test/": ("tie.test", "/", "tie.test/", "block"),
    }
    rules = [
        Rule("allow", "tie.test", "/"),
        Rule("block", "tie.test", "/"),
        *jobs.URL_RULES,
    ]
    urls = [*cases, *cases]
    for row in checked_rows(
        filter_urls(pages(spark, urls), make_outcomes_df(spark, {}), rules), urls
    ):
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == cases[
            row["url"]
        ]


def test_host_verdict_depends_on_own_pages_and_sibling_hosts(spark):
    host_counts = {
        f"{subdomain}.good{i}.test": (2, 30) for i in range(12) for subdomain in "ab"
    }
    host_counts |= {
        "a.spam.test": (29, 30),
        "b.spam.test": (28, 30),
        "once.good0.test": (1, 1),
    }
    expected_verdicts = {
        "http://user@A.spam.test.:8080/": "block",
        "http://new.spam.test/": "block",
        "http://b.spam.test/ok/": "allow",
        "http://once.good0.test/": "allow",
        "http://never.seen.invalid/": "allow",
    }
    result_df = filter_urls(
        pages(spark, expected_verdicts),
        make_outcomes_df(spark, host_counts),
        [Rule("allow", "spam.test", "/ok/")],
    )
    assert {row.url: row.verdict for row in result_df.collect()} == expected_verdicts


def test_blocks_domain_with_only_bad_pages(spark):
    host_counts = {
        f"{subdomain}.good{i}.test": (n_bad, 30)
        for i in range(12)
        for subdomain, n_bad in (("a", 0), ("b", 9))
    }
    host_counts |= {f"host{i}.farm.test": (200, 200) for i in range(50)}
    urls = ["http://host0.farm.test/", "http://new.farm.test/"]
    actual = filter_urls(
        pages(spark, urls), make_outcomes_df(spark, host_counts)
    ).collect()
    assert [(row.verdict, round(row.bad_rate_bound, 2)) for row in actual] == [
        ("block", 1.0)
    ] * 2


def test_bad_rate_and_lower_bound_match_hand_computed_posterior(spark):
    rows = [("a.shop.co.uk", i < 3) for i in range(8)] + [("192.0.2.1", None)]
    ip_row, shop_row = collect_records(
        host_reputation(spark.createDataFrame(rows, "site string, bad boolean")), "site"
    )
    assert [(row["domain"], row["suffix"]) for row in (shop_row, ip_row)] == [
        ("shop.co.uk", "co.uk"),
        ("192.0.2.1", ""),
    ]
    # The global rate is (3 + 1) / (8 + 2). With no evidence for a weaker prior, its strength is the maximum, 200 pages.
    assert (shop_row["bad_rate"], ip_row["bad_rate"]) == pytest.approx((83 / 208, 0.4))
    draws = np.random.default_rng(0).beta(83, 125, 10**6)
    assert shop_row["bad_rate_bound"] == pytest.approx(
        np.quantile(draws, 0.05), abs=0.003
    )


@pytest.mark.parametrize("level", [0.01, 0.05, 0.5, 0.95])
def test_beta_quantiles_match_closed_forms_across_shape_magnitudes(level):
    shapes = np.logspace(-9, 10, 58)
    ones = np.ones(58)
    assert beta_quantile(shapes, ones, level) == pytest.approx(
        level ** (1 / shapes), abs=2e-4
    )
    assert beta_quantile(ones, shapes, level) == pytest.approx(
        1 - (1 - level) ** (1 / shapes), abs=2e-4
    )
    assert beta_quantile(ones / 2, ones / 2, level) == pytest.approx(
        np.sin(np.pi * level / 2) ** 2, abs=2e-4
    )
    assert beta_quantile(ones * 1e10, ones * 3e10, level) == pytest.approx(
        0.25, abs=1e-5
    )


def test_recovers_beta_prior_strength(spark):
    rng = np.random.default_rng(0)
    n_pages = rng.integers(1, 60, 20_000)
    n_bad = rng.binomial(n_pages, rng.beta(3, 9, 20_000))
    counts_pdf = pd.DataFrame({"n_pages": n_pages, "n_bad": n_bad, "prior": 0.25})
    assert estimate_prior_strength(spark.createDataFrame(counts_pdf)) == pytest.approx(
        12, rel=0.1
    )
    assert estimate_prior_strength(
        spark.createDataFrame(counts_pdf), strengths=(1, 5)
    ) == pytest.approx(5)


@pytest.fixture(scope="module")
def learned(spark):
    return fit_quality_model(
        *(
            read_table(spark, get_sample_data_dir("sf0.01"), name)
            for name in ("documents", "labels")
        )
    )


def test_extracts_visible_text_as_lines(spark):
    page = "<title>T</title><nav><p>menu</nav><!-- <p>x --><h1>A &amp;lt; B</h1><P>in<b>line</b><br><p>&lt;end&gt;"
    [text] = (
        spark.createDataFrame([(page,)], "html string")
        .select(extract_visible_text())
        .first()
    )
    assert text == "A &lt; B\ninline\n<end>"


def test_classifies_pages_with_model_trained_on_labelled_documents(spark, learned):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    page_labels = {
        f"<p>{html.escape(texts[row['doc_id']])}": row["quality"] == 0
        for row in read_sample_rows("labels")
    }
    good_page = next(page for page, is_bad in page_labels.items() if not is_bad)
    cases = {
        f"<script>{'$$$(</p>)' * 100_000}</script>{'<p><b>' * 50_000}{good_page} The doctor said to take the pills.": False,
        "<p>" + generate_prose(3, 50).replace(" ", "$$$ "): True,
        "word " * 50: True,
        "<br> <style>unclosed": None,
        None: None,
    }
    pages_df = spark.createDataFrame(
        [(page, page) for page in page_labels | cases], "url string, html string"
    )
    predictions = dict(label_page_quality(pages_df, *learned).collect())
    assert cases.items() <= predictions.items() and len(
        page_labels.items() & predictions.items()
    ) > 0.95 * len(page_labels)


def reference_posteriors(
    outcomes: dict[str, list[bool]],
) -> dict[str, tuple[float, float]]:
    """Return each host's posterior (alpha, beta), using its last label as the suffix and the last two as the domain."""
    all_outcomes = sum(outcomes.values(), [])
    posteriors = {}
    for n_labels in (1, 2, 99):
        group_keys = {host: tuple(host.split(".")[-n_labels:]) for host in outcomes}
        group_outcomes = defaultdict(list)
        for host in outcomes:
            group_outcomes[group_keys[host]] += outcomes[host]
        priors = dict.fromkeys(
            group_outcomes, (sum(all_outcomes) + 1) / (len(all_outcomes) + 2)
        )
        for host, (alpha, beta) in posteriors.items():
            priors[group_keys[host]] = (
                alpha - sum(group_outcomes[group_keys[host]])
            ) / (alpha + beta - len(group_outcomes[group_keys[host]]))

        covariance = variance = 0
        for group, observations in group_outcomes.items():
            if len(observations) > 1:
                residuals = np.array(observations) - priors[group]
                covariance += np.outer(residuals, residuals)[
                    np.triu_indices(len(observations), 1)
                ].mean()
                variance += priors[group] * (1 - priors[group])
        strength = np.clip(variance / covariance - 1, 2, 200) if covariance > 0 else 200
        for host, group in group_keys.items():
            alpha = sum(group_outcomes[group]) + strength * priors[group]
            posteriors[host] = alpha, len(group_outcomes[group]) + strength - alpha
    return posteriors


def test_job_matches_reference_rules_and_three_level_posterior(spark, learned):
    pages_df = read_table(spark, get_sample_data_dir("sf0.01"), "pages").withColumn(
        "text", extract_visible_text()
    )
    url_parts, outcomes = {}, defaultdict(list)
    for page in with_features(pages_df).collect():
        host, path = re.search("://([^/?#]*)([^?#]*)", page.url).groups()
        url_parts[page.page_id] = host.lower(), path
        outcomes[host.lower()] += [
            np.dot(page.features, learned[0].weights) < learned[1]
        ] * bool(page.text)
    posteriors = reference_posteriors(outcomes)
    rng = np.random.default_rng(0)
    lower_bounds = {
        host: np.quantile(rng.beta(*shapes, 200_000), 0.05)
        for host, shapes in posteriors.items()
    }

    actual = jobs.url_filter(spark, get_sample_data_dir("sf0.01")).collect()
    assert {row.page_id: (row.host, row.path) for row in actual} == url_parts
    for row in actual:
        matching_rules = [
            r
            for r in jobs.URL_RULES
            if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)
        ]
        rule_verdicts = [
            (rule.host + rule.path, rule.verdict) for rule in matching_rules
        ]
        reputation_verdict = None, "block" if lower_bounds[row.host] > 0.5 else "allow"
        assert (row.rule, row.verdict) == max(
            rule_verdicts, key=lambda rule: len(rule[0]), default=reputation_verdict
        )
        assert row.bad_rate == pytest.approx(
            posteriors[row.host][0] / sum(posteriors[row.host])
        )
        assert row.bad_rate_bound == pytest.approx(lower_bounds[row.host], abs=0.003)
