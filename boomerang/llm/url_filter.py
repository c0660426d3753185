"""Allow or block URLs using explicit rules, falling back to host reputation."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from boomerang.llm.frames import unpack_row, pack_row
from boomerang.llm.host_reputation import (
    COMPOUND_SUFFIXES,
    PRIOR_STRENGTH_BOUNDS,
    host_reputation,
)
from boomerang.llm.quality_ranker import Ranker, with_features
from boomerang.operators.joins import lookup

# HTML comments and hidden or boilerplate elements, including their contents.
HIDDEN_HTML_PATTERN = (
    r"(?is)<!--.*?(-->|\z)|<(aside|footer|nav|script|style|title)\b.*?(</\2\s*>|\z)"
)
# Tags that produce a line break.
LINE_BREAK_PATTERN = (
    r"(?i)(</?(article|blockquote|br|div|h[1-6]|li|p|section|td|tr)\b[^<>]*>)++"
)
# Common HTML entities. The ampersand is decoded last to avoid double unescaping.
HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def filter_urls(
    pages_df: DataFrame,
    outcomes_df: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
    prior_strength_bounds: tuple[float, float] = PRIOR_STRENGTH_BOUNDS,
) -> DataFrame:
    """Assign a verdict to each page's `url`. `outcomes_df` holds the `url` and boolean `bad` of labelled pages.

    Adds `host`, `path`, the longest matching `rule` or null, `verdict`, and the host's `bad_rate` and
    `bad_rate_bound`. If no rule matches, a URL is blocked when its host's bad rate exceeds `max_bad_rate` at the
    given confidence level. Reputation ignores a host's user name, port and trailing dot.

    URLs that are null or lack `://` get an empty host and path, and share one reputation. Block takes precedence
    among rules of equal length. Null outcomes are ignored; with no outcomes, only rules can block. Duplicate rows
    get the same verdict, URLs are never truncated, and empty input returns an empty result. Output columns
    overwrite input columns of the same name.
    """
    host, path = _split_url()
    site = regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "").alias("site")
    site_outcomes_df = outcomes_df.select(site, "bad").unionByName(
        pages_df.select(site), allowMissingColumns=True
    )
    reputation_df = host_reputation(
        site_outcomes_df, confidence, compound_suffixes, prior_strength_bounds
    )
    rated_df = lookup(
        pages_df.select(pack_row(), host.alias("host"), path.alias("path"), site),
        reputation_df,
        "site",
    )

    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return unpack_row(
        rated_df.withColumn("fitting", _match_longest_rule(rules)),
        "host",
        "path",
        col("fitting.rule").alias("rule"),
        coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def label_page_quality(
    pages_df: DataFrame, ranker: Ranker, threshold: float
) -> DataFrame:
    """Generate outcomes for an unlabelled crawl: each page's `url` and whether its visible text is `bad`.

    A page is bad if the ranker, trained on labelled documents, scores it below `threshold`. Individual labels can
    be wrong, but host reputation aggregates many. Pages are never truncated. Those with no visible text or null
    `html` get a null label. Duplicate rows are labelled independently, and other columns are ignored.
    """
    text_df = pages_df.select(
        "url", explode(array(extract_visible_text())).alias("text")
    )
    features_df = with_features(text_df.withColumn("has_text", col("text") != ""))
    return features_df.select(
        "url", when(col("has_text"), ranker.utility() < threshold).alias("bad")
    )


def extract_visible_text(html_col: str = "html") -> Column:
    """Extract a page's content as lines of plain text, excluding its title, menus and footer."""
    text = regexp_replace(
        regexp_replace(
            regexp_replace(html_col, HIDDEN_HTML_PATTERN, ""), LINE_BREAK_PATTERN, "\n"
        ),
        "<[^<>]*>",
        "",
    )
    for entity, character in HTML_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return btrim(text, lit(string.whitespace))


def _split_url() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the `rule` and `verdict` of the longest rule matching `host` and `path`, or null."""
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
