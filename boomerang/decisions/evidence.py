"""Match each order to a cohort of historical orders and a baseline cohort for comparison."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from boomerang.decisions.cohorts import FIXED_COHORTS, ONE_VS_REST_GROUPS, VALUE_GROUPS
from boomerang.errors import ModelError
from boomerang.functions.literals import literal
from boomerang.functions.text import strip
from boomerang.models.encoding import collect_model_terms
from boomerang.operators.features import HISTORY_FEATURES
from boomerang.operators.joins import LookupMap, translate
from boomerang.operators.reports import explode_rows

# The features in each reason group. Ties in contribution go to the group listed first.
REASON_GROUPS = {
    "payment": ("payment_mode",),
    "membership": ("shield_member",),
    "history": HISTORY_FEATURES,
    "delivery": ("promised_delivery_days",),
    "discount": ("discount_pct",),
    "family": ("family",),
    "channel": ("sales_channel",),
    "gift": ("is_gift",),
    "price": ("list_price_inr", "price_per_unit", "order_value_inr_fixed"),
}

# Maps each assignable fixed cohort to its baseline. The last entry in a group is the fallback for unmatched orders.
BASELINE_COHORTS = {
    "history": {"0": "1+", "1": "0", "2": "0", "3+": "0"},
    "delivery": {"long": "short", "short": "long", "mid": "all"},
    "discount": {"high": "low", "low": "high"},
    "gift": {"gift": "nongift", "nongift": "gift"},
    "price": {"high": "not_high", "low": "not_low", "mid": "all"},
}

# Display text for each cohort, and per-group templates for cohorts that are not listed.
COHORT_DESCRIPTIONS = {
    **{(cohort.group, cohort.name): cohort.wording for cohort in FIXED_COHORTS},
    ("payment", "cod"): "orders paid in cash on delivery",
    ("payment", "prepaid_upi"): "orders prepaid by UPI",
    ("payment", "prepaid_card"): "orders prepaid by card",
    ("payment", "emi"): "orders paid in instalments",
    ("membership", "Y"): "orders from members",
    ("membership", "N"): "orders from non-members",
}
DESCRIPTION_TEMPLATES = {
    "payment": "orders paid by {}",
    "family": "{} orders",
    "channel": "orders from the {} channel",
}

# The key of the default comparison, used when no other key matches.
FALLBACK_KEY = None

EVIDENCE_TYPE = (
    "struct<reason_group string, cohort string, compared_with string, cohort_count bigint, cohort_rate double,"
    " compared_count bigint, compared_rate double, sentence string>"
)


class CohortStats(NamedTuple):
    """Statistics for one cohort. A `name` of None represents any value not seen in training."""

    name: str | None
    wording: str
    order_count: int
    return_rate: float | None

    def __str__(self) -> str:
        return (
            f"{_format_percent(self.return_rate)} of {self.order_count} {self.wording}"
        )


class CohortComparison(NamedTuple):
    """The evidence for one reason: an order's own cohort and its baseline cohort."""

    group: str
    own: CohortStats
    other: CohortStats

    @property
    def sentence(self) -> str:
        """Describe the observed return rates without implying causation."""
        if self.own.name is None:
            assumed_rate = _format_percent(self.own.return_rate)
            return f"With 0 {self.own.wording} so far, {assumed_rate} is assumed: {self.other} came back."
        return f"So far, {self.own} came back, compared with {self.other}."


class ReasonStats:
    """Stored cohort statistics, exposed as an indexed list of all `comparisons` that can apply to an order.

    There are a few fixed cohorts and one per model category, so the list is as small as the model.
    Orders hold only indices into it, so each sentence is formatted once rather than once per order.
    """

    def __init__(self, stats: DataFrame):
        self._rows = {
            (row.reason_group, row.cohort): row for row in collect_model_terms(stats)
        }
        if ("overall", "all") not in self._rows:
            raise ModelError(
                "The stored reason statistics lack the overall return rate."
            )
        self.comparisons: list[CohortComparison] = []
        self._numbers: dict[str, dict[str | None, int]] = {}
        for group in REASON_GROUPS:
            cohort_pairs = self._choices(group)
            self._numbers[group] = {
                key: index
                for index, key in enumerate(cohort_pairs, len(self.comparisons))
            }
            self.comparisons += [
                CohortComparison(group, *pair) for pair in cohort_pairs.values()
            ]

    def attach(self, features: DataFrame) -> DataFrame:
        """Add `comparison_GROUP`, an index into `comparisons`, for every reason group."""
        lookups = {}
        for group, indices in self._numbers.items():
            mapping = {
                key: index for key, index in indices.items() if key is not FALLBACK_KEY
            }
            lookups[f"comparison_{group}"] = LookupMap(
                _cohort_key(group), mapping, "int", indices[FALLBACK_KEY]
            )
        return translate(features, lookups)

    def per_group(self, features: DataFrame) -> DataFrame:
        """Return one row per order and reason group, with both cohorts, their statistics and the sentence."""
        evidence = [
            {
                "reason_group": comparison.group,
                "cohort": comparison.own.name,
                "compared_with": comparison.other.name,
                "cohort_count": comparison.own.order_count,
                "cohort_rate": comparison.own.return_rate,
                "compared_count": comparison.other.order_count,
                "compared_rate": comparison.other.return_rate,
                "sentence": comparison.sentence,
            }
            for comparison in self.comparisons
        ]
        group_rows = (
            {"number": col(f"comparison_{group}"), "key": _cohort_key(group)}
            for group in REASON_GROUPS
        )
        matched_evidence = literal(evidence, f"array<{EVIDENCE_TYPE}>")[col("number")]
        return (
            explode_rows(self.attach(features), group_rows, keep=["order_id"])
            .withColumn("found", matched_evidence)
            .select("order_id", "found.*", "key")
            .withColumn("cohort", coalesce("cohort", "key"))
            .drop("key")
        )

    def _choices(self, group: str) -> dict[str | None, tuple[CohortStats, CohortStats]]:
        """Return the group's (cohort, baseline) pairs, keyed by `_cohort_key` value."""
        overall = self._figures("overall", "all")
        get_stats = partial(self._figures, group)
        rows = {
            cohort: row
            for (cohort_group, cohort), row in self._rows.items()
            if cohort_group == group
        }
        if group == "payment":
            cod = get_stats("cod")
            prepaid = get_stats("prepaid_all")
            return {mode: (get_stats(mode), cod) for mode in rows} | {
                "cod": (cod, prepaid),
                FALLBACK_KEY: (prepaid, cod),
            }
        if group == "membership":
            return dict.fromkeys("Yy", (get_stats("Y"), get_stats("N"))) | {
                FALLBACK_KEY: (get_stats("N"), get_stats("Y"))
            }
        if group in ONE_VS_REST_GROUPS:
            unseen = CohortStats(
                None, f"orders from this {group}", 0, overall.return_rate
            )
            return {
                value: (
                    get_stats(value),
                    CohortStats(
                        "others", "other orders", row.other_count, row.other_rate
                    ),
                )
                for value, row in rows.items()
            } | {FALLBACK_KEY: (unseen, overall)}
        pairs = {
            name: (
                get_stats(name),
                overall if baseline == "all" else get_stats(baseline),
            )
            for name, baseline in BASELINE_COHORTS[group].items()
        }
        _, pairs[FALLBACK_KEY] = pairs.popitem()
        return pairs

    def _figures(self, group: str, name: str) -> CohortStats:
        label = COHORT_DESCRIPTIONS.get((group, name)) or DESCRIPTION_TEMPLATES[
            group
        ].format(name)
        row = self._rows.get((group, name))
        return (
            CohortStats(name, label, row.order_count, row.return_rate)
            if row
            else CohortStats(name, label, 0, None)
        )


def _cohort_key(group: str) -> Column:
    """Return an order's lookup key for a group: the trimmed feature value, or the first matching fixed cohort."""
    if group in VALUE_GROUPS:
        return strip(VALUE_GROUPS[group])
    conditions = {
        cohort.name: cohort.condition
        for cohort in FIXED_COHORTS
        if cohort.group == group
    }
    cases = " ".join(
        f"WHEN {conditions[name]} THEN '{name}'" for name in BASELINE_COHORTS[group]
    )
    return expr(f"CASE {cases} END")


def _format_percent(rate: float | None) -> str:
    return "an unknown share" if rate is None else f"{100 * rate:.1f}%"
