"""Select the reasons that explain a score. A reason is shown only if the model and historical return rates agree.

Explanations are row-level projections, so they need no shuffle and also work on streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr, transform

from boomerang.decisions.evidence import REASON_GROUPS, CohortComparison, ReasonStats
from boomerang.decisions.labels import with_labels
from boomerang.functions.literals import literal
from boomerang.functions.numbers import sql_double
from boomerang.models.logistic import LogisticModel
from boomerang.operators.reports import with_empty_groups

REASON_COLUMNS = ("groups_up", "groups_down", "reasons_up", "reasons_down")

# The outcome for a candidate reason: the first check it fails, or `qualified`.
VERDICTS = ("weak", "small_gap", "small_cohort", "contradictions", "qualified")
WEAK, CONTRADICTED, QUALIFIED = map(
    VERDICTS.index, ("weak", "contradictions", "qualified")
)
VERDICT_COLUMNS = tuple(f"verdict_{group}" for group in REASON_GROUPS)


@dataclass(frozen=True)
class ReasonRules:
    """Thresholds that a reason must meet, and limits on the number of reasons shown."""

    min_contribution: float = 0.10
    min_rate_gap: float = 0.03
    min_cohort_size: int = 200
    # Serial returners are a small cohort, but too important to omit.
    exempt_from_size: tuple[str, str] = ("history", "3+")
    most_up: int = 3
    most_down: int = 2

    def verdict(self, comparison: CohortComparison, direction: int) -> str:
        """Return the verdict for a strong contribution that raises (+1) or lowers (-1) the risk, given `comparison`."""
        group, cohort, baseline = comparison
        if cohort.return_rate is None or baseline.return_rate is None:
            return "small_gap"
        # Rates have five decimal places, so rounding removes floating-point error from their difference.
        rate_gap = round(cohort.return_rate - baseline.return_rate, 5)
        if abs(rate_gap) < self.min_rate_gap:
            return "small_gap"
        is_small = min(cohort.order_count, baseline.order_count) < self.min_cohort_size
        if is_small and (group, cohort.name) != self.exempt_from_size:
            return "small_cohort"
        return "qualified" if rate_gap * direction > 0 else "contradictions"


def with_contributions(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Score the rows and add `contribution_GROUP` for every reason group, and `contribution_ungrouped`."""
    grouped = {feature for members in REASON_GROUPS.values() for feature in members}
    groups = {
        **REASON_GROUPS,
        "ungrouped": [feature for feature in model.features if feature not in grouped],
    }
    sums = {
        group: " + ".join(
            f"from_{feature}" for feature in members if feature in model.features
        )
        or "0D"
        for group, members in groups.items()
    }
    return model.score(features).selectExpr(
        "*", *(f"{total} AS contribution_{name}" for name, total in sums.items())
    )


def contribution_table(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each order's log-odds, broken down into one column per reason group."""
    contribution_exprs = (
        f"contribution_{group} AS {group}" for group in (*REASON_GROUPS, "ungrouped")
    )
    return with_contributions(features, model).selectExpr(
        "order_id", *contribution_exprs, "log_odds"
    )


def explain(
    features: DataFrame,
    model: LogisticModel,
    stats: ReasonStats,
    rules: ReasonRules = ReasonRules(),
) -> DataFrame:
    """Add the score with its labels, the `REASON_COLUMNS`, and the number of `contradictions`.

    The `VERDICT_COLUMNS` hold each group's verdict as an index into `VERDICTS`.
    """
    candidates = stats.attach(with_contributions(features, model))
    verdicts = [
        [VERDICTS.index(rules.verdict(evidence, sign)) for sign in (-1, +1)]
        for evidence in stats.comparisons
    ]
    evaluated = candidates.withColumn(
        "_verdicts", literal(verdicts, "array<array<int>>")
    ).selectExpr(
        *candidates.columns,
        *(f"{_verdict(group, rules)} AS verdict_{group}" for group in REASON_GROUPS),
    )
    ranked = evaluated.selectExpr(
        *features.columns,
        "score",
        *VERDICT_COLUMNS,
        " + ".join(f"int({verdict} = {CONTRADICTED})" for verdict in VERDICT_COLUMNS)
        + " AS contradictions",
        f"{_top_comparisons('>', rules.most_up)} AS up",
        f"{_top_comparisons('<', rules.most_down)} AS down",
    )
    groups = literal(
        [comparison.group for comparison in stats.comparisons], "array<string>"
    )
    sentences = literal(
        [comparison.sentence for comparison in stats.comparisons], "array<string>"
    )
    reason_columns = {
        **{
            f"groups_{side}": array_join(transform(side, lambda idx: groups[idx]), ",")
            for side in ("up", "down")
        },
        **{
            f"reasons_{side}": transform(side, lambda idx: sentences[idx])
            for side in ("up", "down")
        },
    }
    return with_labels(ranked.withColumns(reason_columns).drop("up", "down"))


def verdict_counts(explained: DataFrame) -> DataFrame:
    """Count candidate reasons by verdict, and the reasons shown, per reason group and overall (`all`)."""
    shown_groups = "groups_up || ',' || groups_down"
    stack_args = ", ".join(
        f"'{name}', verdict_{name}, find_in_set('{name}', listed) > 0"
        for name in REASON_GROUPS
    )
    outcomes = (
        explained.groupBy(*VERDICT_COLUMNS, expr(f"{shown_groups} AS listed"))
        .count()
        .selectExpr(
            f"stack({len(REASON_GROUPS)}, {stack_args}) AS (name, verdict, is_shown)",
            "count",
        )
        .withColumn("reason_group", expr("explode(array(name, 'all'))"))
    )
    verdict_conditions = {
        name: f"verdict = {code}" for code, name in enumerate(VERDICTS)
    }
    conditions = {"candidates": "true", **verdict_conditions, "shown": "is_shown"}
    return (
        with_empty_groups(outcomes, reason_group=[*REASON_GROUPS, "all"])
        .groupBy("reason_group")
        .agg(
            *(
                expr(f"coalesce(sum(count) FILTER (WHERE {cond}), 0) AS {name}")
                for name, cond in conditions.items()
            )
        )
    )


def _verdict(group: str, rules: ReasonRules) -> str:
    is_weak = f"abs(contribution_{group}) < {sql_double(rules.min_contribution)}"
    return f"if({is_weak}, {WEAK}, _verdicts[comparison_{group}][int(contribution_{group} > 0)])"


def _top_comparisons(operator: str, limit: int) -> str:
    """Build SQL for the comparison indices of qualified groups contributing in one direction, strongest first.

    Comparisons are indexed in reason group order, so the index also serves as the tie-breaker.
    """
    filters = {
        group: f"verdict_{group} = {QUALIFIED} AND contribution_{group} {operator} 0"
        for group in REASON_GROUPS
    }
    sort_keys = ", ".join(
        f"struct(if({condition}, -abs(contribution_{group}), 1) AS weakness, comparison_{group} AS comparison)"
        for group, condition in filters.items()
    )
    qualified_count = " + ".join(f"int({condition})" for condition in filters.values())
    return f"slice(sort_array(array({sort_keys})).comparison, 1, least({qualified_count}, {limit}))"
