"""Backtests and ablations, with each model evaluated on orders placed after its training period."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    to_json,
    when,
)

from boomerang.economics.costs import Costs
from boomerang.evaluation.metrics import (
    RANKING_METRICS,
    evaluate,
    metric_columns,
    score_curve,
)
from boomerang.functions.literals import literal, literal_table
from boomerang.functions.numbers import cap, round_half_even
from boomerang.functions.times import Period, month_label
from boomerang.models.boosted import (
    MAX_ROUNDS,
    BoostedModel,
    Plan,
    TrainingSet,
    trace_early_stopping,
)
from boomerang.models.logistic import score_with_models
from boomerang.models.training import ModelSpec, fit_logistic_models, require_model
from boomerang.operators.features import (
    FEATURES,
    HISTORY_FEATURES,
    PRODUCTION_FEATURES,
    SIGNUP_FEATURES,
)
from boomerang.operators.reports import (
    window_aggregate,
    coalesce_report,
    explode_rows,
    union_all,
)
from boomerang.settings import (
    BACKTEST_PERIOD,
    CALL_THRESHOLD,
    FIT_PERIOD,
    VALIDATION_PERIOD,
)

FULL_MODEL = "full"

# Features excluded by each ablation experiment.
LOGISTIC_ABLATIONS = {
    "no_membership": ("shield_member",),
    "no_history": HISTORY_FEATURES,
    "no_signup": SIGNUP_FEATURES,
    "no_delivery_days": ("promised_delivery_days",),
    "no_payment": ("payment_mode",),
}
BOOSTED_ABLATIONS = {
    "no_history": HISTORY_FEATURES,
    "no_price": (
        "order_value_inr_fixed",
        "list_price_inr",
        "price_per_unit",
        "discount_pct",
    ),
    "no_time": (
        *SIGNUP_FEATURES,
        "days_since_launch",
        "order_month",
        "order_weekday",
        "order_hour",
    ),
    "no_geography": (
        "city",
        "state",
        "missing_address",
        "promised_delivery_days",
        "is_gift",
    ),
    "no_product_channel": (
        "family",
        "warranty_months",
        "sales_channel",
        "payment_mode",
        "shield_member",
    ),
}

# Pairs of categorical features that each interaction experiment adds as feature crosses.
INTERACTIONS = {
    "family_by_payment": (("family", "payment_mode"),),
    "channel_by_membership": (("sales_channel", "shield_member"),),
    "city_by_family_and_payment": (("city", "family"), ("city", "payment_mode")),
}

PRIOR_RETURN_CAPS = (4, 3, 2)

BOOSTED_BACKTEST_PERIODS = (
    *Period(BACKTEST_PERIOD.start, VALIDATION_PERIOD.start).months(),
    VALIDATION_PERIOD,
)
BOOSTED_BACKTEST_ROUNDS = 100


@dataclass(frozen=True)
class Backtest:
    """Backtest results: feature rows with their `variant`, `period` and unrounded out-of-sample `score`.

    `train_rows` maps every backtest month to its training row count, or None if no model could be fitted.
    """

    scored: DataFrame
    train_rows: Mapping[str, int | None]

    def stored_scores(self) -> DataFrame:
        """Return scores rounded to six decimals, with the columns needed for policy costing and segment analysis."""
        return self.scored.select(
            "order_id",
            "order_placed_at",
            round_half_even(col("score"), 6).alias("score"),
            "returned",
            "shield_member",
            "payment_mode",
            "order_value_inr_fixed",
            "family",
        )

    def quality(self) -> DataFrame:
        """Compute monthly and pooled metrics for a single-variant backtest. Pooling uses the rounded, stored scores."""
        periods = [
            {"period": col("period"), "score": col("score")},
            {"period": "pooled", "score": round_half_even(col("score"), 6)},
        ]
        metrics = ["return_count", "return_rate", *RANKING_METRICS, "brier"]
        return evaluate(
            explode_rows(self.scored, periods, ["returned"]),
            ["period"],
            ["order_count", *metrics],
        ).select(
            "period",
            literal(self.train_rows, "map<string, bigint>")[col("period")].alias(
                "train_rows"
            ),
            col("order_count").alias("test_rows"),
            *metrics,
        )

    def skipped_months(self, metrics_df: DataFrame) -> DataFrame:
        """Return the months missing from `metrics_df`, with the reason each was skipped."""
        months = [
            {
                "period": month,
                "reason": "no_orders" if row_count else "one_outcome_in_training",
            }
            for month, row_count in self.train_rows.items()
        ]
        months_df = literal_table(
            metrics_df.sparkSession, months, "period string, reason string"
        )
        return months_df.join(metrics_df, "period", "left_anti")


def monthly_backtest(
    rows: DataFrame,
    variants: Mapping[str, Sequence[str]] | None = None,
    period: Period = BACKTEST_PERIOD,
) -> Backtest:
    """Score each month with logistic models fitted on all earlier orders, one per variant's feature list.

    All months and variants share the same few training passes and a single scoring pass.
    """
    months = {f"{month.start:%Y-%m}": month for month in period.months()}
    specs = {
        (month_key, variant): ModelSpec(tuple(features), month.start)
        for month_key, month in months.items()
        for variant, features in (variants or {FULL_MODEL: FEATURES}).items()
    }
    models_by_spec = fit_logistic_models(rows, specs.values())

    models = []
    models_by_month = {}
    train_counts = dict.fromkeys(months)
    for (month_key, variant), spec in specs.items():
        if spec in models_by_spec:
            models_by_month.setdefault(month_key, []).append(
                {"variant": variant, "model_no": len(models)}
            )
            models.append(models_by_spec[spec])
            train_counts[month_key] = models_by_spec[spec].train_rows
    model_lookup = literal(
        models_by_month, "map<string, array<struct<variant string, model_no int>>>"
    )
    test_df = rows.filter(period.contains()).withColumn("period", month_label())
    test_df = test_df.select("*", inline(model_lookup[col("period")]))
    return Backtest(
        score_with_models(test_df, models, col("model_no")).drop("model_no"),
        train_counts,
    )


def capped_history_backtest(
    rows: DataFrame,
    caps: Sequence[int] = PRIOR_RETURN_CAPS,
    threshold: float = CALL_THRESHOLD,
    costs: Costs = Costs(),
) -> DataFrame:
    """Compute pooled backtest metrics, top-decile calibration and call gain for each cap on prior returns."""
    feature = "customer_prior_returns"
    variants = {"none": PRODUCTION_FEATURES}
    for upper in caps:
        rows = rows.withColumn(f"{feature}_{upper}", cap(col(feature), upper))
        variants[str(upper)] = [
            f"{name}_{upper}" if name == feature else name
            for name in PRODUCTION_FEATURES
        ]

    # A score reaches the interpolated 90th percentile if at most 10% of the other rows score higher.
    top_decile_filter = "FILTER (WHERE 10 * (running_order_count - order_count) <= total_order_count - 1)"
    is_flagged = col("score") >= threshold
    totals_df = (
        score_curve(monthly_backtest(rows, variants).scored, ["variant"])
        .groupBy(col("variant").alias("cap"))
        .agg(
            *metric_columns(["order_count", *RANKING_METRICS, "brier"]),
            expr(
                f"sum(order_count * score) {top_decile_filter} / sum(order_count) {top_decile_filter} AS top_mean_score"
            ),
            expr(
                f"sum(return_count) {top_decile_filter} / sum(order_count) {top_decile_filter} AS top_return_rate"
            ),
            F.sum(when(is_flagged, col("order_count")).otherwise(0)).alias(
                "flagged_count"
            ),
            F.sum(when(is_flagged, col("return_count")).otherwise(0)).alias(
                "flagged_returns"
            ),
        )
    )
    return (
        totals_df.withColumns(
            {
                "monthly_flagged": costs.monthly("flagged_count"),
                "monthly_net": costs.monthly(costs.call_gain()),
            }
        )
        .withColumnRenamed("order_count", "scored_rows")
        .drop("flagged_count", "flagged_returns")
    )


def boosted_backtest(
    rows: DataFrame,
    periods: Sequence[Period] = BOOSTED_BACKTEST_PERIODS,
    rounds: int = BOOSTED_BACKTEST_ROUNDS,
) -> DataFrame:
    """Evaluate the boosted challenger model on each period, training it on all earlier orders."""
    count_exprs = (
        array(
            count_if(period.history().contains()),
            count_if(period.history().contains() & (col("returned") == 1)),
            count_if(period.contains()),
        )
        for period in periods
    )
    train_counts = {
        period: train_count
        for period, (train_count, return_count, test_count) in zip(
            periods, rows.agg(*count_exprs).first()
        )
        if test_count and 0 < return_count < train_count
    }

    def score_period(period: Period, model: BoostedModel) -> DataFrame:
        return model.score(rows.filter(period.contains())).selectExpr(
            f"DATE '{period.start}' AS period_start",
            f"DATE '{period.end}' AS period_end",
            f"{train_counts[period]}L AS train_rows",
            "score",
            "returned",
        )

    folds = []
    if train_counts:
        train_period = Period(None, max(period.start for period in train_counts))
        train_set = TrainingSet(rows.filter(train_period.contains()), FEATURES)
        folds = map(
            score_period,
            train_counts,
            train_set.fit_all([Plan(rounds, period.start) for period in train_counts]),
        )
    schema = "period_start date, period_end date, train_rows bigint, score double, returned int"
    scored_df = union_all([literal_table(rows.sparkSession, [], schema), *folds])
    metrics = ["order_count", "return_rate", *RANKING_METRICS, "brier"]
    metrics_df = evaluate(
        scored_df, ["period_start", "period_end", "train_rows"], metrics
    )
    return metrics_df.withColumnRenamed("order_count", "test_rows")


def logistic_ablation(
    rows: DataFrame, ablations: Mapping[str, Sequence[str]] = LOGISTIC_ABLATIONS
) -> DataFrame:
    """Compare the logistic model's validation metrics with and without each feature group."""
    return _compare_to_full_model(
        _score_validation_variants(rows, _remaining_features(ablations)),
        ["feature_count"],
    )


def logistic_interactions(
    rows: DataFrame,
    interactions: Mapping[str, Sequence[tuple[str, str]]] = INTERACTIONS,
) -> DataFrame:
    """Compare the production model's validation metrics with and without each set of feature crosses.

    Crosses multiply `weight_count`, so this shows what the logistic model would gain from tree-like capacity.
    """
    cross_cols = {
        "_by_".join(pair): to_json(array(*pair))
        for pairs in interactions.values()
        for pair in pairs
    }
    variants = {
        name: (*PRODUCTION_FEATURES, *map("_by_".join, pairs))
        for name, pairs in {FULL_MODEL: (), **interactions}.items()
    }
    return _compare_to_full_model(
        _score_validation_variants(rows.withColumns(cross_cols), variants),
        ["weight_count"],
    )


def _score_validation_variants(
    rows: DataFrame, variants: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Fit a logistic model per variant and score the validation rows once per `experiment`."""
    specs = [ModelSpec(features, FIT_PERIOD.end) for features in variants.values()]
    models_by_spec = fit_logistic_models(rows, specs)
    models = [require_model(models_by_spec, spec) for spec in specs]
    experiments = (
        {
            "experiment": name,
            "feature_count": len(variants[name]),
            "weight_count": len(model.numeric_weights)
            + sum(map(len, model.category_weights.values())),
            "model_no": model_index,
        }
        for model_index, (name, model) in enumerate(zip(variants, models))
    )
    validation_df = explode_rows(
        rows.filter(VALIDATION_PERIOD.contains()), experiments, keep=["*"]
    )
    return score_with_models(validation_df, models, col("model_no"))


def boosted_ablation(
    rows: DataFrame,
    ablations: Mapping[str, Sequence[str]] = BOOSTED_ABLATIONS,
    max_rounds: int = MAX_ROUNDS,
    rounds: int | None = None,
) -> DataFrame:
    """Compare the boosted challenger model's validation metrics with and without each feature group.

    All models use `rounds` trees, defaulting to the number that early stopping selects for the full model.
    """
    train_set = TrainingSet(rows.filter(FIT_PERIOD.contains()), FEATURES)
    rounds = (
        rounds or trace_early_stopping(train_set, rows, max_rounds=max_rounds).rounds
    )

    def score_experiment(name: str, model: BoostedModel) -> DataFrame:
        metadata_cols = {
            "experiment": lit(name),
            "feature_count": lit(len(model.features)),
            "rounds": lit(rounds),
        }
        return model.score(rows.filter(VALIDATION_PERIOD.contains())).withColumns(
            metadata_cols
        )

    experiments = _remaining_features(ablations)
    models = train_set.fit_all(
        [Plan(rounds, features=features) for features in experiments.values()]
    )
    return _compare_to_full_model(
        union_all(map(score_experiment, experiments, models)),
        ["feature_count", "rounds"],
    )


def _remaining_features(
    ablations: Mapping[str, Sequence[str]],
) -> dict[str, tuple[str, ...]]:
    return {
        name: tuple(feature for feature in FEATURES if feature not in excluded_features)
        for name, excluded_features in {FULL_MODEL: (), **ablations}.items()
    }


def _compare_to_full_model(
    scored_df: DataFrame, metadata_cols: Sequence[str]
) -> DataFrame:
    metrics_df = coalesce_report(
        evaluate(scored_df, ["experiment", *metadata_cols], RANKING_METRICS)
    )
    is_full = col("experiment") == FULL_MODEL
    return metrics_df.withColumns(
        {
            f"delta_{metric}": col(metric) - window_aggregate(max_by(metric, is_full))
            for metric in RANKING_METRICS
        }
    )
