"""A fitted logistic regression model, stored as a small table of weights and scored with column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, exp, expr, get, when

from boomerang.errors import ModelError
from boomerang.functions.literals import literal, literal_table
from boomerang.functions.numbers import sql_double
from boomerang.models.encoding import Scale, collect_model_terms, index_categories
from boomerang.operators.joins import LookupMap, translate
from boomerang.operators.reports import window_aggregate, position
from boomerang.sources.schemas import MODEL_TERMS, to_ddl

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights in log-odds: one per standardised numeric feature and one per known category."""

    intercept: float
    scales: Mapping[str, Scale]
    numeric_weights: Mapping[str, float]
    category_weights: Mapping[str, Mapping[str, float]]
    train_rows: int | None = field(default=None, compare=False)

    @property
    def features(self) -> list[str]:
        """The names of all features, sorted."""
        return sorted([*self.numeric_weights, *self.category_weights])

    @classmethod
    def from_terms(
        cls, terms_df: DataFrame, categorical_features: Sequence[str]
    ) -> LogisticModel:
        """Load a model from the table produced by `to_terms`."""
        rows = collect_model_terms(terms_df)
        if not rows:
            raise ModelError("The stored model has no terms.")
        intercept = 0.0
        scales = {}
        numeric_weights = {}
        category_weights = {}
        for row in rows:
            if not row.feature.isidentifier():
                raise ModelError(
                    f"The stored model names the feature {row.feature!r}, which is no column name."
                )
            if row.feature == INTERCEPT:
                intercept = row.coef
            elif row.feature in categorical_features:
                category_weights.setdefault(row.feature, {})[
                    row.category or ""
                ] = row.coef
            else:
                scales[row.feature] = Scale(row.center, row.spread)
                numeric_weights[row.feature] = row.coef
        return cls(intercept, scales, numeric_weights, category_weights)

    def to_terms(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to one row per weight, including scaling parameters and categories."""
        terms = [{"term": INTERCEPT, "feature": INTERCEPT, "coef": self.intercept}]
        for feature, weight in self.numeric_weights.items():
            terms.append(
                {
                    "term": feature,
                    "feature": feature,
                    **self.scales[feature]._asdict(),
                    "coef": weight,
                }
            )
        for feature, weights in self.category_weights.items():
            for value, weight in weights.items():
                terms.append(
                    {
                        "term": f"{feature}={value}",
                        "feature": feature,
                        "category": value,
                        "coef": weight,
                    }
                )
        defaults = {"category": "", "center": 0.0, "spread": 1.0}
        return literal_table(
            spark, [defaults | term for term in terms], to_ddl(MODEL_TERMS)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add each feature's log-odds contribution as `from_FEATURE`, the total `log_odds`, and `score`.

        An unseen category contributes zero. The score is the unrounded probability of a return.
        """
        category_lookups = {
            f"from_{feature}": LookupMap(col(feature), weights, "double", 0.0)
            for feature, weights in self.category_weights.items()
        }
        numeric_exprs = (
            f"{sql_double(weight)} * {self.scales[feature].sql(feature)} AS from_{feature}"
            for feature, weight in self.numeric_weights.items()
        )
        log_odds = self._sum([f"from_{feature}" for feature in self.features])
        contributions_df = translate(df, category_lookups).selectExpr(
            "*", *numeric_exprs
        )
        return contributions_df.withColumn("log_odds", expr(log_odds)).withColumn(
            "score", _sigmoid("log_odds")
        )

    def probability_from(self, contribution_cols: Sequence[str]) -> Column:
        """Compute the return probability from the log-odds contribution columns of all features."""
        return _sigmoid(self._sum(contribution_cols))

    def _sum(self, contribution_cols: Sequence[str]) -> str:
        return " + ".join([sql_double(self.intercept), *contribution_cols])


def score_with_models(
    df: DataFrame, models: Sequence[LogisticModel], model_index: Column
) -> DataFrame:
    """Add a `score` to each row using the model at `model_index`.

    Weights are passed as data rather than generated code, so dozens of models share one scan and one compiled plan.
    """
    numeric_cols = sorted(
        {feature for model in models for feature in model.numeric_weights}
    )
    vocabularies = {
        feature: sorted(
            {
                value
                for model in models
                for value in model.category_weights.get(feature, ())
            }
        )
        for feature in sorted(
            {feature for model in models for feature in model.category_weights}
        )
    }

    def flatten_weights(model: LogisticModel) -> dict:
        slopes = {
            name: weight / model.scales[name].spread
            for name, weight in model.numeric_weights.items()
        }
        return {
            INTERCEPT: model.intercept
            - sum(slope * model.scales[name].center for name, slope in slopes.items()),
            **{feature: slopes.get(feature, 0.0) for feature in numeric_cols},
            **{
                feature: [
                    model.category_weights.get(feature, {}).get(value, 0.0)
                    for value in values
                ]
                for feature, values in vocabularies.items()
            },
        }

    fields = [f"{name} double" for name in (INTERCEPT, *numeric_cols)] + [
        f"{name} array<double>" for name in vocabularies
    ]
    weights = literal(
        [flatten_weights(model) for model in models],
        f"array<struct<{', '.join(fields)}>>",
    )
    log_odds = " + ".join(
        [
            f"_weights.{INTERCEPT}",
            *(f"_weights.{feature} * {feature}" for feature in numeric_cols),
            *(
                f"coalesce(get(_weights.{feature}, idx_{feature}), 0)"
                for feature in vocabularies
            ),
        ]
    )
    indexed_df = index_categories(df, vocabularies).withColumn(
        "_weights", get(weights, model_index)
    )
    return indexed_df.select(*df.columns, _sigmoid(log_odds).alias("score"))


def weight_report(
    terms_df: DataFrame, categorical_features: Sequence[str], top_n: int = 15
) -> DataFrame:
    """Rank a model's weights and flag the `top_n` that most raise and most lower the return risk."""
    ranked_df = terms_df.filter(col("feature") != INTERCEPT).select(
        "term",
        "feature",
        when(col("feature").isin(*categorical_features), col("category")).alias(
            "category"
        ),
        col("coef").alias("coefficient"),
        exp("coef").alias("odds_ratio"),
        position(desc("coef"), "term").alias("coefficient_rank"),
    )
    rank = col("coefficient_rank")
    direction = when(rank <= top_n, "raises").when(
        rank > window_aggregate(count("*")) - top_n, "lowers"
    )
    return ranked_df.withColumn("listed", direction)


def _sigmoid(log_odds: str) -> Column:
    return expr(f"1 / (1 + exp(-({log_odds})))")
