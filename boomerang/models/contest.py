"""Train and evaluate the baseline, logistic and challenger models on the same orders."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from boomerang.evaluation.metrics import (
    QUALITY_METRICS,
    SLICE_COLUMNS,
    unpivot_model_scores,
    evaluate,
)
from boomerang.functions.numbers import round_half_even
from boomerang.models.boosted import (
    MAX_ROUNDS,
    BoostedModel,
    StoppingTrace,
    fit_challenger,
)
from boomerang.models.training import fit_logistic
from boomerang.operators.features import FEATURES
from boomerang.session import run_concurrently, materialize
from boomerang.settings import FIT_PERIOD, VALIDATION_PERIOD

SCORE_COLUMNS = {
    "baseline": "baseline_score",
    "logistic": "logistic_score",
    "boosted": "boosted_score",
}


@dataclass(frozen=True)
class ModelComparison:
    """Validation orders with unrounded `SCORE_COLUMNS`, the training row count, and the challenger model."""

    scored: DataFrame
    fit_rows: int
    challenger: BoostedModel
    trace: StoppingTrace

    def stored_scores(self) -> DataFrame:
        """Return the validation orders with scores rounded to six decimal places."""
        return self.scored.withColumns(
            {name: round_half_even(col(name), 6) for name in SCORE_COLUMNS.values()}
        )

    def quality(self) -> DataFrame:
        """Return one row of evaluation metrics per model."""
        metrics = ["order_count", "return_count", *QUALITY_METRICS]
        return evaluate(
            unpivot_model_scores(self.scored, SCORE_COLUMNS), ["model"], metrics
        ).selectExpr(
            "model",
            f"{self.fit_rows}L AS fit_rows",
            "order_count AS validation_rows",
            "return_count AS validation_returns",
            *QUALITY_METRICS,
        )


def run_model_comparison(
    df: DataFrame, max_rounds: int = MAX_ROUNDS
) -> ModelComparison:
    """Train on the fit period and score the validation period. The baseline predicts the historical return rate."""
    fit_row_count, return_rate = (
        df.filter(FIT_PERIOD.contains()).selectExpr("count(*)", "avg(returned)").first()
    )
    fit_jobs = [
        partial(fit_logistic, df, FEATURES, FIT_PERIOD.end),
        partial(fit_challenger, df, FEATURES, max_rounds),
    ]
    scored_df = df.filter(VALIDATION_PERIOD.contains()).withColumn(
        SCORE_COLUMNS["baseline"], lit(return_rate)
    )
    logistic, (challenger, trace) = run_concurrently(df.sparkSession, fit_jobs)
    for name, model in (("logistic", logistic), ("boosted", challenger)):
        scored_df = model.score(scored_df).withColumnRenamed(
            "score", SCORE_COLUMNS[name]
        )
    columns = ["order_id", "returned", *SCORE_COLUMNS.values(), *SLICE_COLUMNS]
    return ModelComparison(
        materialize(scored_df.select(columns)), fit_row_count, challenger, trace
    )
