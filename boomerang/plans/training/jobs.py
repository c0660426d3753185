"""Jobs for training the production model and building a release."""

import logging

from pyspark.sql import DataFrame, SparkSession

from boomerang.audit.datasets import DATASETS
from boomerang.decisions.cohorts import cohort_stats
from boomerang.decisions.explain import REASON_COLUMNS, explain
from boomerang.decisions.labels import LABEL_COLUMNS, risk_band_transitions, with_labels
from boomerang.errors import ModelError
from boomerang.evaluation import monitoring
from boomerang.models.encoding import encode_with_table, build_encoder_table
from boomerang.models.logistic import weight_report
from boomerang.models.training import fit_logistic
from boomerang.operators.features import FEATURES, PRODUCTION_FEATURES, TEXT_FEATURES
from boomerang.plans import steps
from boomerang.session import cached, materialize
from boomerang.settings import FIT_PERIOD
from boomerang.sources import artifacts
from boomerang.sources.tables import ORDER_INPUTS, Tables
from boomerang.sources.workspace import Workspace

log = logging.getLogger(__name__)


def train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the production model on all labelled orders and score the unlabelled ones.

    Writes `model`, `prediction_check` and `predictions`, and `score_drift` if there are past scores.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    tables.require(*ORDER_INPUTS, "expected_keys")
    artifacts.save_model(
        workspace,
        fit_logistic(
            steps.materialize_training_rows(tables, PRODUCTION_FEATURES),
            PRODUCTION_FEATURES,
        ),
    )
    predictions = _publish_predictions(
        steps.unlabelled_features(tables), tables, workspace
    )
    if tables.has("past_scores"):
        workspace.write(
            "score_drift",
            monitoring.score_distributions(tables.past_scores, predictions),
        )
    return predictions


def rebuild_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features, reason statistics, a model, predictions and explained decisions from raw orders.

    Each stage reads the saved outputs of earlier stages, and completed stages are skipped, so rerunning
    an interrupted job resumes it. Use a new output directory if any input has changed.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    tables.require(*ORDER_INPUTS, "expected_keys")
    for name in (*ORDER_INPUTS, "expected_keys"):
        workspace.pin_input(name, tables.fingerprint(name))
    pending_datasets = [
        dataset
        for dataset in DATASETS
        if not artifacts.has_features(workspace, dataset)
    ]
    if pending_datasets:
        prepared = steps.prepare_validated_datasets(tables)
        steps.write_feature_tables(
            workspace, {dataset: prepared[dataset] for dataset in pending_datasets}
        )
    labelled, unlabelled = (
        artifacts.load_features(workspace, dataset) for dataset in DATASETS
    )
    if not workspace.has(artifacts.REASON_STATS):
        artifacts.save_reason_stats(workspace, cohort_stats(labelled))
    if not workspace.has(artifacts.MODEL):
        artifacts.save_model(workspace, fit_logistic(labelled, PRODUCTION_FEATURES))
    if not workspace.has("predictions"):
        _publish_predictions(unlabelled, tables, workspace)
    if not workspace.has("decisions"):
        decisions = explain(
            unlabelled,
            artifacts.load_model(workspace),
            artifacts.load_reason_stats(workspace),
        )
        workspace.write(
            "decisions", decisions.select("order_id", *LABEL_COLUMNS, *REASON_COLUMNS)
        )
    return workspace.read("decisions").select(
        "order_id",
        "score",
        "risk_band",
        "recommended_action",
        "groups_up",
        "groups_down",
    )


def compare_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders whose risk band or action would change if a retrained model replaced the deployed one."""
    tables = Tables(spark, data_dir)
    deployed_model = artifacts.load_deployed_model(tables)
    retrained_model = fit_logistic(
        steps.materialize_training_rows(tables, PRODUCTION_FEATURES),
        PRODUCTION_FEATURES,
    )
    scored = steps.unlabelled_features(tables)
    for score_col, model in (
        ("deployed_score", deployed_model),
        ("new_score", retrained_model),
    ):
        scored = model.score(scored).selectExpr(
            *scored.columns, f"score AS {score_col}"
        )
    return risk_band_transitions(scored)


def build_reason_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the size and return rate of every cohort that a reason can refer to, and save them as JSON."""
    features = steps.labelled_features(Tables(spark, data_dir))
    return artifacts.save_reason_stats(
        Workspace(spark, output_dir), cohort_stats(features)
    )


def fit_encoders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaling statistics and category vocabularies for the production features."""
    return _fit_production_encoders(Tables(spark, data_dir))


def encode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the unlabelled orders as model inputs, using encoders fitted on the labelled orders."""
    tables = Tables(spark, data_dir)
    encoders = _fit_production_encoders(tables)
    return encode_with_table(
        steps.unlabelled_features(tables),
        encoders,
        PRODUCTION_FEATURES,
        keep=["order_id"],
    )


def coefficient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model with all features on `FIT_PERIOD` and return its standardised coefficients and odds ratios."""
    training_df = materialize(
        steps.labelled_features(Tables(spark, data_dir), FIT_PERIOD)
    )
    return weight_report(
        fit_logistic(training_df, FEATURES).to_terms(spark), TEXT_FEATURES
    )


def _fit_production_encoders(tables: Tables) -> DataFrame:
    with cached(
        steps.labelled_features(tables).select(*PRODUCTION_FEATURES)
    ) as features:
        return materialize(build_encoder_table(features, PRODUCTION_FEATURES))


def _publish_predictions(
    features: DataFrame, tables: Tables, workspace: Workspace
) -> DataFrame:
    """Score with the saved model, validate the predictions and write them. Raise `ModelError` if they are invalid.

    Missing or unexpected ids are reported but do not fail the job, because quarantined orders
    are always missing.
    """
    scored = with_labels(artifacts.load_model(workspace).score(features))
    with cached(scored.select(monitoring.PREDICTION_COLUMNS)) as predictions:
        check_df = monitoring.prediction_check(predictions, tables.expected_keys)
        check = workspace.write("prediction_check", check_df).first()
        if (
            check.repeated_ids
            or check.missing_scores
            or check.out_of_range_scores
            or not check.columns_ok
        ):
            raise ModelError(
                f"The predictions are unsound and were not written: {check.asDict()}"
            )
        if not check.passed:
            log.warning(
                "Predictions: %d expected ids missing, %d unexpected.",
                check.missing_ids,
                check.unexpected_ids,
            )
        return workspace.write("predictions", predictions)
