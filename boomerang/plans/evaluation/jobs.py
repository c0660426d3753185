"""Jobs that evaluate the logged champion and challenger scores and validate the current predictions."""

from pyspark.sql import DataFrame, SparkSession

from boomerang.audit.duplicates import unmatched_orders
from boomerang.evaluation import (
    approximate,
    bootstrap,
    calibration,
    forecast,
    lift,
    metrics,
    monitoring,
    thresholds,
)
from boomerang.operators.dedupe import drop_feed_duplicates
from boomerang.operators.reports import with_monthly_and_pooled_periods
from boomerang.plans import steps
from boomerang.settings import BACKTEST_PERIOD
from boomerang.sources.tables import Tables

LOGGED_MODELS = {"champion": "score", "challenger": "challenger_score"}


def score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged orders and true positives for each model at every distinct score threshold."""
    return metrics.threshold_table(_load_logged_scores(spark, data_dir), ["model"])


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ranking and probability metrics for each model, per month and pooled."""
    scores = with_monthly_and_pooled_periods(_load_logged_scores(spark, data_dir))
    return metrics.evaluate(
        scores,
        ["model", "period"],
        ["order_count", "return_count", *metrics.QUALITY_METRICS],
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC (within 0.002) and average precision (within 0.01) per model and month from binned scores."""
    return approximate.estimate_ranking(
        with_monthly_and_pooled_periods(_load_logged_scores(spark, data_dir)),
        ["model", "period"],
    )


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics sliced by payment mode, membership, product family and channel."""
    return metrics.evaluate_slices(_load_logged_scores(spark, data_dir), ["model"])


def forecast_current_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's metrics and the savings from calls on the unlabelled orders, before outcomes arrive.

    Historical scores are reweighted to those orders' mix of payment mode, membership, product family and channel.
    """
    tables = Tables(spark, data_dir)
    return forecast.forecast_quality(
        tables.past_scores, steps.unlabelled_features(tables), LOGGED_MODELS
    )


def forecast_current_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many returns each model would capture at each call capacity, before outcomes arrive.

    Historical scores are reweighted as in `forecast_current_quality`, so counts are scaled to the unlabelled orders.
    """
    tables = Tables(spark, data_dir)
    return forecast.forecast_lift(
        tables.past_scores, steps.unlabelled_features(tables), LOGGED_MODELS
    )


def bootstrap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for each model's metrics from 1,000 bootstrap resamples."""
    return bootstrap.metric_intervals(_load_logged_scores(spark, data_dir))


def lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the returns captured in each model's top 5, 10, 20 and 30 percent of orders by score."""
    return lift.lift_at(_load_logged_scores(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed return rates by model and score decile."""
    return calibration.calibration_bins(_load_logged_scores(spark, data_dir))


def top_decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model overestimates risk in its top score decile, per month and pooled."""
    return calibration.top_calibration(
        with_monthly_and_pooled_periods(_load_logged_scores(spark, data_dir)),
        ["model", "period"],
    )


def accuracy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion's accuracy at every threshold with a baseline that never predicts a return."""
    return thresholds.accuracy_by_threshold(Tables(spark, data_dir).past_scores)


def accuracy_target_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion's precision with the precision required for 95% accuracy at each recall level."""
    return thresholds.precision_for_accuracy(Tables(spark, data_dir).past_scores)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current and historical score distributions, including the share flagged for a call."""
    tables = Tables(spark, data_dir)
    return monitoring.score_distributions(tables.past_scores, tables.current_scores)


def high_score_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of very high scores in current and historical predictions."""
    tables = Tables(spark, data_dir)
    return monitoring.high_score_shares(tables.past_scores, tables.current_scores)


def check_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivered predictions against the expected order ids. Failures are reported, not raised."""
    tables = Tables(spark, data_dir)
    return monitoring.prediction_check(
        tables.as_stored("current_scores"), tables.expected_keys
    )


def reconcile_scored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the backtest period's deduplicated orders with the logged scores and return mismatched order ids."""
    tables = Tables(spark, data_dir)
    return unmatched_orders(
        drop_feed_duplicates(tables.labelled).filter(BACKTEST_PERIOD.contains()),
        tables.past_scores,
    )


def extreme_score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest and three lowest current scores, with key features for manual review."""
    tables = Tables(spark, data_dir)
    return monitoring.extreme_profiles(
        tables.current_scores, steps.unlabelled_features(tables)
    )


def _load_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.unpivot_model_scores(
        Tables(spark, data_dir).past_scores, LOGGED_MODELS
    )
