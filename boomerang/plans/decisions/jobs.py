"""Batch inference with the deployed model on the unlabelled orders and the scoring request log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from boomerang.decisions import explain, requests
from boomerang.decisions.cohorts import cohort_stats
from boomerang.decisions.evidence import ReasonStats
from boomerang.decisions.labels import LABEL_COLUMNS, with_labels
from boomerang.evaluation.lift import top_percent
from boomerang.evaluation.monitoring import extreme_scores
from boomerang.operators.reports import union_all
from boomerang.operators.sampling import sample_rows
from boomerang.plans import steps
from boomerang.plans.training.jobs import build_reason_stats
from boomerang.session import cached, materialize
from boomerang.sources import artifacts
from boomerang.sources.requests import parse_bodies
from boomerang.sources.schemas import REQUEST_FIELDS
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace


def score_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score, display text, risk band and recommended action for each unlabelled order."""
    tables = Tables(spark, data_dir)
    scored_df = artifacts.load_deployed_model(tables).score(
        steps.unlabelled_features(tables)
    )
    return with_labels(scored_df).select("order_id", *LABEL_COLUMNS)


def call_list(spark: SparkSession, data_dir: str, percent: int = 10) -> DataFrame:
    """Return the riskiest `percent` percent of unlabelled orders in priority order, for limited call capacity."""
    return top_percent(
        materialize(
            score_orders(spark, data_dir).select("order_id", "score", "risk_band")
        ),
        percent,
    )


def reason_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each unlabelled order's log-odds into contributions from the nine reason groups."""
    tables = Tables(spark, data_dir)
    return explain.contribution_table(
        steps.unlabelled_features(tables), artifacts.load_deployed_model(tables)
    )


def reason_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the outcomes of similar past orders with other orders, per unlabelled order and reason group."""
    tables = Tables(spark, data_dir)
    return ReasonStats(cohort_stats(steps.labelled_features(tables))).per_group(
        steps.unlabelled_features(tables)
    )


def explain_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three risk-increasing and two risk-decreasing reasons for each unlabelled order."""
    tables = Tables(spark, data_dir)
    model = artifacts.load_deployed_model(tables)
    stats = ReasonStats(cohort_stats(steps.labelled_features(tables)))
    explanations = explain.explain(steps.unlabelled_features(tables), model, stats)
    return explanations.select(
        "order_id", "score", *explain.REASON_COLUMNS, "contradictions"
    )


def audit_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stats_dir: str | None = None,
) -> DataFrame:
    """Count the candidate reasons suppressed by each filter, especially those contradicted by historical orders.

    Requires reason statistics in `stats_dir`, which defaults to the output directory. Writes the
    explanations for the five highest-scoring, three lowest-scoring and three sampled orders.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    model = artifacts.load_deployed_model(tables)
    stats = artifacts.load_reason_stats(Workspace(spark, stats_dir or workspace.root))
    explanations = explain.explain(steps.unlabelled_features(tables), model, stats)
    output_columns = ["order_id", *LABEL_COLUMNS, *explain.REASON_COLUMNS]
    explanations = materialize(
        explanations.select(*output_columns, *explain.VERDICT_COLUMNS)
    )
    sampled_ids = sample_rows(explanations.select("order_id"), 3)
    reports = {
        "reason_gates": explain.verdict_counts(explanations),
        "extreme_explanations": extreme_scores(
            explanations.select(output_columns), highest=5, lowest=3
        ),
        "sampled_explanations": explanations.select(output_columns).join(
            sampled_ids, "order_id"
        ),
    }
    return workspace.write_all(reports)["reason_gates"]


def audit_explanations_from_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `build_reason_stats`, and then `audit_explanations` with those statistics."""
    workspace_dir = Workspace(spark, output_dir).root
    build_reason_stats(spark, data_dir, workspace_dir)
    return audit_explanations(spark, data_dir, workspace_dir)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into typed fields, distinguishing malformed bodies, missing fields and invalid fields."""
    return parse_bodies(Tables(spark, data_dir).requests).drop("received_at", "body")


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or reject every request, with stable error codes and a readable message.

    Writes `accepted_requests` with their typed fields, and `request_quarantine`.
    """
    tables = Tables(spark, data_dir)
    validated_df = requests.validate(tables.requests, tables.customers, tables.products)
    output_columns = ["request_id", "received_at", "status", "errors", *REQUEST_FIELDS]
    written_df = _write_by_status(
        Workspace(spark, output_dir), validated_df, "accepted_requests", output_columns
    )
    return written_df.select("request_id", "status", "errors", "message")


def decide_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stats_dir: str | None = None,
) -> DataFrame:
    """Return a score, action and reasons for each accepted request, or the errors for each rejected one.

    Requires reason statistics in `stats_dir`, which defaults to the output directory.
    Writes `request_decisions` and `request_quarantine`.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    model = artifacts.load_deployed_model(tables)
    stats = artifacts.load_reason_stats(Workspace(spark, stats_dir or workspace.root))
    decisions = requests.decide(
        tables.requests, tables.customers, tables.products, model, stats
    )
    written_df = _write_by_status(
        workspace, decisions, "request_decisions", requests.DECISION_COLUMNS
    )
    return written_df.select(*requests.DECISION_COLUMNS)


def decide_requests_from_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `build_reason_stats`, and then `decide_requests` with those statistics."""
    workspace_dir = Workspace(spark, output_dir).root
    build_reason_stats(spark, data_dir, workspace_dir)
    return decide_requests(spark, data_dir, workspace_dir)


def request_batch_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check across all requests that request scoring and batch scoring give an order the same score."""
    tables = Tables(spark, data_dir)
    model = artifacts.load_deployed_model(tables)
    return requests.compare_with_batch_scores(
        tables.requests, tables.unlabelled, tables.customers, tables.products, model
    )


def _write_by_status(
    workspace: Workspace,
    validated_df: DataFrame,
    table_name: str,
    columns: Sequence[str],
) -> DataFrame:
    """Write accepted requests to `table_name`, quarantine rejected ones, and return the union of both tables."""
    with cached(
        validated_df.select(*dict.fromkeys([*columns, *requests.QUARANTINE_COLUMNS]))
    ) as df:
        outputs = {
            table_name: requests.accepted(df).select(*columns),
            "request_quarantine": requests.get_rejected_requests(df),
        }
        return union_all(workspace.write_all(outputs).values())
