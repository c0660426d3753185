"""Incremental streaming jobs. Each resumes from its checkpoint when rerun with the same output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from boomerang.plans.training.jobs import build_reason_stats
from boomerang.settings import CALL_THRESHOLD
from boomerang.sources import artifacts
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace
from boomerang.streaming.orders import MonthlyReturnRates
from boomerang.streaming.requests import (
    DailyMonitor,
    DecisionLog,
    Deployment,
    LatestDecisions,
)
from boomerang.streaming.runner import read_source_snapshot, read_stream

# The backlog is split into micro-batches, so at most one is reprocessed after a failure.
NUM_BATCHES = 3


def decide_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stats_dir: str | None = None,
) -> DataFrame:
    """Process each incoming scoring request exactly once, and return all decisions logged so far.

    Requires the reason statistics in `stats_dir` (default: the output directory).
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    deployment = _load_deployment(tables)
    stats = artifacts.load_reason_stats(Workspace(spark, stats_dir or workspace.root))
    decision_log = DecisionLog(workspace)
    stream = read_stream(tables, "scoring_requests", workspace, NUM_BATCHES)
    decision_log.start(
        stream,
        deployment,
        stats,
        traffic=read_source_snapshot(tables, "scoring_requests"),
    ).awaitTermination()
    return decision_log.read()


def decide_request_stream_from_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `build_reason_stats`, then `decide_request_stream`. A resumed stream reuses the existing statistics."""
    workspace = Workspace(spark, output_dir)
    if not workspace.has(artifacts.REASON_STATS):
        build_reason_stats(spark, data_dir, workspace.root)
    return decide_request_stream(spark, data_dir, workspace.root)


def stream_latest_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest decision for each order as requests are sent, retried and amended."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    deployment = _load_deployment(tables)
    latest_decisions = LatestDecisions(workspace)
    latest_decisions.start(
        read_stream(tables, "scoring_requests", workspace, NUM_BATCHES), deployment
    ).awaitTermination()
    return latest_decisions.read()


def stream_daily_decision_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor daily rejections and compare the daily share flagged for a call with the historical baseline."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    deployment = _load_deployment(tables)
    baseline_share = tables.past_scores.agg(
        avg((col("score") >= CALL_THRESHOLD).cast("int"))
    ).first()[0]
    monitor = DailyMonitor(workspace)
    monitor.start(
        read_stream(tables, "scoring_requests", workspace, NUM_BATCHES), deployment
    ).awaitTermination()
    return monitor.read(baseline_share)


def stream_monthly_return_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly return rates over deduplicated orders, handling late and out-of-order duplicates."""
    workspace = Workspace(spark, output_dir)
    rates = MonthlyReturnRates(workspace)
    rates.start(
        read_stream(Tables(spark, data_dir), "labelled_orders", workspace, NUM_BATCHES)
    ).awaitTermination()
    return rates.read()


def _load_deployment(tables: Tables) -> Deployment:
    return Deployment(
        tables.customers, tables.products, artifacts.load_deployed_model(tables)
    )
