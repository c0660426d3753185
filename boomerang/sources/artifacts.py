"""Save and load the artifacts shared between jobs: features, models, statistics and scores."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from boomerang.decisions.cohorts import STATS_SCHEMA
from boomerang.decisions.evidence import ReasonStats
from boomerang.functions.times import Period, month_label
from boomerang.models.boosted import BoostedModel, StoppingTrace
from boomerang.models.logistic import LogisticModel
from boomerang.operators.features import (
    FEATURE_TYPES,
    TEXT_FEATURES,
    feature_rows,
    quarantined_rows,
)
from boomerang.session import materialize
from boomerang.sources.schemas import MODEL_TERMS, to_ddl
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace

MODEL = "model"
CHALLENGER = "challenger"
REASON_STATS = "reason_stats"


def save_features(workspace: Workspace, dataset: str, prepared: DataFrame) -> DataFrame:
    """Write a dataset's quarantined orders and month-partitioned features, and return the saved features.

    Features are written last, so `has_features` implies that both tables exist. They are rebalanced by month,
    splitting large months, so the file count scales with data volume rather than task count.
    """
    # Caching would keep the join's partitions, which grow with the input. Files are read in splits of bounded size.
    materialized = materialize(prepared)
    workspace.write(f"{dataset}_quarantine", quarantined_rows(materialized))
    by_month = (
        feature_rows(materialized)
        .withColumn("placed_month", month_label())
        .hint("rebalance", "placed_month")
    )
    workspace.write(f"{dataset}_features", by_month, partition_by=["placed_month"])
    return load_features(workspace, dataset)


def has_features(workspace: Workspace, dataset: str) -> bool:
    """Return whether `save_features` has completed for this dataset."""
    return workspace.has(f"{dataset}_features")


def load_features(
    workspace: Workspace, dataset: str, period: Period | None = None
) -> DataFrame:
    """Load the `labelled` or `unlabelled` features, optionally filtered to `period` with partition pruning."""
    label_schema = {"returned": "int"} if dataset == "labelled" else {}
    schema = {
        "order_id": "string",
        "order_placed_at": "timestamp_ntz",
        **FEATURE_TYPES,
        **label_schema,
    }
    df = workspace.read(
        f"{dataset}_features", to_ddl({**schema, "placed_month": "string"})
    )
    if period is not None:
        first_month = f"{period.start:%Y-%m}" if period.start else ""
        df = df.filter(
            col("placed_month").between(first_month, f"{period.end:%Y-%m}")
            & period.contains()
        )
    return df.select(*schema)


def save_model(workspace: Workspace, model: LogisticModel) -> None:
    """Save a logistic model using the schema of the `model_terms` input table."""
    workspace.write(MODEL, model.to_terms(workspace.spark))


def load_model(workspace: Workspace) -> LogisticModel:
    """Load the logistic model saved by a training job."""
    return LogisticModel.from_terms(
        workspace.read(MODEL, to_ddl(MODEL_TERMS)), TEXT_FEATURES
    )


def load_deployed_model(tables: Tables) -> LogisticModel:
    """Load the deployed logistic model from the `model_terms` input table."""
    return LogisticModel.from_terms(tables.model_terms, TEXT_FEATURES)


def save_challenger(
    workspace: Workspace, model: BoostedModel, trace: StoppingTrace
) -> None:
    """Save a boosted model with its category indexes, and write its early stopping history to `stopping_trace`."""
    workspace.write("stopping_trace", trace.to_table(workspace.spark))
    workspace.write_folder(CHALLENGER, model.pipeline.save)


def load_challenger(workspace: Workspace) -> BoostedModel:
    """Load the saved boosted model."""
    return BoostedModel(PipelineModel.load(workspace.path(CHALLENGER)))


def save_reason_stats(workspace: Workspace, stats: DataFrame) -> DataFrame:
    """Write cohort statistics as JSON Lines and read them back."""
    return workspace.write(REASON_STATS, stats, "json")


def load_reason_stats(workspace: Workspace) -> ReasonStats:
    """Load the saved cohort statistics."""
    return ReasonStats(workspace.read(REASON_STATS, STATS_SCHEMA, "json"))
