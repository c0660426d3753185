"""Streaming jobs for scoring requests. They share their scoring logic with the batch jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from boomerang.decisions import requests
from boomerang.decisions.evidence import ReasonStats
from boomerang.decisions.labels import CALL_ACTION
from boomerang.functions.numbers import ratio
from boomerang.models.logistic import LogisticModel
from boomerang.sources.workspace import Workspace
from boomerang.streaming import runner
from boomerang.streaming.sinks import AppendTable, UpsertTable


@dataclass(frozen=True)
class Deployment:
    """The model and lookup tables used for scoring, fixed for the lifetime of a streaming query."""

    customers: DataFrame
    products: DataFrame
    model: LogisticModel

    def score(self, batch_df: DataFrame) -> DataFrame:
        """Validate and score a batch of requests."""
        return requests.score_requests(
            batch_df, self.customers, self.products, self.model
        )


class DecisionLog:
    """A table with one response per request, partitioned by status into decisions and quarantined requests.

    Each batch commits both partitions atomically, so every request appears in exactly one of them.
    """

    def __init__(self, workspace: Workspace):
        schema = (
            "request_id bigint, errors string, order_id string, score double, display_score string,"
            " risk_band string, recommended_action string, groups_up string, groups_down string,"
            " reasons_up array<string>, reasons_down array<string>, model_version string, limits string,"
            " received_at timestamp_ntz, message string, body string, status string"
        )
        self._answers = AppendTable(workspace, "stream_answers", schema, ["status"])

    def start(
        self,
        stream_df: DataFrame,
        deployment: Deployment,
        stats: ReasonStats,
        interval: str | None = None,
        traffic: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start or resume scoring. Lookup joins salt the hot keys found in `traffic`, the requests received so far."""
        responses = requests.decide(
            stream_df,
            deployment.customers,
            deployment.products,
            deployment.model,
            stats,
            traffic,
        )
        return self._answers.start(
            responses.withColumn("body", F.expr("if(status = 'rejected', body, NULL)")),
            interval,
        )

    def read(self) -> DataFrame:
        """Return all committed responses, for both accepted and rejected requests."""
        return self._answers.read().select(*requests.DECISION_COLUMNS)

    def decisions(self) -> DataFrame:
        """Return accepted requests with their scores and reasons, scanning only their partition."""
        return requests.accepted(self.read())

    def quarantine(self) -> DataFrame:
        """Return rejected requests with their bodies and error messages, scanning only their partition."""
        return requests.get_rejected_requests(self._answers.read())


class LatestDecisions:
    """Track each order's accepted request count and the decision for its latest accepted request."""

    DECISION = ("request_id", "received_at", "score", "risk_band", "recommended_action")

    def __init__(self, workspace: Workspace, max_pending: int = 32):
        self._workspace = workspace
        schema = (
            "order_id string, request_id bigint, received_at timestamp_ntz, score double, risk_band string,"
            " recommended_action string, request_count bigint"
        )
        self._table = UpsertTable(
            workspace, "latest_decisions", schema, self._merge, max_pending
        )

    def start(
        self, stream_df: DataFrame, deployment: Deployment, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume upserting decisions into the table."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            accepted_df = requests.accepted(deployment.score(batch_df)).dropna(
                subset="order_id"
            )
            self._table.upsert(
                accepted_df.selectExpr(
                    "order_id", *self.DECISION, "1L AS request_count"
                ),
                batch_id,
            )

        return runner.start(
            stream_df, upsert_batch, self._workspace, "latest_decisions", interval
        )

    def read(self) -> DataFrame:
        """Return the latest decision and accepted request count for each order."""
        return self._table.read()

    @classmethod
    def _merge(cls, df: DataFrame) -> DataFrame:
        latest = max_by(struct(*cls.DECISION), struct("received_at", "request_id"))
        merged_df = df.groupBy("order_id").agg(
            latest.alias("latest"), F.sum("request_count").alias("request_count")
        )
        return merged_df.select("order_id", "latest.*", "request_count")


class DailyMonitor:
    """Count requests, rejections and flagged orders by received date, including arbitrarily late data."""

    SUMS = {
        "request_count": "1",
        "accepted_count": "status = 'accepted'",
        "flagged_count": f"recommended_action <=> '{CALL_ACTION}'",
        # Sum scores as integer millionths so totals are exact regardless of batch boundaries.
        "score_millionths": "coalesce(rint(score * 1000000), 0)",
    }

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._table = UpsertTable.of_sums(
            workspace, "daily_decisions", "received_date", "date", list(self.SUMS)
        )

    def start(
        self, stream_df: DataFrame, deployment: Deployment, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the daily aggregation."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            metric_exprs = (
                f"bigint({expr}) AS {name}" for name, expr in self.SUMS.items()
            )
            metrics_df = deployment.score(batch_df).selectExpr(
                "date(received_at) AS received_date", *metric_exprs
            )
            self._table.upsert(metrics_df, batch_id)

        return runner.start(
            stream_df, upsert_batch, self._workspace, "daily_decisions", interval
        )

    def read(self, baseline_share: float | None) -> DataFrame:
        """Return daily metrics, including the flagged share's deviation from `baseline_share`."""
        flagged_share = ratio("flagged_count", "accepted_count")
        return self._table.read().select(
            "received_date",
            "request_count",
            "accepted_count",
            F.expr("request_count - accepted_count AS rejected_count"),
            "flagged_count",
            ratio(col("score_millionths") / 1e6, "accepted_count").alias("mean_score"),
            flagged_share.alias("flagged_share"),
            (flagged_share - lit(baseline_share)).alias("share_shift"),
        )
