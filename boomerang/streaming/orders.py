"""Deduplicated monthly return rates over a stream of labelled orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from boomerang.functions.numbers import ratio
from boomerang.functions.times import month_label
from boomerang.operators.reports import union_with_label, union_all
from boomerang.session import cached
from boomerang.settings import PREFERRED_SOURCE
from boomerang.sources.workspace import Workspace
from boomerang.streaming import runner
from boomerang.streaming.sinks import UpsertTable

# Columns summed per order id in the state store. For an order with a single row, the sums equal that row's values.
STATE_COLUMNS = ("copies", "feed_copies", "day", "returned")


class MonthlyReturnRates:
    """Maintain monthly counts, retracting a feed row when another row with the same order id arrives.

    Spark's state store holds running sums per order id. There is no watermark because duplicates can arrive
    arbitrarily late, so `build_session` keeps the state in RocksDB. Subtracting a batch's rows from the updated
    sums recovers the previous state, so monthly totals can be adjusted without rereading earlier orders.
    """

    def __init__(self, workspace: Workspace, preferred_source: str = PREFERRED_SOURCE):
        self._workspace = workspace
        self._preferred = preferred_source
        sum_columns = ["raw_count", "kept_count", "return_count"]
        self._table = UpsertTable.of_sums(
            workspace, "monthly_returns", "placed_month", "string", sum_columns
        )

    def start(self, orders: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the monthly aggregation."""
        arrivals = orders.select(
            "order_id",
            lit(1).alias("copies"),
            (col("source") != self._preferred).cast("int").alias("feed_copies"),
            expr("unix_date(date(order_placed_at)) AS day"),
            "returned",
        )
        state_df = arrivals.groupBy("order_id").agg(
            *(F.sum(name).alias(name) for name in STATE_COLUMNS)
        )
        combined_df = union_with_label("kind", arrival=arrivals, state=state_df)
        return runner.start(
            combined_df,
            self._correct_months,
            self._workspace,
            "monthly_returns",
            interval,
        )

    def read(self) -> DataFrame:
        """Return the counts and return rate for each month."""
        return self._table.read().withColumn(
            "return_rate", ratio("return_count", "kept_count")
        )

    def _correct_months(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            arrivals = batch_df.filter("kind = 'arrival'").selectExpr(
                "day", "returned", "1L AS raw_count", "1 - feed_copies AS kept_count"
            )
            previous_state = batch_df.groupBy("order_id").agg(
                *(
                    expr(f"sum(if(kind = 'state', {name}, -{name})) AS {name}")
                    for name in STATE_COLUMNS
                )
            )
            deltas = union_all(
                [
                    arrivals,
                    _count_unique_feed_rows(batch_df.filter("kind = 'state'"), +1),
                    _count_unique_feed_rows(previous_state, -1),
                ]
            )
            monthly_deltas = deltas.select(
                month_label(expr("date_from_unix_date(int(day))")).alias(
                    "placed_month"
                ),
                "raw_count",
                "kept_count",
                expr("kept_count * returned AS return_count"),
            )
            self._table.upsert(monthly_deltas, batch_id)


def _count_unique_feed_rows(state_df: DataFrame, delta: int) -> DataFrame:
    """Emit a count delta (+1 to add, -1 to retract) for each feed row whose order id has no duplicates."""
    unique_df = state_df.filter("copies = 1 AND feed_copies = 1")
    return unique_df.selectExpr(
        "day", "returned", "0L AS raw_count", f"{delta}L AS kept_count"
    )
