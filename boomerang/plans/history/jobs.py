"""Jobs that check whether signup dates and reported order counts are reliable features, using deduplicated orders."""

from pyspark.sql import DataFrame, SparkSession

from boomerang.audit import drift, history
from boomerang.operators.dedupe import drop_feed_duplicates
from boomerang.operators.point_in_time import with_known_history
from boomerang.plans import steps
from boomerang.session import cached, materialize
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace


def diagnose_customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the signup, counter and correlation diagnostics, and return a one-row summary."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    history_df = steps.load_deduplicated_with_customers(tables).select(
        *history.HISTORY_COLUMNS, "shield_member", "signup_date"
    )
    with cached(history_df) as orders:
        diagnostics = {
            "customer_counters": lambda: history.check_prior_order_counts(orders),
            "history_correlations": lambda: history.label_correlations(orders),
            "signup_crosstab": lambda: history.late_signups_by_membership(orders),
            "membership_date_ranges": lambda: history.membership_spans(
                orders, tables.customers
            ),
        }
        counter_checks = workspace.write_all(diagnostics)["customer_counters"]
        reports = {
            "inversion_examples": history.non_monotonic_histories(
                orders, counter_checks
            ),
            "history_summary": history.history_consistency_summary(
                orders, counter_checks
            ),
        }
        return workspace.write_all(reports)["history_summary"]


def rebuild_customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild point-in-time customer history counts from the order log, as of each order's placement time.

    Writes `customer_history`, with these counts alongside the unreliable counters reported on the orders.
    """
    order_columns = [
        "dataset",
        "order_id",
        "order_placed_at",
        "customer_id",
        "customer_prior_orders",
        "customer_prior_returns",
    ]
    outcome_columns = ["returned", "pickup_scheduled_at"]
    orders = materialize(
        steps.load_combined_orders(Tables(spark, data_dir)).select(
            *order_columns, *outcome_columns
        )
    )
    return Workspace(spark, output_dir).write(
        "customer_history", with_known_history(orders).drop(*outcome_columns)
    )


def signup_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate orders placed before signup by membership to check whether only members are affected."""
    return history.late_signups_by_membership(
        steps.load_deduplicated_with_customers(Tables(spark, data_dir))
    )


def membership_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, signup date ranges and order date ranges for members and non-members."""
    tables = Tables(spark, data_dir)
    return history.membership_spans(
        steps.load_deduplicated_with_customers(tables), tables.customers
    )


def history_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the correlation between customer history and returns in the fit and validation periods."""
    return history.label_correlations(_load_deduplicated_orders(spark, data_dir))


def counter_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how consistent the reported prior order count is with a true running count."""
    return history.summarize_counter_checks(
        history.check_prior_order_counts(_load_deduplicated_orders(spark, data_dir))
    )


def counter_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer whose reported prior order count decreases over time."""
    return history.inverted_customers(
        history.check_prior_order_counts(_load_deduplicated_orders(spark, data_dir))
    )


def inversion_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders of the first five customers whose reported prior order count decreases."""
    orders = _load_deduplicated_orders(spark, data_dir)
    return history.non_monotonic_histories(
        orders, history.check_prior_order_counts(orders)
    )


def prior_returns_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of orders by the customer's prior return count (0 to 6+) in both datasets."""
    return drift.prior_return_levels(
        steps.load_combined_orders(Tables(spark, data_dir))
    )


def prior_orders_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the unlabelled orders have longer customer histories than the training data."""
    return drift.prior_order_tail(steps.load_combined_orders(Tables(spark, data_dir)))


def heavy_returner_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order counts and outcomes for the cohorts of customers with 3+ and 4+ prior returns."""
    return drift.frequent_returner_cohorts(
        steps.load_combined_orders(Tables(spark, data_dir))
    )


def _load_deduplicated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_feed_duplicates(Tables(spark, data_dir).labelled)
