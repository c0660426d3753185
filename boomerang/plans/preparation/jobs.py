"""Jobs that build the feature tables and run sanity checks on the deduplicated source orders."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from boomerang.audit import drift, plausibility, rates
from boomerang.audit.datasets import DATASETS, union_datasets
from boomerang.decisions.order_rules import STORED_ORDER_RULES
from boomerang.functions.times import month_label
from boomerang.operators import dedupe
from boomerang.operators.enrich import with_customers, with_products
from boomerang.operators.features import (
    has_missing_feature,
    prepare_orders,
    quarantined_rows,
    corrected_order_value,
)
from boomerang.operators.reports import union_with_label, with_empty_groups
from boomerang.operators.rules import (
    FAILED_RULES_COLUMN,
    Rule,
    check_rules,
    get_invalid_rows,
    get_valid_rows,
    rule_report,
)
from boomerang.plans import steps
from boomerang.session import cached, run_concurrently, materialize
from boomerang.sources.tables import ORDER_INPUTS, Tables
from boomerang.sources.workspace import Workspace


def prepare_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the 24 dispatch-time features from raw orders, and return the rows of both datasets.

    Drops feed duplicates, corrects order values in the mispriced month, and quarantines orders with any missing
    feature. Writes both feature tables, both quarantine tables, the split summary, and the sanity checks with
    the orders that fail them.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    tables.require(*ORDER_INPUTS)
    datasets = steps.prepare_validated_datasets(tables)
    with cached(datasets["labelled"]) as labelled, cached(
        datasets["unlabelled"]
    ) as unlabelled:
        features_df = union_datasets(*steps.write_feature_tables(workspace, datasets))
        orders = union_datasets(labelled, unlabelled)
        workspace.write_all(
            {
                "dedupe_effect": lambda: dedupe.dedupe_effect(tables.labelled),
                "unseen_categories": lambda: drift.unseen_values(features_df),
                "split_summary": lambda: rates.split_summary(labelled),
                "extreme_values": lambda: plausibility.extreme_value_counts(orders),
                "causality_violations": lambda: plausibility.temporal_violation_counts(
                    orders
                ),
                "implausible_orders": lambda: plausibility.find_all_violations(orders),
            }
        )
    return features_df


def quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders excluded from training and scoring, each with its quarantine reason and null features."""
    tables = Tables(spark, data_dir)
    return union_datasets(
        *(
            quarantined_rows(steps.prepare_dataset(tables, dataset))
            for dataset in DATASETS
        )
    )


def enforce_order_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] = STORED_ORDER_RULES,
    datasets: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate the stored orders against named rules, and report how many invalid rows the batch model still uses.

    `rules` defaults to the decision service's rules, and `datasets` to the labelled and unlabelled orders. Rules
    may also reference customer and product attributes. Writes each dataset's valid rows unchanged as
    `DATASET_passed`, its invalid rows with their `failed_rules` as `DATASET_failed`, and `rule_report`.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    datasets = datasets or {
        "labelled": tables.labelled,
        "unlabelled": tables.unlabelled,
    }

    def validate_dataset(name: str, orders: DataFrame) -> DataFrame:
        enriched_df = with_products(
            with_customers(orders, tables.customers), tables.products, keys_from=orders
        )
        checked_df = materialize(check_rules(enriched_df, rules))
        output_df = checked_df.select(*orders.columns, FAILED_RULES_COLUMN)
        workspace.write_all(
            {
                f"{name}_passed": get_valid_rows(output_df),
                f"{name}_failed": get_invalid_rows(output_df),
            }
        )
        model_input_df = prepare_orders(
            checked_df, tables.customers, tables.products
        ).filter(~has_missing_feature())
        return rule_report(checked_df, rules, {"modelled_rows": model_input_df})

    reports = run_concurrently(
        spark, [partial(validate_dataset, *dataset) for dataset in datasets.items()]
    )
    return workspace.write(
        "rule_report", union_with_label(**dict(zip(datasets, reports)))
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, order count and return rate of the fit and validation periods."""
    return rates.split_summary(
        dedupe.drop_feed_duplicates(Tables(spark, data_dir).labelled)
    )


def dedupe_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how dropping feed duplicates changes the order count and return rate."""
    return dedupe.dedupe_effect(Tables(spark, data_dir).labelled)


def member_return_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly return rate of members' orders."""
    tables = Tables(spark, data_dir)
    member_orders = steps.load_deduplicated_with_customers(tables).filter(
        "shield_member = 'Y'"
    )
    return rates.return_rates(member_orders, month_label().alias("placed_month"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical values that appear in the unlabelled orders but not in the training data."""
    tables = Tables(spark, data_dir)
    return drift.unseen_values(
        union_datasets(
            steps.labelled_features(tables), steps.unlabelled_features(tables)
        )
    )


def extreme_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count implausibly high discounts and quantities. Writes the failing orders for checks with few violations."""
    orders = steps.load_combined_orders(Tables(spark, data_dir))
    with cached(
        orders.select(
            "dataset", *plausibility.VIOLATION_COLUMNS, *plausibility.UPPER_LIMITS
        )
    ) as amounts_df:
        outputs = {
            "extreme_values": plausibility.extreme_value_counts(amounts_df),
            "extreme_value_orders": plausibility.extreme_value_orders(amounts_df),
        }
        return Workspace(spark, output_dir).write_all(outputs)["extreme_values"]


def causality_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count orders placed before signup or product launch. Writes the failing orders for checks with few violations."""
    orders = steps.load_orders_with_dates(Tables(spark, data_dir))
    with cached(
        orders.select(
            "dataset", *plausibility.VIOLATION_COLUMNS, "signup_date", "launch_date"
        )
    ) as dates_df:
        outputs = {
            "causality_violations": plausibility.temporal_violation_counts(dates_df),
            "causality_violation_orders": plausibility.find_temporal_violations(
                dates_df
            ),
        }
        return Workspace(spark, output_dir).write_all(outputs)["causality_violations"]


def implausible_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every order placed before signup or launch, or with an extreme discount or quantity.

    Writes `implausible_orders`, and the violation count per check as `implausible_counts`.
    """
    workspace = Workspace(spark, output_dir)
    orders = steps.load_orders_with_dates(Tables(spark, data_dir))
    if "order_value_inr_fixed" not in orders.columns:
        orders = orders.withColumn(
            "order_value_inr_fixed", corrected_order_value(places=2)
        )
    violations = workspace.write(
        "implausible_orders", plausibility.find_all_violations(orders)
    )
    checks = with_empty_groups(
        violations, dataset=DATASETS, check_name=plausibility.CHECKS
    )
    counts = checks.groupBy("dataset", "check_name").agg(
        count("order_id").alias("order_count")
    )
    workspace.write("implausible_counts", counts)
    return violations
