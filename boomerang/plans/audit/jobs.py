"""Data quality audits of the raw tables, before any deduplication or cleaning."""

from pyspark.sql import DataFrame, SparkSession

from boomerang.audit import drift, duplicates, notes, plausibility, profile, rates
from boomerang.audit.datasets import union_datasets
from boomerang.evaluation.monitoring import valid_scores
from boomerang.operators.quantiles import sketch_quantiles
from boomerang.operators.reports import union_with_label
from boomerang.session import cached
from boomerang.sources.tables import ORDER_INPUTS, Tables
from boomerang.sources.workspace import Workspace

SKETCHED_ORDER_COLUMNS = ("discount_pct", "order_value_inr", "customer_prior_orders")
SKETCHED_PERCENTS = (25, 50, 75, 90, 99)


def audit_raw_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all raw data audit reports and return the summary profiles of the four input tables."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, output_dir)
    tables.require(*ORDER_INPUTS)
    labelled = tables.labelled
    unlabelled = tables.unlabelled
    customers = tables.customers
    products = tables.products
    all_orders = _load_all_orders(tables)
    with cached(duplicates.repeated_rows(labelled)) as duplicate_orders, cached(
        notes.ranked_words(labelled)
    ) as words:
        reports = workspace.write_all(
            {
                "value_ratio_by_month": lambda: plausibility.value_ratios(
                    labelled, unlabelled, products
                ),
                "duplicate_conflicts": lambda: duplicates.find_duplicate_conflicts(
                    duplicate_orders
                ),
                "note_top_words": lambda: notes.top_words(words, labelled),
                "discount_drift": lambda: drift.discount_distribution(all_orders),
                "table_profiles": lambda: profile.table_profiles(
                    {"labelled_orders": labelled, "unlabelled_orders": unlabelled},
                    {"customer_accounts": customers, "product_catalog": products},
                ),
                "return_rate_breakdown": lambda: rates.rate_breakdown(
                    labelled, customers, products
                ),
                "sample_notes": lambda: notes.note_sample(labelled),
                "category_drift": lambda: drift.order_mix_shifts(all_orders, customers),
                "discount_band_drift": lambda: drift.band_shifts(all_orders),
                "null_profile": lambda: profile.null_profile(labelled, unlabelled),
                "missing_address_impact": lambda: profile.placeholder_postal_code_impact(
                    labelled, unlabelled
                ),
                "leakage_by_nullness": lambda: profile.rates_by_nullness(
                    labelled, unlabelled
                ),
                "leakage_by_service_event": lambda: profile.rates_by_service_event(
                    labelled, unlabelled
                ),
                "worst_history_violations": lambda: plausibility.worst_history_violations(
                    all_orders
                ),
                "duplicate_summary": lambda: duplicates.duplicate_counts_by_source(
                    duplicate_orders
                ),
                "duplicate_examples": lambda: duplicates.example_copies(
                    duplicate_orders
                ),
                "note_content_words": lambda: notes.content_words(words),
            }
        )
    workspace.write(
        "duplicate_totals",
        duplicates.summarize_conflicts(reports["duplicate_conflicts"]),
    )
    return reports["table_profiles"]


def return_rate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate overall and by month, channel, payment mode, membership and product family."""
    tables = Tables(spark, data_dir)
    return rates.rate_breakdown(tables.labelled, tables.customers, tables.products)


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a duplicate order ID, broken down by source."""
    return duplicates.duplicate_counts_by_source(
        _load_duplicate_orders(spark, data_dir)
    )


def duplicate_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the columns with conflicting values for each duplicate order ID. Also writes `duplicate_totals`."""
    workspace = Workspace(spark, output_dir)
    conflicts = workspace.write(
        "duplicate_conflicts",
        duplicates.find_duplicate_conflicts(_load_duplicate_orders(spark, data_dir)),
    )
    workspace.write("duplicate_totals", duplicates.summarize_conflicts(conflicts))
    return conflicts


def duplicate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the first five duplicate order IDs for inspection."""
    return duplicates.example_copies(_load_duplicate_orders(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of both order tables."""
    tables = Tables(spark, data_dir)
    return profile.null_profile(tables.labelled, tables.unlabelled)


def missing_address_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with the placeholder postal code and compare their return rate with other orders."""
    tables = Tables(spark, data_dir)
    return profile.placeholder_postal_code_impact(tables.labelled, tables.unlabelled)


def leakage_by_nullness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a non-null service event or pickup time leaks the label."""
    tables = Tables(spark, data_dir)
    return profile.rates_by_nullness(tables.labelled, tables.unlabelled)


def leakage_by_service_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate per service event and identify events absent from the unlabelled orders."""
    tables = Tables(spark, data_dir)
    return profile.rates_by_service_event(tables.labelled, tables.unlabelled)


def value_ratio_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly ratio of recorded to expected order value to detect months recorded in the wrong unit."""
    tables = Tables(spark, data_dir)
    return plausibility.value_ratios(
        tables.labelled, tables.unlabelled, tables.products
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose customer or product is missing from its dimension table."""
    tables = Tables(spark, data_dir)
    return plausibility.find_orphan_orders(
        _load_all_orders(tables), tables.customers, tables.products
    )


def worst_history_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 orders per table whose prior return count most exceeds their prior order count."""
    return plausibility.worst_history_violations(
        _load_all_orders(Tables(spark, data_dir))
    )


def note_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent delivery note words for returned and for non-returned orders."""
    orders = Tables(spark, data_dir).labelled
    return notes.top_words(notes.ranked_words(orders), orders)


def note_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent words per outcome side by side, excluding stop words."""
    return notes.content_words(notes.ranked_words(Tables(spark, data_dir).labelled))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a frequency of at least 0.5% in each outcome's notes, using a fixed-size sketch."""
    return notes.frequent_words(Tables(spark, data_dir).labelled)


def sample_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic random sample of 30 delivery notes per outcome for manual review."""
    return notes.note_sample(Tables(spark, data_dir).labelled)


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the payment mode, channel and membership distributions relative to the labelled orders."""
    tables = Tables(spark, data_dir)
    return drift.order_mix_shifts(_load_all_orders(tables), tables.customers)


def discount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution of discounts in both order tables."""
    return drift.discount_distribution(_load_all_orders(Tables(spark, data_dir)))


def discount_band_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each discount band's share relative to the labelled orders."""
    return drift.band_shifts(_load_all_orders(Tables(spark, data_dir)))


def approx_drift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of discounts, order values, prior orders and scores in one scan per table."""
    tables = Tables(spark, data_dir)
    return union_with_label(
        "table_name",
        labelled_orders=sketch_quantiles(
            tables.labelled, SKETCHED_ORDER_COLUMNS, SKETCHED_PERCENTS
        ),
        unlabelled_orders=sketch_quantiles(
            tables.unlabelled, SKETCHED_ORDER_COLUMNS, SKETCHED_PERCENTS
        ),
        past_scores=sketch_quantiles(
            valid_scores(tables.past_scores), ["score"], SKETCHED_PERCENTS
        ),
        current_scores=sketch_quantiles(
            valid_scores(tables.current_scores), ["score"], SKETCHED_PERCENTS
        ),
    )


def _load_all_orders(tables: Tables) -> DataFrame:
    return union_datasets(tables.labelled, tables.unlabelled)


def _load_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.repeated_rows(Tables(spark, data_dir).labelled)
