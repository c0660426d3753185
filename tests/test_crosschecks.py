"""Compare every job that can be expressed in SQL against its crosscheck query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from boomerang.cli import find_jobs
from boomerang.plans import crosscheck
from tests.support import assert_same_rows, run_crosscheck

JOBS = find_jobs()

# Jobs with free-text columns, mapped to the queries that cover all their other columns.
PARTIAL_CROSSCHECKS = {
    "reason_evidence": "evidence_figures",
    "explain_orders": "listed_reason_groups",
    "validate_requests": "request_errors",
}
CROSSCHECK_NAMES = {
    name: name for name in JOBS if crosscheck.has_statement(name)
} | PARTIAL_CROSSCHECKS
CROSSCHECK_NAMES["audit_explanations_from_history"] = CROSSCHECK_NAMES.pop(
    "audit_explanations"
)

# Physical operators that process every pair of rows or call Python per row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(spark, job: str, data_dir: str) -> None:
    result = JOBS[job](spark, data_dir)
    expected = run_crosscheck(CROSSCHECK_NAMES[job], data_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_same_rows(
        result.select(expected.column_names) if job in PARTIAL_CROSSCHECKS else result,
        expected,
    )


@pytest.fixture(scope="class")
def running_checks(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the class's selected checks concurrently, since jobs on small tables spend most of their time waiting."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    )
    cases = [(params["job"], params["tables"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (job, tables): pool.submit(
                check, spark, job, request.getfixturevalue(tables)
            )
            for job, tables in cases
        }
        pool.shutdown(cancel_futures=True)


class TestEveryStatedJob:
    @pytest.mark.parametrize("job", CROSSCHECK_NAMES)
    @pytest.mark.parametrize("tables", ["rough_dir", "empty_dir"])
    def test_job_matches_sql(self, running_checks, job, tables):
        running_checks[job, tables].result()


@pytest.mark.parametrize(
    "job",
    [
        "sample_notes",
        "approx_frequent_words",
        "approx_ranking_metrics",
        "bootstrap_metrics",
        "backtest_logistic",
        "permutation_importance_deployed",
        "decide_request_stream_from_history",
        "backtest_production_policy",
    ],
)
def test_job_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        "orphan_orders",
        "duplicate_conflicts",
        "merge_order_exports",
        "build_reason_stats",
        "request_batch_parity",
        "counter_consistency",
        "counter_inversions",
        "history_correlations",
        "value_ratio_by_month",
        "score_metrics",
        "lift_table",
        "calibration_table",
        "enforce_order_rules",
        "rebuild_customer_history",
        "forecast_current_quality",
        "forecast_current_lift",
    ],
)
def test_job_matches_sql_with_shuffle_joins_and_many_partitions(
    spark, as_if_large, rough_dir, job
):
    check(spark, job, rough_dir)
