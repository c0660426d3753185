"""Validation of any table against named data quality rules in a single projection."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    count,
    explode,
    expr,
    lit,
    size,
    when,
)

from boomerang.errors import SchemaError
from boomerang.operators.reports import (
    window_aggregate,
    with_columns_evaluated_once,
    coalesce_report,
    with_empty_groups,
)

FAILED_RULES_COLUMN = "failed_rules"
ANY_RULE = "any"


class Rule(NamedTuple):
    """A row-level constraint, given as a SQL expression or Column, and its error message.

    As with a CHECK constraint, a null result passes, so null values only fail rules that explicitly check for them.
    """

    name: str
    holds: str | Column
    complaint: str = ""


def check_rules(
    df: DataFrame, rules: Sequence[Rule], *later_stages: Sequence[Rule]
) -> DataFrame:
    """Add a `failed_rules` column listing the rules each row fails, in the order given.

    Every row is validated against all `rules`. Each of the `later_stages` applies only to rows that passed
    all earlier stages. No shuffle is needed, so this also works on streaming DataFrames.
    """
    stages = [rules, *later_stages]
    rule_names = [rule.name for stage in stages for rule in stage]
    if len({*rule_names, "", ANY_RULE}) != len(rule_names) + 2:
        raise SchemaError(
            f"Rules need different names, none of them empty or '{ANY_RULE}'."
        )
    stage_failures = [
        array_remove(array(lit(""), *map(_name_if_failed, stage)), "")
        for stage in stages
    ]
    first_failures = coalesce(
        *(when(size(names) > 0, names) for names in stage_failures[:-1]),
        stage_failures[-1],
    )
    return with_columns_evaluated_once(
        df.drop(FAILED_RULES_COLUMN), {FAILED_RULES_COLUMN: first_failures}
    )


def get_valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that pass every rule."""
    return checked_df.filter(size(FAILED_RULES_COLUMN) == 0).drop(FAILED_RULES_COLUMN)


def get_invalid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that fail at least one rule, once each, with their `failed_rules`."""
    return checked_df.filter(size(FAILED_RULES_COLUMN) > 0)


def rule_report(
    checked_df: DataFrame,
    rules: Sequence[Rule],
    subsets: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Count `checked_rows`, `failed_rows` and `sole_rows` (rows failing only one rule) per `rule_name` and for `any`.

    Each entry in `subsets` is a subset of the checked rows and adds a column of that name with its failure counts.
    """
    datasets = {"failed_rows": checked_df, **(subsets or {})}
    union_df = checked_df.select(lit("").alias("rule_name"))
    for name, df in datasets.items():
        rule_names = explode(array_append(FAILED_RULES_COLUMN, ANY_RULE)).alias(
            "rule_name"
        )
        union_df = union_df.unionByName(
            get_invalid_rows(df).select(
                rule_names, size(FAILED_RULES_COLUMN).alias(name)
            ),
            allowMissingColumns=True,
        )
    by_rule = with_empty_groups(
        union_df, rule_name=[*(rule.name for rule in rules), ANY_RULE]
    ).groupBy("rule_name")
    counts = by_rule.agg(
        expr("count_if(rule_name = '') AS checked_rows"),
        expr("count(failed_rows) AS failed_rows"),
        expr("count_if(failed_rows = 1) AS sole_rows"),
        *(count(name).alias(name) for name in subsets or ()),
    )
    return (
        coalesce_report(counts)
        .withColumn("checked_rows", window_aggregate(F.sum("checked_rows")))
        .filter("rule_name != ''")
    )


def _name_if_failed(rule: Rule) -> Column:
    condition = expr(rule.holds) if isinstance(rule.holds, str) else rule.holds
    return when(~condition, rule.name).otherwise("")
