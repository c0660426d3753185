"""A randomised pilot to measure the prevention rate of calls, which the policies currently only assume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    date_add,
    date_sub,
    exp,
    expr,
    lit,
    md5,
    nullif,
    sqrt,
    substring,
    when,
)

from boomerang.economics.costs import Costs
from boomerang.operators.joins import lookup
from boomerang.operators.ranges import join_ranges
from boomerang.operators.reports import union_all
from boomerang.session import materialize
from boomerang.settings import SEED

ARMS = CALLED, UNCALLED = "called", "uncalled"
NOT_FLAGGED = "not_flagged"
UNCALLED_SHARE = 0.2
WINDOW_DAYS = 28

# The z-score for a two-sided 95% confidence interval.
CI_Z_SCORE = 1.96


def assign_pilot_arm(
    flagged: Column, uncalled_share: float = UNCALLED_SHARE, seed: int = SEED
) -> Column:
    """Assign an arm by hashing the order ID and seed, so reruns and new models never reassign a flagged order.

    Uses MD5 so that other systems can reproduce the assignment.
    """
    digest = md5(concat(lit(f"{seed}:"), col("order_id")))
    hash_fraction = conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32
    return (
        when(~flagged, NOT_FLAGGED)
        .when(hash_fraction < uncalled_share, UNCALLED)
        .otherwise(CALLED)
    )


def pilot_log(assignments: DataFrame, labelled: DataFrame) -> DataFrame:
    """Inner join pilot orders to their `returned` outcome. An order counts as returned if any of its rows is."""
    outcomes = labelled.groupBy("order_id").agg(F.max("returned").alias("returned"))
    return lookup(assignments, outcomes, "order_id", "inner")


def trailing_windows(log: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return a trailing window of `days` days ending on each distinct order date."""
    end_dates = (
        log.selectExpr("date(order_placed_at) AS window_end").dropna().distinct()
    )
    return end_dates.select(
        date_sub("window_end", days - 1).alias("window_start"), "window_end"
    )


def estimate_call_effect(
    log: DataFrame, windows: DataFrame, costs: Costs = Costs()
) -> DataFrame:
    """Read out a log of `order_placed_at`, `arm` and `returned` over each different row of `windows`.

    A window takes in the dates from `window_start` through `window_end`. Windows may overlap, and a null bound is
    open. Each gets the orders and returns of both arms, the `prevention_rate` with the log-normal 95% interval of a
    risk ratio, and the `break_even_rate` at which calls would just pay. Those are null unless both arms have a
    return. The `verdict` is pays or loses if the whole interval lies on that side, and otherwise unclear.
    """
    filters = {}
    for arm in ARMS:
        filters |= {
            f"{arm}_count": f"arm = '{arm}'",
            f"{arm}_returns": f"arm = '{arm}' AND returned = 1",
        }
    by_day = log.groupBy(expr("date(order_placed_at) AS _day"))
    daily_counts = materialize(
        by_day.agg(
            *(expr(f"count_if({cond}) AS {name}") for name, cond in filters.items())
        )
    )
    unique_windows = materialize(
        windows.distinct().withColumn("_until", date_add("window_end", 1))
    )
    windowed = union_all(
        [
            unique_windows,
            join_ranges(daily_counts, unique_windows, "_day", "window_start", "_until"),
        ]
    )
    totals = windowed.groupBy(windows.columns).agg(
        *(expr(f"nvl(sum({name}), 0) AS {name}") for name in filters)
    )

    called, called_returns, uncalled, uncalled_returns = (
        nullif(col(name), lit(0)) for name in filters
    )
    risk_ratio = (called_returns / called) / (uncalled_returns / uncalled)
    log_half_width = CI_Z_SCORE * sqrt(
        (1 / called_returns - 1 / called) + (1 / uncalled_returns - 1 / uncalled)
    )
    break_even = costs.call_cost * uncalled / (costs.return_cost * uncalled_returns)
    rates = {
        "prevention_rate": 1 - risk_ratio,
        "ci_low": 1 - risk_ratio * exp(log_half_width),
        "ci_high": 1 - risk_ratio * exp(-log_half_width),
        "break_even_rate": when(risk_ratio.isNotNull(), break_even),
    }
    verdict = "CASE WHEN ci_low > break_even_rate THEN 'pays' WHEN ci_high < break_even_rate THEN 'loses' END"
    return totals.withColumns(rates).withColumn(
        "verdict", coalesce(expr(verdict), lit("unclear"))
    )
