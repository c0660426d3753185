"""Map return probabilities to display scores, risk bands and recommended actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    rint,
    when,
)

from boomerang.functions.numbers import round_half_even
from boomerang.operators.reports import with_empty_groups
from boomerang.settings import CALL_THRESHOLD

# The exclusive upper probability bound of each band.
RISK_BANDS = {"Low": 0.08, "Medium": 0.12, "High": 0.25, "Very high": float("inf")}

# Holding an order loses money at every sensible threshold, so it is never recommended.
CALL_ACTION = "Call customer to confirm before dispatch"
DISPATCH_ACTION = "Dispatch as normal"

# Few historical orders scored this high, so showing an exact value would suggest false precision.
DISPLAY_CEILING = 0.60

LABEL_COLUMNS = ("score", "display_score", "risk_band", "recommended_action")


def risk_band(score: Column) -> Column:
    """Return the risk band for an unrounded probability."""
    return coalesce(
        *(when(score < upper_bound, band) for band, upper_bound in RISK_BANDS.items())
    )


def with_labels(scored: DataFrame, threshold: float = CALL_THRESHOLD) -> DataFrame:
    """Add display text, risk band and action from the unrounded `score`, then round it to six decimal places."""
    score = col("score")
    percent = concat(rint(100 * score).try_cast("int").cast("string"), lit("%"))
    return scored.withColumns(
        {
            "score": round_half_even(score, 6),
            "display_score": when(
                score >= DISPLAY_CEILING, f"{DISPLAY_CEILING:.0%} or more"
            ).otherwise(percent),
            "risk_band": risk_band(score),
            "recommended_action": when(score >= threshold, CALL_ACTION).when(
                score < threshold, DISPATCH_ACTION
            ),
        }
    )


def risk_band_transitions(scored: DataFrame) -> DataFrame:
    """Compute order counts and score shifts for every band transition from `deployed_score` to `new_score`."""
    banded = scored.withColumns(
        {
            f"{model}_band": risk_band(col(f"{model}_score"))
            for model in ("deployed", "new")
        }
    )
    called_bands = [
        band for band, upper_bound in RISK_BANDS.items() if upper_bound > CALL_THRESHOLD
    ]
    was_called = col("deployed_band").isin(called_bands)
    is_called = col("new_band").isin(called_bands)
    action_change = (
        when(was_called == is_called, "none")
        .when(is_called, "call_added")
        .otherwise("call_dropped")
    )
    all_band_pairs = with_empty_groups(
        banded, deployed_band=RISK_BANDS, new_band=RISK_BANDS
    )
    return all_band_pairs.groupBy(
        "deployed_band", "new_band", action_change.alias("action_change")
    ).agg(
        count("new_score").alias("order_count"),
        avg("deployed_score").alias("mean_deployed_score"),
        avg("new_score").alias("mean_new_score"),
        expr("max(abs(new_score - deployed_score)) AS max_abs_shift"),
    )
