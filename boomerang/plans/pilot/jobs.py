"""Call pilot jobs: hold out some flagged orders as an uncalled control arm, then compare the two arms' outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boomerang.decisions.labels import CALL_ACTION, with_labels
from boomerang.economics import pilot
from boomerang.operators.dedupe import drop_feed_duplicates
from boomerang.plans import steps
from boomerang.session import materialize
from boomerang.settings import SEED
from boomerang.sources import artifacts
from boomerang.sources.tables import Tables
from boomerang.sources.workspace import Workspace

ARMS_TABLE = "pilot_arms"


def assign_call_pilot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uncalled_share: float = pilot.UNCALLED_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Score the unlabelled orders and assign a reproducible random sample of flagged orders to the control arm.

    The control share defaults to 20%. Writes the flagged orders with their arms as `pilot_arms`, and returns all
    scored orders.
    """
    tables = Tables(spark, data_dir)
    scored = with_labels(
        artifacts.load_deployed_model(tables).score(steps.unlabelled_features(tables))
    )
    is_flagged = col("recommended_action") == CALL_ACTION
    arm_columns = is_flagged.alias("flagged"), pilot.assign_pilot_arm(
        is_flagged, uncalled_share, seed
    ).alias("arm")
    assignments = materialize(
        scored.select("order_id", "order_placed_at", "score", "risk_band", *arm_columns)
    )
    Workspace(spark, output_dir).write(
        ARMS_TABLE, assignments.filter("flagged").drop("flagged")
    )
    return assignments


def measure_call_effect(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pilot_dir: str | None = None,
    windows: DataFrame | None = None,
) -> DataFrame:
    """Estimate the share of returns prevented by calls, and their profitability, per trailing four-week window.

    Requires `pilot_arms` in `pilot_dir` (default: the output directory) and reads outcomes from the labelled
    orders. Pass `windows` with `window_start` and `window_end` columns to override the default of one window per day.
    """
    arms = Workspace(spark, pilot_dir or output_dir).read(ARMS_TABLE)
    outcomes = materialize(
        pilot.pilot_log(arms, drop_feed_duplicates(Tables(spark, data_dir).labelled))
    )
    return pilot.estimate_call_effect(
        outcomes, pilot.trailing_windows(outcomes) if windows is None else windows
    )
