"""Bootstrap confidence intervals whose cost scales with the number of distinct values rather than orders.

The Poisson bootstrap gives each order a Poisson(1) weight per resample, so n identical orders have a
combined Poisson(n) weight. Orders are therefore pre-aggregated into counts per distinct value. The counts
are split into blocks by exact rank, and each block samples its weights for all resamples from its
own seed, which makes the result independent of row order and partitioning.

The functions that run on executors are closures, so executors need NumPy but not this package.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    lit,
    percentile,
    stddev_pop,
    try_divide,
)

from boomerang.evaluation.metrics import LOG_LOSS_EPSILON, score_counts
from boomerang.functions.numbers import deterministic_sum
from boomerang.operators.ordered import running_totals
from boomerang.operators.reports import coalesce_report
from boomerang.session import get_parallelism
from boomerang.settings import SEED

RESAMPLES = 1000

# A block's weight matrix (values x resamples) should fit in the CPU cache.
VALUES_PER_BLOCK = 512

# The original sample is processed as an extra resample and provides the point estimate.
ORIGINAL_SAMPLE_ID = 0


def metric_intervals(
    scored: DataFrame,
    resamples: int = RESAMPLES,
    seed: int = SEED,
    weight: str | None = None,
) -> DataFrame:
    """Compute 95% confidence intervals for ROC-AUC, average precision, Brier score and log loss per `model`.

    Resamples missing either class are skipped. `weight` is treated as a frequency weight, so larger
    weights give narrower intervals.
    """
    epsilon = LOG_LOSS_EPSILON

    def sample_weights(
        block_id: int, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's scores in descending order, and positive and negative class weights per score and resample."""
        block = block.sort_by([("score", "descending")])
        positives = block["return_count"].to_numpy()
        rng = np.random.default_rng([seed, block_id])
        weights = np.zeros((2, len(block), resamples + 1))
        for class_weights, counts in zip(
            weights, (positives, block["order_count"].to_numpy() - positives)
        ):
            is_nonzero = counts > 0
            class_weights[:, 0] = counts
            class_weights[is_nonzero, 1:] = rng.poisson(
                counts[is_nonzero, None], (is_nonzero.sum(), resamples)
            )
        return block["score"].to_numpy(), *weights

    def build_resample_table(key: tuple, **sums: np.ndarray) -> pa.Table:
        model, block_id = (pa.repeat(part, resamples + 1) for part in key)
        return pa.table(
            {
                "model": model,
                "block": block_id,
                "resample": np.arange(resamples + 1),
                **sums,
            }
        )

    def compute_class_counts(key: tuple, block: pa.Table) -> pa.Table:
        _, positives, negatives = sample_weights(key[1].as_py(), block)
        return build_resample_table(
            key, returned=positives.sum(axis=0), kept=negatives.sum(axis=0)
        )

    def compute_partial_sums(
        key: tuple, block: pa.Table, offsets: pa.Table
    ) -> pa.Table:
        score, positives, negatives = sample_weights(key[1].as_py(), block)
        offsets = offsets.sort_by("resample")
        running_positives = positives.cumsum(axis=0) + offsets["returned"].to_numpy()
        running_orders = (
            running_positives + negatives.cumsum(axis=0) + offsets["kept"].to_numpy()
        )
        return build_resample_table(
            key,
            returned=positives.sum(axis=0),
            kept=negatives.sum(axis=0),
            pairs_won=np.einsum(
                "sr,sr->r", negatives, running_positives - positives / 2
            ),
            precision=np.einsum(
                "sr,sr->r",
                positives,
                running_positives / np.where(running_orders > 0, running_orders, 1),
            ),
            squared_error=(1 - score) ** 2 @ positives + score**2 @ negatives,
            log_likelihood=np.log(score.clip(epsilon, 1 - epsilon)) @ positives
            + np.log((1 - score).clip(epsilon, 1 - epsilon)) @ negatives,
        )

    blocks = _assign_blocks(score_counts(scored, ["model"], weight), ["model"], "score")
    count_schema = (
        "model string, block long, resample long, returned double, kept double"
    )
    preceding_blocks = (
        Window.partitionBy("model", "resample")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = _group_by_block(blocks, ["model"]).applyInArrow(
        compute_class_counts, count_schema
    )
    offsets = offsets.withColumns(
        {name: F.sum(name).over(preceding_blocks) for name in ("returned", "kept")}
    ).fillna(0)
    sum_schema = f"{count_schema}, pairs_won double, precision double, squared_error double, log_likelihood double"
    partial_sums = (
        _group_by_block(blocks, ["model"])
        .cogroup(_group_by_block(offsets, ["model"]))
        .applyInArrow(compute_partial_sums, sum_schema)
    )

    estimates = (
        _aggregate_blocks(partial_sums, ["model", "resample"])
        .selectExpr(
            "model",
            "resample",
            "returned > 0 AND kept > 0 AS is_usable",
            "try_divide(pairs_won, returned * kept) AS roc_auc",
            "if(kept > 0, try_divide(precision, returned), NULL) AS average_precision",
            "try_divide(squared_error, returned + kept) AS brier",
            "try_divide(-log_likelihood, returned + kept) AS log_loss",
        )
        .unpivot(["model", "resample", "is_usable"], None, "metric", "estimate")
    )
    resample_estimate = expr(
        f"if(resample != {ORIGINAL_SAMPLE_ID} AND is_usable, estimate, NULL)"
    )
    return estimates.groupBy("model", "metric").agg(
        expr(
            f"max(estimate) FILTER (WHERE resample = {ORIGINAL_SAMPLE_ID}) AS point_estimate"
        ),
        count(resample_estimate).cast("int").alias("resamples_used"),
        avg(resample_estimate).alias("boot_mean"),
        *_confidence_interval(resample_estimate),
    )


def bootstrap_mean_interval(
    df: DataFrame, value: Column, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return one row with the bootstrap mean, standard error and 95% confidence interval for the mean of `value`."""

    def compute_partial_sums(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by("value")
        rng = np.random.default_rng([seed, key[0].as_py()])
        weights = rng.poisson(block["count"].to_numpy(), (resamples, len(block)))
        totals = weights @ block["value"].to_numpy()
        return pa.table(
            {
                "resample": np.arange(resamples),
                "total": totals,
                "size": weights.sum(axis=1),
            }
        )

    blocks = _assign_blocks(
        df.groupBy(value.cast("double").alias("value")).count(), [], "value"
    )
    partial_sums = _group_by_block(blocks, []).applyInArrow(
        compute_partial_sums, "resample long, total double, size long"
    )
    mean = try_divide("total", "size")
    return _aggregate_blocks(partial_sums, ["resample"]).agg(
        lit(resamples).alias("resamples"),
        avg(mean).alias("boot_mean"),
        stddev_pop(mean).alias("std_error"),
        *_confidence_interval(mean),
    )


def _assign_blocks(counts: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Assign each group's distinct values to fixed-size blocks in descending order."""
    ranked = running_totals(
        counts.withColumn("values", lit(1)),
        by,
        [value_col],
        ["values"],
        descending=True,
    )
    return ranked.select(
        *counts.columns, expr(f"(running_values - 1) div {VALUES_PER_BLOCK} AS block")
    )


def _group_by_block(df: DataFrame, by: Sequence[str]) -> GroupedData:
    # Blocks are small but CPU-intensive, so repartition explicitly to stop Spark from coalescing their partitions.
    return df.repartition(get_parallelism(df.sparkSession), *by, "block").groupBy(
        *by, "block"
    )


def _aggregate_blocks(partial_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate partial sums to one row per resample, in a fixed order so that results are bitwise reproducible."""
    totals = (
        deterministic_sum(name).alias(name)
        for name in partial_sums.drop("block", *keys).columns
    )
    return coalesce_report(
        partial_sums.groupBy(*keys).agg(*totals)
    ).sortWithinPartitions(*keys)


def _confidence_interval(estimate: Column) -> list[Column]:
    return [
        percentile(estimate, 0.025).alias("ci_low"),
        percentile(estimate, 0.975).alias("ci_high"),
    ]
