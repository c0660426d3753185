"""Scaling statistics and category vocabularies, learned from training rows only."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from boomerang.errors import ModelError
from boomerang.functions.numbers import sql_double
from boomerang.operators.joins import LookupMap, lookup, translate
from boomerang.operators.ordered import running_totals
from boomerang.operators.reports import explode_rows, union_all
from boomerang.session import run_concurrently

# Limit the number of weights, since the model is sent to every executor.
MAX_TERMS = 200_000

UNSEEN_INDEX = -1

# Each feature's moments take seven fields, and Spark skips whole-stage codegen for aggregations with more than 100.
FEATURES_PER_AGGREGATION = 12


class Scale(NamedTuple):
    """Standardisation parameters for a numeric feature."""

    center: float
    spread: float

    def sql(self, feature: str) -> str:
        """Return a SQL expression that standardises the feature."""
        return f"(({feature} - {sql_double(self.center)}) / {sql_double(self.spread)})"


@dataclass(frozen=True)
class Encoder:
    """Feature scales and vocabularies fitted on `row_count` training rows.

    `vocabularies` holds the row count per value of each categorical feature, in code point order.
    """

    row_count: int
    scales: Mapping[str, Scale]
    vocabularies: Mapping[str, Mapping[str, int]]

    def encode(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return standardised numeric features as `z_FEATURE` and category indices as `idx_FEATURE` (-1 if unseen)."""
        return index_categories(rows, self.vocabularies).selectExpr(
            *keep,
            *(
                f"{scale.sql(feature)} AS z_{feature}"
                for feature, scale in self.scales.items()
            ),
            *(f"idx_{feature}" for feature in self.vocabularies),
        )


def build_encoder_table(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build the `Encoder` statistics as a table with no size limit: one row per numeric feature and per category.

    Scales are null if there are no training rows.
    """
    numeric, text = split_by_type(rows, features)
    moments_df = rows.selectExpr(
        "count(*) AS row_count",
        *(
            f"if(min({n}) = max({n}), array(min({n}), 1D), array(avg({n}), stddev_pop({n}))) AS {n}"
            for n in numeric
        ),
    )
    scales = (
        {"feature": name, "center": col(name)[0], "spread": col(name)[1]}
        for name in numeric
    )
    by_category = rows.unpivot([], text, "feature", "category").groupBy(
        "feature", "category"
    )
    counts_df = by_category.agg(
        count("*").alias("row_count"), lit(1).alias("categories")
    )
    indexed_df = running_totals(counts_df, ["feature"], ["category"], ["categories"])
    return union_all(
        [explode_rows(moments_df, scales, keep=["row_count"]), indexed_df]
    ).selectExpr(
        "concat_ws('=', feature, category) AS term",
        "feature",
        "category",
        "int(running_categories - 1) AS category_index",
        "center",
        "spread",
        "row_count",
    )


def encode_with_table(
    rows: DataFrame,
    encoder_df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode rows as `Encoder.encode` does, by joining to a stored table from `build_encoder_table`.

    Also adds `indicators`, a one-hot string with one character per known category.
    """
    numeric, text = split_by_type(rows, features)
    summaries = (
        encoder_df.groupBy("feature")
        .agg(F.max("center"), F.max("spread"), count("category"))
        .collect()
    )
    scales = {
        feature: Scale(center or 0.0, spread or 1.0)
        for feature, center, spread, _ in summaries
    }
    vocab_sizes = Counter({feature: size for feature, *_, size in summaries})
    indexed_df = rows
    for name in text:
        categories_df = encoder_df.filter(col("feature") == name)
        lookup_df = categories_df.selectExpr(
            f"category AS {name}", f"category_index AS idx_{name}"
        )
        indexed_df = lookup(indexed_df, lookup_df, name, keys_from=rows)
    one_hot_exprs = (
        f"rpad(nvl(repeat('0', idx_{name}) || '1', ''), {vocab_sizes[name]}, '0')"
        for name in text
    )
    return indexed_df.selectExpr(
        *keep,
        *(f"{scales[name].sql(name)} AS z_{name}" for name in numeric),
        *(f"nvl(idx_{name}, {UNSEEN_INDEX}) AS idx_{name}" for name in text),
        f"concat({', '.join(one_hot_exprs)}) AS indicators",
    )


def fit_encoder(rows: DataFrame, features: Sequence[str]) -> Encoder:
    """Fit means, population standard deviations (1 for constant features) and vocabularies."""
    return fit_nested_encoders(rows.withColumn("window", lit(0)), features, 1)[0]


def fit_nested_encoders(
    rows: DataFrame, features: Sequence[str], window_count: int
) -> list[Encoder]:
    """Fit one encoder per expanding training window, scanning each column only once.

    The `window` column is the index of the first window containing the row. All later windows contain it too.
    """
    numeric, text = split_by_type(rows, features)
    group_starts = range(0, max(len(numeric), 1), FEATURES_PER_AGGREGATION)
    groups = [
        numeric[start : start + FEATURES_PER_AGGREGATION] for start in group_starts
    ]
    jobs = [
        *(partial(_collect_moments, rows, group) for group in groups),
        partial(_collect_category_counts, rows, text, window_count),
    ]
    *moments, category_counts = run_concurrently(rows.sparkSession, jobs)
    encoders = []
    for window in range(window_count):
        window_stats = [
            [row for row in group_moments if row.window <= window]
            for group_moments in moments
        ]
        vocabularies = {feature: Counter() for feature in text}
        for feature, category, first_window, row_count in category_counts:
            if first_window <= window:
                vocabularies[feature][category] += row_count
        scales = {
            feature: _pooled_scale(stats, feature)
            for group, stats in zip(groups, window_stats)
            for feature in group
        }
        encoders.append(
            Encoder(sum(row.row_count for row in window_stats[0]), scales, vocabularies)
        )
    return encoders


def index_categories(
    rows: DataFrame, vocabularies: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add `idx_FEATURE`, the vocabulary index of each categorical feature's value."""
    index_lookups = {
        f"idx_{feature}": LookupMap(
            col(feature),
            {value: i for i, value in enumerate(values)},
            "int",
            UNSEEN_INDEX,
        )
        for feature, values in vocabularies.items()
    }
    return translate(rows, index_lookups)


def split_by_type(
    rows: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split the features into numeric and categorical (string) features."""
    types = dict(rows.dtypes)
    text = [feature for feature in features if types[feature] == "string"]
    return [feature for feature in features if feature not in text], text


def collect_model_terms(df: DataFrame, n_models: int = 1) -> list[Row]:
    """Collect a DataFrame with one row per model term. Raise `ModelError` above `MAX_TERMS * n_models` rows."""
    limit = MAX_TERMS * n_models
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ModelError(
            f"More than {MAX_TERMS:,} model terms: a text feature seems to hold identifiers."
        )
    return rows


def _collect_moments(rows: DataFrame, numeric: Sequence[str]) -> list[Row]:
    """Collect the row count and each feature's mean, variance, minimum and maximum per `window`."""
    moments = (
        f"array(avg({name}), var_pop({name}), min({name}), max({name})) AS {name}"
        for name in numeric
    )
    return sorted(
        rows.groupBy("window")
        .agg(count("*").alias("row_count"), *map(expr, moments))
        .collect()
    )


def _collect_category_counts(
    rows: DataFrame, text: Sequence[str], window_count: int
) -> list[Row]:
    """Collect row counts, grouped and sorted by feature, category and `window`."""
    if not text:
        return []
    unpivoted_df = rows.unpivot("window", list(text), "feature", "category")
    return sorted(
        collect_model_terms(
            unpivoted_df.groupBy("feature", "category", "window").count(), window_count
        )
    )


def _pooled_scale(stats: Sequence[Row], feature: str) -> Scale:
    if not stats:
        return Scale(0.0, 1.0)
    means, variances, minimums, maximums = np.array(
        [row[feature] for row in stats], dtype=float
    ).T
    if maximums.max() == minimums.min():
        return Scale(float(minimums[0]), 1.0)
    row_counts = [row.row_count for row in stats]
    center = float(np.average(means, weights=row_counts))
    return Scale(
        center,
        math.sqrt(np.average(variances + (means - center) ** 2, weights=row_counts)),
    )
