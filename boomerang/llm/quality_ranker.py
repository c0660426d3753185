"""A quality classifier trained on pairwise preferences with the Bradley-Terry model.

A text's utility is linear in its features, and the log-odds that it is preferred to another text equal the
difference of their utilities. The fraction of the corpus with the lowest utility is rejected.
"""

import string
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zip_with,
)

from boomerang.llm import arrays
from boomerang.llm.frames import split_by_bloom_filter, stage, text_udf
from boomerang.llm.text_stats import SYMBOLS, count_duplicate_lines, repeated_words
from boomerang.operators.joins import lookup

# Each byte class yields one feature: the fraction of the text's bytes in that class.
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    SYMBOLS,
    b".,;:",
    b"!?",
    b"()[]{}=_/\\\"'",
    b"\n",
)
N_FEATURES = len(BYTE_CLASSES) + 9

# Bin width of the utility histogram. Values beyond +/-MAX_UTILITY are clipped into the outermost bins.
UTILITY_BIN_WIDTH = 1 / 256
MAX_UTILITY = 128
GROUP_SIZE = 64


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one fitted weight per feature."""

    weights: tuple[float, ...]

    def utility(self) -> Column:
        """Return the utility: the weighted sum of the `features` column."""
        return sum(
            col("features")[index] * weight for index, weight in enumerate(self.weights)
        )


def with_features(docs: DataFrame) -> DataFrame:
    """Add `features` computed solely from each row's full text. Null text is treated as empty."""
    return docs.withColumn("features", text_udf(_features, "array<double>")("text"))


def pairs_from_labels(labelled: DataFrame, rounds: int = 8) -> DataFrame:
    """Convert `features` with a `label` of 1 or 0 into preference pairs of `better` and `worse` features.

    Each round hash-partitions the distinct examples into small groups and pairs adjacent rows with different
    labels, so the number of pairs grows linearly with the examples rather than quadratically.
    """
    examples = stage(
        labelled.filter("label IN (0, 1)").select("features", "label").distinct()
    )
    n_groups = examples.count() // GROUP_SIZE + 1
    replicated = examples.select(
        "*", explode(sequence(lit(1), lit(rounds))).alias("round")
    )
    row_hash = xxhash64("round", "features", "label")
    window = Window.partitionBy("round", pmod(row_hash, n_groups)).orderBy(row_hash)
    adjacent_pairs = replicated.withColumn(
        "other", lag(struct("features", "label")).over(window)
    )
    return adjacent_pairs.filter("label != other.label").selectExpr(
        "if(label = 1, features, other.features) AS better",
        "if(label = 1, other.features, features) AS worse",
    )


def fit_ranker(
    pairs: DataFrame, max_pairs: int = 100_000, penalty: float = 1.0
) -> Ranker:
    """Minimise the logistic loss of `better` minus `worse`, with an L2 `penalty`, using Newton's method.

    Trains on at most `max_pairs` pairs, sampled by hash. If there are no pairs, all weights are 0.
    """
    diffs_df = stage(
        pairs.select(
            zip_with("better", "worse", lambda left, right: left - right).alias("gap")
        )
    )
    # Downsample before the limit so that each task does not send `max_pairs` rows of its own.
    sample_key = pmod(xxhash64("gap"), 1 << 40) / (1 << 40)
    sample = (
        diffs_df.filter(sample_key < 2 * max_pairs / max(diffs_df.count(), 1))
        .orderBy(sample_key)
        .limit(max_pairs)
    )
    diffs = (
        sample.toArrow()["gap"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    scales = np.sqrt((diffs**2).sum(axis=0) / max(len(diffs), 1)) + 1e-3
    diffs = diffs / scales

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, -diffs @ weights).sum() + penalty * weights @ weights / 2

    weights = np.zeros(N_FEATURES)
    for _ in range(100):
        error_probs = np.exp(-np.logaddexp(0, diffs @ weights))
        hessian = (
            diffs.T * (error_probs * (1 - error_probs))
        ) @ diffs + penalty * np.eye(N_FEATURES)
        step = np.linalg.solve(hessian, diffs.T @ error_probs - penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return Ranker(tuple((weights / scales).tolist()))


def compute_quantile_cutoff(
    corpus: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> float:
    """Return the utility cutoff that rejects the bottom `reject_share` of the corpus. Ties at the cutoff are all kept.

    If `reject_share` is None, use the cutoff that misclassifies the fewest rows with a `label`, taking the middle
    one if several tie. If there are no labels either, nothing is rejected.
    """
    label = col("label") if reject_share is None else lit(None)
    clipped_utility = least(
        greatest(ranker.utility(), lit(-MAX_UTILITY)), lit(MAX_UTILITY)
    )
    by_bin = corpus.groupBy(floor(clipped_utility / UTILITY_BIN_WIDTH).alias("step"))
    histogram = (
        by_bin.agg(count("*"), count_if(label == 1), count_if(label == 0))
        .toArrow()
        .sort_by("step")
    )
    bins, counts, positives, negatives = (
        column.to_numpy() for column in histogram.columns
    )
    if not len(bins):
        return 0.0
    cutoffs = (
        np.concatenate([bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2])
        * UTILITY_BIN_WIDTH
    )
    if reject_share is not None:
        return float(
            cutoffs[
                np.searchsorted(
                    arrays.lengths_to_offsets(counts),
                    reject_share * counts.sum(),
                    "right",
                )
                - 1
            ]
        )
    n_errors = (
        arrays.lengths_to_offsets(positives)
        + negatives.sum()
        - arrays.lengths_to_offsets(negatives)
    )
    best = cutoffs[n_errors == n_errors.min()]
    return float(
        best[np.abs(best - (best[0] + best[-1]) / 2).argmin()]
        if negatives.any()
        else cutoffs[0]
    )


def score_quality(
    features_df: DataFrame, ranker: Ranker, cutoff: float, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, a sigmoid of the utility equal to `threshold` at `cutoff`, and `predicted` (1 at or above it)."""
    score = 1 / (1 + exp(cutoff - ranker.utility() - log(threshold / (1 - threshold))))
    return features_df.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    reject_share: float | None = None,
    max_pairs: int = 100_000,
) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality`) and return each row's `doc_id`, `score` and `predicted`.

    Texts are read once and not shuffled. Training uses at most `max_pairs` pairs; the quantile covers all rows.

    Null and empty texts get the same score, and long texts are not truncated. Null, conflicting and unmatched labels
    are ignored. If either class is missing, all texts get the same score. Duplicate rows and duplicate or null ids
    are scored independently. Other columns are ignored, and empty input returns an empty result.
    """
    features_df = stage(with_features(docs.select("doc_id", "text")).drop("text"))
    corpus = lookup(features_df, _get_unanimous_labels(labels), "doc_id")
    ranker = fit_ranker(pairs_from_labels(corpus), max_pairs)
    return score_quality(
        features_df,
        ranker,
        compute_quantile_cutoff(corpus, ranker, reject_share),
        threshold,
    ).drop("features")


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_pairs: int = 100_000
) -> tuple[Ranker, float]:
    """Return the ranker used by `classify_quality` and the cutoff that best fits the labels, for scoring new texts."""
    unanimous_labels = _get_unanimous_labels(labels)
    texts, _ = split_by_bloom_filter(
        docs.select(col("doc_id").cast("long"), "text"), unanimous_labels, ["doc_id"]
    )
    examples = stage(
        lookup(
            stage(with_features(texts).drop("text")),
            unanimous_labels,
            "doc_id",
            "inner",
        )
    )
    ranker = fit_ranker(pairs_from_labels(examples), max_pairs)
    return ranker, compute_quantile_cutoff(examples, ranker)


def _get_unanimous_labels(labels: DataFrame) -> DataFrame:
    by_document = labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    return stage(
        by_document.agg(
            expr("if(min(quality) = max(quality), min(quality), NULL) AS label")
        )
    )


def _features(texts: pa.Array) -> pa.Array:
    """Compute square-root-scaled ratios, which spread out the small values typical of prose, and two log sizes."""
    histograms = arrays.byte_histograms(*arrays.flat_bytes(texts))
    words = arrays.split_words(texts)
    offsets = arrays.list_offsets(words)
    lengths = pc.utf8_length(words.flatten()).to_numpy()
    word_ids = arrays.class_numbers(words.flatten())
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    n_words = np.maximum(np.diff(offsets), 1)
    ratios = [
        *(
            histograms[:, list(byte_class)].sum(axis=1) / n_bytes
            for byte_class in BYTE_CLASSES
        ),
        *(repeated_words(word_ids, offsets, width) / n_words for width in (1, 2, 8)),
        arrays.count_per_row(lengths <= 3, offsets) / n_words,
        arrays.count_per_row(lengths >= 20, offsets) / n_words,
        count_duplicate_lines(texts) / n_words,
        1 / n_words,
    ]
    sizes = [n_words, arrays.sum_per_row(lengths, offsets) / n_words]
    features = np.column_stack([*np.sqrt(ratios), *np.log1p(sizes)])
    return arrays.as_lists(features.ravel(), N_FEATURES * np.arange(len(texts) + 1))
