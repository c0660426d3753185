"""Logistic model training: minimises summed log loss plus half the squared weights, with an unpenalised intercept."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when

from boomerang.errors import ModelError
from boomerang.functions.times import Period
from boomerang.models import newton
from boomerang.models.design import build_design_blocks
from boomerang.models.encoding import Encoder, fit_nested_encoders
from boomerang.models.logistic import LogisticModel
from boomerang.operators.features import check_no_leakage
from boomerang.session import cached

LABEL = "returned"

# A term is (feature, None) for a numeric feature, or (feature, category) for a categorical one.
Term = tuple[str, str | None]


@dataclass(frozen=True)
class ModelSpec:
    """A model's features and the exclusive end date of its training period."""

    features: tuple[str, ...]
    train_end: date = date.max


def fit_logistic(
    rows: DataFrame, features: Sequence[str], train_end: date = date.max
) -> LogisticModel:
    """Fit one model on feature rows with no missing values."""
    spec = ModelSpec(tuple(features), train_end)
    return require_model(fit_logistic_models(rows, [spec]), spec)


def require_model(
    models: dict[ModelSpec, LogisticModel], spec: ModelSpec
) -> LogisticModel:
    """Return the model for `spec`, or raise `ModelError` if it could not be fitted."""
    if spec not in models:
        raise ModelError(
            "Cannot train: the training rows must hold both returned and kept orders."
        )
    return models[spec]


def fit_logistic_models(
    rows: DataFrame, specs: Iterable[ModelSpec]
) -> dict[ModelSpec, LogisticModel]:
    """Fit one model per spec, each with its own scaling and categories, in shared passes over the rows.

    Specs whose training rows do not contain both classes are omitted from the result.
    """
    specs = list(dict.fromkeys(specs))
    features = list(
        dict.fromkeys(feature for spec in specs for feature in spec.features)
    )
    check_no_leakage(features)
    cutoffs = sorted({spec.train_end for spec in specs})
    first_window = coalesce(
        *(
            when(Period(None, end).contains(), window)
            for window, end in enumerate(cutoffs)
        )
    )
    rows = rows.select(first_window.alias("window"), LABEL, *features).dropna(
        subset="window"
    )

    # Treat the label as a numeric feature here: its mean is the window's return rate.
    encoders = fit_nested_encoders(rows, [LABEL, *features], len(cutoffs))
    windows = {spec: cutoffs.index(spec.train_end) for spec in specs}
    windows = {
        spec: window
        for spec, window in windows.items()
        if 0 < encoders[window].scales[LABEL].center < 1
    }
    return _fit_on_shared_design(rows, features, encoders, windows)


def _fit_on_shared_design(
    rows: DataFrame,
    features: Sequence[str],
    encoders: Sequence[Encoder],
    windows: dict[ModelSpec, int],
) -> dict[ModelSpec, LogisticModel]:
    """Fit all models on one design matrix, built with the largest window's encoder.

    Per-model scaling is an affine transform: it rescales each weight's penalty, and the intercept absorbs
    the difference in centring. The result therefore matches a separate fit, with no leakage from later rows.
    """
    shared_encoder = encoders[-1]
    term_index = {
        term: index
        for index, term in enumerate(_list_terms(shared_encoder, features), start=1)
    }

    def compute_rescaling(
        encoder: Encoder, terms: Sequence[Term]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-term factors and offsets such that shared column = factor * model column + offset."""
        factors = np.ones(len(terms))
        offsets = np.zeros(len(terms))
        for i, (feature, category) in enumerate(terms):
            if category is None:
                scale = encoder.scales[feature]
                shared = shared_encoder.scales[feature]
                factors[i], offsets[i] = (
                    scale.spread / shared.spread,
                    (scale.center - shared.center) / shared.spread,
                )
        return factors, offsets

    def init_state(spec: ModelSpec) -> newton.FitState:
        encoder = encoders[windows[spec]]
        terms = _list_terms(encoder, spec.features)
        factors, _ = compute_rescaling(encoder, terms)
        return_rate = encoder.scales[LABEL].center
        return newton.FitState(
            window=windows[spec],
            columns=np.array([0, *(term_index[term] for term in terms)]),
            penalties=np.append(0.0, factors**2),
            weights=np.append(
                math.log(return_rate / (1 - return_rate)), np.zeros(len(terms))
            ),
        )

    def extract_model(spec: ModelSpec, state: newton.FitState) -> LogisticModel:
        encoder = encoders[state.window]
        terms = _list_terms(encoder, spec.features)
        factors, offsets = compute_rescaling(encoder, terms)
        return _build_model(
            encoder,
            terms,
            state.weights[0] + offsets @ state.weights[1:],
            factors * state.weights[1:],
        )

    states = {spec: init_state(spec) for spec in windows}
    if states:
        with cached(_design(rows, shared_encoder, term_index)) as design_df:
            newton.converge(design_df, len(term_index) + 1, list(states.values()))
    return {spec: extract_model(spec, state) for spec, state in states.items()}


def _design(
    rows: DataFrame, encoder: Encoder, term_index: dict[Term, int]
) -> DataFrame:
    numeric_exprs = [
        "1D AS intercept",
        *(f"z_{feature}" for feature, category in term_index if category is None),
    ]
    index_exprs = [
        f"idx_{feature} + {term_index[feature, min(values)]}"
        for feature, values in encoder.vocabularies.items()
    ]
    encoded_df = encoder.encode(rows, keep=["window", LABEL])
    return build_design_blocks(
        encoded_df.selectExpr("window", LABEL, *numeric_exprs, *index_exprs),
        len(numeric_exprs),
    )


def _list_terms(encoder: Encoder, features: Sequence[str]) -> list[Term]:
    """List the numeric terms, followed by one term per category of each categorical feature."""
    numeric_terms = [
        (feature, None) for feature in features if feature in encoder.scales
    ]
    return numeric_terms + [
        (feature, value)
        for feature in features
        for value in encoder.vocabularies.get(feature, ())
    ]


def _build_model(
    encoder: Encoder, terms: Sequence[Term], intercept: float, weights: np.ndarray
) -> LogisticModel:
    numeric_weights, category_weights = {}, {}
    for (feature, category), weight in zip(terms, weights.tolist(), strict=True):
        if category is None:
            numeric_weights[feature] = weight
        else:
            category_weights.setdefault(feature, {})[category] = weight
    scales = {feature: encoder.scales[feature] for feature in numeric_weights}
    return LogisticModel(
        float(intercept), scales, numeric_weights, category_weights, encoder.row_count
    )
