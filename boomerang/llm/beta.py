"""Beta distribution quantiles, which neither Spark nor NumPy provides."""

import numpy as np

NUM_CELLS = 512
# Integration range in each tail, measured in decay lengths.
REACH = 40


def beta_quantile(a: np.ndarray, b: np.ndarray, level: float) -> np.ndarray:
    """Compute the `level` quantile of each Beta(a, b) distribution to about four decimal places.

    Integrates the log-odds density on a grid whose cells widen away from the mode. A normal approximation is
    unsuitable: with a shape parameter far below 1, one tail is millions of times longer than the other.
    """
    a, b = a[:, None], b[:, None]
    mode = np.log(a / b)
    std_dev = np.sqrt(1 / a + 1 / b)
    scale = np.minimum(std_dev, 1)
    left_extent, right_extent = (
        np.arcsinh(REACH * (std_dev + 1 / shape) / scale) for shape in (a, b)
    )
    cell_width = (left_extent + right_extent) / NUM_CELLS

    centers = (np.arange(NUM_CELLS) + 0.5) * cell_width - left_extent
    log_odds = mode + scale * np.sinh(centers)
    log_density = -a * np.logaddexp(0, -log_odds) - b * np.logaddexp(0, log_odds)
    masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.cosh(
        centers
    )
    cumulative_mass = masses.cumsum(axis=1)

    excess_mass = cumulative_mass - level * cumulative_mass[:, -1:]
    cell_idx = (excess_mass < 0).sum(axis=1, keepdims=True)
    position = (
        cell_idx
        + 1
        - np.take_along_axis(excess_mass, cell_idx, 1)
        / np.take_along_axis(masses, cell_idx, 1)
    )
    return np.exp(
        -np.logaddexp(0, -mode - scale * np.sinh(position * cell_width - left_extent))
    ).ravel()
