"""Bayesian parameter estimation for the gamma distribution.

The count, the mean and the mean logarithm are sufficient statistics, so one aggregation followed by
grid quadrature replaces posterior sampling and gives deterministic results.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, log, var_pop

from tallyworks.functions.numeric import has_multiple_values

_GRID_POINTS = 601
# Truncate the grid where the log density falls this far below its maximum.
_LOG_DENSITY_CUTOFF = 30.0


class Estimate(NamedTuple):
    parameter: str
    n: int
    moment_estimate: float
    posterior_mean: float
    ci_low: float
    ci_high: float


def _log_gamma_remainder(x: np.ndarray) -> np.ndarray:
    """Compute ln Gamma(x) - x ln x + x, using Stirling's series for large x to avoid catastrophic cancellation."""
    clipped = np.minimum(x, 100.0)
    direct = np.vectorize(math.lgamma)(clipped) - clipped * np.log(clipped) + clipped
    return np.where(
        x < 100, direct, np.log(2 * math.pi / x) / 2 + 1 / (12 * x) - 1 / (360 * x**3)
    )


def _summarise_posterior(
    values: np.ndarray, mass: np.ndarray, credible_level: float
) -> tuple[float, float, float]:
    order = np.argsort(values, axis=None)
    values = values.ravel()[order]
    mass = mass.ravel()[order] / mass.sum()
    low, high = np.interp(
        [(1 - credible_level) / 2, (1 + credible_level) / 2],
        np.cumsum(mass) - mass / 2,
        values,
    )
    return float(values @ mass), float(low), float(high)


def fit_gamma(
    df: DataFrame, value_col: str, credible_level: float = 0.95
) -> list[Estimate]:
    """Estimate shape and rate from finite, positive values.

    Each parameter has an exponential prior whose mean is its method-of-moments estimate.
    Returns an empty list if there are fewer than two distinct values.
    """
    n, mean, variance, mean_log, has_variation = df.agg(
        count(value_col),
        avg(value_col),
        var_pop(value_col),
        avg(log(value_col)),
        has_multiple_values(value_col),
    ).first()
    if not has_variation:
        return []
    prior_shape = mean * mean / variance
    prior_rate = mean / variance
    # The rate's conditional posterior given the shape is a gamma with shape n * shape + 1 and this rate.
    conditional_rate = n * mean + 1 / prior_rate
    decay = (
        n * (max(math.log(mean) - mean_log, 0.0) + math.log1p(1 / (n * prior_shape)))
        + 1 / prior_shape
    )

    low = math.log(prior_shape) - 40
    high = math.log(prior_shape) + 40
    for _ in range(6):
        log_shapes = np.linspace(low, high, _GRID_POINTS)
        shapes = np.exp(log_shapes)
        log_density = (
            2 * log_shapes
            + _log_gamma_remainder(n * shapes)
            - n * _log_gamma_remainder(shapes)
            - decay * shapes
        )
        above_cutoff = np.flatnonzero(
            log_density > log_density.max() - _LOG_DENSITY_CUTOFF
        )
        low = log_shapes[max(above_cutoff[0] - 1, 0)]
        high = log_shapes[min(above_cutoff[-1] + 1, _GRID_POINTS - 1)]
    shape_mass = np.exp(log_density - log_density.max())

    conditional_shape = n * shapes[:, None] + 1
    log_factors = np.linspace(-10, 7, _GRID_POINTS) / np.sqrt(conditional_shape)
    conditional_mass = np.exp(conditional_shape * (log_factors - np.expm1(log_factors)))
    rate_mass = (
        shape_mass[:, None]
        * conditional_mass
        / conditional_mass.sum(axis=1, keepdims=True)
    )
    return [
        Estimate(
            "shape",
            n,
            prior_shape,
            *_summarise_posterior(shapes, shape_mass, credible_level)
        ),
        Estimate(
            "rate",
            n,
            prior_rate,
            *_summarise_posterior(
                conditional_shape / conditional_rate * np.exp(log_factors),
                rate_mass,
                credible_level,
            )
        ),
    ]
