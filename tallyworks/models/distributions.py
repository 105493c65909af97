"""Tail probabilities and critical values for a small number of aggregated statistics."""

import math
from statistics import NormalDist

import numpy as np

from tallyworks.functions.normal import MIN_P_VALUE

# At or above this many degrees of freedom, Student's t uses a corrected normal approximation.
_NORMAL_APPROX_DOF = 2_000


def normal_above(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def normal_quantile(probability: float) -> float:
    return NormalDist().inv_cdf(probability)


def student_t_sf(t: float, dof: float) -> float:
    """Return the survival function P(T > `t`) of Student's t with `dof` degrees of freedom (at least 1)."""
    if t < 0:
        return 1 - student_t_sf(-t, dof)
    if dof >= _NORMAL_APPROX_DOF:
        # The leading terms of the transformation in Hill, "Algorithm 395" (1970).
        z = math.sqrt((dof - 0.5) * math.log1p(t * t / dof))
        scale = 48 * (dof - 0.5) ** 2
        second_order = (
            (((4 * z * z + 33) * z * z + 240) * z * z + 855)
            * z
            / (10 * scale * (scale + 0.8 * z**4 + 100))
        )
        return normal_above(z + (z**3 + 3 * z) / scale - second_order)
    # With t = sqrt(dof) / tan(angle), the density becomes sin(angle) ** (dof - 1) on a finite interval,
    # which tanh-sinh quadrature integrates to full precision.
    step = 1 / 64
    max_angle = math.atan2(math.sqrt(dof), t)
    nodes = np.arange(-4, 4 + step, step)
    sinh_nodes = math.pi / 2 * np.sinh(nodes)
    angles = max_angle / (1 + np.exp(-2 * sinh_nodes))
    weights = step * max_angle * math.pi / 4 * np.cosh(nodes) / np.cosh(sinh_nodes) ** 2
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return scale * float(weights @ np.sin(angles) ** (dof - 1))


def student_t_quantile(probability: float, dof: float) -> float:
    """Compute the quantile (inverse CDF) of Student's t by bisection."""
    low, high = -math.pi / 2, math.pi / 2
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if student_t_sf(math.tan(mid), dof) > 1 - probability
            else (low, mid)
        )
    return math.tan(high)


def zero_small_p_value(p_value: float) -> float:
    """Return the p-value capped at 1, or 0 if it is below `MIN_P_VALUE`."""
    return min(p_value, 1.0) if p_value >= MIN_P_VALUE else 0.0


def two_sided_p_value(statistic: float, dof: float | None = None) -> float:
    """Return the two-sided p-value under Student's t, or under the standard normal if `dof` is None."""
    return zero_small_p_value(
        2
        * (
            normal_above(abs(statistic))
            if dof is None
            else student_t_sf(abs(statistic), dof)
        )
    )


def normality_statistic(n: int, skewness: float, excess_kurtosis: float) -> float:
    """Compute the D'Agostino-Pearson K-squared statistic from the population moments of at least eight values.

    Follows D'Agostino, Belanger and D'Agostino, "A suggestion for using powerful and informative
    tests of normality" (1990).
    """
    scaled_skew = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    skew_kurtosis = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = math.sqrt(2 * (skew_kurtosis - 1)) - 1
    skew_score = math.asinh(scaled_skew * math.sqrt((w_squared - 1) / 2)) / math.sqrt(
        math.log(w_squared) / 2
    )

    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (excess_kurtosis + 6 / (n + 1)) / math.sqrt(variance)
    kurtosis_skew = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
    kurtosis_skew *= math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    shape = 6 + 8 / kurtosis_skew * (
        2 / kurtosis_skew + math.sqrt(1 + 4 / kurtosis_skew**2)
    )
    cube_root = math.cbrt(
        (1 - 2 / shape) / (1 + standardised * math.sqrt(2 / (shape - 4)))
    )
    kurtosis_score = (1 - 2 / (9 * shape) - cube_root) / math.sqrt(2 / (9 * shape))
    return skew_score**2 + kurtosis_score**2
