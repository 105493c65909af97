"""The standard normal distribution as column expressions, accurate to about 13 digits."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    least,
    lit,
    log,
    sequence,
    signum,
    sqrt,
    when,
)

# Probabilities below this are reported as 0.
MIN_P_VALUE = 1e-12

# Numerator and denominator coefficients, constant term first, of the three rational functions in
# Wichura, "Algorithm AS 241: The Percentage Points of the Normal Distribution" (1988).
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        0.022723844989269185,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.68976733498510000,
        0.14810397642748007,
        0.015198666563616457,
        5.4759380849953449e-4,
        1.0507500716444168e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011038,
        5.4637849111641144,
        1.7848265399172913,
        0.29656057182850489,
        0.026532189526576123,
        1.2426609473880784e-3,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588794,
        0.13692988092273581,
        0.014875361290850615,
        7.8686913114561326e-4,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)


def _evaluate_rational(x: Column, coefficients: Sequence[Sequence[float]]) -> Column:
    numerator, denominator = (
        reduce(lambda acc, coefficient: acc * x + coefficient, reversed(polynomial))
        for polynomial in coefficients
    )
    return numerator / denominator


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile (inverse CDF) at `probability`."""
    offset = probability - 0.5
    r = sqrt(-log(least(probability, 1 - probability)))
    tail = when(r <= 5, _evaluate_rational(r - 1.6, _NEAR_TAIL_COEFFICIENTS)).otherwise(
        _evaluate_rational(r - 5, _FAR_TAIL_COEFFICIENTS)
    )
    central = offset * _evaluate_rational(
        0.180625 - offset * offset, _CENTRAL_COEFFICIENTS
    )
    return when(F.abs(offset) <= 0.425, central).otherwise(signum(offset) * tail)


def normal_sf(z: Column) -> Column:
    """Return the survival function P(Z > z), using a power series near 0 and a continued fraction in the tails."""
    abs_z = F.abs(z)
    density = exp(-abs_z * abs_z / 2) / math.sqrt(2 * math.pi)
    term_indices = sequence(lit(80), lit(1))
    series = abs_z * aggregate(
        term_indices, lit(1.0), lambda acc, k: 1 + acc * abs_z * abs_z / (2 * k + 1)
    )
    continued_fraction = aggregate(
        term_indices, abs_z.cast("double"), lambda acc, k: abs_z + k / acc
    )
    tail = when(abs_z < 2.5, 0.5 - density * series).otherwise(
        density / continued_fraction
    )
    return when(z >= 0, tail).otherwise(1 - tail)


def zero_small_p_value(p_value: Column) -> Column:
    """Replace p-values below `MIN_P_VALUE` with 0, as they are too small to be meaningful."""
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)
