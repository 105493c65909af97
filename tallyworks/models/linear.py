"""Least squares from sufficient statistics.

One aggregation reduces a table of any size to its means and centred cross products. Linear fits
and gradient descent on those columns then need no further scans.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    try_divide,
    var_pop,
    when,
)

from tallyworks.functions.numeric import constant, dot_product, has_multiple_values
from tallyworks.operators.batches import BatchAggregator, to_vector
from tallyworks.operators.frames import create_local_df

# A variance ratio below this is rounding noise and indicates collinear columns or a perfect fit.
NUMERICAL_TOLERANCE = 1e-12


def compute_aic(n: int, rss: float, num_params: int) -> float:
    """Return the Akaike information criterion of a least-squares fit with normal errors."""
    return n * math.log(2 * math.pi * rss / n) + n + 2 * num_params


@dataclass(frozen=True)
class LinearFit:
    """An ordinary least-squares fit, with the predictors' means and inverse scatter matrix."""

    predictors: Sequence[str]
    n: int
    intercept: float
    slopes: np.ndarray
    means: np.ndarray
    inverse_scatter: np.ndarray
    rss: float
    tss: float

    @property
    def degrees_of_freedom(self) -> int:
        return self.n - len(self.predictors) - 1

    @property
    def leaves_residual(self) -> bool:
        return self.degrees_of_freedom > 0 and self.rss > NUMERICAL_TOLERANCE * self.tss

    @property
    def r_squared(self) -> float:
        return 1 - self.rss / self.tss

    @property
    def mse(self) -> float:
        return self.rss / self.degrees_of_freedom

    @property
    def std_errors(self) -> np.ndarray:
        """Standard errors of the intercept and the slopes, in that order."""
        intercept_unit_variance = (
            1 / self.n + self.means @ self.inverse_scatter @ self.means
        )
        return np.sqrt(
            self.mse * np.r_[intercept_unit_variance, np.diag(self.inverse_scatter)]
        )

    @property
    def aic(self) -> float:
        return compute_aic(self.n, self.rss, len(self.predictors) + 1)

    def prediction(self) -> Column:
        terms = zip(self.predictors, self.slopes.tolist(), strict=True)
        return sum((col(name) * slope for name, slope in terms), lit(self.intercept))

    def remoteness(self, origin: Sequence[float]) -> Column:
        """Return the variance of the predicted difference between a row and `origin`, divided by the error variance."""
        offsets = [
            col(name) - float(baseline)
            for name, baseline in zip(self.predictors, origin, strict=True)
        ]
        offsets, whitening = (
            array(*offsets).cast("array<double>"),
            np.linalg.cholesky(self.inverse_scatter).T,
        )
        axes = constant(whitening.tolist(), "array<array<double>>")
        return aggregate(
            axes, lit(0.0), lambda acc, axis: acc + dot_product(offsets, axis) ** 2
        )

    def leverage(self) -> Column:
        """Return each row's diagonal entry of the hat matrix."""
        return 1 / self.n + self.remoteness(self.means)


def _batch_moments(batch: pa.RecordBatch) -> tuple[int, np.ndarray, np.ndarray]:
    values = np.column_stack([to_vector(column) for column in batch.columns])
    # Shift by the first row before averaging so that a constant column's mean is exact.
    means = values[0] + (values - values[0]).mean(axis=0)
    centred = values - means
    return len(values), means, centred.T @ centred


def _merge_moments(first: tuple, second: tuple) -> tuple[int, np.ndarray, np.ndarray]:
    """Merge partial moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    (n_a, means_a, scatter_a), (n_b, means_b, scatter_b) = first, second
    n, delta = n_a + n_b, means_b - means_a
    return (
        n,
        means_a + delta * (n_b / n),
        scatter_a + scatter_b + np.outer(delta, delta) * (n_a * n_b / n),
    )


@dataclass(frozen=True)
class Moments:
    """Row count, means and centred sums of squares and cross products. A constant column's sums are exactly 0."""

    names: Sequence[str]
    n: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of `columns`, which must be finite and non-null."""
        values_df = df.selectExpr(*(f"double(`{name}`)" for name in columns))
        empty_moments = (
            0,
            np.zeros(len(columns)),
            np.zeros((len(columns), len(columns))),
        )
        return cls(
            columns,
            *(
                BatchAggregator(values_df).total(_batch_moments, add=_merge_moments)
                or empty_moments
            ),
        )

    def select(self, names: Sequence[str]) -> "Moments":
        indices = [self.names.index(name) for name in names]
        return Moments(
            names, self.n, self.means[indices], self.scatter[np.ix_(indices, indices)]
        )

    def about_origin(self) -> "Moments":
        """Return uncentred moments for regression through the origin."""
        uncentred = self.scatter + self.n * np.outer(self.means, self.means)
        return replace(self, means=np.zeros_like(self.means), scatter=uncentred)

    @property
    def norms(self) -> np.ndarray:
        return np.sqrt(np.diag(self.scatter))

    @property
    def correlations(self) -> np.ndarray:
        """The Pearson correlation matrix, with 0 wherever a column is constant."""
        scale = np.outer(self.norms, self.norms)
        matrix = np.divide(
            self.scatter, scale, out=np.zeros_like(scale), where=scale > 0
        )
        np.fill_diagonal(matrix, self.norms > 0)
        return matrix.clip(-1, 1)

    @property
    def independent(self) -> bool:
        """Whether no column is constant or a linear combination of the others."""
        return bool((np.linalg.eigvalsh(self.correlations) > NUMERICAL_TOLERANCE).all())

    def fit(self, target: str, predictors: Sequence[str]) -> LinearFit | None:
        """Regress `target` on `predictors` with an intercept. Return None if there is no unique solution."""
        x = self.select(predictors)
        joint_moments = self.select([*predictors, target])
        if not (self.n and x.independent):
            return None
        inverse_scatter = np.linalg.inv(x.correlations) / np.outer(x.norms, x.norms)
        cross_products = joint_moments.scatter[:-1, -1]
        tss = float(joint_moments.scatter[-1, -1])
        slopes = np.linalg.solve(x.correlations, cross_products / x.norms) / x.norms
        return LinearFit(
            predictors=predictors,
            n=self.n,
            intercept=float(joint_moments.means[-1] - slopes @ x.means),
            slopes=slopes,
            means=x.means,
            inverse_scatter=inverse_scatter,
            rss=min(max(tss - float(slopes @ cross_products), 0.0), tss),
            tss=tss,
        )

    def ridge(
        self, target: str, predictors: Sequence[str], reg_param: float
    ) -> np.ndarray:
        """Return the coefficients of the standardised predictors that minimise MSE + `reg_param` * squared L2 norm."""
        joint_moments = self.select([*predictors, target])
        correlations = joint_moments.correlations
        target_stddev = joint_moments.norms[-1] / math.sqrt(self.n)
        penalised = correlations[:-1, :-1] + reg_param * np.eye(len(predictors))
        return np.linalg.solve(penalised, correlations[:-1, -1] * target_stddev)

    def component_fits(
        self, target: str, predictors: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative explained variance ratio and R² for the first 1, 2, ... principal components."""
        correlations = self.select([*predictors, target]).correlations
        variances, components = np.linalg.eigh(correlations[:-1, :-1])
        component_r_squared = (components.T @ correlations[:-1, -1]) ** 2 / variances
        cumulative_variance = np.cumsum(variances[::-1])
        return cumulative_variance / cumulative_variance[-1], np.cumsum(
            component_r_squared[::-1]
        )

    def descend(
        self, x: str, y: str, learning_rate: float
    ) -> Iterator[tuple[float, float, float]]:
        """Yield slope, intercept and mean squared error after 0, 1, 2, ... steps of full-batch gradient descent."""
        joint_moments = self.select([x, y])
        mean_x, mean_y = joint_moments.means.tolist()
        (var_x, covariance), (_, var_y) = (joint_moments.scatter / self.n).tolist()
        slope = intercept = 0.0
        while True:
            mean_error = slope * mean_x + intercept - mean_y
            yield slope, intercept, mean_error * mean_error + slope * (
                slope * var_x - 2 * covariance
            ) + var_y
            slope -= (
                2 * learning_rate * (slope * var_x - covariance + mean_error * mean_x)
            )
            intercept -= 2 * learning_rate * mean_error


def linear_fit_aggregates(x: str, y: str) -> list[Column]:
    """Return ``n``, ``slope``, ``intercept`` and ``r_squared`` aggregates for y on x; null where undefined."""
    slope = when(has_multiple_values(x), try_divide(covar_pop(x, y), var_pop(x)))
    return [
        count(x).alias("n"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        when(
            has_multiple_values(y), slope * try_divide(covar_pop(x, y), var_pop(y))
        ).alias("r_squared"),
    ]


def correlation_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation for every ordered pair of finite columns; null if either is constant."""
    moments = Moments.of(df, columns)
    matrix = moments.correlations
    has_variation = moments.norms > 0
    rows = [
        (
            col_a,
            col_b,
            moments.n,
            float(matrix[i, j]) if has_variation[i] and has_variation[j] else None,
        )
        for i, col_a in enumerate(columns)
        for j, col_b in enumerate(columns)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "measure_a string, measure_b string, n bigint, correlation double",
    )
