"""Linear regression with R-style formulas, such as ``price ~ log(crim) + rm + C(rad) - 1``.

The response and the terms are Spark SQL expressions, ``C(...)`` marks a term as categorical, and a
trailing ``- 1`` or ``+ 0`` drops the intercept. Wrap a sum in parentheses to treat it as one term.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    concat,
    count,
    lit,
    sqrt,
    try_divide,
    when,
)

from tallyworks.functions.numeric import indicator, is_finite, has_multiple_values
from tallyworks.models.distributions import student_t_quantile, two_sided_p_value
from tallyworks.models.linear import (
    NUMERICAL_TOLERANCE,
    LinearFit,
    Moments,
    compute_aic,
)
from tallyworks.operators.frames import collect_bounded, create_local_df
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.storage import materialize

_ESTIMATES_SCHEMA = "term string, coefficient double, unit_variance double"
_SUMMARY_SCHEMA = """term string, n bigint, coefficient double, std_error double, t_value double, p_value double,
    ci_low double, ci_high double, r_squared double, adjusted_r_squared double, f_value double, aic double"""


@dataclass(frozen=True)
class _FormulaFit:
    """A fitted model with `terms` coefficients. `tss` is centred only if it has an explicit or implicit constant."""

    estimates: DataFrame
    slopes: LinearFit
    terms: int
    tss: float
    has_constant: bool


def _sanitize_term_name(expression: str) -> str:
    return re.sub(r"\W+", "_", expression).strip("_")


def _split_terms(rhs: str) -> list[str]:
    terms: list[str] = []
    for fragment in rhs.split("+"):
        if terms and terms[-1].count("(") > terms[-1].count(")"):
            terms[-1] += f"+{fragment}"
        else:
            terms.append(fragment)
    return [term.strip() for term in terms]


def _dummy_encode(df: DataFrame, factor: str, max_levels: int) -> dict[str, Column]:
    """Return a 0/1 column for each level of a categorical term, dropping the lowest as the reference level."""
    levels = collect_bounded(
        df.selectExpr(factor).distinct(), max_levels, f"levels of {factor}"
    )
    return {
        f"{_sanitize_term_name(factor)}_{level}": indicator(F.expr(factor) == level)
        for (level,) in sorted(levels)[1:]
    }


def _fit_fixed_effects(
    design_df: DataFrame, predictors: Sequence[str]
) -> tuple[LinearFit | None, DataFrame]:
    """Regress ``y`` on `predictors` after demeaning within each ``level``. Return the fit and the per-level means."""
    columns = [*predictors, "y"]
    exact_means = (
        when(has_multiple_values(name), avg(name)).otherwise(F.min(name)).alias(name)
        for name in columns
    )
    means_df = materialize(
        design_df.groupBy("level").agg(*exact_means, count("*").alias("size"))
    )
    joined_df = design_df.join(broadcast_if_small(means_df), "level")
    centred_df = joined_df.select(
        *((design_df[name] - means_df[name]).alias(name) for name in columns)
    )
    return Moments.of(centred_df, columns).fit("y", predictors), means_df


def _solve(df: DataFrame, formula: str, max_levels: int) -> _FormulaFit | None:
    response, tilde, rhs = formula.partition("~")
    if not tilde:
        raise ValueError(f"Expected 'response ~ terms', got {formula!r}.")
    rhs, drop_intercept = re.subn(r"(?:-\s*1|\+\s*0)\s*$", "", rhs)
    terms = _split_terms(rhs)
    factors = [term[1:] for term in terms if term.startswith("C(")]
    numeric_terms = {
        _sanitize_term_name(term): F.expr(term)
        for term in terms
        if not term.startswith("C(")
    }
    validity_checks = [
        *map(is_finite, [F.expr(response), *numeric_terms.values()]),
        *(F.expr(f).isNotNull() for f in factors),
    ]
    df = df.filter(reduce(and_, validity_checks))
    for factor in factors[1:]:
        numeric_terms |= _dummy_encode(df, factor, max_levels)

    predictors = [f"x{index}" for index in range(len(numeric_terms))]
    design_df = df.select(
        *numeric_terms.values(),
        F.expr(response),
        F.expr(factors[0] if factors else "0"),
    )
    design_df = design_df.toDF(*predictors, "y", "level")
    overall_moments = Moments.of(design_df, [*predictors, "y"])
    if factors:
        fit, means_df = _fit_fixed_effects(design_df, predictors)
    else:
        fit = (
            overall_moments.about_origin() if drop_intercept else overall_moments
        ).fit("y", predictors)
    if fit is None:
        return None

    def build_intercept_row(
        coefficient: float, num_rows: int, predictor_means: np.ndarray
    ) -> tuple:
        return (
            "intercept",
            coefficient,
            float(
                1 / num_rows + predictor_means @ fit.inverse_scatter @ predictor_means
            ),
        )

    estimate_rows = list(
        zip(
            numeric_terms,
            fit.slopes.tolist(),
            np.diag(fit.inverse_scatter).tolist(),
            strict=True,
        )
    )
    if not factors:
        estimate_rows += (
            []
            if drop_intercept
            else [build_intercept_row(fit.intercept, fit.n, fit.means)]
        )
        estimates_df = create_local_df(
            df.sparkSession, estimate_rows, _ESTIMATES_SCHEMA
        )
        return _FormulaFit(
            estimates_df,
            fit,
            len(estimate_rows),
            fit.tss,
            has_constant=not drop_intercept,
        )
    effects_df = means_df.withColumn("effect", col("y") - fit.prediction())
    effect = col("effect")
    variance = 1 / col("size") + fit.remoteness(np.zeros(len(predictors)))
    if not drop_intercept:
        reference = effects_df.orderBy("level").first()
        reference_means = np.array([reference[name] for name in predictors], float)
        estimate_rows.append(
            build_intercept_row(reference.effect, reference.size, reference_means)
        )
        effects_df = effects_df.filter(col("level") != reference.level)
        effect = effect - reference.effect
        variance = (
            1 / col("size") + 1 / reference.size + fit.remoteness(reference_means)
        )
    level_name = concat(
        lit(f"{_sanitize_term_name(factors[0])}_"), col("level").cast("string")
    )
    estimates_df = create_local_df(
        df.sparkSession, estimate_rows, _ESTIMATES_SCHEMA
    ).union(effects_df.select(level_name, effect, variance))
    return _FormulaFit(
        estimates_df,
        fit,
        len(predictors) + means_df.count(),
        float(overall_moments.scatter[-1, -1]),
        has_constant=True,
    )


def fit_formula(df: DataFrame, formula: str, max_levels: int = 2_000) -> DataFrame:
    """Fit `formula` and return ``term``, ``n`` and ``coefficient``, or no rows if there is no unique solution.

    Rows with a null or non-finite term are dropped. The first categorical term is absorbed as a fixed
    effect, so its cardinality is unlimited. The others are dummy-encoded with their lowest level as the
    reference; the first also uses a reference level if there is an intercept. The cross-product matrix
    grows quadratically with the dummy-encoded levels, so such a term is rejected if it has more than
    `max_levels`. List a high-cardinality term first to avoid this limit.
    """
    if solution := _solve(df, formula, max_levels):
        return solution.estimates.select(
            "term", lit(solution.slopes.n).cast("bigint").alias("n"), "coefficient"
        )
    return create_local_df(
        df.sparkSession, [], "term string, n bigint, coefficient double"
    )


def summarise_formula(
    df: DataFrame, formula: str, confidence: float = 0.95, max_levels: int = 2_000
) -> DataFrame:
    """Extend `fit_formula` with classical standard errors, t-tests, confidence intervals, R², F-statistic and AIC.

    The result is empty unless the solution is unique and has non-zero residuals. The null model predicts the mean
    if the formula has an explicit or implicit constant, and 0 otherwise.
    """
    solution = _solve(df, formula, max_levels)
    if not (
        solution
        and solution.slopes.n > solution.terms
        and solution.slopes.rss > NUMERICAL_TOLERANCE * solution.tss
    ):
        return create_local_df(df.sparkSession, [], _SUMMARY_SCHEMA)
    n = solution.slopes.n
    rss = solution.slopes.rss
    tss = solution.tss
    residual_dof = n - solution.terms
    model_dof = solution.terms - solution.has_constant

    @arrow_udf("double")
    def compute_p_values(t_values: pa.Array) -> pa.Array:
        return pa.array(
            [
                two_sided_p_value(t_value, residual_dof)
                for t_value in t_values.to_pylist()
            ],
            pa.float64(),
        )

    coefficient = col("coefficient")
    std_error = sqrt(col("unit_variance") * (rss / residual_dof))
    margin_of_error = student_t_quantile((1 + confidence) / 2, residual_dof) * std_error
    statistics = {
        "n": lit(n).cast("bigint"),
        "coefficient": coefficient,
        "std_error": std_error,
        "t_value": coefficient / std_error,
        "p_value": compute_p_values(coefficient / std_error),
        "ci_low": coefficient - margin_of_error,
        "ci_high": coefficient + margin_of_error,
        "r_squared": lit(1 - rss / tss),
        "adjusted_r_squared": lit(
            1 - rss / residual_dof * (n - solution.has_constant) / tss
        ),
        "f_value": try_divide(lit((tss - rss) * residual_dof / rss), lit(model_dof)),
        "aic": lit(compute_aic(n, rss, solution.terms)),
    }
    return materialize(solution.estimates).select(
        "term", *(expr.alias(name) for name, expr in statistics.items())
    )
