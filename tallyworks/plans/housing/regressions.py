"""Price regression models. Each job computes moments in a single scan of the tracts and fits its models from them."""

from collections.abc import Sequence
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tallyworks.functions.numeric import is_finite
from tallyworks.models.distributions import two_sided_p_value
from tallyworks.models.formula import fit_formula, summarise_formula
from tallyworks.models.linear import Moments, linear_fit_aggregates
from tallyworks.operators.frames import melt, create_local_df, union_with_tag
from tallyworks.parallel import run_concurrently
from tallyworks.plans import command
from tallyworks.plans.housing.tracts import MEASURES, PREDICTORS, load_tracts
from tallyworks.sources.files import read_csv
from tallyworks.storage import JobOutputs

NESTED_MODELS = (
    ("ptratio",),
    ("ptratio", "crim", "rm"),
    ("ptratio", "crim", "rm", "age", "lstat"),
    PREDICTORS,
)
DEFAULT_FORMULA = "price ~ log(crim) + rm + ptratio + C(rad) - 1"
SUMMARISED_FORMULAS = (
    "price ~ rm",
    "price ~ crim + rm + age + lstat + ptratio",
    "price ~ log(crim) + rm + C(rad)",
)
TRACED_STEPS = (0, 5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 60, 70, 80, 100)


def _compute_moments(spark: SparkSession, data_dir: str) -> Moments:
    return Moments.of(load_tracts(spark, data_dir, MEASURES), MEASURES)


@command
def housing_price_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regress price on all predictors and run a t-test on each coefficient.

    Writes each tract's prediction and residual, plus a validation table that counts the excluded tracts and
    checks that the residuals sum to approximately zero.
    """
    outputs = JobOutputs(spark, output, "housing_price_regression")
    tracts = load_tracts(spark, data_dir, MEASURES)
    fit = Moments.of(tracts, MEASURES).fit("price", PREDICTORS)
    predicted = fit.prediction() if fit else lit(None).cast("double")
    residual = col("price") - predicted
    predictions = outputs.save(
        "predictions",
        tracts.select(
            "tract_id",
            "price",
            predicted.alias("predicted"),
            residual.alias("residual"),
        ),
    )
    fit_check = predictions.agg(
        count("*").alias("used"),
        (load_tracts(spark, data_dir).count() - count("*")).alias("left_out"),
        F.sum("residual").alias("residual_sum"),
        (F.abs(F.sum("residual")) <= 1e-6 * F.sum(F.abs("price"))).alias(
            "residuals_balance"
        ),
    )
    outputs.save("fit_check", fit_check)
    rows = []
    if fit and fit.leaves_residual:
        estimates = zip(
            [fit.intercept, *fit.slopes.tolist()], fit.std_errors.tolist(), strict=True
        )
        for term, (coef, std_error) in zip(
            ["intercept", *PREDICTORS], estimates, strict=True
        ):
            p_value = two_sided_p_value(coef / std_error, fit.degrees_of_freedom)
            rows.append(
                (term, fit.n, coef, std_error, coef / std_error, p_value, fit.r_squared)
            )
    schema = "term string, n bigint, coefficient double, std_error double, t_value double, p_value double"
    return create_local_df(spark, rows, f"{schema}, r_squared double")


@command
def housing_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nested price models by sums of squares, R squared, F statistics and AIC."""
    moments = _compute_moments(spark, data_dir)
    fits = [
        fit
        for predictors in NESTED_MODELS
        if (fit := moments.fit("price", predictors)) and fit.leaves_residual
    ]
    rows = []
    for reduced_fit, fit in zip([None, *fits], fits, strict=False):
        k, ess = len(fit.predictors), fit.tss - fit.rss
        adj_r2 = 1 - fit.mse * (fit.n - 1) / fit.tss
        f_value = ess / k / fit.mse
        partial_f = (
            reduced_fit
            and (reduced_fit.rss - fit.rss)
            / (k - len(reduced_fit.predictors))
            / fit.mse
        )
        rows.append(
            (
                k,
                fit.n,
                fit.rss,
                ess,
                fit.tss,
                fit.r_squared,
                adj_r2,
                fit.mse,
                f_value,
                fit.aic,
                partial_f,
            )
        )
    return create_local_df(
        spark,
        rows,
        "k int, n bigint, rss double, ess double, tss double, r_squared double, adjusted_r_squared double, "
        "mse double, f_value double, aic double, f_versus_previous double",
    )


@command
def housing_simple_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on each predictor separately, with and without an intercept."""
    pairs = melt(
        load_tracts(spark, data_dir, ["price"]),
        ["price"],
        PREDICTORS,
        "predictor",
        "x",
        "double",
    )
    predictors_df = create_local_df(
        spark, zip(PREDICTORS), "predictor string"
    ).coalesce(1)
    x = col("x")
    origin_slope = try_divide(F.sum(x * col("price")), F.sum(x * x))
    input_df = pairs.filter(is_finite(x)).unionByName(
        predictors_df, allowMissingColumns=True
    )
    return input_df.groupBy("predictor").agg(
        *linear_fit_aggregates("x", "price"), origin_slope.alias("origin_slope")
    )


@command
def housing_formula_fit(
    spark: SparkSession, data_dir: str, formula: str = DEFAULT_FORMULA
) -> DataFrame:
    """Fit a regression from a formula, which may include log transforms and categorical terms."""
    return fit_formula(load_tracts(spark, data_dir), formula)


@command
def housing_formula_summary(
    spark: SparkSession, data_dir: str, formulas: Sequence[str] = SUMMARISED_FORMULAS
) -> DataFrame:
    """Summarise each formula's fit: standard errors, tests, 95% confidence intervals, R squared, F value and AIC."""
    tasks = [
        partial(summarise_formula, load_tracts(spark, data_dir), formula)
        for formula in formulas
    ]
    return union_with_tag(
        dict(zip(formulas, run_concurrently(spark, tasks), strict=True)), "formula"
    )


@command
def housing_ridge_fit(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
) -> DataFrame:
    """Compute ridge regression coefficients of the standardised predictors for each penalty."""
    moments = _compute_moments(spark, data_dir)
    rows = []
    for penalty in penalties if moments.n else ():
        coefs = [moments.means[-1], *moments.ridge("price", PREDICTORS, penalty)]
        rows += [
            (penalty, term, coef)
            for term, coef in zip(["intercept", *PREDICTORS], coefs, strict=True)
        ]
    return create_local_df(
        spark, rows, "penalty double, term string, coefficient double"
    )


@command
def housing_component_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run principal component regression of price, reporting explained variance and R squared per component count."""
    moments = _compute_moments(spark, data_dir)
    rows = []
    if moments.norms.all() and moments.select(PREDICTORS).independent:
        rows = zip(
            range(1, len(PREDICTORS) + 1),
            *moments.component_fits("price", PREDICTORS),
            strict=True,
        )
    return create_local_df(
        spark, rows, "components int, variance_share double, r_squared double"
    )


@command
def housing_variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's variance inflation factor (VIF) and its R squared against the other predictors."""
    moments = _compute_moments(spark, data_dir).select(PREDICTORS)
    rows = []
    if moments.independent:
        vif = np.diag(np.linalg.inv(moments.correlations)).clip(min=1)
        rows = zip(PREDICTORS, 1 - 1 / vif, vif, strict=True)
    return create_local_df(
        spark, rows, "predictor string, r_squared double, inflation double"
    )


@command
def gradient_descent_line(
    spark: SparkSession,
    data_dir: str,
    rate: float = 0.00001,
    steps: Sequence[int] = TRACED_STEPS,
    points_csv: str | None = None,
) -> DataFrame:
    """Trace full-batch gradient descent for a linear fit of price on age, or of points in headerless x,y CSV files."""
    if points_csv:
        points = read_csv(spark, points_csv, "x double, y double", header=False)
    else:
        points = load_tracts(spark, data_dir).selectExpr("age as x", "price as y")
    moments = Moments.of(points.filter(is_finite("x") & is_finite("y")), ["x", "y"])
    states = (
        islice(moments.descend("x", "y", rate), max(steps) + 1) if moments.n else ()
    )
    rows = [(step, *state) for step, state in enumerate(states) if step in steps]
    return create_local_df(
        spark, rows, "iterations int, w double, b double, cost double"
    )
