"""Regression diagnostics for the price models: residuals, leverage and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from tallyworks.functions.normal import normal_quantile
from tallyworks.models.linear import LinearFit, Moments, linear_fit_aggregates
from tallyworks.operators.frames import create_local_df, union_with_tag
from tallyworks.operators.ordering import with_position
from tallyworks.operators.quantiles import remove_outliers
from tallyworks.plans import command
from tallyworks.plans.housing.tracts import MEASURES, load_tracts
from tallyworks.storage import JobOutputs

_DIAGNOSTICS_SCHEMA = "tract_id bigint, fitted double, residual double, leverage double, normal_quantile double, worst_ten boolean"


def plotting_position(rank: Column, n: int) -> Column:
    """Return Filliben's (1975) median of the `rank`-th of n uniform order statistics, for a normal Q-Q plot."""
    max_position = 0.5 ** (1 / n)
    return (
        when(rank == n, max_position)
        .when(rank == 1, 1 - max_position)
        .otherwise((rank - 0.3175) / (n + 0.365))
    )


@command
def housing_residual_diagnostics(
    spark: SparkSession, data_dir: str, predictor: str = "ptratio"
) -> DataFrame:
    """Compute fitted price, residual, leverage and normal quantile per tract, and flag the ten worst fits."""
    tracts = load_tracts(spark, data_dir, [predictor, "price"])
    moments = Moments.of(tracts, [predictor, "price"])
    fit = moments.fit("price", [predictor])
    if fit is None:
        return create_local_df(spark, [], _DIAGNOSTICS_SCHEMA)
    leverage = (
        1 / fit.n + (col(predictor) - moments.means[0]) ** 2 / moments.scatter[0, 0]
    )
    fitted_df = tracts.select(
        "tract_id",
        fit.prediction().alias("fitted"),
        F.round(col("price") - fit.prediction(), 9).alias("residual"),
        leverage.alias("leverage"),
    )
    worst_fit_ids = [
        row.tract_id
        for row in fitted_df.orderBy(F.abs("residual").desc(), "tract_id").take(10)
    ]
    ranked_df = with_position(fitted_df, ["residual", "tract_id"])
    qq_df = ranked_df.withColumn(
        "probability", plotting_position(col("position") + 1, fit.n)
    )
    return qq_df.select(
        *fitted_df.columns,
        F.round(normal_quantile(col("probability")), 9).alias("normal_quantile"),
        col("tract_id").isin(worst_fit_ids).alias("worst_ten"),
    )


@command
def housing_outlier_refit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    predictor: str = "ptratio",
) -> DataFrame:
    """Write the tracts with no outlier in any measure, and fit the price regression with and without outliers."""
    tracts = load_tracts(spark, data_dir, MEASURES)
    inliers = JobOutputs(spark, output, "housing_outlier_refit").save(
        "kept_tracts", remove_outliers(tracts, MEASURES)
    )
    fit_aggregates = linear_fit_aggregates(predictor, "price")
    return union_with_tag(
        {"all": tracts.agg(*fit_aggregates), "kept": inliers.agg(*fit_aggregates)},
        "stage",
    )


@command
def housing_influence_refit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    predictors: Sequence[str] = ("crim", "rm", "ptratio"),
    leverage_limit: float = 2.0,
    residual_limit: float = 3.0,
) -> DataFrame:
    """Fit the price model on all tracts, then without high-leverage tracts, then also without residual outliers.

    The limits are multiples of the initial fit's mean leverage and residual standard error, respectively.
    Writes the removed tracts with the removal reason. Stages with no unique fit or no residual variance are omitted.
    """

    def fit_model(df: DataFrame) -> LinearFit | None:
        fit = Moments.of(df, [*predictors, "price"]).fit("price", predictors)
        return fit if fit and fit.leaves_residual else None

    tracts = load_tracts(spark, data_dir, [*predictors, "price"])
    fits = {"all": fit_model(tracts)}
    if initial := fits["all"]:
        scored = tracts.withColumns(
            {
                "leverage": initial.leverage(),
                "residual": col("price") - initial.prediction(),
            }
        )
        high_leverage = (
            col("leverage") > leverage_limit * (len(predictors) + 1) / initial.n
        )
        outlier = F.abs("residual") > residual_limit * initial.mse**0.5
        reason = concat_ws(
            " and ", when(high_leverage, "high leverage"), when(outlier, "outlier")
        ).alias("reason")
        removed = scored.filter(high_leverage | outlier).select(
            "tract_id", "leverage", "residual", reason
        )
        JobOutputs(spark, output, "housing_influence_refit").save(
            "removed_tracts", removed
        )
        fits |= {
            "low_leverage": fit_model(scored.filter(~high_leverage)),
            "kept": fit_model(scored.filter(~high_leverage & ~outlier)),
        }
    rows = [
        (stage, term, fit.n, coef, std_error, fit.r_squared)
        for stage, fit in fits.items()
        if fit
        for term, coef, std_error in zip(
            ["intercept", *predictors],
            [fit.intercept, *fit.slopes],
            fit.std_errors,
            strict=True,
        )
    ]
    schema = "stage string, term string, n bigint, coefficient double, std_error double, r_squared double"
    return create_local_df(spark, rows, schema)
