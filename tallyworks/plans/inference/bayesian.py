"""Bayesian gamma model of trip distances for riders who never used a premium car."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit, log

from tallyworks.models.gamma import fit_gamma
from tallyworks.operators.frames import create_local_df
from tallyworks.operators.summaries import histogram
from tallyworks.plans import command
from tallyworks.plans.inference.samples import GROUP_B, load_distances


def _load_model_input(
    spark: SparkSession, data_dir: str, values_csv: str | None
) -> DataFrame:
    return load_distances(spark, data_dir, values_csv).filter(
        (col("group") == GROUP_B) & (col("value") > 0)
    )


@command
def gamma_posterior(
    spark: SparkSession, data_dir: str, values_csv: str | None = None
) -> DataFrame:
    """Compute moment estimates, posterior means and 95% credible intervals for the gamma shape and rate."""
    return create_local_df(
        spark,
        fit_gamma(_load_model_input(spark, data_dir, values_csv), "value"),
        "parameter string, n bigint, moment_estimate double, posterior_mean double, ci_low double, ci_high double",
    )


@command
def gamma_fit_check(
    spark: SparkSession, data_dir: str, bins: int = 30, values_csv: str | None = None
) -> DataFrame:
    """Return a histogram of the distances, with the fitted gamma density at each bin midpoint."""
    distances = _load_model_input(spark, data_dir, values_csv)
    density = lit(None).cast("double")
    if estimates := fit_gamma(distances, "value"):
        shape, rate = (estimate.posterior_mean for estimate in estimates)
        x = (col("bin_low") + col("bin_high")) / 2
        density = exp(
            (shape - 1) * log(x)
            - rate * x
            + (shape * math.log(rate) - math.lgamma(shape))
        )
    return histogram(distances, "value", bins).withColumn("fitted_density", density)
