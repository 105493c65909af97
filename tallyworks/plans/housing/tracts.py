"""Loading and descriptive statistics for the housing tract measures."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    percentile_approx,
)

from tallyworks.functions.numeric import is_finite
from tallyworks.models.linear import correlation_table
from tallyworks.operators.frames import melt
from tallyworks.operators.joins import prepare_lookup, with_group_values
from tallyworks.operators.quantiles import quantiles_from_ranks, value_ranks
from tallyworks.operators.summaries import describe, histogram
from tallyworks.plans import command
from tallyworks.sources.tables import load_table

PREDICTORS = (
    "crim",
    "zn",
    "indus",
    "chas",
    "nox",
    "rm",
    "age",
    "dis",
    "rad",
    "tax",
    "ptratio",
    "green",
    "lstat",
)
MEASURES = (*PREDICTORS, "price")
SKEWED_MEASURES = ("crim", "tax", "price")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def load_tracts(
    spark: SparkSession, data_dir: str, finite_columns: Sequence[str] = ()
) -> DataFrame:
    """Load the tracts that have finite values in all of `finite_columns`."""
    tracts = load_table(spark, data_dir, "housing_tracts")
    return tracts.filter(reduce(and_, map(is_finite, finite_columns), lit(True)))


def _melt_finite_values(tracts: DataFrame, measures: Sequence[str]) -> DataFrame:
    return melt(tracts, ["tract_id"], measures, "measure", "value", "double").filter(
        is_finite("value")
    )


@command
def housing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return describe(load_tracts(spark, data_dir), MEASURES)


@command
def housing_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each measure's percentiles in a single scan using mergeable sketches (rank error within 0.1%)."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], 5_000
    )
    percentiles_df = (
        _melt_finite_values(load_tracts(spark, data_dir), MEASURES)
        .groupBy("measure")
        .agg(
            count("*").alias("n"),
            map_from_arrays(lit(list(PERCENTILES)), estimates).alias("estimates"),
        )
    )
    return percentiles_df.select(
        "measure", explode("estimates").alias("percentile", "estimate"), "n"
    ).select("measure", "percentile", "n", "estimate")


@command
def housing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all measures, using only tracts where every measure is finite."""
    return correlation_table(load_tracts(spark, data_dir, MEASURES), MEASURES)


@command
def housing_cap_and_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute winsorised values, percentile ranks and log transforms of skewed measures without dropping outliers."""
    values = _melt_finite_values(load_tracts(spark, data_dir), SKEWED_MEASURES)
    ranks = value_ranks(values, "value", ["measure"])
    bounds = quantiles_from_ranks(
        ranks, "value", {"floor": 0.01, "ceiling": 0.99}, ["measure"]
    )
    transformed_df = with_group_values(ranks, bounds, ["measure"]).select(
        "measure",
        "value",
        least(greatest("value", "floor"), "ceiling").alias("capped"),
        (col("below") / greatest(col("n") - 1, lit(1))).alias("percentile_rank"),
    )
    return values.join(prepare_lookup(transformed_df), ["measure", "value"]).select(
        "tract_id",
        "measure",
        col("value").alias("original"),
        "capped",
        "percentile_rank",
        log("value").alias("log_value"),
    )


@command
def housing_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute histograms of each measure and of the log crime rate, since skew obscures the raw rate's distribution."""
    tracts = load_tracts(spark, data_dir).withColumn("log_crim", log("crim"))
    bin_counts = histogram(
        _melt_finite_values(tracts, [*MEASURES, "log_crim"]), "value", bins, ["measure"]
    )
    return bin_counts.withColumnRenamed("rows", "tracts")
