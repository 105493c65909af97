"""Exact ranks and quantiles of columns of any size.

Spark's built-in ``percentile`` collects every distinct value of a group in one task. Here values are
counted first and ranked across range partitions, so neither duplicates nor large groups cause skew.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when

from tallyworks.functions.numeric import sum_or_zero
from tallyworks.operators.frames import melt
from tallyworks.operators.joins import with_group_values
from tallyworks.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 1.5
_ROUNDING_TOLERANCE = 1e-9


def value_ranks(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return rank statistics with one row per group and distinct non-null value.

    ``copies`` is the value's frequency, ``below`` the count of smaller values and ``n`` the group's non-null count.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(count("*").alias("copies"))
    )
    return with_running_totals(counts, [value_col], ["copies"], by).select(
        *by,
        value_col,
        "copies",
        (col("running_copies") - col("copies")).alias("below"),
        col("total_copies").alias("n"),
    )


def _quantile(value_col: str, probability: float) -> Column:
    position = probability * (col("n") - 1)
    lower = F.max(when(col("below") <= floor(position), col(value_col))).cast("double")
    upper = F.max(when(col("below") <= ceil(position), col(value_col))).cast("double")
    return lower + (upper - lower) * F.max(position - floor(position))


def quantiles_from_ranks(
    ranks: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles from `value_ranks` output, one column per entry of `probabilities`."""
    return ranks.groupBy(*by).agg(
        *(_quantile(value_col, p).alias(name) for name, p in probabilities.items())
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute quantiles per group, interpolated at position p * (n - 1) of the sorted non-null values."""
    return quantiles_from_ranks(
        value_ranks(df, value_col, by), value_col, probabilities, by
    )


def box_statistics(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute box plot statistics per group: n, quartiles, whiskers and outlier count."""
    ranks = value_ranks(df, value_col, by)
    ranks_with_quartiles = with_group_values(
        ranks, quantiles_from_ranks(ranks, value_col, QUARTILES, by), by
    )
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_inlier = col(value_col).between(col("q1") - margin, col("q3") + margin)
    return ranks_with_quartiles.groupBy(*by, "n", *QUARTILES).agg(
        F.min(when(is_inlier, col(value_col))).alias("whisker_low"),
        F.max(when(is_inlier, col(value_col))).alias("whisker_high"),
        sum_or_zero(when(~is_inlier, col("copies"))).alias("outliers"),
    )


def remove_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows that lie within the IQR fences of every listed column."""
    melted = melt(df, [], columns, "measure", "value", "double")
    conditions = []
    for stats in exact_quantiles(melted, "value", QUARTILES, ["measure"]).collect():
        margin = IQR_MULTIPLIER * (stats.q3 - stats.q1) + _ROUNDING_TOLERANCE
        conditions.append(
            col(stats.measure).between(stats.q1 - margin, stats.q3 + margin)
        )
    return df.filter(reduce(and_, conditions, lit(True)))
