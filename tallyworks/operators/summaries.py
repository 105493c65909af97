"""Descriptive statistics: column summaries, class balance, histograms and data profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallyworks.functions.numeric import finite_or_null, is_finite, sum_or_zero
from tallyworks.operators.frames import group_key, melt
from tallyworks.operators.joins import prepare_lookup
from tallyworks.operators.quantiles import QUARTILES, exact_quantiles

# Prevents floating-point rounding from assigning a value on a bin edge to the bin below.
_BIN_EDGE_TOLERANCE = 1e-9


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize finite values per ``measure``: counts, mean, sample stddev, min, max and exact quartiles."""
    finite = df.select(*(finite_or_null(name).alias(name) for name in columns))
    column_stats = [
        struct(
            lit(name).alias("measure"),
            count(name).alias("n"),
            (count("*") - count(name)).alias("missing"),
            avg(name).alias("mean"),
            stddev_samp(name).alias("std"),
            F.min(name).alias("minimum"),
            F.max(name).alias("maximum"),
        )
        for name in columns
    ]
    summary = finite.agg(array(*column_stats).alias("figures")).select(
        inline("figures")
    )
    melted = melt(finite, [], columns, "measure", "value", "double")
    return summary.join(
        exact_quantiles(melted, "value", QUARTILES, ["measure"]), "measure", "left"
    ).select("measure", "n", "missing", "mean", "std", "minimum", *QUARTILES, "maximum")


def class_balance(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the positive and negative label counts and the positive rate per group."""
    positives = count_if(col(label_col))
    return df.groupBy(*by).agg(
        positives.alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
        try_divide(positives, count(label_col)).alias("positive_share"),
    )


def frequencies(df: DataFrame, *columns: str) -> DataFrame:
    """Count the ``rows`` for each distinct combination of values in `columns`."""
    return df.groupBy(*columns).agg(count("*").alias("rows"))


def histogram(
    df: DataFrame, value_col: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute an equal-width histogram of each group's finite values, including empty bins.

    A group with a single distinct value uses the range [value - 0.5, value + 0.5].
    """
    values = df.filter(is_finite(value_col)).select(
        group_key(by).alias("_group"), col(value_col).cast("double").alias("x")
    )
    margin = when(F.min("x") == F.max("x"), 0.5).otherwise(0.0)
    ranges = prepare_lookup(
        values.groupBy("_group").agg(
            (F.min("x") - margin).alias("low"),
            (F.max("x") + margin).alias("high"),
            count("*").alias("n"),
        )
    )
    low = col("low")
    span = col("high") - col("low")
    bin_index = least(
        floor(try_divide(num_bins * (col("x") - low), span) + _BIN_EDGE_TOLERANCE),
        lit(num_bins - 1),
    )
    bin_counts = (
        values.join(ranges, "_group")
        .withColumn("place", bin_index)
        .groupBy("_group", "low", "high", "n")
        .agg(
            array(
                *(count_if(col("place") == index) for index in range(num_bins))
            ).alias("counts")
        )
    )
    return bin_counts.select("*", posexplode("counts").alias("bin", "rows")).select(
        *(f"_group.{name}" for name in by),
        "bin",
        (low + span * col("bin") / num_bins).alias("bin_low"),
        (low + span * (col("bin") + 1) / num_bins).alias("bin_high"),
        "rows",
        try_divide(col("rows") / col("n"), span / num_bins).alias("density"),
    )


def profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], unknown_marker: str
) -> DataFrame:
    """Count records, nulls, `unknown_marker` values and exact distinct values per group and ``attribute``."""
    # Adding zero normalizes -0.0 to 0.0; otherwise they would cast to different strings.
    normalized_floats = {
        name: col(name) + 0.0
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    melted = melt(
        df.withColumns(normalized_floats), by, columns, "attribute", "value", "string"
    )
    value, row_count = col("value"), col("rows")
    return (
        frequencies(melted, *by, "attribute", "value")
        .groupBy(*by, "attribute")
        .agg(
            F.sum(row_count).alias("records"),
            sum_or_zero(when(value.isNull(), row_count)).alias("nulls"),
            sum_or_zero(when(value == unknown_marker, row_count)).alias("unknowns"),
            count(value).alias("distinct_values"),
        )
    )
