"""Confidence intervals and significance tests computed from sample means and variances."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_samp,
    when,
)

from tallyworks.functions import normal
from tallyworks.functions.numeric import is_finite, has_multiple_values
from tallyworks.models.distributions import (
    normal_above,
    normal_quantile,
    student_t_quantile,
    two_sided_p_value,
)
from tallyworks.operators.frames import melt, create_local_df
from tallyworks.operators.joins import prepare_lookup
from tallyworks.operators.quantiles import box_statistics
from tallyworks.plans import command
from tallyworks.plans.inference.samples import (
    GROUP_A,
    SIGNIFICANCE_LEVEL,
    SampleStats,
    load_distances,
    summarise,
)
from tallyworks.sources.tables import load_table

SUCCESS_METRICS = ("trips_in_first_30_days", "avg_dist", "surge_pct")
TAIL_FEATURES = ("avg_dist", "avg_surge", "trips_in_first_30_days")
TAIL_SCORES = range(-1, 6)
_ROUNDING_TOLERANCE = 1e-9


def _confidence_bounds(sample: SampleStats, level: float) -> tuple:
    n, mean, variance = sample
    if n == 1:
        return n, mean, 0.0, None, mean, mean, None, None, None
    z_margin = normal_quantile((1 + level) / 2) * math.sqrt(variance / n)
    t_margin = student_t_quantile((1 + level) / 2, n - 1) * math.sqrt(
        sample.squared_error
    )
    lower_bound = mean - student_t_quantile(level, n - 1) * math.sqrt(variance / n)
    std_devs = math.sqrt(variance), math.sqrt(n * sample.squared_error)
    return (
        n,
        mean,
        *std_devs,
        mean - z_margin,
        mean + z_margin,
        mean - t_margin,
        mean + t_margin,
        lower_bound,
    )


@command
def mean_confidence_bounds(
    spark: SparkSession,
    data_dir: str,
    level: float = 0.95,
    values_csv: str | None = None,
) -> DataFrame:
    """Estimate each cohort's mean distance, with z and t confidence intervals and a one-sided lower bound."""
    cohorts = zip(
        ("all", "black_car", "other"),
        summarise(load_distances(spark, data_dir, values_csv)),
        strict=True,
    )
    return create_local_df(
        spark,
        [
            (name, *_confidence_bounds(sample, level))
            for name, sample in cohorts
            if sample
        ],
        "cohort string, n bigint, mean double, std_population double, std_sample double, "
        "z_low double, z_high double, t_low double, t_high double, lower_bound double",
    )


@command
def two_sample_tests(
    spark: SparkSession, data_dir: str, values_csv: str | None = None
) -> DataFrame:
    """Compare the mean distances of premium and other riders using pooled t, Welch's t and z tests."""
    _, a, b = summarise(load_distances(spark, data_dir, values_csv))
    rows = []
    if a and b and min(a.n, b.n) > 1 and (a.variance or b.variance):
        pooled_dof = a.n + b.n - 2.0
        pooled_var = (
            (a.n * a.variance + b.n * b.variance) / pooled_dof * (1 / a.n + 1 / b.n)
        )
        welch_var = a.squared_error + b.squared_error
        welch_dof = welch_var**2 / (
            a.squared_error**2 / (a.n - 1) + b.squared_error**2 / (b.n - 1)
        )
        for name, variance, dof in (
            ("pooled", pooled_var, pooled_dof),
            ("welch", welch_var, welch_dof),
            ("z", welch_var, None),
        ):
            statistic = (a.mean - b.mean) / math.sqrt(variance)
            p_value = two_sided_p_value(statistic, dof)
            rows.append(
                (
                    name,
                    a.n,
                    b.n,
                    a.mean - b.mean,
                    statistic,
                    dof,
                    p_value,
                    p_value < SIGNIFICANCE_LEVEL,
                )
            )
    return create_local_df(
        spark,
        rows,
        "test_name string, n_a bigint, n_b bigint, difference double, statistic double, df double, "
        "p_value double, reject boolean",
    )


def experiment_readout(
    df: DataFrame, treatment_col: str, metrics: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compare arm b (`treatment_col` is true) with arm a per group and metric: means, lift and a one-sided z-test.

    Each comparison requires at least two finite values per arm. The test result is null if both arms are constant.
    """
    long_df = melt(
        df.dropna(subset=[treatment_col, *by]),
        [treatment_col, *by],
        metrics,
        "metric",
        "value",
        "double",
    )
    a, b = (
        when(col(treatment_col) == is_treated, col("value"))
        for is_treated in (False, True)
    )
    std_error = sqrt(
        try_divide(var_samp(a), count(a)) + try_divide(var_samp(b), count(b))
    )
    arm_stats = (
        long_df.filter(is_finite("value"))
        .groupBy(*by, "metric")
        .agg(
            count(a).alias("n_a"),
            count(b).alias("n_b"),
            avg(a).alias("mean_a"),
            avg(b).alias("mean_b"),
            (try_divide(avg(b), avg(a)) - 1).alias("lift"),
            when(
                has_multiple_values(a) | has_multiple_values(b),
                try_divide(avg(b) - avg(a), std_error),
            ).alias("z"),
        )
        .filter("n_a > 1 and n_b > 1")
    )
    results = arm_stats.withColumn("p_value", normal.normal_sf(col("z")))
    p_value = col("p_value")
    return results.withColumns(
        {
            "p_value": normal.zero_small_p_value(p_value),
            "b_wins": p_value < SIGNIFICANCE_LEVEL,
        }
    )


@command
def ab_test_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare premium and other riders in each city as the two arms of an A/B test."""
    return experiment_readout(
        load_table(spark, data_dir, "riders"),
        "black_car_user",
        SUCCESS_METRICS,
        ["city"],
    )


@command
def normal_tail_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's observed share of values above each z-score with the normal tail probability."""
    long_df = melt(
        load_table(spark, data_dir, "riders"),
        [],
        TAIL_FEATURES,
        "feature",
        "value",
        "double",
    )
    long_df = long_df.filter(is_finite("value"))
    feature_stats = long_df.groupBy("feature").agg(
        avg("value").alias("mean"),
        when(has_multiple_values("value"), stddev_pop("value")).alias("std"),
    )
    tail_structs = []
    for z in TAIL_SCORES:
        threshold = col("mean") + z * col("std")
        count_above = count_if(col("value") - threshold > _ROUNDING_TOLERANCE)
        tail_structs.append(
            struct(
                lit(z).alias("z"),
                count("*").alias("n"),
                threshold.alias("threshold"),
                count_above.alias("above"),
                (count_above / count("*")).alias("observed_share"),
                lit(normal_above(z)).alias("normal_share"),
            )
        )
    grouped = long_df.join(prepare_lookup(feature_stats.dropna()), "feature").groupBy(
        "feature", "mean", "std"
    )
    return grouped.agg(array(*tail_structs).alias("tails")).select(
        "feature", inline("tails")
    )


@command
def distance_group_boxes(
    spark: SparkSession, data_dir: str, values_csv: str | None = None
) -> DataFrame:
    """Compute box-plot statistics of each group's distances to check the equal-variance assumption."""
    distances = load_distances(spark, data_dir, values_csv).dropna(subset=["group"])
    return box_statistics(
        distances.withColumn("black_car_user", col("group") == GROUP_A),
        "value",
        ["black_car_user"],
    )
