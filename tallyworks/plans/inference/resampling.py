"""Resampling-based inference for cases where parametric assumptions may not hold."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    lit,
    percentile,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tallyworks.models.bootstrap import bootstrap
from tallyworks.models.distributions import normal_quantile
from tallyworks.operators.frames import create_local_df
from tallyworks.operators.sampling import sample_with_replacement
from tallyworks.plans import command
from tallyworks.plans.inference.samples import (
    GROUP_A,
    SIGNIFICANCE_LEVEL,
    SampleStats,
    load_distances,
    summarise,
)
from tallyworks.storage import JobOutputs

REPLICATES = 10_000
SEED = 47


def _bootstrap_differences(
    values: DataFrame,
    stats_a: SampleStats,
    stats_b: SampleStats,
    statistic: str,
    replicates: int,
    seed: int,
) -> DataFrame:
    """Return the ``difference`` in a statistic (group A minus group B) for each bootstrap replicate."""
    resampled = bootstrap(
        values.dropna(subset=["group"]), [stats_a.mean, stats_b.mean], replicates, seed
    )
    signed_stat = when(col("group") == GROUP_A, col(statistic)).otherwise(
        -col(statistic)
    )
    return resampled.groupBy("replicate").agg(F.sum(signed_stat).alias("difference"))


@command
def bootstrap_mean_interval(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    replicates: int = REPLICATES,
    seed: int = SEED,
    values_csv: str | None = None,
) -> DataFrame:
    """Bootstrap a 95% confidence interval and a 95% lower bound for the mean distance; write the replicate means."""
    values = load_distances(spark, data_dir, values_csv)
    stats, _, _ = summarise(values)
    rows = []
    if stats:
        resampled = bootstrap(
            values.withColumn("group", lit(0)), [stats.mean], replicates, seed
        )
        means = resampled.select("replicate", (col("shift") + stats.mean).alias("mean"))
        means = JobOutputs(spark, output, "bootstrap_mean_interval").save(
            "replicates", means
        )
        std_error, bounds = means.agg(
            stddev_pop("mean"), percentile("mean", [0.025, 0.05, 0.975])
        ).first()
        rows.append((stats.n, replicates, stats.mean, std_error, *bounds))
    return create_local_df(
        spark,
        rows,
        "n bigint, replicates int, mean double, std_error double, ci_low double, lower_bound double, ci_high double",
    )


@command
def bootstrap_std_difference(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    replicates: int = REPLICATES,
    seed: int = SEED,
    values_csv: str | None = None,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for the difference in group standard deviations; write the replicates."""
    values = load_distances(spark, data_dir, values_csv)
    _, stats_a, stats_b = summarise(values)
    rows = []
    if stats_a and stats_b:
        outputs = JobOutputs(spark, output, "bootstrap_std_difference")
        diffs = outputs.save(
            "replicates",
            _bootstrap_differences(values, stats_a, stats_b, "std", replicates, seed),
        )
        ci_low, ci_high = diffs.agg(percentile("difference", [0.025, 0.975])).first()[0]
        observed = math.sqrt(stats_a.variance) - math.sqrt(stats_b.variance)
        rows.append(
            (
                stats_a.n,
                stats_b.n,
                replicates,
                observed,
                ci_low,
                ci_high,
                not ci_low <= 0 <= ci_high,
            )
        )
    schema = "n_a bigint, n_b bigint, replicates int, observed double, ci_low double, ci_high double, differs boolean"
    return create_local_df(spark, rows, schema)


@command
def bootstrap_mean_test(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    replicates: int = REPLICATES,
    seed: int = SEED,
    values_csv: str | None = None,
) -> DataFrame:
    """Test whether group A has the higher mean by resampling both groups shifted to a common mean."""
    values = load_distances(spark, data_dir, values_csv)
    _, stats_a, stats_b = summarise(values)
    rows = []
    if stats_a and stats_b:
        outputs = JobOutputs(spark, output, "bootstrap_mean_test")
        # The common mean cancels out in the difference, leaving each group's shift from its own mean.
        diffs = outputs.save(
            "replicates",
            _bootstrap_differences(values, stats_a, stats_b, "shift", replicates, seed),
        )
        observed = stats_a.mean - stats_b.mean
        p_value = diffs.filter(col("difference") >= observed).count() / replicates
        rows.append(
            (
                stats_a.n,
                stats_b.n,
                replicates,
                observed,
                p_value,
                p_value < SIGNIFICANCE_LEVEL,
            )
        )
    schema = "n_a bigint, n_b bigint, replicates int, observed double, p_value double, reject boolean"
    return create_local_df(spark, rows, schema)


@command
def sampling_distribution(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (10, 50),
    samples: int = 365,
    seed: int = SEED,
) -> DataFrame:
    """Sample riders repeatedly and return each sample mean with the population mean and expected standard error."""
    values = load_distances(spark, data_dir)
    population = summarise(values)[0] or SampleStats(0, 0.0, 0.0)
    draws = sample_with_replacement(
        values.drop("group"), "rider_id", sizes, samples, seed
    )
    return draws.groupBy("sample_size", "sample_no").agg(
        sort_array(collect_list(struct("draw_no", "rider_id")))["rider_id"].alias(
            "rider_ids"
        ),
        avg("value").alias("sample_mean"),
        lit(population.mean).alias("population_mean"),
        sqrt(population.variance / col("sample_size")).alias("expected_se"),
    )


@command
def central_limit_check(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (10, 50),
    samples: int = 365,
    seed: int = SEED,
) -> DataFrame:
    """Report the observed and expected standard error and the 95% interval coverage for each sample size."""
    sampling_error = col("sample_mean") - col("population_mean")
    is_covered = F.abs(sampling_error) <= normal_quantile(0.975) * col("expected_se")
    means = sampling_distribution(spark, data_dir, sizes, samples, seed)
    return means.groupBy("sample_size", "population_mean", "expected_se").agg(
        avg("sample_mean").alias("mean_of_means"),
        stddev_pop("sample_mean").alias("observed_se"),
        avg(is_covered.cast("int")).alias("coverage"),
    )
