"""Select the number of clusters and principal components for customer segmentation."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays, transform

from tallyworks.functions.hashing import uniform
from tallyworks.functions.numeric import constant
from tallyworks.models.kmeans import (
    RESTARTS,
    TOLERANCE,
    Clustering,
    assign_clusters,
    fit_kmeans,
    fit_point_sets,
)
from tallyworks.models.projections import variance_spectrum
from tallyworks.models.silhouette import mean_silhouettes
from tallyworks.operators.frames import create_local_df
from tallyworks.plans import command
from tallyworks.plans.segments.customers import OfferMatrix, load_responses
from tallyworks.storage import JobOutputs, materialize

SEGMENT_COUNTS = tuple(range(2, 11))
SEED = 42

_UNIFORM_VALUES_PER_TASK = 16_000_000


@command
def segment_count_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    counts: Sequence[int] = SEGMENT_COUNTS,
    restarts: int = RESTARTS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute the k-means elbow curve and mean silhouette score for each k, and write the cluster assignments."""
    schema = (
        "k int, customers bigint, total_ss double, within_ss double, smallest bigint, largest bigint, "
        "silhouette double, best boolean"
    )
    matrix = OfferMatrix.of(load_responses(spark, data_dir))
    points = matrix.points()
    models = fit_kmeans(points, matrix.width, [1, *counts], restarts, tolerance)
    baseline = models.pop(1, None)
    if not models:
        return create_local_df(spark, [], schema)
    clusters = explode(
        map_from_arrays(lit(list(models)), assign_clusters(list(models.values())))
    )
    assignments = matrix.customers().select(
        "customer_name", clusters.alias("k", "cluster_id")
    )
    JobOutputs(spark, output, "segment_count_sweep").save("assignments", assignments)
    labelled = materialize(points.select("*", clusters.alias("labelling", "cluster")))
    results = sorted(mean_silhouettes(labelled, matrix.width).collect())
    best_k = max(results, key=lambda result: result.silhouette).labelling
    rows = [
        (
            k,
            int(baseline.sizes[0]),
            baseline.within_ss,
            models[k].within_ss,
            smallest,
            largest,
            silhouette,
            k == best_k,
        )
        for k, _, smallest, largest, silhouette in results
    ]
    return create_local_df(spark, rows, schema)


def _generate_reference_sets(
    spark: SparkSession, baseline: Clustering, num_sets: int
) -> DataFrame:
    """Sample `num_sets` sets, one point per customer, uniformly from the bounding box of the binary vectors."""
    num_points = num_sets * int(baseline.sizes[0])
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        num_points * baseline.means.size // _UNIFORM_VALUES_PER_TASK,
    )
    lower_bounds = constant(np.floor(baseline.means[0]).tolist(), "array<double>")
    vector = transform(
        lower_bounds, lambda low, axis: low + (1 - low) * uniform(SEED, "id", axis)
    )
    return spark.range(0, num_points, 1, num_tasks).select(
        (col("id") % num_sets).cast("int").alias("point_set"),
        vector.alias("vector"),
        lit(1).alias("weight"),
    )


@command
def segment_gap_statistic(
    spark: SparkSession,
    data_dir: str,
    counts: Sequence[int] = SEGMENT_COUNTS,
    random_sets: int = 10,
    restarts: int = 4,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Select k using the gap statistic with uniform reference sets (Tibshirani et al., 2001).

    The customer data and reference sets are clustered with the same number of restarts and the same tolerance.
    """
    matrix = OfferMatrix.of(load_responses(spark, data_dir))
    points = matrix.points()
    num_distinct = points.count()
    counts = sorted(k for k in counts if k < num_distinct)
    rows = []
    if counts:
        models = fit_kmeans(points, matrix.width, [1, *counts], restarts, tolerance)
        ref_sets = _generate_reference_sets(spark, models[1], random_sets)
        ref_models = fit_point_sets(ref_sets, matrix.width, counts, restarts, tolerance)
        ref_log_ss = np.log(
            [
                [ref_models[index, k].within_ss for k in counts]
                for index in range(random_sets)
            ]
        )
        log_ss = np.log([models[k].within_ss for k in counts])
        gaps = ref_log_ss.mean(axis=0) - log_ss
        std_errors = ref_log_ss.std(axis=0) * math.sqrt(1 + 1 / random_sets)
        best_index = np.append(gaps[:-1] >= (gaps - std_errors)[1:], True).argmax()
        metrics = zip(
            counts, log_ss, ref_log_ss.mean(axis=0), gaps, std_errors, strict=True
        )
        rows = [
            (k, int(models[1].sizes[0]), *values, k == counts[best_index])
            for k, *values in metrics
        ]
    return create_local_df(
        spark,
        rows,
        "k int, customers bigint, log_ss double, reference_log_ss double, gap double, spread double, chosen boolean",
    )


@command
def offer_variance_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance of each principal component of the customer-offer matrix."""
    matrix = OfferMatrix.of(load_responses(spark, data_dir))
    rows = []
    if matrix.width:
        variances = variance_spectrum(matrix.points(), matrix.width)
        if variances.any():
            components = range(1, len(variances) + 1)
            cumulative = variances.cumsum()
            rows = zip(
                components,
                variances,
                variances / cumulative[-1],
                cumulative / cumulative[-1],
                strict=True,
            )
    return create_local_df(
        spark,
        rows,
        "component int, variance double, share double, cumulative_share double",
    )
