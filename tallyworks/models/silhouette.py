"""Euclidean silhouette scores without computing all pairwise distances.

A point's mean squared distance to a cluster is computed exactly from the cluster's mean and variance.
Its mean distance is slightly smaller than the square root of that, by a nearly constant factor.
Only this factor is estimated from a sample of the cluster, sized according to the error tolerance.
A cluster with fewer distinct points than the sample size is used in full, giving an exact result.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from tallyworks.functions.hashing import uniform_int
from tallyworks.models.points import (
    Block,
    iter_blocks,
    coordinates,
    squared_lengths,
    values_at,
)
from tallyworks.operators.batches import to_vector
from tallyworks.operators.sampling import priority_sample
from tallyworks.storage import materialize

# Approximate number of clusters sent to the tasks at once. More clusters require additional passes over the points.
CLUSTERS_PER_PASS = 256

_CLUSTER_KEYS = ["labelling", "cluster"]


class _Cluster(NamedTuple):
    labelling: int
    name: object
    size: float
    mean: np.ndarray
    radius: float
    sample: pa.Array
    shares: np.ndarray

    def mean_distances(self, block: Block) -> np.ndarray:
        dot_products = block.values @ values_at(self.sample, block.places).T
        sq_dists = np.maximum(
            block.squared_lengths[:, None]
            + squared_lengths(self.sample)
            - 2 * dot_products,
            0,
        )
        exact = block.squared_distances(self.mean[None])[:, 0] + self.radius
        sampled = sq_dists @ self.shares
        correction = np.divide(
            exact, sampled, out=np.zeros_like(exact), where=sampled > 0
        )
        return np.sqrt(sq_dists, out=sq_dists) @ self.shares * np.sqrt(correction)


def _describe_clusters(
    points: DataFrame, width: int, sample_size: int, seed: int
) -> list[_Cluster]:
    weighted_value = col("weight") * col("value")
    entries = points.select(*_CLUSTER_KEYS, "weight", coordinates(points)).groupBy(
        *_CLUSTER_KEYS, "place"
    )
    entries = entries.agg(
        F.sum(weighted_value).alias("total"),
        F.sum(weighted_value * col("value")).alias("squares"),
    )
    moments = entries.groupBy(*_CLUSTER_KEYS).agg(
        collect_list(struct("place", "total", "squares"))
    )
    sample = priority_sample(
        points, "vector", "weight", sample_size, seed, _CLUSTER_KEYS
    )
    samples = sample.groupBy(*_CLUSTER_KEYS).agg(
        sort_array(collect_list(struct("rank", "vector", "weight")))
    )
    joined = (
        points.groupBy(*_CLUSTER_KEYS)
        .sum("weight")
        .join(moments, _CLUSTER_KEYS)
        .join(samples, _CLUSTER_KEYS)
    )
    clusters = []
    for *scalars, cluster_moments, cluster_sample in zip(
        *joined.toArrow().columns, strict=True
    ):
        labelling, name, size = (scalar.as_py() for scalar in scalars)
        (indices, sums, sums_of_squares), mean = map(
            to_vector, cluster_moments.values.flatten()
        ), np.zeros(width)
        mean[indices] = sums / size
        _, vectors, weights = pa.concat_arrays([cluster_sample.values]).flatten()
        variance = max(sums_of_squares.sum() / size - mean @ mean, 0.0)
        weights = to_vector(weights)
        clusters.append(
            _Cluster(
                labelling, name, size, mean, variance, vectors, weights / weights.sum()
            )
        )
    return clusters


def _update_mean_distances(points: DataFrame, clusters: list[_Cluster]) -> DataFrame:
    """Update each point's mean intra-cluster distance (``own``) and mean nearest-cluster distance (``nearest``)."""

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for labelling in np.unique(batch["labelling"]):
                members = batch.filter(to_vector(batch["labelling"]) == labelling)
                labels, intra, nearest = (
                    to_vector(members[name]).copy()
                    for name in ("cluster", "own", "nearest")
                )
                for rows, block in iter_blocks(members["vector"]):
                    for cluster in (
                        cluster
                        for cluster in clusters
                        if cluster.labelling == labelling
                    ):
                        distance = cluster.mean_distances(block)
                        in_cluster = labels[rows] == cluster.name
                        leave_one_out_factor = (
                            cluster.size / (cluster.size - 1)
                            if cluster.size > 1
                            else np.nan
                        )
                        intra[rows] = np.where(
                            in_cluster, distance * leave_one_out_factor, intra[rows]
                        )
                        nearest[rows] = np.minimum(
                            nearest[rows], np.where(in_cluster, np.inf, distance)
                        )
                yield pa.record_batch(
                    [*members.columns[:-2], intra, nearest], members.column_names
                )

    return points.mapInArrow(update_batches, points.schema)


def cluster_silhouettes(
    points: DataFrame,
    width: int,
    error: float = 0.01,
    seed: int = 42,
    clusters_per_pass: int = CLUSTERS_PER_PASS,
) -> DataFrame:
    """Return the ``size`` and mean ``silhouette`` per ``labelling`` and ``cluster``.

    `points` has those two key columns and each distinct ``vector`` of dimension `width`, with its ``weight``.
    The silhouette is null if a labelling has only one cluster.

    The estimated factor lies between 0 and 1, so its standard deviation is at most 0.5. The sample size is chosen
    to give a standard error of `error` in that worst case.
    """
    points = points.select(*_CLUSTER_KEYS, "weight", "vector")
    sample_size = math.ceil((0.5 / error) ** 2)
    num_passes = (
        points.select(*_CLUSTER_KEYS).distinct().count() // clusters_per_pass + 1
    )
    distances = points.withColumns({"own": lit(0.0), "nearest": lit(math.inf)})
    for pass_index in range(num_passes):
        members = points.filter(
            uniform_int(num_passes, seed, *_CLUSTER_KEYS) == pass_index
        )
        clusters = _describe_clusters(members, width, sample_size, seed)
        distances = _update_mean_distances(
            materialize(distances) if pass_index else distances, clusters
        )
    silhouette = expr(
        "nanvl(nvl(try_divide(nearest - own, greatest(own, nearest)), 0), 0)"
    )
    scored = distances.withColumn(
        "silhouette", when(col("nearest") < math.inf, silhouette)
    )
    return scored.groupBy("labelling", "cluster").agg(
        F.sum("weight").alias("size"),
        (F.sum(col("weight") * col("silhouette")) / F.sum("weight")).alias(
            "silhouette"
        ),
    )


def mean_silhouettes(points: DataFrame, width: int) -> DataFrame:
    """Return the cluster count, minimum and maximum cluster size, and mean silhouette per ``labelling``."""
    return (
        cluster_silhouettes(points, width)
        .groupBy("labelling")
        .agg(
            count("*").alias("clusters"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            (F.sum(col("size") * col("silhouette")) / F.sum("size")).alias(
                "silhouette"
            ),
        )
    )
