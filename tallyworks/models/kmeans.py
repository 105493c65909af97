"""Batched k-means over multiple point sets, cluster counts and restarts.

Choosing k takes dozens of fits, and Spark ML would scan the data for each of them separately. Here
each scan performs one Lloyd iteration for every active run. Points are rows of ``vector`` and
``weight``, so duplicates can be pre-aggregated. Vectors may be sparse (see
`tallyworks.models.points`); only the centres are stored with all `width` dimensions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from tallyworks.models.points import Block, iter_blocks
from tallyworks.operators.batches import BatchAggregator, from_matrix, to_vector
from tallyworks.operators.frames import cached
from tallyworks.operators.sampling import priority_sample

RESTARTS = 12
TOLERANCE = 1e-4


def _find_nearest_centres(
    block: Block, centre_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the index of each point's nearest centre in each set of centres."""
    # Round so that floating-point noise in the matrix product cannot break ties differently for identical points.
    distances = block.squared_distances(np.vstack(centre_sets)).round(9)
    parts = np.hsplit(
        distances, np.cumsum([len(centres) for centres in centre_sets[:-1]], dtype=int)
    )
    return np.column_stack([part.argmin(axis=1) for part in parts])


@dataclass
class Clustering:
    """An assignment of a point set to its nearest `centres`, with each cluster's total weight and mean."""

    point_set: int
    means: np.ndarray
    centres: np.ndarray | None = None
    sizes: np.ndarray | None = None
    within_ss: float = np.inf

    def step(self, sums: np.ndarray, tolerance: float) -> bool:
        """Apply one Lloyd iteration. Return False if the run has converged or a cluster is empty."""
        sizes = sums[:, 0]
        squared_norm_sums = sums[:, 1]
        vector_sums = sums[:, 2:]
        if not sizes.all():
            return False
        previous_ss, self.centres, self.sizes = self.within_ss, self.means, sizes
        self.means = vector_sums / sizes[:, None]
        self.within_ss = max(
            float(squared_norm_sums.sum() - (vector_sums * self.means).sum()), 0.0
        )
        return previous_ss - self.within_ss > tolerance * self.within_ss


def _cluster_sums(
    batch: pa.RecordBatch, runs: Sequence[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Sum the weights, weighted squared norms and weighted vectors for each run and cluster."""
    parts = []
    for set_id, set_runs in groupby(runs, key=lambda run: run[0]):
        centre_sets = [centres for _, centres in set_runs]
        set_points = batch.filter(to_vector(batch["point_set"]) == set_id)
        *offsets, num_clusters = accumulate(map(len, centre_sets), initial=0)
        sums = np.zeros((num_clusters, 2 + centre_sets[0].shape[1]))
        weights = to_vector(set_points["weight"])
        for rows, block in iter_blocks(set_points["vector"]):
            membership_weights = np.zeros((len(block.values), num_clusters))
            np.put_along_axis(
                membership_weights,
                _find_nearest_centres(block, centre_sets) + offsets,
                weights[rows, None],
                axis=1,
            )
            point_stats = np.c_[
                np.ones(len(membership_weights)), block.squared_lengths, block.values
            ]
            sums[:, np.r_[0, 1, 2 + block.places]] += membership_weights.T @ point_stats
        parts.append(sums)
    return np.vstack(parts)


def _add_centres(
    centres: np.ndarray,
    k: int,
    pool: Block,
    weights: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Extend `centres` up to `k` with greedy k-means++, adding the lowest-cost sampled candidate each time."""
    min_distances = pool.squared_distances(centres).min(axis=1).round(9)
    while len(centres) < k and min_distances.any():
        candidates = pool.written_out(
            rng.choice(
                len(min_distances),
                4,
                p=weights * min_distances / (weights @ min_distances),
            ),
            centres.shape[1],
        )
        candidate_distances = np.minimum(
            min_distances[:, None], pool.squared_distances(candidates).round(9)
        )
        best = (weights @ candidate_distances).argmin()
        centres = np.vstack([centres, candidates[best]])
        min_distances = candidate_distances[:, best]
    return centres


def _select_best_runs(runs: Sequence[Clustering]) -> dict[tuple[int, int], Clustering]:
    sorted_runs = sorted(runs, key=lambda run: round(run.within_ss, 6), reverse=True)
    return {(run.point_set, len(run.means)): run for run in sorted_runs}


def _run_until_converged(
    aggregator: BatchAggregator, runs: list[Clustering], tolerance: float
) -> dict[tuple[int, int], Clustering]:
    active_runs = runs
    while active_runs:
        sums = aggregator.total(
            partial(
                _cluster_sums, runs=[(run.point_set, run.means) for run in active_runs]
            )
        )
        parts = np.split(sums, np.cumsum([len(run.means) for run in active_runs])[:-1])
        active_runs = [
            run
            for run, part in zip(active_runs, parts, strict=True)
            if run.step(part, tolerance)
        ]
    return _select_best_runs(runs)


def fit_point_sets(
    points_df: DataFrame,
    width: int,
    k_values: Sequence[int],
    restarts: int = RESTARTS,
    tolerance: float = TOLERANCE,
    seed: int = 42,
    samples_per_centre: int = 64,
) -> dict[tuple[int, int], Clustering]:
    """Cluster each ``point_set`` for each k; the result is keyed by set and number of clusters.

    Each restart runs until the relative decrease in its within-cluster sum of squares is below `tolerance`. Initial
    centres come from a weighted sample of `samples_per_centre` points for each centre of the largest k.

    A set with fewer than k distinct points gets one cluster per point. The sum of squares never increases from
    k - 1 to k: if it would, the model is refitted from the k - 1 solution plus one additional centre.
    """
    rng = np.random.default_rng(seed)
    with cached(
        points_df.select("point_set", "vector", col("weight").cast("double"))
    ) as points_df:
        sample = priority_sample(
            points_df,
            "vector",
            "weight",
            samples_per_centre * max(k_values),
            seed,
            ["point_set"],
        )
        sample, pools, runs = sample.toArrow().sort_by("rank"), {}, []
        for set_id in sorted(sample["point_set"].unique().to_pylist()):
            rows = sample.filter(sample["point_set"].to_numpy() == set_id)
            pool, weights = pools[set_id] = (
                Block.of(rows["vector"].combine_chunks()),
                rows["weight"].to_numpy(),
            )
            for k in k_values:
                for initial_index in rng.choice(
                    len(weights), (restarts, 1), p=weights / weights.sum()
                ):
                    centres = _add_centres(
                        pool.written_out(initial_index, width), k, pool, weights, rng
                    )
                    runs.append(Clustering(set_id, centres))
        aggregator = BatchAggregator(points_df)
        best_runs = _run_until_converged(aggregator, runs, tolerance)
        for set_id, k in sorted(best_runs):
            previous_run = best_runs.get((set_id, k - 1))
            if previous_run and best_runs[set_id, k].within_ss > previous_run.within_ss:
                extended_run = Clustering(
                    set_id, _add_centres(previous_run.means, k, *pools[set_id], rng)
                )
                best_runs |= _run_until_converged(aggregator, [extended_run], tolerance)
    return best_runs


def fit_kmeans(
    points_df: DataFrame,
    width: int,
    k_values: Sequence[int],
    restarts: int = RESTARTS,
    tolerance: float = TOLERANCE,
) -> dict[int, Clustering]:
    """Cluster one set of points for each k; the result is keyed by number of clusters, ascending."""
    clusterings = fit_point_sets(
        points_df.withColumn("point_set", lit(0)), width, k_values, restarts, tolerance
    )
    return {k: clusterings[set_id, k] for set_id, k in sorted(clusterings)}


def assign_clusters(
    clusterings: Sequence[Clustering], features_col: Column | str = "vector"
) -> Column:
    """Return an array column with the point's cluster index under each of `clusterings`."""
    centre_sets = [clustering.centres for clustering in clusterings]

    @arrow_udf("array<int>")
    def assign(vectors: pa.Array) -> pa.Array:
        return from_matrix(
            np.vstack(
                [
                    _find_nearest_centres(block, centre_sets)
                    for _, block in iter_blocks(vectors)
                ]
            ).astype(np.int32)
        )

    return assign(features_col)


def build_ward_hierarchy(clustering: Clustering) -> dict[int, list[int]]:
    """Merge clusters pairwise with Ward linkage, minimising the increase in the sum of squares at each step.

    The result maps each number of remaining clusters to the merged label of every original cluster.
    """
    means = clustering.means.copy()
    sizes = clustering.sizes.copy()
    labels = np.arange(len(means))
    levels = {len(means): labels.tolist()}
    while len(means) > 1:
        distances = Block(np.arange(means.shape[1]), means).squared_distances(means)
        merge_costs = distances * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
        merge_costs[np.tril_indices(len(means))] = np.inf
        target, source = np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        means[target] = np.average(
            means[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        sizes[target] += sizes[source]
        means = np.delete(means, source, axis=0)
        sizes = np.delete(sizes, source)
        labels = np.where(labels == source, target, labels - (labels > source))
        levels[len(means)] = labels.tolist()
    return levels
