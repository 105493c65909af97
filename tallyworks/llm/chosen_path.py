"""The Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018), on MinHash sketches of sets.

Each set is sketched as `SKETCH_SIZE` tokens, and the fraction of matching tokens estimates Jaccard similarity. A run
starts with all sets in one bucket. Each bucket samples 1 / threshold sketch positions on average and splits on their
tokens, so a pair at the threshold collides in one child on average, while less similar pairs are quickly separated.
Small buckets are compared by brute force and large ones are split recursively. Independent runs are added until the
target recall is reached.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm.words import (
    counts_to_bounds,
    combine_hashes,
    min_hashes,
    mix64,
    bounds_to_row_indices,
)
from tallyworks.operators.frames import union_all
from tallyworks.operators.joins import prepare_lookup
from tallyworks.storage import materialize

SKETCH_SIZE = 128

# Tree levels expanded between shuffles, and the depth assumed when choosing the initial number of runs.
_LEVELS_PER_STEP = 4
_PLANNED_DEPTH = 12
_MAX_PATHS_IN_MEMORY = 1 << 14


@dataclass(frozen=True)
class ChosenPathConfig:
    """Join settings. A pair with similarity `threshold` or higher is found with probability at least `recall`.

    Buckets of up to `bucket_limit` sets are compared by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1."
            )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching sketch tokens for a pair at the threshold."""
        matches = np.arange(SKETCH_SIZE + 1)
        coefficients = np.array([float(math.comb(SKETCH_SIZE, k)) for k in matches])
        return (
            coefficients
            * self.threshold**matches
            * (1 - self.threshold) ** (SKETCH_SIZE - matches)
        )

    @property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a brute-force match. Uses at most 10% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 10
            )
        )

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall for pairs that must collide for `depth` levels."""
        match_rates, survival, branch_prob = (
            np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE,
            np.ones(SKETCH_SIZE + 1),
            1 / self.threshold - 1,
        )
        survival[: self.least_agreement] = 0
        for _ in range(depth):
            survival = 1 - (1 - match_rates * survival) * (
                1 - branch_prob * match_rates * survival
            )
        pmf = self._agreement_chances()
        return next(
            runs for runs in count(1) if pmf @ (1 - survival) ** runs <= 1 - self.recall
        )


def compute_sketches(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Compute a binary MinHash sketch for each non-empty set of fingerprints."""
    tokens = mix64(min_hashes(hashes, bounds, SKETCH_SIZE).astype(np.uint64)).astype(
        np.uint16
    )
    return pa.array(map(np.ndarray.tobytes, tokens), pa.binary())


def _decode_sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(
        -1, SKETCH_SIZE
    )


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric boolean adjacency matrix with the lowest node in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _expand_paths(frontier: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Expand each set's ``paths`` by `_LEVELS_PER_STEP` levels, returning (node, parent, path) bucket assignments."""
    branch_cutoff = np.uint64(round((1 / config.threshold - 1) * 2**32))

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _decode_sketches(batch["sketch"]).ravel()
            parents = batch["paths"].flatten().to_numpy()
            row_idx = bounds_to_row_indices(
                counts_to_bounds(batch["paths"].value_lengths())
            )
            nodes = batch["node"].to_numpy()
            for start in range(0, len(parents), _MAX_PATHS_IN_MEMORY):
                parent_idx = np.arange(
                    start, min(start + _MAX_PATHS_IN_MEMORY, len(parents))
                )
                paths = mix64(parents[parent_idx].view(np.uint64))
                for _ in range(_LEVELS_PER_STEP):
                    branch_mask = paths >> 32 < branch_cutoff
                    parent_idx = np.append(parent_idx, parent_idx[branch_mask])
                    paths = np.append(paths, mix64(~paths[branch_mask]))
                    paths = combine_hashes(
                        paths,
                        tokens[
                            row_idx[parent_idx] * SKETCH_SIZE
                            + (paths % SKETCH_SIZE).astype(np.int64)
                        ],
                    )
                columns = [
                    nodes[row_idx[parent_idx]],
                    parents[parent_idx],
                    paths.view(np.int64),
                ]
                yield pa.record_batch(columns, names=["node", "parent", "path"])

    return frontier.select("node", "sketch", "paths").mapInArrow(
        expand_batches, "node bigint, parent bigint, path bigint"
    )


def _split(
    sets: DataFrame, runs: range, config: ChosenPathConfig
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Split the buckets of `runs`, yielding small buckets (as ``nodes`` arrays) and dense-bucket edges at each step.

    A bucket is dense if splitting shrank it less than expected for sets at the threshold. Its sets are mostly similar
    and would never separate, so each is linked to the lowest node. All other buckets shrink geometrically.
    """
    frontier = sets.withColumn(
        "paths", array(*(xxhash64(lit(config.seed), lit(run)) for run in runs))
    )
    parents = sets.limit(0).select(
        col("node").alias("parent"), col("node").alias("parent_size")
    )
    while True:
        assignments = _expand_paths(frontier, config)
        sizes = assignments.groupBy("path", "parent").agg(
            F.count("*").alias("size"), F.min("node").alias("first")
        )
        has_shrunk = (
            col("size")
            < col("parent_size") * min(config.threshold, 0.9) ** _LEVELS_PER_STEP
        )
        large_buckets = sizes.filter(col("size") > config.bucket_limit).join(
            parents, "parent", "left"
        )
        large_buckets = prepare_lookup(
            large_buckets.select(
                "path",
                "size",
                "first",
                coalesce(has_shrunk, lit(True)).alias("thinned"),
            )
        )
        # Keep one row per set in large buckets, so that no single task has to collect an entire large bucket.
        keyed = assignments.join(large_buckets, "path", "left").withColumn(
            "alone", when(col("size") > 0, col("node"))
        )
        buckets = keyed.groupBy("path", "alone", "first", "thinned").agg(
            collect_set("node").alias("nodes")
        )
        buckets = materialize(
            buckets.filter(col("alone").isNotNull() | (size("nodes") > 1))
        )
        small_buckets = buckets.filter(col("alone").isNull()).select(
            sort_array("nodes").alias("nodes")
        )
        yield small_buckets, buckets.filter(~col("thinned")).select(
            col("first").alias("a"), col("alone").alias("b")
        )
        unresolved = buckets.filter("thinned")
        if unresolved.isEmpty():
            return
        paths = unresolved.groupBy(col("alone").alias("node")).agg(
            collect_list("path").alias("paths")
        )
        frontier = materialize(sets.join(paths, "node"))
        parents = large_buckets.select(
            col("path").alias("parent"), col("size").alias("parent_size")
        )


def _brute_force_edges(
    buckets: DataFrame, sets: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Compare all pairs in each bucket and return edges spanning its connected components, at most one per member."""
    min_matches = config.least_agreement

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sketches = batch["members"].flatten().flatten()
            tokens = _decode_sketches(sketches)
            roots = np.arange(len(nodes))
            for start, end in pairwise(
                counts_to_bounds(batch["members"].value_lengths()).tolist()
            ):
                matches = np.count_nonzero(
                    tokens[start:end, None] == tokens[start:end], axis=2
                )
                roots[start:end] = start + component_labels(matches >= min_matches)
            yield pa.record_batch({"a": nodes.take(roots), "b": nodes}).filter(
                roots != np.arange(len(nodes))
            )

    # Most runs produce the same bucket for a small group of near-duplicates, so deduplicate to compare it only once.
    members = buckets.distinct().select(
        xxhash64("nodes").alias("bucket"), explode("nodes").alias("node")
    )
    grouped = members.join(sets, "node").groupBy("bucket")
    grouped = grouped.agg(collect_list(struct("node", "sketch")).alias("members"))
    return grouped.select("members").mapInArrow(compare_batches, "a bigint, b bigint")


def find_candidate_edges(sets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return edges (a, b) that connect similar sets in a materialized (node, sketch) table.

    The edges span the candidate pairs instead of enumerating them, so the edge count is linear in the number of sets.
    """
    small_buckets = []
    dense_edges = []
    runs_done = 0
    depth = _PLANNED_DEPTH
    while runs_done < (runs := config.runs_needed(depth)):
        for step, (buckets, edges) in enumerate(
            _split(sets, range(runs_done, runs), config), start=1
        ):
            small_buckets.append(buckets)
            dense_edges.append(edges)
            depth = max(depth, step * _LEVELS_PER_STEP)
        runs_done = runs
    return union_all(
        [_brute_force_edges(union_all(small_buckets), sets, config), *dense_edges]
    ).distinct()
