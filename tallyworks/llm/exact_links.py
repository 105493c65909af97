"""Compute exact counts of similar sets within each candidate group, without enumerating the pairs.

Each group is split into blocks of bounded size, and a task compares two blocks with one matrix product. A group too
large for one block usually consists of near-duplicates of one text. Jaccard distance obeys the triangle inequality, so
the group's core (the sets within half the allowed distance of the consensus set) is a clique and needs no comparisons.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tallyworks.llm.chosen_path import component_labels
from tallyworks.llm.words import counts_to_bounds, bounds_to_row_indices
from tallyworks.operators.joins import prepare_lookup
from tallyworks.storage import materialize

# Target number of shingles per block. Each set counts as at least `_MIN_WEIGHT` shingles.
BLOCK_SHINGLES = 1 << 19
_MIN_WEIGHT = 1 << 10
_COLUMNS_PER_PRODUCT = 1 << 12
_EPSILON = 1e-12
_TILE_KEYS = ("group", "low", "high")


def _similarity_mask(
    sets: pa.Array, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a symmetric adjacency matrix of similar pairs between `left` and `right` sets, excluding self-pairs."""
    sizes = sets.value_lengths().to_numpy()
    codes = pd.factorize(sets.flatten().to_numpy())[0]
    row_idx = bounds_to_row_indices(counts_to_bounds(sizes))
    is_shared = (
        (np.bincount(codes) > 1)
        & (np.bincount(codes, left[row_idx]) > 0)
        & (np.bincount(codes, right[row_idx]) > 0)
    )
    rows = row_idx[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlap = np.zeros((left.sum(), right.sum()))
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_PRODUCT, n_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_PRODUCT)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += incidence[left] @ incidence[right].T
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[np.ix_(left, right)] = (
        overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold - _EPSILON
    )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _batch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into one batch for each (group, low, high)."""

    def iter_runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEYS])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield keys[start].tolist(), batch[start:end]

    for _, parts in groupby(iter_runs(), key=lambda run: run[0]):
        yield pa.concat_batches([rows for _, rows in parts])


def _compare_tiles(sets: DataFrame, threshold: float) -> DataFrame:
    """Compare every pair of blocks in a group, unless both are core blocks. Core blocks have negative ids."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _batch_by_tile(batches):
            block, low, high, copies = (
                tile[name].to_numpy() for name in ("block", "low", "high", "copies")
            )
            adjacency = _similarity_mask(
                tile["shingles"], block == low, block == high, threshold
            )
            columns = {
                "node": tile["node"],
                "links": adjacency @ copies,
                "to": tile["node"].take(component_labels(adjacency)),
            }
            yield pa.record_batch(columns).filter(adjacency.any(axis=1))

    core_block = when(col("core"), -1 - pmod(xxhash64("node"), "core_blocks"))
    sets = sets.withColumn(
        "block", core_block.otherwise(pmod(xxhash64("node"), "rim_blocks"))
    )
    other_blocks = sequence(
        when(col("core"), 0).otherwise(-col("core_blocks")), col("rim_blocks") - 1
    )
    replicated = sets.where(col("rim_blocks") > 0).withColumn(
        "other", explode(other_blocks)
    )
    low = least("block", "other").alias("low")
    high = greatest("block", "other").alias("high")
    tiles = replicated.select(
        "group", low, high, "block", "node", "copies", "shingles"
    ).repartition(*_TILE_KEYS)
    return tiles.sortWithinPartitions(*_TILE_KEYS).mapInArrow(
        compare_batches, "node bigint, links bigint, to bigint"
    )


def _with_core_flag(sets: DataFrame, threshold: float) -> DataFrame:
    """Add ``core``: whether a set is close to the consensus, the shingles found in most of its group's ``members``."""
    exploded = sets.select("group", "members", explode("shingles").alias("shingle"))
    majority = (
        exploded.groupBy(*exploded.columns)
        .count()
        .where(2 * col("count") > col("members"))
    )
    consensus = prepare_lookup(
        majority.groupBy("group").agg(collect_list("shingle").alias("consensus"))
    )
    joined = sets.join(consensus, "group", "left")
    overlap = array_size(array_intersect("shingles", "consensus"))
    similarity = overlap / (size("shingles") + array_size("consensus") - overlap)
    return joined.withColumn(
        "core", coalesce(similarity >= (1 + threshold) / 2, lit(False))
    ).drop("consensus")


def find_exact_links(
    sets: DataFrame, threshold: float, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Verify the candidates in a materialized (node, group, copies, size, shingles) table by exact Jaccard similarity.

    Each ``shingles`` array must hold ``size`` distinct values. Returns (node, links, to) rows. A node's ``links`` sum
    to the total ``copies`` of all other similar sets in its group, and the edges from ``node`` to ``to`` have exactly
    the same connected components as the full similarity graph.
    """
    weight = least(greatest("size", lit(_MIN_WEIGHT)) / block_shingles, lit(0.5))
    groups = sets.groupBy("group").agg(
        count("*").alias("members"), F.sum(weight).alias("weight")
    )
    large_groups = prepare_lookup(groups.where(col("weight") > 1).drop("weight"))
    single_block_layout = {
        "core": lit(False),
        "core_blocks": lit(0),
        "rim_blocks": lit(1),
    }
    small_group_sets = sets.join(large_groups, "group", "left_anti").withColumns(
        single_block_layout
    )
    if large_groups.isEmpty():
        return _compare_tiles(small_group_sets, threshold)

    large_group_sets = materialize(
        _with_core_flag(sets.join(large_groups, "group"), threshold)
    )
    layout = large_group_sets.groupBy("group").agg(
        ceil(F.sum(when(col("core"), weight).otherwise(0))).alias("core_blocks"),
        ceil(F.sum(when(~col("core"), weight).otherwise(0))).alias("rim_blocks"),
        F.sum(when(col("core"), col("copies"))).alias("core_copies"),
        F.min(when(col("core"), col("node"))).alias("to"),
    )
    large_group_sets = large_group_sets.join(prepare_lookup(layout), "group")
    core_links = large_group_sets.where("core").select(
        "node", (col("core_copies") - col("copies")).alias("links"), "to"
    )
    return _compare_tiles(
        small_group_sets.unionByName(
            large_group_sets.select(*small_group_sets.columns)
        ),
        threshold,
    ).unionByName(core_links)
