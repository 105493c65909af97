"""Random forests for cross-validated hyperparameter searches, which train thousands of trees on the same rows.

Spark ML traverses each tree one row at a time. Here each task builds histograms for a whole block of binned rows,
Spark shuffles them by tree, and the reduce tasks merge them and select the splits. Each job adds a level to all trees.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, posexplode, when

from tallyworks.models.classifiers import SEED
from tallyworks.models.encoding import TREE_BINS
from tallyworks.operators.batches import from_matrix, to_matrix, to_vector
from tallyworks.operators.frames import union_all
from tallyworks.operators.ordering import with_running_totals
from tallyworks.operators.packed import chunks
from tallyworks.parallel import run_concurrently
from tallyworks.storage import materialize

ROWS_PER_BLOCK = 1 << 18

_TREE_KEYS = ["table", "tree", "tried"]
_BLOCKS_SCHEMA = "table int, seed array<int>, codes array<binary>"
_COUNTS_SCHEMA = "table bigint, tree bigint, tried bigint, counts binary"
_NODES_SCHEMA = "table bigint, tree bigint, tried bigint, node bigint, share double, feature bigint, cut bigint, gain double"

# Maps node ID to (positive rate, feature, last left bin, gain). Node n has children 2n and 2n + 1 if its gain is > 0.
Tree = dict[int, tuple[float, int, int, float]]


def coalesce_small_partitions(df: DataFrame) -> DataFrame:
    """Coalesce small partitions, since each task has a fixed overhead per tree node regardless of its row count."""
    return df.coalesce(df.count() // ROWS_PER_BLOCK + 1)


def _compute_bin_thresholds(fitting: DataFrame) -> list[list[float]]:
    """Compute each feature's bin edges: between distinct values at low cardinality, otherwise at exact quantiles."""
    exploded = fitting.select(
        posexplode(vector_to_array("features")).alias("feature", "value")
    )
    value_counts = materialize(
        exploded.groupBy("feature", "value").agg(
            count("*").alias("rows"), lit(1).alias("values")
        )
    )
    quantile = expr(f"(running_rows - rows) * {TREE_BINS} div total_rows")
    bin_id = when(col("total_values") <= TREE_BINS, col("running_values")).otherwise(
        quantile
    )
    bins = with_running_totals(
        value_counts, ["value"], ["rows", "values"], ["feature"]
    ).groupBy("feature", bin_id)
    bins = sorted(
        bins.agg(F.min("value").alias("low"), F.max("value").alias("high")).collect()
    )
    return [
        [a.high / 2 + b.low / 2 for a, b in pairwise(group)]
        for _, group in groupby(bins, itemgetter("feature"))
    ]


def _encode_bins(features: pa.Array, thresholds: list[list[float]]) -> np.ndarray:
    """Return twice the bin index for each feature and row, reserving the lowest bit for the target."""
    bins = [
        np.searchsorted(edges, values)
        for edges, values in zip(thresholds, to_matrix(features).T, strict=True)
    ]
    return 2 * np.array(bins, np.uint8)


def _bin_features(
    fitting: DataFrame, table: int
) -> tuple[list[list[float]], DataFrame]:
    """Return the bin thresholds and all binned rows, materialized as `_BLOCKS_SCHEMA` blocks.

    Each block's seed keeps its bootstrap sample the same at every level.
    """
    thresholds = _compute_bin_thresholds(fitting)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            _encode_bins(batch[0], thresholds) | (to_vector(batch[1]) > 0)
            for batch in filter(len, batches)
        )
        for block_id, block in enumerate(chunks(codes.T for codes in encoded)):
            seed = pa.array(
                [[TaskContext.get().partitionId(), block_id]], pa.list_(pa.int32())
            )
            codes = [[column.tobytes() for column in block.T]]
            yield pa.record_batch(
                {"table": np.int32([table]), "seed": seed, "codes": codes}
            )

    df = coalesce_small_partitions(fitting).select(
        vector_to_array("features").alias("features"), "target"
    )
    return thresholds, materialize(df.mapInArrow(pack_blocks, _BLOCKS_SCHEMA))


def _traverse_tree(
    tree: Tree, codes: Sequence[np.ndarray], rows: np.ndarray, node: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node with the subset of `rows` that reaches it."""
    yield node, rows
    _, feature, split_bin, gain = tree[node]
    if gain and len(rows):
        right_mask = codes[feature].take(rows) > 2 * split_bin + 1
        yield from _traverse_tree(tree, codes, rows.compress(~right_mask), 2 * node)
        yield from _traverse_tree(tree, codes, rows.compress(right_mask), 2 * node + 1)


def _frontier(
    trees: dict[int, Tree],
    codes: Sequence[np.ndarray],
    rows: np.ndarray,
    level: int,
    node: int = 1,
) -> Iterator[tuple[int, list[int], np.ndarray]]:
    """Yield each node at `level` with its rows, once per group of `trees` with identical splits on the path to it."""
    if node >> level:
        yield node, list(trees), rows
        return
    trees_by_split: dict[tuple[int, int], dict[int, Tree]] = {}
    for subset_size, tree in trees.items():
        _, feature, split_bin, gain = tree[node]
        if gain and len(rows):
            trees_by_split.setdefault((feature, split_bin), {})[subset_size] = tree
    for (feature, split_bin), tree_group in trees_by_split.items():
        right_mask = codes[feature].take(rows) > 2 * split_bin + 1
        yield from _frontier(
            tree_group, codes, rows.compress(~right_mask), level, 2 * node
        )
        yield from _frontier(
            tree_group, codes, rows.compress(right_mask), level, 2 * node + 1
        )


def _candidates(
    tree: Tree, tree_id: int, subset_size: int, level: int, width: int
) -> dict[int, list[int]]:
    """Sample features for each node at `level`, as a prefix of a permutation determined by the tree and node IDs."""
    nodes = sorted(node for node in tree if node >> level)
    multiplier_a, multiplier_b = (
        np.random.PCG64([SEED, tree_id]).random_raw((2, width)) | 1
    )
    keys = np.array(nodes, np.uint64)[:, None] * multiplier_a
    permutations = ((keys ^ keys >> 32) * multiplier_b).argsort()
    return dict(zip(nodes, permutations[:, :subset_size].tolist(), strict=True))


def _compute_histograms(
    batches: Iterator[pa.RecordBatch], grown: Broadcast, level: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Count each block and tree's Poisson bootstrap sample by node, candidate feature, bin and target."""
    for block in (block for batch in batches for block in batch.to_pylist()):
        codes = [np.frombuffer(column, np.uint8) for column in block["codes"]]
        num_rows, zero_counts = len(codes[0]), np.zeros(
            (width, 2 * TREE_BINS), np.int32
        )
        for tree_id, trees in enumerate(grown.value[block["table"]]):
            rng = np.random.default_rng([SEED + 1, tree_id, *block["seed"]])
            sample_counts = np.bincount(
                rng.integers(num_rows, size=rng.poisson(num_rows)), minlength=num_rows
            ).astype(np.uint8)
            features = {
                subset_size: _candidates(tree, tree_id, subset_size, level, width)
                for subset_size, tree in trees.items()
            }
            counts = {
                subset_size: dict.fromkeys(nodes, zero_counts[:subset_size])
                for subset_size, nodes in features.items()
            }
            for node, subset_sizes, rows in _frontier(
                trees, codes, np.flatnonzero(sample_counts > 0), level
            ):
                weights, candidates = (
                    sample_counts.take(rows).astype(float),
                    features[max(subset_sizes)][node],
                )
                histograms = np.array(
                    [
                        np.bincount(codes[i].take(rows), weights, 2 * TREE_BINS)
                        for i in candidates
                    ],
                    np.int32,
                )
                for subset_size in subset_sizes:
                    counts[subset_size][node] = histograms[:subset_size]
            records = (
                (block["table"], tree_id, subset_size, b"".join(by_node.values()))
                for subset_size, by_node in counts.items()
            )
            yield _to_record_batch(records, _COUNTS_SCHEMA)


def _find_best_splits(
    features: dict[int, list[int]], counts: np.ndarray
) -> Iterator[tuple]:
    """Yield each node with its best split by Gini gain, followed by its children if the gain is positive."""
    cumulative = counts.reshape(len(features), -1, TREE_BINS, 2).cumsum(
        axis=2, dtype=float
    )
    child_counts = np.stack([cumulative, cumulative[:, :, -1:] - cumulative]).reshape(
        2, len(features), -1, 2
    )
    sizes = child_counts[..., 0] + child_counts[..., 1]
    child_rates = child_counts[..., 1] / np.maximum(sizes, 1)
    total = np.maximum(sizes[0] + sizes[1], 1)
    gains = sizes[0] * sizes[1] / total * (child_rates[0] - child_rates[1]) ** 2
    for i, (node, best) in enumerate(
        zip(features, gains.argmax(axis=1).tolist(), strict=True)
    ):
        positive_rate = cumulative[i, 0, -1, 1] / total[i, 0]
        gain = gains[i, best]
        yield node, positive_rate, features[node][
            best // TREE_BINS
        ], best % TREE_BINS, gain
        if gain:
            yield from (
                (2 * node + side, child_rates[side, i, best], 0, 0, 0.0)
                for side in range(2)
            )


def _split(
    batches: Iterator[pa.RecordBatch], grown: Broadcast, level: int, width: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist() if row["counts"])
    for (table, tree_id, subset_size), parts in groupby(rows, itemgetter(*_TREE_KEYS)):
        counts = sum(
            np.frombuffer(part["counts"], np.int32).astype(np.int64) for part in parts
        )
        features = _candidates(
            grown.value[table][tree_id][subset_size], tree_id, subset_size, level, width
        )
        yield _to_record_batch(
            (
                (table, tree_id, subset_size, *node)
                for node in _find_best_splits(features, counts)
            ),
            _NODES_SCHEMA,
        )


def _to_record_batch(rows: Iterable[tuple], schema: str) -> pa.RecordBatch:
    return pa.record_batch(
        list(map(list, zip(*rows, strict=True))), names=schema.split()[::2]
    )


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. A row's predicted probability is the mean positive rate of the leaves it reaches."""

    thresholds: list[list[float]]
    trees: list[Tree]

    def probabilities(self, depths: Sequence[int], sizes: Sequence[int]) -> Column:
        """Return an array of probabilities with the forest truncated to each depth and size, in depth-major order."""

        def score(features: pa.Array) -> pa.Array:
            codes = list(_encode_bins(features, self.thresholds))
            totals = np.zeros((len(depths), len(features)))
            means = {}
            for size, tree in enumerate(self.trees, 1):
                for node, rows in _traverse_tree(tree, codes, np.arange(len(features))):
                    (positive_rate, *_, gain), level = tree[node], node.bit_length() - 1
                    for i, depth in enumerate(depths):
                        if level == depth or (level < depth and not gain):
                            totals[i][rows] += positive_rate
                if size in sizes:
                    means[size] = totals / size
            return from_matrix(
                np.column_stack(
                    [means[size][i] for i, size in product(range(len(depths)), sizes)]
                )
            )

        return arrow_udf(score, "array<double>")(vector_to_array("features"))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, the probability predicted by the full forest."""
        depth = max(map(max, self.trees)).bit_length() - 1
        return df.withColumn(
            "prediction", self.probabilities([depth], [len(self.trees)])[0]
        )

    def importances(self) -> np.ndarray:
        """Return normalized impurity-based feature importances, giving equal weight to every tree with a split."""
        totals = np.zeros(len(self.thresholds))
        for tree in self.trees:
            _, features, _, gains = zip(*tree.values(), strict=True)
            totals += np.bincount(features, gains, len(totals)) / (sum(gains) or 1)
        return totals / (totals.sum() or 1)


def fit_forests(
    train_dfs: Sequence[DataFrame],
    split_features: Sequence[int],
    max_depth: int,
    num_trees: int,
) -> list[dict[int, Forest]]:
    """Fit a forest per feature subset size on each non-empty DataFrame of ``features`` and a 0/1 ``target``.

    Sampling depends only on the tree and node, so a smaller or shallower forest is an exact truncation of a larger one.
    """
    if min(num_trees, *split_features) < 1 or max_depth < 0:
        raise ValueError(
            "A forest needs a tree, a feature to try and a depth of 0 or more."
        )
    spark = train_dfs[0].sparkSession
    binned = run_concurrently(
        spark, [partial(_bin_features, df, table) for table, df in enumerate(train_dfs)]
    )
    thresholds = [edges for edges, _ in binned]
    blocks = union_all(blocks_df for _, blocks_df in binned)
    grown = [
        [
            {subset_size: {1: (0.0, 0, 0, 0.0)} for subset_size in split_features}
            for _ in range(num_trees)
        ]
        for _ in train_dfs
    ]
    num_partitions = max(spark.sparkContext.defaultParallelism, blocks.count() // 4)
    for level in range(max(max_depth, 1)):
        state = {
            "grown": spark.sparkContext.broadcast(grown),
            "level": level,
            "width": len(thresholds[0]),
        }
        counts = blocks.mapInArrow(
            partial(_compute_histograms, **state), _COUNTS_SCHEMA
        ).repartition(num_partitions, *_TREE_KEYS)
        nodes = (
            counts.sortWithinPartitions(*_TREE_KEYS)
            .mapInArrow(partial(_split, **state), _NODES_SCHEMA)
            .toArrow()
        )
        for table, tree_id, subset_size, node, *split in zip(
            *nodes.to_pydict().values(), strict=True
        ):
            grown[table][tree_id][subset_size][node] = tuple(split)
        state["grown"].destroy()
    return [
        {
            subset_size: Forest(
                edges, [variants[subset_size] for variants in table_trees]
            )
            for subset_size in split_features
        }
        for edges, table_trees in zip(thresholds, grown, strict=True)
    ]
