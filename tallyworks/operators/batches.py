"""Dense linear algebra over Arrow batches, for operations that are hard to express as SQL aggregates."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import iadd
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

T = TypeVar("T")

# Approximate maximum number of partial results merged by a single task or the driver.
_FAN_IN = 16

_PACKED_SCHEMA = "packed binary, size bigint"


def to_matrix(column: pa.Array) -> np.ndarray:
    """View a column of equal-length arrays as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def to_vector(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


class BatchAggregator:
    """Runs repeated aggregations over a DataFrame, each summing a fixed-size array computed per batch.

    Each task aggregates its own batches, and the partial sums are merged by tree aggregation, so no step
    receives more than a few dozen arrays regardless of the partition count.
    """

    def __init__(self, df: DataFrame):
        self._df = df

    def total(
        self, batch_fn: Callable[[pa.RecordBatch], T], add: Callable[[T, T], T] = iadd
    ) -> T | None:
        """Return the sum of `batch_fn` over all batches, or None if the DataFrame is empty."""

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize(reduce(merge, map(batch_fn, filter(len, batches)), None))

        def merge(left: T | None, right: T | None) -> T | None:
            return (
                right if left is None else left if right is None else add(left, right)
            )

        partial_sums = self._df.mapInArrow(aggregate_partition, _PACKED_SCHEMA)
        # Both branches below reuse the plan finalised here, so upstream shuffles are not repeated.
        num_partitions = partial_sums.rdd.getNumPartitions()
        if num_partitions <= _FAN_IN:
            return reduce(
                merge, _deserialize_batches(partial_sums.toArrow().to_batches()), None
            )
        depth = math.ceil(math.log(num_partitions, _FAN_IN))
        return partial_sums.rdd.map(lambda row: _deserialize(*row)).treeAggregate(
            None, merge, merge, depth
        )


def _serialize(value: object) -> pa.RecordBatch:
    pickled = pickle.dumps(value)
    return pa.record_batch(
        {"packed": [pa.compress(pickled, "lz4", asbytes=True)], "size": [len(pickled)]}
    )


def _deserialize(packed: bytes, size: int) -> object:
    return pickle.loads(pa.decompress(packed, size, "lz4"))


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator:
    for batch in batches:
        yield from map(
            _deserialize, batch["packed"].to_pylist(), batch["size"].to_pylist()
        )
