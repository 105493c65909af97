"""Row positions, running totals and top-k queries that never sort a whole table or group in one task.

Rows are range partitioned into evenly sized partitions, so a skewed group spans several of them.
Each partition is processed independently and then offset by the totals of the preceding partitions.
The partitions are materialized first, because range boundaries are resampled on every evaluation.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from tallyworks.functions.numeric import constant
from tallyworks.operators.frames import group_key
from tallyworks.storage import materialize

# Number of low bits in which monotonically_increasing_id() stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33

# When k exceeds the threshold, top-k runs per salt bucket before the final merge.
_SMALL_K_THRESHOLD = 100
_SALT_BUCKETS = 256

# Number of bits of each boundary value resolved per scan.
_BITS_PER_SCAN = 12


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a zero-based global row index. `order_by` must order the rows without ties."""
    row_offset = monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_place": row_offset})
    )
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    partition_offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    position = constant(partition_offsets, "array<bigint>")[col("_slice")] + col(
        "_place"
    )
    return partitioned.withColumn(output_col, position).drop("_slice", "_place")


def ntile_boundaries(df: DataFrame, column: str, runs: int) -> list[int]:
    """Split an integer column into `runs` ntile buckets and return the minimum of each bucket after the first.

    Uses radix selection instead of sorting: each scan counts values in a few thousand ranges, and the next refines
    only the ranges containing a boundary. Larger buckets come first. Nulls and empty buckets are ignored.
    """
    value = col(column).cast("bigint")
    row_count, min_value, max_value = df.agg(
        count(value), F.min(value), F.max(value)
    ).first()
    bucket_size, remainder = divmod(row_count, runs)
    # Track each boundary as a lower bound and its zero-based rank among the values at or above that bound.
    boundaries = [
        (min_value, bucket * bucket_size + min(bucket, remainder))
        for bucket in range(1, min(runs, row_count))
    ]
    shift, is_candidate = (
        (max_value - min_value).bit_length() if boundaries else 0
    ), value.isNotNull()
    while shift:
        shift = max(shift - _BITS_PER_SCAN, 0)
        prefix = shiftright(value, shift)
        counts = sorted(df.filter(is_candidate).groupBy(prefix).count().collect())
        for index, (bound, rank) in enumerate(boundaries):
            prefixes, sizes = zip(
                *(row for row in counts if row[0] >= bound >> shift), strict=True
            )
            cumulative_counts = list(accumulate(sizes, initial=0))
            prefix_index = bisect_right(cumulative_counts, rank) - 1
            boundaries[index] = (
                prefixes[prefix_index] << shift,
                rank - cumulative_counts[prefix_index],
            )
        is_candidate = prefix.isin([bound >> shift for bound, _ in boundaries])
    return [bound for bound, _ in boundaries]


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add per-group ``running_<col>`` (including the current row) and ``total_<col>`` for each of `value_cols`.

    `order_by` must have no ties within a group; aggregate tied rows first.
    """
    repartitioned = df.repartitionByRange(*by, *order_by)
    materialized = materialize(
        repartitioned.withColumns(
            {"_group": group_key(by), "_slice": spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = materialized.groupBy("_group", "_slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = subtotals.select(
        "_group",
        "_slice",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"running_{name}"
            )
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in value_cols),
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        materialized.join(offsets, ["_group", "_slice"])
        .withColumns(running)
        .drop("_group", "_slice")
    )


def top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows of each group with a one-based ``rank``.

    Spark applies the limit in every task before the shuffle, so group size does not matter. A large
    `k` uses a two-stage salted merge, since `k` rows from each of many tasks could overload one reducer.
    """

    def rank_and_limit(candidates: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        ranked = candidates.withColumn(
            "rank",
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked.filter(col("rank") <= k)

    if k > _SMALL_K_THRESHOLD:
        df = rank_and_limit(
            df.withColumn("_lane", spark_partition_id() % _SALT_BUCKETS), [*by, "_lane"]
        ).drop("_lane", "rank")
    return rank_and_limit(df if by else df.orderBy(*order_by).limit(k), by)


def most_frequent(df: DataFrame, by: str, value_col: str) -> DataFrame:
    """Return the mode of `value_col` for each group, breaking ties by the smallest value."""
    counts = df.groupBy(by, value_col).agg((-count("*")).alias("_rarity"))
    return counts.groupBy(by).agg(
        F.min(struct("_rarity", value_col))[value_col].alias(value_col)
    )
