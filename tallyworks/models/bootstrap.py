"""Poisson bootstrap: resampling with replacement that needs no coordination between tasks.

Each row is drawn Poisson(1) times, so c identical rows are drawn Poisson(c) times, and the input is first
aggregated to counts per distinct value. Values are hashed into blocks, each with its own random generator,
which makes the draws independent of partitioning and task retries. The cost and the number of tasks scale
with the number of distinct values times the number of replicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)

from tallyworks.functions.hashing import uniform_int
from tallyworks.operators.batches import to_vector
from tallyworks.storage import materialize

_VALUES_PER_BLOCK = 128
_DRAWS_PER_TASK = 500_000_000
_SUM_COLUMNS = ("draws", "total", "squares")


def _resampled_sums(
    df: DataFrame, means: list[float], replicates: int, seed: int
) -> DataFrame:
    """Count ``draws`` and sum deviations (``total``) and squared deviations (``squares``) per group and replicate."""

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(means), len(_SUM_COLUMNS), replicates))
        for batch in batches:
            for group, block, members in zip(
                *map(to_vector, batch.columns[:2]), batch["members"], strict=True
            ):
                values, counts = map(to_vector, members.values.flatten())
                draws = np.random.default_rng([seed, group, block]).poisson(
                    counts[:, None], (len(counts), replicates)
                )
                sums[group] += (
                    np.vander(
                        values - means[group], len(_SUM_COLUMNS), increasing=True
                    ).T
                    @ draws
                )
        replicate_ids = np.arange(1, replicates + 1, dtype=np.int32)
        for group, group_sums in enumerate(sums):
            yield pa.record_batch(
                [np.full_like(replicate_ids, group), replicate_ids, *group_sums],
                ["group", "replicate", *_SUM_COLUMNS],
            )

    value_counts = materialize(df.groupBy("group", "value").count())
    num_distinct = value_counts.count()
    blocks = value_counts.withColumn(
        "block", uniform_int(num_distinct // _VALUES_PER_BLOCK + 1, seed, "value")
    )
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        num_distinct * replicates // _DRAWS_PER_TASK,
    )
    grouped = blocks.repartition(num_partitions, "group", "block").groupBy(
        "group", "block"
    )
    grouped = grouped.agg(
        sort_array(collect_list(struct("value", "count"))).alias("members")
    )
    partial_sums = grouped.mapInArrow(
        resample, "group int, replicate int, draws double, total double, squares double"
    )
    return partial_sums.groupBy("group", "replicate").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def bootstrap(
    df: DataFrame, means: list[float], replicates: int, seed: int
) -> DataFrame:
    """Resample ``value`` within each ``group``, whose observed mean is ``means[group]``.

    Per group and ``replicate``, ``shift`` is the resampled mean minus the observed mean and ``std`` is
    the population standard deviation. Both are 0 for an empty resample, which can occur in a very small group.
    """
    draws = greatest("draws", lit(1.0))
    shift = col("total") / draws
    variance = greatest(col("squares") / draws - shift * shift, lit(0.0))
    return _resampled_sums(df, means, replicates, seed).select(
        "group", "replicate", shift.alias("shift"), sqrt(variance).alias("std")
    )
