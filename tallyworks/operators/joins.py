"""Joins that tolerate skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tallyworks.operators.frames import group_key
from tallyworks.storage import is_within_size_limit, materialize

BROADCAST_LIMIT_SETTING = "spark.tallyworks.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame read directly from files, if those files are within the size limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return broadcast(df) if is_within_size_limit(df, max_bytes) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it is within the size limit.

    Broadcasting avoids shuffling the large side, so key skew has no effect. Above the limit, the
    materialized copy enters the join through a plain shuffle, which lets adaptive execution split
    skewed partitions across tasks. It cannot do that for a side that comes directly from an aggregation.
    """
    return broadcast_if_small(materialize(df))


def with_group_values(
    df: DataFrame, group_values: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join `group_values`, which has one row per group, to `df` on `group_cols` using a null-safe key."""
    lookup = prepare_lookup(
        group_values.withColumn("_group", group_key(group_cols)).drop(*group_cols)
    )
    return (
        df.withColumn("_group", group_key(group_cols))
        .join(lookup, "_group")
        .drop("_group")
    )


def with_membership(
    df: DataFrame, members: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """For each (flag, column) in `flags`, add a boolean flag for whether the column's value is in `members`.

    `members` must not contain duplicates.
    """
    lookup = prepare_lookup(members.toDF("_member"))
    for flag, column in flags.items():
        joined = df.join(lookup, col(column) == col("_member"), "left")
        df = joined.withColumn(flag, col("_member").isNotNull()).drop("_member")
    return df
