"""Helpers for reshaping DataFrames and safely moving small tables to and from the driver."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `df` to the driver, raising ValueError rather than truncating if it exceeds `limit` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return rows


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for repeated scans within a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def partition_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition with a fixed partition count, since adaptive coalescing cannot anticipate downstream fan-out."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a `tag_col` column that identifies each row's source."""
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    data_type: str,
) -> DataFrame:
    """Unpivot `columns` to one row per input row and column, casting values to `data_type` and preserving nulls."""
    stack_args = ", ".join(
        f"'{column}', cast(`{column}` as {data_type})" for column in columns
    )
    return df.select(
        *id_cols,
        expr(f"stack({len(columns)}, {stack_args})").alias(name_col, value_col),
    )


def group_key(group_cols: Sequence[str]) -> Column:
    """Build a single null-safe join key from `group_cols`. With no columns, all rows share a constant key."""
    return F.struct(*group_cols) if group_cols else lit(0)


def with_indicators(df: DataFrame, columns: Sequence[str], limit: int) -> DataFrame:
    """One-hot encode `columns`, adding a 0/1 column ``<column>_<value>`` for each distinct non-null value.

    At most `limit` values are allowed in total. Non-word characters in names are replaced with underscores,
    and a numeric suffix resolves case-insensitive name collisions.
    """
    categories = melt(df, [], columns, "name", "value", "string").dropna().distinct()
    used_names = {name.lower() for name in df.columns}
    indicators = {}
    for column, value in sorted(
        collect_bounded(categories, limit, "categories for indicator columns")
    ):
        name = re.sub(r"\W", "_", f"{column}_{value}")
        while name.lower() in used_names:
            name = f"{name}_{len(used_names)}"
        used_names.add(name.lower())
        indicators[name] = col(column).cast("string").eqNullSafe(value).cast("int")
    return df.withColumns(indicators)
