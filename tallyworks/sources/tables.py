"""Batch and streaming readers for Parquet tables, each stored as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.sources.schemas import SCHEMAS
from tallyworks.storage import ensure_parallelism

# Limit the micro-batch size so that progress through a backlog is committed incrementally.
MAX_BYTES_PER_BATCH = 64 << 30


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet table, applying the schema declared for `table_name` if there is one.

    Set `spread` before expensive per-row processing; see `tallyworks.storage.ensure_parallelism`.
    """
    df = spark.read.load(path, "parquet", SCHEMAS.get(table_name))
    return ensure_parallelism(df) if spread else df


def load_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a table from a data directory."""
    return read_parquet(spark, get_table_path(data_dir, table_name), table_name, spread)


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Stream a Parquet table from a single file, or from a directory that other processes add files to."""
    # The file source accepts a single file only when its path is a glob pattern.
    parent_dir, separator, basename = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    stream_df = reader.parquet(f"{parent_dir}{separator}{{{basename}}}")
    return (
        ensure_parallelism(stream_df, read_parquet(spark, path, table_name))
        if spread
        else stream_df
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Stream a table from a data directory, starting from the beginning."""
    return stream_parquet(
        spark, get_table_path(data_dir, table_name), table_name, spread
    )
