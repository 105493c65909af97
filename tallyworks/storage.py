"""Storage utilities for intermediate tables and job outputs.

Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir`` so that they
survive executor loss. This module never overwrites a path, and only deletes scratch directories
created by this application.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyworks.parallel import run_concurrently

log = logging.getLogger(__name__)

# A scan below this size per core may have fewer partitions than there are cores.
_BYTES_PER_TASK = 64 << 20

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


def _get_file_system(spark: SparkSession, location: str):
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists, on any file system accessible to Spark."""
    file_system, path = _get_file_system(spark, location)
    return file_system.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    file_system, path = _get_file_system(spark, location)
    return file_system.getContentSummary(path).getLength()


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `location`, or an empty list if it is missing."""
    file_system, path = _get_file_system(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(
        entry.getPath().getName()
        for entry in file_system.listStatus(path)
        if entry.isDirectory()
    )


def make_folder(spark: SparkSession, location: str) -> None:
    file_system, path = _get_file_system(spark, location)
    file_system.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, raising OSError on failure."""
    file_system, path = _get_file_system(spark, source)
    if not file_system.rename(path, _get_file_system(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}.")


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all nodes. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="tallyworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@cache
def _get_scratch_root(spark: SparkSession, root: str) -> str:
    scratch_dir = f"{root}/tallyworks-scratch-{uuid.uuid4().hex}"
    file_system, path = _get_file_system(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path that is deleted when the application or the enclosing `scratch_scope` exits."""
    return f"{_scoped_scratch.get() or _get_scratch_root(spark, get_shared_root(spark))}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write this thread's intermediate tables to a new scratch directory, and delete it on exit."""
    scratch_dir = new_scratch_path(spark)
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        file_system, path = _get_file_system(spark, scratch_dir)
        file_system.delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query. Use for steps that materialize their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed once and survives executor loss."""
    return write_table(df, new_scratch_path(df.sparkSession))


def materialize_bucketed(
    df: DataFrame, join_key: str, num_buckets: int, **options: str
) -> DataFrame:
    """Materialize `df` bucketed by `join_key`, so a later join on that key shuffles only the other side.

    `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    table_name = f"tallyworks_scratch_{uuid.uuid4().hex}"
    df.write.bucketBy(num_buckets, join_key).saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark), **options
    )
    try:
        return spark.table(table_name)
    finally:
        # Bucketed writes require a catalog table. The table is external, so dropping it keeps its files.
        spark.sql(f"drop table {table_name}")


def _list_input_files(df: DataFrame) -> Sequence[str]:
    """Like ``inputFiles()``, but fetch paths from the JVM lazily, since a large table can have a million files."""
    return df._jdf.inputFiles()


def is_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether `df` has input files and their total size is at most `max_bytes`."""
    files = _list_input_files(df)
    cumulative_sizes = accumulate(
        get_size_bytes(df.sparkSession, unquote(file)) for file in files
    )
    return len(files) > 0 and all(size <= max_bytes for size in cumulative_sizes)


def ensure_parallelism(df: DataFrame, static_df: DataFrame | None = None) -> DataFrame:
    """Repartition a Parquet scan across all cores if it has too few partitions for expensive per-row processing.

    Large tables are never shuffled. For a stream, the decision uses `static_df`, a batch read of its current files.
    """
    static_df = df if static_df is None else static_df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(_list_input_files(static_df)) >= num_cores or not is_within_size_limit(
        static_df, num_cores * _BYTES_PER_TASK
    ):
        return df
    # Unlike round-robin partitioning, hash partitioning on the file row index is deterministic without a sort.
    return df.repartition(num_cores, "_metadata.row_index")


class JobOutputs:
    """A job's output directory, with one named subdirectory per table or report."""

    def __init__(self, spark: SparkSession, output_dir: str | None, job_name: str):
        self._spark = spark
        self.folder = (
            output_dir
            or f"{get_shared_root(spark)}/tallyworks-results/{job_name}-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` to the `name` subdirectory and return a DataFrame that reads from it."""
        stored_df = write_table(df, self.path(name), partition_by)
        log.info("wrote %s", self.path(name))
        return stored_df

    def save_all(self, **tables: DataFrame) -> None:
        """Write several independent tables concurrently."""
        run_concurrently(
            self._spark, [partial(self.save, name, df) for name, df in tables.items()]
        )
