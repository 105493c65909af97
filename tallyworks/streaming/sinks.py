"""Streaming sinks that append to or upsert into tables.

`trigger` is the micro-batch interval, or `AVAILABLE_NOW_TRIGGER` to process all available data and then stop.
In that case, the call blocks until the query terminates. Restarting from the same checkpoint resumes
without losing or duplicating rows. `table_format` is a Spark file format, such as parquet, orc or json.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.storage import exists, make_folder, rename, scratch_scope

DEFAULT_TRIGGER = "5 seconds"
AVAILABLE_NOW_TRIGGER = "drain"
DEFAULT_FORMAT = "parquet"

# Use RocksDB to keep unbounded state on disk. Explicit session settings override these defaults.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store defaults.

    A query copies the session config when it starts, so the settings are only needed until then.
    """
    missing_keys = [
        key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, trigger: str
) -> StreamingQuery:
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW_TRIGGER
        else {"processingTime": trigger}
    )
    with _use_rocksdb_state_store(spark):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )
    if trigger == AVAILABLE_NOW_TRIGGER:
        query.awaitTermination()
    return query


def append_to_table(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    partition_by: Sequence[str] = (),
    table_format: str = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics."""
    writer = (
        stream_df.writeStream.format(table_format)
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return _start(stream_df.sparkSession, writer, checkpoint, trigger)


def append_transformed(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    table_format: str = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Apply a batch-only `transform` to each micro-batch and append the result as partition ``batch=<batch_id>``.

    Writes are idempotent: each partition is committed with a single rename, and a replayed micro-batch is skipped
    if its partition exists. The transform's intermediate tables are deleted after each micro-batch.
    """
    spark = stream_df.sparkSession
    if exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} belongs to a file sink, whose log would hide the new partitions from readers."
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_path = f"{path}/batch={batch_id}"
        staging_path = f"{path}/_staging-{uuid.uuid4().hex}"
        if not exists(spark, target_path):
            with scratch_scope(spark):
                transform(batch_df).write.save(staging_path, table_format)
            rename(spark, staging_path, target_path)

    make_folder(spark, path)
    return _start(
        spark, stream_df.writeStream.foreachBatch(append_batch), checkpoint, trigger
    )


def upsert_into_table(
    agg_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert the rows updated by each micro-batch of a streaming aggregation into a keyed table."""
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return _start(agg_df.sparkSession, writer, checkpoint, trigger)
