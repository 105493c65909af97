"""Publish and subscribe to message topics.

A topic's location is one of:

* ``kafka://host:port/topic``, which requires Spark's Kafka connector on the classpath;
* a path ending in ``.parquet``: a saved message log with ``message_id`` and ``payload`` (read-only);
* any other path: a directory of text files with one message per line, read recursively.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, struct, to_json, xxhash64

from tallyworks.sources.tables import MAX_BYTES_PER_BATCH, stream_parquet

_KAFKA_PREFIX = "kafka://"
_KAFKA_MESSAGES_PER_BATCH = 100_000_000
_KAFKA_OFFSET_BITS = 48


def parse_kafka_location(location: str) -> tuple[str, str] | None:
    """Return the bootstrap servers and topic of a Kafka location, or None for any other location."""
    if not location.startswith(_KAFKA_PREFIX):
        return None
    servers, _, topic = location.removeprefix(_KAFKA_PREFIX).partition("/")
    if not (servers and topic):
        raise ValueError(f"Expected kafka://host:port/topic, got {location}.")
    return servers, topic


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving the message ID from the partition and offset."""
    message_id = shiftleft(col("partition").cast("bigint"), _KAFKA_OFFSET_BITS) + col(
        "offset"
    )
    return records_df.select(
        message_id.alias("message_id"), col("value").cast("string").alias("payload")
    )


def publish(df: DataFrame, location: str) -> str:
    """Publish each row as a JSON message, including null fields, and return the output location.

    For a directory topic, each call writes a new subdirectory so that deliveries can be audited separately.
    """
    messages_df = df.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("value")
    )
    if kafka_address := parse_kafka_location(location):
        servers, topic = kafka_address
        messages_df.write.format("kafka").option(
            "kafka.bootstrap.servers", servers
        ).option("topic", topic).save()
        return location
    delivery_path = f"{location}/delivery-{uuid.uuid4().hex}"
    messages_df.write.text(delivery_path)
    return delivery_path


def _lines_to_messages(lines_df: DataFrame) -> DataFrame:
    message_id = xxhash64("_metadata.file_name", "value")
    return lines_df.select(
        message_id.alias("message_id"),
        col("value").alias("payload"),
        "_metadata.file_path",
    )


def read_messages_with_paths(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Read the ``message_id``, ``payload`` and ``file_path`` of every message in a directory topic."""
    return _lines_to_messages(spark.read.text(topic_dir, recursiveFileLookup=True))


def subscribe(
    spark: SparkSession, location: str, fail_on_data_loss: bool = True
) -> DataFrame:
    """Stream ``message_id`` and ``payload`` from a topic, starting at its earliest message.

    For text files, the message ID is a hash of the file name and line content, so it is independent of input
    splits. If `fail_on_data_loss` is False, Kafka messages that expired before being read are skipped.
    """
    if kafka_address := parse_kafka_location(location):
        servers, topic = kafka_address
        reader = spark.readStream.format("kafka").option(
            "kafka.bootstrap.servers", servers
        )
        return from_kafka_records(
            reader.load(
                subscribe=topic,
                startingOffsets="earliest",
                failOnDataLoss=fail_on_data_loss,
                maxOffsetsPerTrigger=_KAFKA_MESSAGES_PER_BATCH,
            )
        )
    if location.rstrip("/").endswith(".parquet"):
        return stream_parquet(spark, location, "tweet_messages", spread=True).select(
            "message_id", "payload"
        )
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return _lines_to_messages(reader.text(location, recursiveFileLookup=True)).drop(
        "file_path"
    )
