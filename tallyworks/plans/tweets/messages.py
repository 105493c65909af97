"""Publish, archive, replay and parse messages for the tweet topic."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    nullif,
    pmod,
    spark_partition_id,
    transform,
    when,
)

from tallyworks.functions.calendar import format_timestamp, parse_timestamp
from tallyworks.functions.json import integer_value, parse_object
from tallyworks.functions.numeric import sum_or_zero
from tallyworks.operators.frames import create_local_df
from tallyworks.operators.joins import prepare_lookup
from tallyworks.plans import command
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.tables import read_parquet, get_table_path
from tallyworks.sources.topics import publish
from tallyworks.storage import JobOutputs, materialize

# Message field names mapped to their Spark SQL types.
MESSAGE_FIELDS = {
    "id": "bigint",
    "full_text": "string",
    "len": "int",
    "in_reply_to_status_id": "string",
    "date": "string",
    "source": "string",
    "likes": "int",
    "retweet": "int",
    "sent_by": "string",
    "friend_of": "string",
    "hash_tag": "string",
}
MESSAGE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in MESSAGE_FIELDS.items()
)

_MIN_BUCKETS = 16
_ROWS_PER_BUCKET = 1_000_000


def to_messages(tweets: DataFrame) -> DataFrame:
    """Flatten fetched tweets into the message schema."""
    hashtags = transform("entities.hashtags.text", lambda tag: concat(lit(" "), tag))
    return tweets.select(
        "id",
        "full_text",
        length("full_text").alias("len"),
        col("in_reply_to_status_id").cast("string"),
        format_timestamp("created_at").alias("date"),
        "source",
        col("favorite_count").alias("likes"),
        col("retweet_count").alias("retweet"),
        "sent_by",
        "friend_of",
        concat_ws("", hashtags).alias("hash_tag"),
    )


def parse_messages(messages: DataFrame, attributed_only: bool = False) -> DataFrame:
    """Parse ``payload`` into typed columns and add a rejection ``reason``, which is null for valid messages.

    A numeric value that does not fit its field's integer type becomes null without affecting the other
    fields. With `attributed_only`, tweets missing an author, a profile or a valid date are also rejected.
    """
    variant_schema = ", ".join(
        f"{name} {'string' if data_type == 'string' else 'variant'}"
        for name, data_type in MESSAGE_FIELDS.items()
    )
    document = col("_document")
    typed_columns = {
        name: (
            document[name]
            if data_type == "string"
            else integer_value(document[name], data_type)
        )
        for name, data_type in MESSAGE_FIELDS.items()
    }
    reason = when(document.isNull(), "not a JSON object").when(
        col("id").isNull(), "no integer id"
    )
    if attributed_only:
        reason = reason.when(
            col("sent_by").isNull() | col("friend_of").isNull(), "no author or profile"
        )
        reason = reason.when(parse_timestamp("date").isNull(), "no valid date")
    parsed = messages.withColumn("_document", parse_object("payload", variant_schema))
    return (
        parsed.withColumns(typed_columns).withColumn("reason", reason).drop("_document")
    )


class TweetArchive:
    """A JSON message archive, sharded so that one profile can be read without a full scan.

    Profiles are hashed into shards because partitioning by profile would create millions of small
    files. An index maps each profile to its run and shard. Each run updates the index last, so the
    profiles it contains are replaced atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._rows = f"{path}/rows"
        self._index = KeyedTable(spark, f"{path}/index", ["friend_of"])

    def store(self, messages: DataFrame) -> None:
        run_id = uuid.uuid4().hex
        profile_counts = materialize(messages.groupBy("friend_of").count())
        num_rows = profile_counts.agg(sum_or_zero("count")).first()[0]
        num_shards = max(_MIN_BUCKETS, num_rows // _ROWS_PER_BUCKET)
        shard = pmod(F.hash("friend_of"), lit(num_shards)).alias("shard")
        # Salt skewed shards: each gets one writer task per multiple of the average shard size.
        shard_sizes = profile_counts.groupBy(shard).agg(F.sum("count").alias("size"))
        writer_counts = shard_sizes.select(
            "shard",
            ceil(col("size") * (num_shards / max(num_rows, 1))).alias("writers"),
        )
        sharded = messages.select("*", shard).join(
            prepare_lookup(writer_counts), "shard"
        )
        salted = sharded.withColumn("writer", spark_partition_id() % col("writers"))
        rebalanced = salted.hint("rebalance", "shard", "writer").drop(
            "writer", "writers"
        )
        rebalanced.write.partitionBy("shard").json(f"{self._rows}/run={run_id}")
        self._index.upsert(
            profile_counts.select("friend_of", shard, lit(run_id).alias("run"))
        )

    def read(self) -> DataFrame:
        """Read the archived messages for all profiles, skipping file listing for fully superseded runs."""
        current_runs = prepare_lookup(self._index.read().select("friend_of", "run"))
        run_paths = [
            f"{self._rows}/run={row.run}"
            for row in current_runs.select("run").distinct().collect()
        ]
        archived = self._spark.read.option("basePath", self._rows).json(
            run_paths, f"{MESSAGE_SCHEMA}, run string, shard int"
        )
        return archived.join(current_runs, ["friend_of", "run"], "left_semi").select(
            *MESSAGE_FIELDS
        )

    def read_profile(self, profile: str) -> DataFrame:
        """Read the archived messages for one profile, scanning only its shard."""
        profile_filter = col("friend_of") == profile
        index_entry = self._index.read().filter(profile_filter).first()
        if index_entry is None:
            return create_local_df(self._spark, [], MESSAGE_SCHEMA)
        shard_path = f"{self._rows}/run={index_entry.run}/shard={index_entry.shard}"
        return self._spark.read.json(shard_path, MESSAGE_SCHEMA).filter(profile_filter)


@command
def publish_tweets(spark: SparkSession, tweets: str, topic: str) -> str:
    """Publish a Parquet table of fetched tweets to a topic, one message per row, and return the destination."""
    return publish(
        to_messages(read_parquet(spark, tweets, "tweets", spread=True)), topic
    )


@command
def archive_tweets(spark: SparkSession, tweets: str, archive: str) -> None:
    """Archive a Parquet table of fetched tweets, replacing existing messages for the same profiles."""
    TweetArchive(spark, archive).store(
        to_messages(read_parquet(spark, tweets, "tweets", spread=True))
    )


@command
def replay_archive(
    spark: SparkSession, archive: str, topic: str, profile: str | None = None
) -> str:
    """Publish archived tweets for one or all profiles to a topic and return the destination."""
    tweet_archive = TweetArchive(spark, archive)
    return publish(
        (
            tweet_archive.read()
            if profile is None
            else tweet_archive.read_profile(profile)
        ),
        topic,
    )


@command
def tweet_publish_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the fetched tweets to a file-based topic and read the messages back as a consumer would."""
    topic = JobOutputs(spark, output, "tweet_publish_messages").path("topic")
    return spark.read.json(
        publish_tweets(spark, get_table_path(data_dir, "tweets"), topic), MESSAGE_SCHEMA
    )


@command
def tweet_archive_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive and replay all tweets, then return per-profile audit totals for the replayed messages."""
    outputs = JobOutputs(spark, output, "tweet_archive_replay")
    archive_tweets(spark, get_table_path(data_dir, "tweets"), outputs.path("archive"))
    replay_path = replay_archive(spark, outputs.path("archive"), outputs.path("topic"))
    replayed = spark.read.json(replay_path, MESSAGE_SCHEMA).select(
        "friend_of",
        "id",
        "likes",
        "retweet",
        nullif("sent_by", "friend_of").alias("friend"),
        length("full_text").alias("text_length"),
        parse_timestamp("date").alias("created_at"),
    )
    return replayed.groupBy("friend_of").agg(
        count("*").alias("messages"),
        count_distinct("id").alias("distinct_tweets"),
        count_if(col("friend").isNull()).alias("own_messages"),
        count_distinct("friend").alias("friends"),
        sum_or_zero("likes").alias("likes"),
        sum_or_zero("retweet").alias("retweets"),
        sum_or_zero("text_length").alias("text_length"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
