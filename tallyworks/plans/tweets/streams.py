"""Streaming jobs for tweet ingestion, sentiment scoring and live aggregation.

Each job stores its ``table`` and ``checkpoint`` under one output directory and resumes when restarted
with that directory. Late tweets are always processed unless a `max_delay` such as '14 days' sets a
watermark: tweets that far behind the latest event time are then dropped, and their state is evicted.
The raw and scored tables are stored in `table_format`, which can be any Spark file format.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.calendar import bin_start
from tallyworks.plans import command
from tallyworks.plans.tweets.contagion import (
    SCORERS,
    compare_scorers,
    publish_dashboard,
    sentiment_aggregates,
)
from tallyworks.plans.tweets.lexicon import Lexicon
from tallyworks.plans.tweets.messages import (
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
    parse_messages,
)
from tallyworks.plans.tweets.sentiment import (
    SCORED_SCHEMA,
    SentimentModel,
    build_labelled_examples,
    score_tweets,
)
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.tables import (
    MAX_BYTES_PER_BATCH,
    load_table,
    read_parquet,
    stream_parquet,
    stream_table,
    get_table_path,
)
from tallyworks.sources.topics import subscribe
from tallyworks.storage import JobOutputs, exists, list_subfolders
from tallyworks.streaming.dedup import deduplicate_stream
from tallyworks.streaming.lateness import EVENT_TIME, with_event_time_watermark
from tallyworks.streaming.sinks import (
    DEFAULT_FORMAT,
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    append_to_table,
    append_transformed,
    upsert_into_table,
)

_INGESTED_SCHEMA = (
    f"message_id bigint, {MESSAGE_SCHEMA}, payload string, reason string, status string"
)


def _read_output_table(
    spark: SparkSession,
    output_dir: str,
    schema: str,
    streaming: bool,
    table_format: str,
) -> DataFrame:
    reader = (
        spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        if streaming
        else spark.read
    )
    return reader.load(f"{output_dir}/table", table_format, schema)


def read_raw(
    spark: SparkSession,
    output_dir: str,
    streaming: bool = False,
    table_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Read accepted tweets from the output directory of `ingest_tweets`."""
    ingested = _read_output_table(
        spark, output_dir, _INGESTED_SCHEMA, streaming, table_format
    )
    return ingested.filter("status = 'accepted'").select("message_id", *MESSAGE_FIELDS)


@command
def quarantined_messages(
    spark: SparkSession, raw: str, table_format: str = DEFAULT_FORMAT
) -> DataFrame:
    """Read rejected messages, with payload and reason, from the output directory of ingest_tweets."""
    ingested = _read_output_table(spark, raw, _INGESTED_SCHEMA, False, table_format)
    return ingested.filter("status = 'quarantined'").select(
        "message_id", "payload", "reason"
    )


def read_scored(
    spark: SparkSession,
    output_dir: str,
    streaming: bool = False,
    table_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Read scored tweets from the output directory of `start_scoring`."""
    return _read_output_table(
        spark, output_dir, f"{SCORED_SCHEMA}, batch bigint", streaming, table_format
    ).drop("batch")


def get_hourly_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the keyed table in the output directory of `start_hourly_sentiment`."""
    return KeyedTable(spark, f"{output_dir}/table", ["profilename", "hour_start"])


@command
def ingest_tweets(
    spark: SparkSession,
    topic: str,
    output: str,
    trigger: str = DEFAULT_TRIGGER,
    attributed_only: bool = False,
    table_format: str = DEFAULT_FORMAT,
    fail_on_data_loss: bool = True,
) -> StreamingQuery:
    """Ingest a topic into the raw table, quarantining invalid messages.

    Accepted and quarantined messages are two partitions of the same sink, so each message is read and
    parsed once and written to exactly one of them.
    """
    is_rejected = col("reason").isNotNull()
    messages = parse_messages(
        subscribe(spark, topic, fail_on_data_loss), attributed_only
    ).withColumns(
        {
            "payload": when(is_rejected, col("payload")),
            "status": when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )
    return append_to_table(
        messages,
        f"{output}/table",
        f"{output}/checkpoint",
        trigger,
        ["status"],
        table_format,
    )


def start_scoring(
    tweets: DataFrame,
    lexicon: Lexicon,
    model: SentimentModel | None,
    output: str,
    trigger: str,
    table_format: str = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Score a stream of tweets and append the results to the scored table.

    Scoring runs inside each micro-batch, so a change in lexicon size may switch the word lookup strategy
    between restarts without affecting the checkpoint or the table layout.
    """
    score_batch = partial(score_tweets, lexicon=lexicon, model=model)
    return append_transformed(
        tweets,
        score_batch,
        f"{output}/table",
        f"{output}/checkpoint",
        trigger,
        table_format,
    )


def start_hourly_sentiment(
    scored: DataFrame, output: str, trigger: str, max_delay: str | None = None
) -> StreamingQuery:
    """Start a query that upserts lexicon sentiment counts per profile and hour."""
    events = scored.withColumn("hour_start", bin_start("date", 60))
    group_keys = ["profilename", "hour_start"]
    if max_delay:
        events = with_event_time_watermark(events, "hour_start", max_delay)
        group_keys = [*group_keys, EVENT_TIME]
    hourly_counts = (
        events.groupBy(*group_keys)
        .agg(*sentiment_aggregates(col(SCORERS["lexicon"])))
        .drop(EVENT_TIME)
    )
    return upsert_into_table(
        hourly_counts,
        get_hourly_table(scored.sparkSession, output),
        f"{output}/checkpoint",
        trigger,
    )


@command
def score_raw_tweets(
    spark: SparkSession,
    raw: str,
    lexicon: str,
    output: str,
    model: str | None = None,
    trigger: str = DEFAULT_TRIGGER,
    table_format: str = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Stream the output of ingest_tweets and score it with a lexicon table and an optional saved model."""
    loaded_lexicon = Lexicon(read_parquet(spark, lexicon, "lexicon"))
    loaded_model = SentimentModel.load(model, loaded_lexicon) if model else None
    tweets = read_raw(spark, raw, streaming=True, table_format=table_format)
    return start_scoring(
        tweets, loaded_lexicon, loaded_model, output, trigger, table_format
    )


@command
def track_hourly_sentiment(
    spark: SparkSession,
    scored: str,
    output: str,
    trigger: str = DEFAULT_TRIGGER,
    max_delay: str | None = None,
    table_format: str = DEFAULT_FORMAT,
) -> StreamingQuery:
    """Follow the output of score_raw_tweets and keep each timeline's hourly sentiment counts current."""
    scored_tweets = read_scored(
        spark, scored, streaming=True, table_format=table_format
    )
    return start_hourly_sentiment(scored_tweets, output, trigger, max_delay)


@command
def deduplicate_tweets(
    spark: SparkSession,
    tweets: str,
    output: str,
    trigger: str = DEFAULT_TRIGGER,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Stream a Parquet table of fetched tweets, deduplicate by tweet ID and profile, and append the results."""
    fetched = stream_parquet(spark, tweets, "tweets").select(
        "id", "friend_of", "sent_by", "created_at", "full_text", "favorite_count"
    )
    deduplicated = deduplicate_stream(
        fetched, ["id", "friend_of"], "created_at", max_delay
    )
    return append_to_table(
        deduplicated, f"{output}/table", f"{output}/checkpoint", trigger
    )


@command
def tweet_ingest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest all available messages from the saved log and return the raw tweet table."""
    raw_dir = JobOutputs(spark, output, "tweet_ingest_stream").path("raw")
    ingest_tweets(
        spark,
        get_table_path(data_dir, "tweet_messages"),
        raw_dir,
        AVAILABLE_NOW_TRIGGER,
    )
    return read_raw(spark, raw_dir)


def _load_or_train_model(
    spark: SparkSession, data_dir: str, lexicon: Lexicon, path: str
) -> SentimentModel:
    """Load the model at `path`, first training it on the hand-labelled tweets if it does not exist."""
    if not exists(spark, path):
        SentimentModel.fit(
            build_labelled_examples(load_table(spark, data_dir, "tweets")), lexicon
        ).save(path)
    return SentimentModel.load(path, lexicon)


@command
def tweet_sentiment_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score all available tweets with a saved model and the lexicon, and return the flattened scored table.

    If `model` is omitted, one is trained on the hand-labelled tweets the first time `output` is used.
    """
    outputs = JobOutputs(spark, output, "tweet_sentiment_stream")
    lexicon = Lexicon.load(spark, data_dir)
    default_model_path = outputs.path("model")
    loaded_model = (
        SentimentModel.load(model, lexicon)
        if model
        else _load_or_train_model(spark, data_dir, lexicon, default_model_path)
    )
    start_scoring(
        stream_table(spark, data_dir, "tweets", spread=True),
        lexicon,
        loaded_model,
        outputs.path("scored"),
        AVAILABLE_NOW_TRIGGER,
    )
    return read_scored(spark, outputs.path("scored")).select(
        "tweetid", "friendname", "profilename", "text", "date", "sentiment.*"
    )


@command
def contagion_two_scorers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Load or train the model, score all available tweets, and compare daily model and lexicon averages.

    Each run also writes both scorers' counts per profile and day to a new numbered directory in ``daily_counts``.
    """
    outputs = JobOutputs(spark, output, "contagion_two_scorers")
    lexicon = Lexicon.load(spark, data_dir)
    raw_dir = outputs.path("raw")
    scored_dir = outputs.path("scored")
    model = _load_or_train_model(spark, data_dir, lexicon, outputs.path("model"))
    fetched = stream_table(spark, data_dir, "tweets", spread=True)
    fetched = fetched.select("id", "friend_of", "sent_by", "created_at", "full_text")
    append_to_table(
        fetched,
        f"{raw_dir}/table",
        f"{raw_dir}/checkpoint",
        AVAILABLE_NOW_TRIGGER,
        table_format=table_format,
    )
    tweets = _read_output_table(
        spark, raw_dir, fetched.schema.toDDL(), True, table_format
    )
    start_scoring(
        tweets, lexicon, model, scored_dir, AVAILABLE_NOW_TRIGGER, table_format
    )
    run_number = len(list_subfolders(spark, outputs.path("daily_counts")))
    daily_counts = outputs.save(
        f"daily_counts/{run_number}",
        compare_scorers(read_scored(spark, scored_dir, table_format=table_format)),
    )
    columns = [
        "profilename",
        "day",
        "total",
        "p_total",
        "model_avg",
        "p_model_avg",
        "lex_avg",
        "p_lex_avg",
    ]
    return (
        daily_counts.filter("total > 0 and p_total > 0")
        .select(*columns)
        .orderBy("profilename", "day")
    )


@command
def topic_to_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline: ingest and score all available messages, then build the contagion report."""
    outputs = JobOutputs(spark, output, "topic_to_dashboard")
    ingest_tweets(
        spark,
        get_table_path(data_dir, "tweet_messages"),
        outputs.path("raw"),
        AVAILABLE_NOW_TRIGGER,
        attributed_only=True,
    )
    score_raw_tweets(
        spark,
        outputs.path("raw"),
        get_table_path(data_dir, "lexicon"),
        outputs.path("scored"),
        trigger=AVAILABLE_NOW_TRIGGER,
    )
    report = publish_dashboard(read_scored(spark, outputs.path("scored")))
    return report.select(
        "profilename", "day", "total", "p_total", "sent_avg", "p_sent_avg"
    )


@command
def tweet_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available tweets and return them without the duplicates caused by refetching."""
    output_dir = JobOutputs(spark, output, "tweet_dedup_stream").path("unique")
    deduplicate_tweets(
        spark, get_table_path(data_dir, "tweets"), output_dir, AVAILABLE_NOW_TRIGGER
    )
    return spark.read.parquet(f"{output_dir}/table")


@command
def live_sentiment_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Catch up on the fetched tweets and return each timeline's hourly sentiment counts."""
    outputs = JobOutputs(spark, output, "live_sentiment_windows")
    lexicon = Lexicon.load(spark, data_dir)
    tweets = stream_table(spark, data_dir, "tweets", spread=True)
    start_scoring(tweets, lexicon, None, outputs.path("scored"), AVAILABLE_NOW_TRIGGER)
    track_hourly_sentiment(
        spark, outputs.path("scored"), outputs.path("hourly"), AVAILABLE_NOW_TRIGGER
    )
    return get_hourly_table(spark, outputs.path("hourly")).read()
