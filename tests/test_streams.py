"""Test streaming jobs by stopping them, adding input and restarting with the same output directory."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tallyworks.plans.adoption.labels import adoption_stream
from tallyworks.plans.logins import sql as login_sql
from tallyworks.plans.logins.demand import login_counts_stream
from tallyworks.plans.tweets import sql, streams
from tallyworks.plans.tweets.lexicon import Lexicon
from tallyworks.plans.tweets.messages import publish_tweets
from tallyworks.plans.tweets.sentiment import score_tweets
from tallyworks.sources.tables import stream_table
from tallyworks.sources.topics import read_messages_with_paths
from tallyworks.storage import new_scratch_path
from tallyworks.streaming.sinks import AVAILABLE_NOW_TRIGGER
from tests.odd_rows import make_message, make_tweet, word
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    assert_rows,
    configured,
    read_sample_table,
)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (
            streams.topic_to_dashboard,
            "tweet_messages",
            sql.DAILY_CONTAGION_FROM_MESSAGES,
        ),
        (streams.live_sentiment_windows, "tweets", sql.HOURLY_SENTIMENT),
        (login_counts_stream, "user_logins", login_sql.QUARTER_HOUR_COUNTS),
    ],
    ids=["dashboard", "hourly sentiment", "login counts"],
)
def test_late_rows_are_counted_exactly_once_after_restart(
    spark, tables, output, job, table, statement
):
    rows = read_sample_table(table).to_pylist()
    job(
        spark,
        tables(lexicon=read_sample_table("lexicon"), **{table: rows[::2]}),
        output,
    )
    data_dir = tables(**{table: rows[1::2]})
    assert_matches_sql(job(spark, data_dir, output), statement, data_dir)


def test_ingest_requires_single_valid_json_object_with_integer_id(
    spark, tables, output
):
    # Synthetic malformed payloads.
    rejected = [
        None,
        "",
        "{'id': 1}",
        '{"id": 1} x',
        '{"id": 1},{"id": 2}',
        '[{"id": 1}]',
        '{"ID": 1}',
        '{"id": 1.0}',
    ]
    accepted = ' {"id": -5, "len": "3", "likes": 2147483648, "retweet": 4, "source": 12, "full_text": " \\u00e9\\n"} '
    data_dir = tables(
        tweet_messages=[
            make_message(n, payload) for n, payload in enumerate([*rejected, accepted])
        ]
    )
    raw = streams.tweet_ingest_stream(spark, data_dir, output)
    assert_rows(
        raw.select("id", "len", "likes", "retweet", "source", "full_text"),
        [(-5, None, None, 4, "12", " é\n")],
    )
    assert_rows(
        streams.quarantined_messages(spark, f"{output}/raw").drop("reason"),
        enumerate(rejected),
    )


def test_deduplicates_across_restart(spark, tables, output):
    first_batch = [
        make_tweet(1, "a"),
        make_tweet(1, "a"),
        make_tweet(1, "a", profile="Ann"),
    ]
    streams.tweet_dedup_stream(spark, tables(tweets=first_batch), output)
    deduped = streams.tweet_dedup_stream(
        spark, tables(tweets=[make_tweet(1, "edited"), make_tweet(2, None)]), output
    )
    assert_rows(
        deduped.select("id", "friend_of", "full_text"),
        [(1, "ann", "a"), (1, "Ann", "a"), (2, "ann", None)],
    )


def test_late_login_can_create_or_backdate_adoption(spark, tables, output):
    def make_logins(user_id: int, *days: int) -> list[dict]:
        return [
            {"user_id": user_id, "time_stamp": datetime(2023, 5, day)} for day in days
        ]

    data_dir = tables(
        user_logins=make_logins(1, 1, 4, 20, 21, 22)
        + make_logins(2, 1, 4, 8)
        + make_logins(3, 1, 2, 3)
    )
    assert_rows(
        adoption_stream(spark, data_dir, output),
        [(1, date(2023, 5, 22)), (3, date(2023, 5, 3))],
    )
    tables(user_logins=make_logins(1, 7) + make_logins(2, 9) + make_logins(4, 1, 1, 1))
    expected = [(1, date(2023, 5, 7)), (2, date(2023, 5, 9)), (3, date(2023, 5, 3))]
    assert_rows(adoption_stream(spark, data_dir, output), expected)


def test_running_queries_propagate_published_tweets_to_hourly_table(
    spark, tables, tmp_path
):
    data_dir = tables(
        tweets=[make_tweet(1, "glad"), make_tweet(2, "so", "bob")],
        lexicon=[word(0, "glad", polarity=1.0)],
    )
    topic, raw, scored, hourly = (
        str(tmp_path / name) for name in ("topic", "raw", "scored", "hourly")
    )
    publish_tweets(spark, f"{data_dir}/tweets.parquet", topic)
    interval, queries = "100 milliseconds", []
    try:
        for start_query in (
            lambda: streams.ingest_tweets(spark, topic, raw, interval),
            lambda: streams.score_raw_tweets(
                spark, raw, f"{data_dir}/lexicon.parquet", scored, trigger=interval
            ),
            lambda: streams.track_hourly_sentiment(spark, scored, hourly, interval),
        ):
            queries.append(start_query())
            queries[-1].processAllAvailable()
        publish_tweets(spark, f"{data_dir}/tweets.parquet", topic)
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert_rows(
        streams.get_hourly_table(spark, hourly).read(),
        [("ann", datetime(2024, 3, 10, 2), 4, 0, 2, 2, 1.5)],
    )


def test_scoring_without_lexicon_broadcast_resumes_with_saved_model(
    spark, tables, output
):
    lexicon = [
        word(0, "glad", polarity=1.0),
        word(1, "grim", vector=[-0.25] * 50),
        word(2, "so", is_stop=True),
    ]
    data_dir = tables(
        tweets=[
            make_tweet(1, "so glad", hand_label=3),
            make_tweet(2, "grim", hand_label=0),
        ],
        lexicon=lexicon,
    )
    with configured(spark, NO_BROADCAST_CONFIG):
        streams.tweet_sentiment_stream(spark, data_dir, output)
        scored = streams.tweet_sentiment_stream(
            spark, tables(tweets=[make_tweet(3, "glad", hand_label=0)]), output
        )
    assert_rows(
        scored.select("tweetid", "sentiment", "lex_sentiment"),
        [(1, 2, 2), (2, 0, 1), (3, 2, 2)],
    )


def test_watermark_drops_only_tweets_beyond_max_delay(spark, tables, tmp_path):
    deduped = str(tmp_path / "unique")
    hourly = str(tmp_path / "hourly")
    lexicon = Lexicon.load(spark, tables(lexicon=[]))
    for days in ([20], [20, 19, 1]):
        data_dir = tables(
            tweets=[
                make_tweet(day, "so", created_at=datetime(2024, 5, day)) for day in days
            ]
        )
        streams.deduplicate_tweets(
            spark,
            f"{data_dir}/tweets.parquet",
            deduped,
            AVAILABLE_NOW_TRIGGER,
            max_delay="2 days",
        )
        scored = score_tweets(stream_table(spark, data_dir, "tweets"), lexicon)
        streams.start_hourly_sentiment(
            scored, hourly, AVAILABLE_NOW_TRIGGER, max_delay="2 days"
        )
    assert_rows(spark.read.parquet(f"{deduped}/table").select("id"), [(19,), (20,)])
    assert_rows(
        streams.get_hourly_table(spark, hourly)
        .read()
        .selectExpr("day(hour_start)", "total"),
        [(19, 1), (20, 2)],
    )


@pytest.mark.parametrize(
    ("job", "counted"),
    [
        (streams.tweet_sentiment_stream, "count(*)"),
        (streams.live_sentiment_windows, "sum(total)"),
        (streams.topic_to_dashboard, "sum(total + p_total)"),
    ],
    ids=["scoring", "hourly sentiment", "dashboard"],
)
def test_restarts_across_lexicon_broadcast_threshold_count_rows_exactly_once(
    spark, tables, output, job, counted
):
    tables(lexicon=[word(0, "glad", polarity=1.0)])
    scratch_dir = Path(new_scratch_path(spark)).parent
    initial_paths = set(scratch_dir.iterdir())
    for run, settings in enumerate([{}, NO_BROADCAST_CONFIG, {}], start=1):
        tweets = [
            make_tweet(run, "glad", author, hand_label=3) for author in ("ann", "bob")
        ]
        template = '{{"id": 1, "full_text": "glad", "date": "2024-03-10 02:30:00", "friend_of": "ann", "sent_by": "{}"}}'
        payloads = [
            make_message(2 * run + n, template.format(author))
            for n, author in enumerate(("ann", "bob"))
        ]
        with configured(spark, settings):
            result = job(spark, tables(tweets=tweets, tweet_messages=payloads), output)
        assert_rows(result.selectExpr(counted), [(2 * run,)])
    assert set(scratch_dir.iterdir()) == initial_paths


@pytest.mark.parametrize("table_format", ["orc", "json"])
def test_two_scorer_pipeline_resumes_with_non_parquet_format(
    spark, tables, output, table_format
):
    lexicon = [word(0, "glad", polarity=1.0), word(1, "grim", vector=[-0.25] * 50)]
    first_batch = [
        make_tweet(1, "glad", hand_label=3),
        make_tweet(2, "grim", "bob", hand_label=0),
        make_tweet(9, "glad", "bob", "cy"),
    ]
    streams.contagion_two_scorers(
        spark, tables(tweets=first_batch, lexicon=lexicon), output, table_format
    )
    second_batch = [
        make_tweet(3, "glad", "bob"),
        make_tweet(4, "grim", "cy"),
        make_tweet(5, None, "di"),
        make_tweet(6, "grim"),
    ]
    daily_report = streams.contagion_two_scorers(
        spark, tables(tweets=second_batch), output, table_format
    )
    assert_rows(daily_report, [("ann", date(2024, 3, 10), 4, 2, 0.5, 1.0, 1.25, 1.5)])
    counts = spark.read.parquet(f"{output}/daily_counts/1").filter(
        "profilename = 'ann'"
    )
    assert_rows(
        counts.select(
            "model_negative", "lex_neutral", "p_model_positive", "p_lex_negative"
        ),
        [(2, 2, 1, 0)],
    )


def test_quarantined_message_is_traceable_to_source_file(spark, tmp_path, output):
    (tmp_path / "topic").mkdir()
    # bad.txt holds a synthetic malformed payload.
    for name, line in (("good.txt", '{"id": 1}'), ("bad.txt", '{"id":')):
        (tmp_path / "topic" / name).write_text(line)
    streams.ingest_tweets(spark, str(tmp_path / "topic"), output, AVAILABLE_NOW_TRIGGER)
    source_messages = read_messages_with_paths(spark, str(tmp_path / "topic"))
    (quarantined,) = (
        streams.quarantined_messages(spark, output)
        .join(source_messages, "message_id")
        .collect()
    )
    assert quarantined.file_path.endswith("bad.txt")
