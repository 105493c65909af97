import gzip
import json
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tallyworks.plans.tweets import (
    contagion,
    forecast,
    messages,
    sentiment,
    sql,
    streams,
    words,
)
from tallyworks.plans.tweets.lexicon import Lexicon
from tests.odd_rows import make_tweet, word
from tests.support import (
    NO_BROADCAST_CONFIG,
    compute_roc_auc,
    assert_matches_sql,
    assert_rows,
    configured,
    job_name,
    read_report,
    collect_rows,
    source,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (messages.tweet_publish_messages, sql.PUBLISHED_MESSAGES),
        (messages.tweet_archive_replay, sql.PROFILE_TOTALS),
        (streams.tweet_ingest_stream, sql.RAW_TWEETS),
        (streams.topic_to_dashboard, sql.DAILY_CONTAGION_FROM_MESSAGES),
        (streams.live_sentiment_windows, sql.HOURLY_SENTIMENT),
        (contagion.contagion_report, sql.DAILY_CONTAGION),
        (contagion.timeline_friends, sql.FRIEND_SENTIMENT),
        (contagion.timeline_mood_before_post, sql.SENTIMENT_BEFORE_POSTS),
        (contagion.contagion_effect, sql.NEXT_DAY_EFFECT),
        (words.tweet_clean_text, sql.CLEAN_TEXTS),
        (words.tweet_token_ids, sql.TOKEN_IDS),
        (words.tweet_top_words, sql.TOP_WORDS),
        (words.tweet_mean_vectors, sql.MEAN_VECTORS),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, rough, job, statement):
    assert_matches_sql(job(spark, rough), statement, rough)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.live_sentiment_windows, sql.HOURLY_SENTIMENT),
        (words.tweet_token_ids, sql.TOKEN_IDS),
        (words.tweet_mean_vectors, sql.MEAN_VECTORS),
    ],
    ids=job_name,
)
def test_job_matches_sql_without_lexicon_broadcast(spark, rough, job, statement):
    with configured(spark, NO_BROADCAST_CONFIG):
        assert_matches_sql(job(spark, rough), statement, rough)


def test_polarity_at_threshold_is_neutral(spark, tables):
    polarities = {"a": -0.6, "b": -0.5, "c": 0.5, "d": 0.6}
    data_dir = tables(
        lexicon=[
            word(n, text, polarity=value)
            for n, (text, value) in enumerate(polarities.items())
        ]
    )
    texts = spark.createDataFrame(
        [(text,) for text in [*polarities, "unlisted", None]], "text string"
    )
    scored = Lexicon.load(spark, data_dir).with_sentiment_code(texts, "text")
    assert_rows(
        scored, [("a", 0), ("b", 1), ("c", 1), ("d", 2), ("unlisted", 1), (None, None)]
    )


def test_dashboard_registers_views_and_can_keep_one_sided_days(spark, tables, output):
    tweets = [
        make_tweet(1, "glad"),
        make_tweet(2, "glad", "bob"),
        make_tweet(3, "so", "bob"),
        make_tweet(4, "glad", "bob", "cy"),
    ]
    contagion.contagion_report(
        spark, tables(tweets=tweets, lexicon=[word(0, "glad", polarity=1.0)]), output
    )
    assert spark.table("contagion_authors").count() == 3
    assert_rows(
        spark.table("contagion_friends").select("profilename", "sent_avg"),
        [("ann", 1.5), ("cy", 2.0)],
    )
    assert_rows(
        spark.table("contagion_own").select("profilename", "p_sent_avg"), [("ann", 2.0)]
    )
    assert_rows(spark.table("contagion_joined").select("profilename"), [("ann",)])
    all_days = contagion.contagion_dashboard(
        spark, f"{output}/scored", one_sided_days=True
    )
    assert_rows(
        all_days.select("profilename", "total", "p_total"),
        [("ann", 2, 1), ("cy", 1, 0)],
    )


def test_rearchiving_overwrites_only_profiles_in_input(spark, tables, tmp_path):
    archive_dir = str(tmp_path / "archive")
    topic = tmp_path / "topic"
    data_dir = tables(
        tweets=[make_tweet(1, "old"), make_tweet(2, "kept", "bob", "Ann")]
    )
    tables(tweets=[make_tweet(3, "new"), make_tweet(3, "new")])
    for part in ("part-0", "part-1"):
        messages.archive_tweets(
            spark, f"{data_dir}/tweets.parquet/{part}.parquet", archive_dir
        )
    archive = messages.TweetArchive(spark, archive_dir)
    assert_rows(
        archive.read().select("friend_of", "id"), [("ann", 3), ("ann", 3), ("Ann", 2)]
    )
    assert archive.read_profile("nobody").isEmpty()
    messages.replay_archive(spark, archive_dir, str(topic), profile="Ann")
    (replayed,) = [
        json.loads(line)
        for part in topic.rglob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert list(replayed) == list(messages.MESSAGE_FIELDS)
    assert replayed["full_text"] == "kept"


def test_stem_counts_equal_sum_of_word_counts(spark, rough):
    stop_words = set(source(rough, "lexicon").query("is_stop").word)
    texts = source(rough, "tweets").full_text.dropna().str.lower()
    cleaned_texts = (
        "".join(char if char.isalpha() else " " for char in text) for text in texts
    )
    expected = Counter(
        token
        for text in cleaned_texts
        for token in text.split()
        if token not in stop_words
    )
    stems = words.tweet_word_stems(spark, rough).toPandas()
    assert dict(zip(stems.word, stems.occurrences, strict=True)) == expected
    assert (
        stems.stem_occurrences == stems.groupby("stem").occurrences.transform("sum")
    ).all()
    assert all(
        row.stem == row.word
        for row in stems.itertuples()
        if not re.fullmatch("[a-z]{3,}", row.word)
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tables
):
    tweets = [make_tweet(n, None, f"author{n % 20_000}") for n in range(60_000)] + [
        make_tweet(1, None, "bob", "bob")
    ]
    baseline = sorted(
        collect_rows(
            contagion.timeline_distinct_counts_approx(spark, tables(tweets=tweets))
        )
    )
    duplicated = sorted(
        collect_rows(
            contagion.timeline_distinct_counts_approx(
                spark, tables(tweets=tweets[::-1])
            )
        )
    )
    assert baseline == [
        ("ann", 60_000, pytest.approx(60_000, 0.05), pytest.approx(20_000, 0.05)),
        ("bob", 1, 1, 1),
    ]
    assert [row[2:] for row in duplicated] == [row[2:] for row in baseline]


def test_model_beats_majority_class_baseline_on_held_out_tweets(spark, typical, output):
    scored = sentiment.tweet_sentiment_training(spark, typical, output).toPandas()
    labelled = source(typical, "tweets").dropna(subset=["full_text", "hand_label"])
    assert sorted(scored.id) == sorted(
        {tweet_id for tweet_id in labelled.id if tweet_id % 10 >= 7}
    )
    probabilities = scored[["p_negative", "p_neutral", "p_positive"]].to_numpy()
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == scored.prediction).all()
    assert (scored.prediction == scored.label).mean() > scored.label.value_counts(
        normalize=True
    ).max() + 0.12
    assert set(read_report(output, "accuracy").split) == {
        "training",
        "validation",
        "test",
    }
    assert set(read_report(output, "class_counts").query("label == 2").hand_label) == {
        2,
        3,
    }


def test_training_reads_compressed_csv_and_handles_single_class(
    spark, tables, tmp_path, output
):
    labels_path = tmp_path / "labels.csv.gz"
    labels_path.write_bytes(
        gzip.compress(
            b'id,text,label\n1,"glad,\n""glad""",3\n3,glad,2\n7,gl4ad,3\n7,glad,2\n8,x,9\n'
        )
    )
    data_dir = tables(lexicon=[word(0, "glad")])
    predictions = sentiment.tweet_sentiment_training(
        spark, data_dir, output, str(labels_path)
    )
    assert_rows(predictions.select("id", "label", "prediction"), [(7, 2, 2)])
    scored = sentiment.score_texts(
        spark, ["Glad!"], f"{data_dir}/lexicon.parquet", f"{output}/model"
    )
    assert_rows(scored.drop("probabilities"), [("Glad!", 2, 1)])


def test_scored_stream_matches_model_report(spark, typical):
    scored = streams.tweet_sentiment_stream(spark, typical).toPandas()
    tweets = source(typical, "tweets")
    assert sorted(scored.tweetid) == sorted(tweets.id)
    assert scored[scored.text.isna()].filter(like="sentiment").isna().all(axis=None)
    with_text = scored.dropna(subset="text")
    assert with_text.groupby("text").sentiment.nunique().max() == 1
    for prefix in ("", "lex_"):
        one_hot = with_text[
            [f"{prefix}ngsentiment", f"{prefix}nsentiment", f"{prefix}psentiment"]
        ].to_numpy()
        assert (one_hot == np.eye(3)[with_text[f"{prefix}sentiment"].astype(int)]).all()
    labelled = tweets.dropna(subset=["full_text", "hand_label"])
    predicted = labelled.full_text.map(with_text.groupby("text").sentiment.first())
    assert (predicted == labelled.hand_label.clip(upper=2)).mean() > 0.5

    friend_tweets = with_text[with_text.friendname != with_text.profilename]
    means = friend_tweets.groupby(
        ["profilename", friend_tweets.date.dt.date]
    ).sentiment.mean()
    daily_report = (
        contagion.contagion_model_report(spark, typical)
        .toPandas()
        .set_index(["profilename", "day"])
    )
    assert np.allclose(
        daily_report.weighted_avg, means.reindex(daily_report.index), equal_nan=True
    )


def test_word_vectors_preserve_line_numbers_across_partitions(
    spark, tmp_path: Path, output
):
    lines = [f"Wörd{n} {n}.5 -1e-3" for n in range(300)]
    # Synthetic malformed lines.
    malformed = {
        3: "short 1",
        50: "long 1 2 3",
        51: "",
        120: "nan NaN 1",
        200: "text 1 2f",
        299: "gap  1 2",
    }
    (tmp_path / "vectors.txt").write_text(
        "\n".join(malformed.get(n, line) for n, line in enumerate(lines))
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "400"}):
        vectors = words.load_word_vectors(
            spark, str(tmp_path / "vectors.txt"), output, width=2
        )
    assert_rows(
        vectors,
        [(n, f"Wörd{n}", [n + 0.5, -0.001]) for n in range(300) if n not in malformed],
    )
    assert dict(read_report(output, "rejected_lines").to_numpy()) == malformed


@pytest.mark.parametrize(
    "job",
    [messages.tweet_publish_messages, messages.tweet_archive_replay],
    ids=job_name,
)
def test_rerun_on_same_output_returns_same_result(spark, tables, output, job):
    assert job(spark, tables(tweets=[]), output).collect() == []
    data_dir = tables(tweets=[make_tweet(1, "one"), make_tweet(2, "two", "bob")])
    first_result = collect_rows(job(spark, data_dir, output))
    assert first_result
    assert_rows(job(spark, data_dir, output), first_result)


def test_timeline_predicts_next_post_sentiment(spark, typical, output):
    posts = forecast.next_post_sentiment(spark, typical, output).toPandas()
    assert np.allclose(posts.p_negative + posts.p_neutral + posts.p_positive, 1)
    assert (posts.created_at >= "2024-03-04").all()
    non_neutral = posts[posts.label != 1]
    auc = compute_roc_auc(
        non_neutral.label == 2, non_neutral.p_positive - non_neutral.p_negative
    )
    assert 0.6 < auc == pytest.approx(read_report(output, "quality").auc.item())
