"""Small test cases with hand-calculated results that validate both the jobs and their SQL equivalents."""

import math
from datetime import date, datetime

from tallyworks.plans.adoption.labels import adopted_users_by_week
from tallyworks.plans.census import story
from tallyworks.plans.census.quality import census_duplicates_conflicts
from tallyworks.plans.housing.regressions import housing_simple_fits
from tallyworks.plans.logins.quality import login_quality_report
from tallyworks.plans.prices.history import price_year_report
from tallyworks.plans.retention.cohort import retention_roc_metrics
from tallyworks.plans.reviews import classifier, corpus, tuning
from tallyworks.plans.segments.evaluation import segment_agreement
from tallyworks.plans.tweets import contagion, forecast
from tallyworks.plans.tweets.words import tweet_token_ids
from tests.odd_rows import make_price_response, make_tweet, word
from tests.support import assert_rows, read_report

SENTIMENT_WORDS = [word(5, "bad", polarity=-1.0), word(7, "good", polarity=1.0)]


def make_timeline(*posts: tuple[str, int, int, str | None]) -> list[dict]:
    """Build tweet rows for Ann's timeline from (author, day, hour, text) tuples."""
    return [
        make_tweet(tweet_id, text, author, created_at=datetime(2024, 3, day, hour))
        for tweet_id, (author, day, hour, text) in enumerate(posts)
    ]


def test_contagion_report_averages_sentiment_over_friends_and_tweets(spark, tables):
    friend_posts = [
        ("bob", 1, 1, "good"),
        ("bob", 1, 2, "good"),
        ("bob", 1, 3, "so"),
        ("cy", 1, 4, "bad"),
    ]
    user_posts = [("ann", 1, 6, "good"), ("ann", 1, 7, "good bad")]
    tweets = make_timeline(
        *friend_posts, *user_posts, ("di", 1, 5, None), ("bob", 2, 1, "good")
    )
    daily_df = contagion.contagion_report(
        spark, tables(tweets=tweets, lexicon=SENTIMENT_WORDS)
    )
    columns = [
        "day",
        "total",
        "friends",
        "negative",
        "neutral",
        "positive",
        "sent_avg",
        "weighted_avg",
        "p_sent_avg",
    ]
    assert_rows(
        daily_df.select(*columns), [(date(2024, 3, 1), 5, 3, 1, 1, 2, 5 / 6, 1.25, 1.5)]
    )


def test_contagion_effect_fits_linear_regression_on_next_day_sentiment(spark, tables):
    friend_posts = [("bob", 1, 0, "bad"), ("bob", 2, 0, "so"), ("bob", 3, 0, "good")]
    user_posts = [
        ("ann", 1, 0, "good"),
        ("ann", 2, 0, "bad"),
        ("ann", 3, 0, "good"),
        ("ann", 4, 0, "so"),
    ]
    effect_df = contagion.contagion_effect(
        spark,
        tables(
            tweets=make_timeline(*friend_posts, *user_posts), lexicon=SENTIMENT_WORDS
        ),
    )
    assert_rows(effect_df, [("ann", 3, 0.5, 0.5, 0.5)])


def test_timeline_sentiment_uses_only_tweets_strictly_before_post(
    spark, tables, output
):
    friend_posts = [
        ("bob", 1, 1, "bad"),
        ("bob", 1, 2, "good"),
        ("cy", 1, 3, "good"),
        ("cy", 1, 4, "so"),
        ("cy", 9, 0, "bad"),
    ]
    tweets = make_timeline(
        *friend_posts, ("ann", 1, 0, "so"), ("ann", 1, 2, "bad"), ("ann", 1, 9, "good")
    )
    data = tables(tweets=[*tweets, tweets[2]], lexicon=SENTIMENT_WORDS)
    sentiment_df = contagion.timeline_mood_before_post(spark, data).drop(
        "profilename", "posted_at"
    )
    assert_rows(
        sentiment_df, [(1.0, 0, 0, 0, None), (0.0, 1, 1, 0, 0.0), (2.0, 3, 0, 2, 5 / 3)]
    )
    assert forecast.next_post_sentiment(
        spark, data, output, train_before="2024-01-01", hours=[6]
    ).isEmpty()
    scores_pdf = read_report(output, "timeline_scores").sort_values("created_at")
    assert list(map(list, scores_pdf.moods)) == [
        [0, 0],
        [-1 / 3, -1 / 3],
        [1 / 6, 1 / 4],
    ]


def test_token_ids_use_cleaned_text_and_are_padded(spark, tables):
    lexicon = [
        *SENTIMENT_WORDS,
        word(1, "the", is_stop=True),
        word(2, "better", lemma="good"),
    ]
    data = tables(
        tweets=[make_tweet(1, "The B4AD,\nhttp://link good\nbetter zebra")],
        lexicon=lexicon,
    )
    assert_rows(
        tweet_token_ids(spark, data), [(1, [5, 7, 399_999, *[0] * 7], 3, 1, 33)]
    )


def test_price_year_report_uses_latest_response_per_day(spark, tables):
    initial_rows = [
        ["2017-01-02", 10, 12, 9, 11, 0, 100],
        ["2017-01-03", 11, 11, 5, 6, 0, 200],
        ["2017-01-04", *[1] * 6],
    ]
    updated_rows = [
        ["2017-01-04", 7, 9, 7, 8, 0, 300],
        ["2017-01-05", 8, 13, 8, 13, 0, 1000],
    ]
    data = tables(
        price_payloads=[
            make_price_response(1, "X", *initial_rows),
            make_price_response(2, "X", *updated_rows),
        ]
    )
    assert_rows(
        price_year_report(spark, data),
        [("X", 2017, 4, 11.0, 7.0, 6.0, 5.0, 7.0, 7.0, 400.0, 250.0)],
    )


def reviews(fresh_quote: str, rotten_quote: str, review_ids: list[int]) -> list[dict]:
    """Build review rows with alternating fresh and rotten labels."""
    templates = [
        {"fresh": "fresh", "quote": fresh_quote},
        {"fresh": "rotten", "quote": rotten_quote},
    ]
    return [
        {"review_id": review_id, "rtid": 1} | templates[i % 2]
        for i, review_id in enumerate(review_ids)
    ]


def test_alpha_search_held_out_log_likelihood_on_separable_reviews(spark, tables):
    data = tables(movie_reviews=reviews("good", "bad", [*range(6), *range(10, 14)]))
    expected = [
        (alpha, 2 * math.log((4 + alpha) / (4 + 2 * alpha)), alpha == 1)
        for alpha in (1.0, 5.0)
    ]
    assert_rows(tuning.review_alpha_search(spark, data, alphas=[1.0, 5.0]), expected)


def test_only_higher_order_ngrams_distinguish_word_order(spark, tables):
    data = tables(movie_reviews=reviews("bad not good", "good not bad", [1, 2, 4, 8]))
    expected_ngram_rows = [
        (2, 7, 1.0, 1.0),
        *((max_n, 9, 1.0, 1.0) for max_n in range(3, 7)),
    ]
    assert_rows(
        tuning.review_ngram_sweep(spark, data), [(1, 3, 0.5, 0.5), *expected_ngram_rows]
    )


def test_segment_agreement_when_one_segment_is_split(spark, tables):
    labels = zip(
        "abcd",
        ["red", "red", "white", "white"],
        ["Chile", "Chile", "Peru", "Italy"],
        strict=True,
    )
    responses = [
        {"customer_name": name, "offer_id": 1, "varietal": varietal, "origin": origin}
        for name, varietal, origin in labels
    ]
    expected = 4, 2, 3, 4 / 7, math.log(2), 0.8, math.sqrt(0.5)
    assert_rows(segment_agreement(spark, tables(offer_responses=responses)), [expected])


def test_login_quality_report_counts_each_issue_type(spark, tables):
    noon = datetime(2023, 5, 2, 12)
    night = datetime(2023, 5, 2, 23)
    signup = datetime(2023, 5, 2, 18)
    events = [(1, noon), (1, noon), (1, night), (2, noon), (2, None)]
    logins = [
        {"user_id": user_id, "time_stamp": timestamp} for user_id, timestamp in events
    ]
    data = tables(
        user_logins=logins, app_users=[{"object_id": 1, "creation_time": signup}]
    )
    expected = dict(
        null_time=1,
        unknown_user=2,
        before_signup=2,
        repeated_login=1,
        shared_time=2,
        same_day=2,
    )
    assert_rows(login_quality_report(spark, data).drop("share"), expected.items())


def test_census_reports_on_four_records(spark, tables):
    responses = [
        (" Male", 30, 1.0, True),
        (" Male", 30, 3.0, False),
        (" Female", 40, 2.0, True),
        (None, 40, -5.0, True),
    ]
    records = [
        {
            "record_id": i,
            "src_file": "train",
            "sex": sex,
            "age": age,
            "instanceweight": weight,
            "income": " 50000+." * high_income,
        }
        for i, (sex, age, weight, high_income) in enumerate(responses)
    ]
    data = tables(census_records=records)
    assert_rows(
        story.census_story(spark, data),
        [("sex", " Female", 1, 1, 0, 1.0), ("sex", " Male", 2, 1, 1, 0.5)],
    )
    assert_rows(
        story.census_weighted_age_profile(spark, data),
        [(30, 1, 1, 4.0, 1.0, 0.25), (40, 2, 0, 2.0, 2.0, 1.0)],
    )
    assert_rows(census_duplicates_conflicts(spark, data), [(0, "train", 2, 1, True)])


def test_adoption_weeks_start_on_sunday_and_split_at_year_boundary(spark, tables):
    days_by_user = {
        1: [(2021, 12, 31), (2022, 1, 1), (2022, 1, 2)],
        2: [(2022, 1, 2), (2022, 1, 8), (2022, 1, 8)],
    }
    logins = [
        {"user_id": user_id, "time_stamp": datetime(*day)}
        for user_id, days in days_by_user.items()
        for day in days
    ]
    labels_df = adopted_users_by_week(spark, tables(user_logins=logins))
    assert_rows(labels_df, [(1, 3, 0, False, None), (2, 1, 1, True, "01-2022")])


def test_roc_auc_gives_half_credit_to_tied_scores(spark, tables):
    riders = [
        {
            "rider_id": rider_id,
            "trips_in_first_30_days": trips,
            "last_trip_date": date(2023, month, 1),
        }
        for rider_id, (trips, month) in enumerate([(5, 7), (2, 7), (2, 1), (0, 1)])
    ]
    roc_df = retention_roc_metrics(spark, tables(riders=riders)).select(
        "threshold", "tp", "fp", "f1", "auc"
    )
    assert_rows(
        roc_df,
        [(5, 1, 0, 2 / 3, 0.875), (2, 2, 1, 0.8, 0.875), (0, 2, 2, 2 / 3, 0.875)],
    )


def test_term_statistics_of_two_reviews(spark, tables):
    data = tables(movie_reviews=reviews("Good good film", "bad film", [1, 2]))
    rare_idf = math.log(3)
    common_idf = math.log(2)
    expected_tfidf = [
        (1, "good", 2, 2 * rare_idf),
        (1, "film", 1, common_idf),
        (2, "bad", 0, rare_idf),
        (2, "film", 1, common_idf),
    ]
    assert_rows(
        corpus.review_term_matrix(spark, data).select(
            "review_id", "term", "term_index", "tfidf"
        ),
        expected_tfidf,
    )
    assert_rows(
        corpus.review_document_frequency_cdf(spark, data),
        [(1, 2, 2, 2 / 3), (2, 1, 3, 1.0)],
    )
    expected_chi_square = [("bad", 1, 0, 1, 2.0), ("good", 2, 1, 0, 2.0)]
    assert_rows(corpus.review_chi_square_terms(spark, data), expected_chi_square)
    expected_log_odds = [(1, math.log(2.5**2 * 5 / 6)), (2, math.log(5 / 12 * 5 / 6))]
    assert_rows(
        classifier.review_freshness_classifier(spark, data).select(
            "review_id", "log_odds"
        ),
        expected_log_odds,
    )


def test_simple_linear_regression_on_three_tracts(spark, tables):
    tracts = [
        {"tract_id": rooms, "rm": rooms, "price": price}
        for rooms, price in ((1, 1.0), (2, 3.0), (3, 2.0))
    ]
    fits_df = housing_simple_fits(spark, tables(housing_tracts=tracts)).filter("n > 0")
    assert_rows(fits_df, [("rm", 3, 0.5, 1.0, 0.25, 13 / 14)])
