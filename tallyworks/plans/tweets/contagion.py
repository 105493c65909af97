"""Compare the sentiment of a profile's own posts with that of its friends' tweets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    desc,
    explode,
    sha2,
    stddev_pop,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from tallyworks.functions.calendar import to_date
from tallyworks.functions.numeric import indicator, sum_or_zero, has_multiple_values
from tallyworks.operators.ordering import with_running_totals
from tallyworks.plans import command
from tallyworks.plans.tweets.lexicon import NEGATIVE, NEUTRAL, POSITIVE, Lexicon
from tallyworks.plans.tweets.sentiment import (
    SCORED_SCHEMA,
    SentimentModel,
    build_labelled_examples,
    score_tweets,
)
from tallyworks.sources.tables import load_table
from tallyworks.storage import JobOutputs
from tallyworks.streaming.sinks import DEFAULT_FORMAT

# Column path of each scorer's sentiment code in the scored table.
SCORERS = {"lexicon": "sentiment.lex_sentiment", "model": "sentiment.sentiment"}

_COUNT_COLUMNS = ("total", "negative", "neutral", "positive")


def sentiment_aggregates(sentiment: Column) -> list[Column]:
    """Return aggregate expressions for the row count, the count per sentiment class and the mean sentiment."""
    return [
        count("*").alias("total"),
        count_if(sentiment == NEGATIVE).alias("negative"),
        count_if(sentiment == NEUTRAL).alias("neutral"),
        count_if(sentiment == POSITIVE).alias("positive"),
        avg(sentiment).alias("sent_avg"),
    ]


def contagion_levels(
    scored: DataFrame, scorer: str = "lexicon", one_sided_days: bool = False
) -> dict[str, DataFrame]:
    """Build the dashboard aggregates per profile and day: ``authors``, ``friends``, ``own`` and ``joined``.

    One conditional aggregation covers both friends' and own tweets, so ``joined`` needs no join.
    It only includes days with both kinds of tweet, unless `one_sided_days` is set.
    ``sent_avg`` weights each friend equally; ``weighted_avg`` weights each tweet equally.
    """
    sentiment = col(SCORERS[scorer])
    author_stats = scored.groupBy(
        "profilename", to_date("date").alias("day"), "friendname"
    ).agg(*sentiment_aggregates(sentiment))
    is_own = col("friendname") == col("profilename")
    negative, neutral, positive = map(col, _COUNT_COLUMNS[1:])
    daily_stats = (
        author_stats.groupBy("profilename", "day")
        .agg(
            count_if(~is_own).alias("friends"),
            *(
                sum_or_zero(when(~is_own, col(name))).alias(name)
                for name in _COUNT_COLUMNS
            ),
            *(
                sum_or_zero(when(is_own, col(name))).alias(f"p_{name}")
                for name in _COUNT_COLUMNS
            ),
            avg(when(~is_own, col("sent_avg"))).alias("sent_avg"),
            avg(when(is_own, col("sent_avg"))).alias("p_sent_avg"),
        )
        .withColumn(
            "weighted_avg",
            try_divide(
                NEUTRAL * neutral + POSITIVE * positive, negative + neutral + positive
            ),
        )
    )
    friend_cols = [
        "total",
        "friends",
        "negative",
        "neutral",
        "positive",
        "sent_avg",
        "weighted_avg",
    ]
    profile_cols = [f"p_{name}" for name in (*_COUNT_COLUMNS, "sent_avg")]
    comparison = (
        daily_stats
        if one_sided_days
        else daily_stats.filter("total > 0 and p_total > 0")
    )
    return {
        "authors": author_stats,
        "friends": daily_stats.filter("total > 0").select(
            "profilename", "day", *friend_cols
        ),
        "own": daily_stats.filter("p_total > 0").select(
            "profilename", "day", *profile_cols
        ),
        "joined": comparison.select("profilename", "day", *friend_cols, *profile_cols),
    }


def compare_scorers(scored: DataFrame) -> DataFrame:
    """Compute model and lexicon sentiment counts and means per profile and day, for friends' and own (``p_``) tweets.

    The friends' mean weights each friend equally.
    """
    aggregates = {"total": count("*")}
    for prefix, scorer in (("model", "model"), ("lex", "lexicon")):
        names = (f"{prefix}_{name}" for name in (*_COUNT_COLUMNS[1:], "avg"))
        aggregates |= zip(
            names, sentiment_aggregates(col(SCORERS[scorer]))[1:], strict=True
        )
    by_author = scored.groupBy(
        "profilename", to_date("date").alias("day"), "friendname"
    )
    by_author = by_author.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    is_own = col("friendname") == col("profilename")
    daily_aggregates = [
        (avg if name.endswith("avg") else sum_or_zero)(
            when(condition, col(name))
        ).alias(prefix + name)
        for name in aggregates
        for prefix, condition in (("", ~is_own), ("p_", is_own))
    ]
    return by_author.groupBy("profilename", "day").agg(*daily_aggregates)


def publish_dashboard(
    scored: DataFrame, scorer: str = "lexicon", one_sided_days: bool = False
) -> DataFrame:
    """Register each aggregation level as a ``contagion_<level>`` temp view and return the ``joined`` level."""
    levels = contagion_levels(scored, scorer, one_sided_days)
    for name, df in levels.items():
        df.createOrReplaceTempView(f"contagion_{name}")
    return levels["joined"]


@command
def contagion_dashboard(
    spark: SparkSession,
    scored_table: str,
    scorer: str = "lexicon",
    one_sided_days: bool = False,
    table_format: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Build the dashboard from an existing scored table, using the 'lexicon' or 'model' scorer."""
    daily_stats = publish_dashboard(
        spark.read.load(scored_table, table_format, SCORED_SCHEMA),
        scorer,
        one_sided_days,
    )
    return daily_stats.orderBy(desc("day"), "profilename")


@command
def contagion_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all tweets with the lexicon and compare each profile's daily sentiment with its friends'."""
    scored = score_tweets(
        load_table(spark, data_dir, "tweets", spread=True),
        Lexicon.load(spark, data_dir),
    )
    return publish_dashboard(
        JobOutputs(spark, output, "contagion_report").save("scored", scored)
    )


@command
def contagion_model_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the contagion report using a sentiment model trained on the hand-labelled tweets."""
    lexicon = Lexicon.load(spark, data_dir)
    model = SentimentModel.fit(
        build_labelled_examples(load_table(spark, data_dir, "tweets")), lexicon
    )
    scored = score_tweets(
        load_table(spark, data_dir, "tweets", spread=True), lexicon, model
    )
    return publish_dashboard(
        JobOutputs(spark, output, "contagion_model_report").save("scored", scored),
        "model",
    )


def own_and_friend_sentiment(
    tweets: DataFrame, lexicon: Lexicon, once: bool = False
) -> DataFrame:
    """Return each tweet's sentiment code in ``own`` if the profile wrote it, or in ``seen`` if a friend did.

    If `once` is set, deduplicate refetched tweets, comparing a hash of the text to avoid shuffling the text itself.
    """
    scored = lexicon.with_sentiment_code(
        tweets.filter(col("full_text").isNotNull()), "full_text"
    )
    if once:
        text_hash = unhex(sha2("full_text", 256))
        scored = scored.select(
            "id", "friend_of", "sent_by", "created_at", "code", text_hash
        ).distinct()
    is_own = col("sent_by") == col("friend_of")
    return scored.select(
        col("friend_of").alias("profilename"),
        "id",
        "created_at",
        when(is_own, col("code")).alias("own"),
        when(~is_own, col("code")).alias("seen"),
    )


@command
def timeline_mood_before_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each of a profile's posts with the sentiment of its timeline since its previous post.

    A running post count identifies the intervals between posts. It is computed over range partitions, so a
    skewed profile with a large share of all tweets is distributed across many tasks.
    """
    tweets = load_table(spark, data_dir, "tweets", spread=True)
    sentiments = own_and_friend_sentiment(
        tweets, Lexicon.load(spark, data_dir), once=True
    )
    by_timestamp = sentiments.groupBy("profilename", "created_at").agg(
        indicator(count("own") > 0).alias("posts"),
        avg("own").alias("own_avg"),
        count("seen").alias("seen"),
        count_if(col("seen") == NEGATIVE).alias("seen_negative"),
        count_if(col("seen") == POSITIVE).alias("seen_positive"),
        F.sum("seen").alias("seen_sum"),
    )
    running_counts = with_running_totals(
        by_timestamp, ["profilename", "created_at"], ["posts"]
    )
    # Own tweets close the current interval; friends' tweets at the same timestamp count towards the next post.
    post_offsets = array_compact(
        array(when(col("posts") > 0, 0), when(col("seen") > 0, 1))
    )
    is_post = col("ahead") == 0
    sum_cols = ("seen", "seen_negative", "seen_positive", "seen_sum")
    return (
        running_counts.withColumn("ahead", explode(post_offsets))
        .groupBy("profilename", (col("running_posts") + col("ahead")).alias("post_no"))
        .agg(
            F.max(when(is_post, col("created_at"))).alias("posted_at"),
            F.max(when(is_post, col("own_avg"))).alias("own_avg"),
            *(sum_or_zero(when(~is_post, col(name))).alias(name) for name in sum_cols),
        )
        .filter(col("posted_at").isNotNull())
        .withColumn("seen_avg", try_divide("seen_sum", "seen"))
        .drop("post_no", "seen_sum")
    )


@command
def contagion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each profile's own daily sentiment on that of its timeline one day earlier."""
    tweets = load_table(spark, data_dir, "tweets", spread=True)
    sentiments = own_and_friend_sentiment(tweets, Lexicon.load(spark, data_dir))
    # Shift friends' tweets forward one day to build the lagged pairs without a self-join.
    effect_day = date_add(to_date("created_at"), indicator(col("seen").isNotNull()))
    pairs = sentiments.groupBy("profilename", effect_day).agg(
        avg("seen").alias("x"), avg("own").alias("y")
    )
    slope = when(
        has_multiple_values("x"), try_divide(covar_pop("x", "y"), var_pop("x"))
    )
    correlation = when(
        has_multiple_values("y"), slope * try_divide(stddev_pop("x"), stddev_pop("y"))
    )
    return (
        pairs.dropna(subset=["x", "y"])
        .groupBy("profilename")
        .agg(
            count("*").alias("pairs"),
            F.round(slope, 9).alias("slope"),
            F.round(avg("y") - slope * avg("x"), 9).alias("intercept"),
            F.round(correlation, 9).alias("correlation"),
        )
    )


@command
def timeline_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct tweet and author counts of each timeline, to within about 1%.

    Theta sketches are exact for small timelines and use bounded memory for large ones.
    """
    tweets = load_table(spark, data_dir, "tweets")
    return tweets.groupBy("friend_of").agg(
        count("*").alias("row_count"),
        theta_sketch_estimate(theta_sketch_agg("id", 13)).alias("distinct_tweets"),
        theta_sketch_estimate(theta_sketch_agg(xxhash64("sent_by"), 13)).alias(
            "distinct_authors"
        ),
    )


@command
def timeline_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the friends on each profile's timeline with their tweet counts, sentiment and latest tweet time."""
    tweets = load_table(spark, data_dir, "tweets", spread=True).filter(
        col("sent_by") != col("friend_of")
    )
    scored = Lexicon.load(spark, data_dir).with_sentiment_code(tweets, "full_text")
    return scored.groupBy("friend_of", col("sent_by").alias("screen_name")).agg(
        *sentiment_aggregates(col("code")), F.max("created_at").alias("last_at")
    )
