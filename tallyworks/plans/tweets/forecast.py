"""Predict the sentiment of a profile's posts from the preceding tweets on its timeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr, lit

from tallyworks.functions.numeric import (
    argmax,
    constant,
    dot_product,
    softmax,
    sum_or_zero,
)
from tallyworks.models.discriminant import fit_discriminant
from tallyworks.operators.frames import create_local_df, union_all
from tallyworks.operators.metrics import roc_area, roc_points
from tallyworks.operators.ordering import with_running_totals
from tallyworks.plans import command
from tallyworks.plans.tweets.contagion import own_and_friend_sentiment
from tallyworks.plans.tweets.lexicon import NEUTRAL, POSITIVE, Lexicon
from tallyworks.plans.tweets.sentiment import CLASSES, MODEL_SCHEMA
from tallyworks.sources.tables import load_table
from tallyworks.storage import JobOutputs, materialize

# Additive smoothing: add this many neutral tweets to each mean so that one or two tweets cannot dominate it.
_NEUTRAL_PSEUDOCOUNT = 2


def sentiment_before_posts(sentiments: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Return each post with ``moods``: strictly earlier timeline sentiment (-1 to 1), overall and per `hours` window.

    A friend's tweet is added to every window on arrival and subtracted on expiry, so all windows are running totals
    over one event stream. The totals use range partitions to distribute a skewed profile across many tasks.
    """
    windows = range(len(hours) + 1)
    measures = {
        "tweets": col("seen").isNotNull().cast("int"),
        "lean": col("seen") - NEUTRAL,
    }
    sum_cols = [f"{name}_{i}" for i in windows for name in measures]

    def build_events(df: DataFrame, delay: int, signs: list[int]) -> DataFrame:
        event_time = col("created_at") + expr(f"interval {delay:d} hours")
        deltas = (measure * sign for sign in signs for measure in measures.values())
        return df.select("profilename", event_time, "own", *deltas).toDF(
            "profilename", "created_at", "own", *sum_cols
        )

    timeline = sentiments.filter(col("seen").isNotNull())
    expiries = [
        build_events(timeline, delay, [-(i == j) for i in windows])
        for j, delay in enumerate(hours, start=1)
    ]
    by_time = union_all(
        [build_events(sentiments, 0, [1] * len(windows)), *expiries]
    ).groupBy("profilename", "created_at")
    by_time = by_time.agg(
        count("own").alias("posts"),
        *(sum_or_zero(name).alias(name) for name in sum_cols),
    )
    prior_sums = {name: col(f"running_{name}") - col(name) for name in sum_cols}
    features = array(
        *(
            prior_sums[f"lean_{i}"] / (prior_sums[f"tweets_{i}"] + _NEUTRAL_PSEUDOCOUNT)
            for i in windows
        )
    )
    post_features = with_running_totals(
        by_time, ["created_at"], sum_cols, ["profilename"]
    ).filter("posts > 0")
    post_features = materialize(
        post_features.select("profilename", "created_at", features.alias("moods"))
    )
    posts = sentiments.filter(col("own").isNotNull()).join(
        post_features, ["profilename", "created_at"]
    )
    return posts.select(
        "profilename", "id", "created_at", col("own").alias("label"), "moods"
    )


@command
def next_post_sentiment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: str = "2024-03-04",
    hours: Sequence[int] = (6, 24, 72),
) -> DataFrame:
    """Predict post sentiment from timeline sentiment, training on posts before `train_before` and testing on the rest.

    Writes the timeline score before each post, the model, and its test accuracy and ROC AUC (positive vs.
    negative). Returns no predictions if the training set is empty.
    """
    outputs = JobOutputs(spark, output, "next_post_sentiment")
    tweets = load_table(spark, data_dir, "tweets", spread=True)
    sentiments = materialize(
        own_and_friend_sentiment(tweets, Lexicon.load(spark, data_dir), once=True)
    )
    posts = sentiment_before_posts(sentiments, hours).withColumn(
        "timeline_score", col("moods")[0]
    )
    posts = outputs.save("timeline_scores", posts)
    is_train = col("created_at") < lit(train_before).cast("timestamp_ntz")
    train_df = posts.filter(is_train).withColumnRenamed("moods", "vector")
    intercepts, weights = (
        params.tolist()
        for params in fit_discriminant(train_df, len(CLASSES), len(hours) + 1)
    )
    model = list(zip(CLASSES, intercepts, weights, strict=True))
    logits = [
        dot_product(col("moods"), constant(coef, "array<double>")) + intercept
        for _, intercept, coef in model
    ]
    test_df = posts.filter(~is_train & lit(not train_df.isEmpty())).withColumn(
        "chances", softmax(logits)
    )
    probs = {f"p_{name}": col("chances")[label] for label, name in CLASSES.items()}
    binary_scores = test_df.filter(col("label") != NEUTRAL).select(
        (col("label") == POSITIVE).alias("positive"),
        (probs["p_positive"] - probs["p_negative"]).alias("lean"),
    )
    accuracy = test_df.agg(
        avg((argmax("chances") == col("label")).cast("int"))
    ).scalar()
    outputs.save_all(
        model=create_local_df(spark, model, MODEL_SCHEMA),
        quality=roc_area(roc_points(binary_scores, "positive", "lean")).withColumn(
            "accuracy", accuracy
        ),
    )
    return test_df.withColumns(probs).select(
        "profilename", "id", "created_at", "label", *probs
    )
