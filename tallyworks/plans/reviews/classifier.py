"""Naive Bayes classification of review quotes, with term and error analysis. 30% of the reviews are held out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, desc, when

from tallyworks.functions.hashing import is_holdout_30
from tallyworks.functions.numeric import sigmoid
from tallyworks.models.naive_bayes import TermBayes, class_sum_aggregates
from tallyworks.operators.frames import create_local_df, union_with_tag
from tallyworks.operators.metrics import binary_metrics
from tallyworks.operators.ordering import top_k
from tallyworks.plans import command
from tallyworks.plans.reviews.corpus import (
    class_sizes,
    load_reviews,
    materialize_term_counts,
    count_terms,
    vocabulary,
)
from tallyworks.storage import JobOutputs

# Minimum document frequency: terms in fewer reviews are too rare to be reliable.
MIN_DF = 3

# Log odds within this tolerance of zero are a tie, which is classified as rotten.
TIE_MARGIN = 1e-9

EXAMPLE_SENTENCES = ("Not witty, not touching and never superb.",)


def fit_classifier(
    reviews: DataFrame, term_counts: DataFrame, min_df: int = 1, alpha: float = 1.0
) -> TermBayes:
    """Fit naive Bayes on the training reviews, using the terms that occur in at least `min_df` of all reviews."""
    is_train = ~is_holdout_30("review_id")
    vocab = vocabulary(
        term_counts, *class_sum_aggregates("is_fresh", "occurrences", is_train)
    ).filter(col("df") >= min_df)
    return TermBayes.fit(vocab, class_sizes(reviews.filter(is_train)), alpha)


def classify(model: TermBayes, term_counts: DataFrame) -> DataFrame:
    """Return each review's split, label, log odds of being fresh, and prediction."""
    return model.log_odds(term_counts, ["review_id", "is_fresh"], "occurrences").select(
        "review_id",
        when(is_holdout_30("review_id"), "test").otherwise("train").alias("split"),
        "is_fresh",
        "log_odds",
        (col("log_odds") > TIE_MARGIN).alias("prediction"),
    )


def score_sentences(model: TermBayes, sentences: Sequence[str]) -> DataFrame:
    """Return the predicted probability that each distinct sentence is fresh."""
    texts = create_local_df(
        model.terms.sparkSession, zip(set(sentences)), "sentence string"
    )
    scored = model.log_odds(
        count_terms(texts.withColumn("quote", col("sentence"))),
        ["sentence"],
        "occurrences",
    )
    return scored.withColumn("p_fresh", sigmoid(col("log_odds")))


@command
def review_freshness_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sentences: Sequence[str] = EXAMPLE_SENTENCES,
    reviews_csv: str | None = None,
) -> DataFrame:
    """Classify every quote; write the model, its metrics, the corpus size and the scores of new sentences."""
    out = JobOutputs(spark, output, "review_freshness_classifier")
    reviews = load_reviews(spark, data_dir, spread=True, reviews_csv=reviews_csv)
    term_counts = materialize_term_counts(reviews)
    model = fit_classifier(reviews, term_counts)
    predictions = out.save("predictions", classify(model, term_counts))
    out.save_all(
        corpus_size=reviews.agg(
            F.count("*").alias("reviews"),
            count_distinct("critic").alias("critics"),
            count_distinct("rtid").alias("movies"),
        ),
        class_priors=model.priors(),
        term_probabilities=model.probabilities(),
        metrics=binary_metrics(predictions, "is_fresh", "prediction", ["split"]),
        sentence_scores=score_sentences(model, sentences),
    )
    return predictions


@command
def review_indicative_words(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the individual terms most predictive of fresh ('good') and rotten ('bad') reviews."""
    reviews = load_reviews(spark, data_dir, spread=True)
    model = fit_classifier(reviews, count_terms(reviews), MIN_DF)
    log_odds = model.prior + model.evidence
    scored = model.terms.filter(log_odds.isNotNull()).select(
        "term",
        ((col("in_true") + 1) / (col("in_false") + 1)).alias("ratio"),
        sigmoid(log_odds).alias("p_fresh"),
    )
    ranked = {
        "good": top_k(scored, count, [desc("ratio"), "term"]),
        "bad": top_k(scored, count, ["ratio", "term"]),
    }
    return union_with_tag(ranked, "side").select("side", "rank", "term", "p_fresh")


@command
def review_worst_mistakes(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the rotten quotes with the highest log odds of being fresh, and the fresh quotes with the lowest."""
    reviews = load_reviews(spark, data_dir)
    counts = materialize_term_counts(load_reviews(spark, data_dir, spread=True))
    scored = classify(fit_classifier(reviews, counts, MIN_DF), counts).withColumn(
        "log_odds", F.round("log_odds", 6)
    )
    margin = when(col("is_fresh"), col("log_odds")).otherwise(-col("log_odds"))
    worst = top_k(
        scored.dropna(subset=["log_odds"]),
        count,
        [margin, "review_id"],
        by=["is_fresh"],
    )
    # Safe to broadcast: at most `count` rows for each of the two classes.
    with_quotes = reviews.select("review_id", "quote").join(
        broadcast(worst), "review_id"
    )
    return with_quotes.select("is_fresh", "rank", "review_id", "log_odds", "quote")
