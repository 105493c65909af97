"""Alternative review classifiers: random forest, TF-IDF naive Bayes, LDA topics and Word2Vec embeddings.

25% of the reviews are held out, and their labels are never used for training. Spark ML models need fixed-size
vectors, so terms are hashed into `slots` buckets, which supports any vocabulary size without dropping terms.
"""

from pyspark.ml.feature import HashingTF, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    size,
    struct,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

from tallyworks.functions.hashing import is_holdout_25
from tallyworks.functions.numeric import argmax, constant, dot_product, let, sigmoid
from tallyworks.functions.text import terms
from tallyworks.models.classifiers import SEED, repartition_for_trees, fit_forest
from tallyworks.models.discriminant import fit_discriminant
from tallyworks.models.encoding import binary_label
from tallyworks.models.naive_bayes import TermBayes, class_sum_aggregates
from tallyworks.models.topics import Topics
from tallyworks.operators.frames import create_local_df, union_with_tag
from tallyworks.operators.metrics import binary_metrics
from tallyworks.parallel import run_concurrently
from tallyworks.plans import command
from tallyworks.plans.reviews.corpus import (
    class_sizes,
    load_reviews,
    materialize_term_counts,
    tfidf_matrix,
    vocabulary,
)
from tallyworks.plans.tweets.lexicon import Lexicon
from tallyworks.storage import JobOutputs, materialize


def _is_training() -> Column:
    return ~is_holdout_25("review_id")


def _tokenise(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id", "is_fresh", binary_label("is_fresh"), terms("quote").alias("terms")
    )


def _with_prediction(scored: DataFrame) -> DataFrame:
    split = when(_is_training(), "train").otherwise("test")
    return scored.withColumns({"split": split, "prediction": col("score") > 0.5})


def _slot(term: Column, slots: int) -> Column:
    return pmod(xxhash64(term), slots).cast("string")


def with_term_counts(tokenised: DataFrame, slots: int) -> DataFrame:
    """Add ``features``, a sparse vector of hashed term frequencies computed from ``terms``."""
    return HashingTF(
        numFeatures=slots, inputCol="terms", outputCol="features"
    ).transform(tokenised)


def _forest_scores(reviews: DataFrame, slots: int, max_depth: int) -> DataFrame:
    features_df = materialize(with_term_counts(_tokenise(reviews), slots).drop("terms"))
    train_df = repartition_for_trees(
        features_df.filter(_is_training()), "review_id", slots
    )
    return fit_forest(train_df, trees=10, max_depth=max_depth).with_probability(
        features_df
    )


def _most_frequent_terms(
    tokenised: DataFrame, slots: int, slot_ids: set[int]
) -> dict[int, str]:
    """Map each `with_term_counts` hash bucket in `slot_ids` to its most frequent term, omitting empty buckets."""
    counts = tokenised.select(explode("terms").alias("term")).groupBy("term").count()
    hashed = with_term_counts(counts.withColumn("terms", array("term")), slots)
    slot_terms = hashed.withColumn("slot", unwrap_udt("features")["indices"][0]).filter(
        col("slot").isin(slot_ids)
    )
    return dict(
        slot_terms.groupBy("slot")
        .agg(F.min(struct(-col("count"), "term"))["term"])
        .collect()
    )


def _tfidf_bayes_scores(
    reviews: DataFrame, counts: DataFrame, sizes: tuple[int, int], lexicon: Lexicon
) -> DataFrame:
    vocab = vocabulary(counts).join(lexicon.stop_list.toDF("term"), "term", "left_anti")
    matrix = tfidf_matrix(counts, materialize(vocab), reviews.count())
    matrix = materialize(matrix.select("review_id", "is_fresh", "term", "unit_weight"))
    model = TermBayes.fit(
        vocabulary(
            matrix, *class_sum_aggregates("is_fresh", "unit_weight", _is_training())
        ),
        sizes,
    )
    all_reviews = matrix.unionByName(
        reviews.select("review_id", "is_fresh"), allowMissingColumns=True
    )
    scored = model.log_odds(all_reviews, ["review_id", "is_fresh"], "unit_weight")
    single_class_score = lit(float(sizes[0] > 0))
    return scored.withColumn(
        "score", coalesce(sigmoid(col("log_odds")), single_class_score)
    )


def _fit_and_evaluate(
    df: DataFrame, features_col: str, width: int, out: JobOutputs
) -> DataFrame:
    """Fit a linear classifier on the vector column `features_col`, score all reviews and write metrics per split."""
    features_df = materialize(
        df.select(
            "review_id", "is_fresh", vector_to_array(features_col).alias(features_col)
        )
    )
    train_df = features_df.filter(_is_training()).selectExpr(
        "int(is_fresh) as label", f"{features_col} as vector"
    )
    intercept, weights = (
        fresh - rotten for rotten, fresh in fit_discriminant(train_df, 2, width)
    )
    log_odds = dot_product(
        col(features_col), constant(weights.tolist(), "array<double>")
    ) + float(intercept)
    predictions = _with_prediction(
        features_df.withColumn("score", let(log_odds, sigmoid))
    )
    out.save(
        "metrics", binary_metrics(predictions, "is_fresh", "prediction", ["split"])
    )
    return predictions.select(
        "review_id", "split", "is_fresh", "score", "prediction", features_col
    )


def _constant_vector(value: float, width: int) -> Column:
    """Return a constant vector, used in place of a learned one when the training set has no text."""
    return array_to_vector(array_repeat(lit(value), width))


@command
def review_model_variants(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slots: int = 4096,
    forest_depth: int = 20,
) -> DataFrame:
    """Score the held-out reviews with a random forest on term counts and with naive Bayes on TF-IDF weights."""
    out = JobOutputs(spark, output, "review_model_variants")
    reviews = load_reviews(spark, data_dir, spread=True)
    term_counts = materialize_term_counts(reviews)
    sizes = class_sizes(reviews.filter(_is_training()))
    variants = {
        "forest": lambda: _forest_scores(reviews, slots, forest_depth),
        "tfidf_bayes": lambda: _tfidf_bayes_scores(
            reviews, term_counts, sizes, Lexicon.load(spark, data_dir)
        ),
    }
    results = {
        name: scored.select("review_id", "is_fresh", "score")
        for name, scored in zip(
            variants, run_concurrently(spark, variants.values()), strict=True
        )
    }
    predictions = out.save("scores", _with_prediction(union_with_tag(results, "model")))
    out.save(
        "metrics",
        binary_metrics(predictions, "is_fresh", "prediction", ["model", "split"]),
    )
    return predictions.filter("split = 'test'").drop("split")


@command
def review_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: int = 10,
    passes: int = 20,
    slots: int = 1 << 15,
) -> DataFrame:
    """Fit a latent Dirichlet allocation (LDA) model and classify each review from its topic mixture.

    Each of the `passes` samples the training reviews with replacement, using all terms except stop words. Returns
    every review with its score, mixture, dominant topic and that topic's top terms. Writes topics and metrics.
    """
    out = JobOutputs(spark, output, "review_topics")
    reviews = _tokenise(load_reviews(spark, data_dir, spread=True))
    filtered = materialize(
        Lexicon.load(spark, data_dir).without_stop_words(reviews, "terms")
    )
    features_df, top_slots = with_term_counts(filtered, slots), []
    if not filtered.filter(_is_training()).isEmpty():
        model = Topics.fit(features_df.filter(_is_training()), topics, passes, SEED)
        mixtures, top_slots = model.with_mixture(features_df), model.leading_slots(10)
    else:
        mixtures = features_df.withColumn(
            "mixture", _constant_vector(1 / topics, topics)
        )
    slot_terms = _most_frequent_terms(
        filtered, slots, {slot for weights in top_slots for slot in weights}
    )
    term_weights = [
        {slot_terms[slot]: w for slot, w in weights.items() if slot in slot_terms}
        for weights in top_slots
    ]
    top_terms = [list(weights) for weights in term_weights]
    rows = [
        (topic_id, list(weights), list(weights.values()))
        for topic_id, weights in enumerate(term_weights)
    ]
    out.save(
        "topics",
        create_local_df(
            spark, rows, "topic int, terms array<string>, weights array<double>"
        ),
    )
    topic = argmax("mixture")
    topic_terms = get(constant(top_terms, "array<array<string>>"), topic)
    return _fit_and_evaluate(mixtures, "mixture", topics, out).withColumns(
        {"topic": topic, "topic_terms": topic_terms}
    )


@command
def review_word_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    width: int = 32,
    epochs: int = 5,
    slots: int = 1 << 20,
) -> DataFrame:
    """Train skip-gram word vectors and classify each review from the mean vector of its terms.

    Returns every review with its score and its embedding. Writes the word vectors and the metrics.
    """
    out = JobOutputs(spark, output, "review_word_embeddings")
    reviews = materialize(_tokenise(load_reviews(spark, data_dir, spread=True)))
    hashed = reviews.withColumn(
        "words", transform("terms", lambda term: _slot(term, slots))
    )
    train_df = hashed.filter(_is_training() & (size("terms") > 0))
    if train_df.isEmpty():
        return _fit_and_evaluate(
            reviews.withColumn("embedding", _constant_vector(0.0, width)),
            "embedding",
            width,
            out,
        )
    model = Word2Vec(
        inputCol="words",
        outputCol="embedding",
        vectorSize=width,
        minCount=1,
        numPartitions=spark.sparkContext.defaultParallelism,
        maxIter=epochs,
        seed=SEED,
    ).fit(train_df)
    vocab = (
        train_df.select(explode("terms").alias("term"))
        .distinct()
        .withColumn("word", _slot(col("term"), slots))
    )
    vectors = vocab.join(model.getVectors(), "word").select(
        "term", vector_to_array("vector", "float32")
    )
    out.save("word_vectors", vectors.toDF("word", "vector"))
    return _fit_and_evaluate(model.transform(hashed), "embedding", width, out)
