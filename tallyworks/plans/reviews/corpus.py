"""Bag-of-words features for review quotes: vocabulary, document-term matrix and term statistics."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    inline_outer,
    log,
    sqrt,
    try_divide,
)

from tallyworks.functions.text import bag_of_words, terms
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ordering import top_k, with_position, with_running_totals
from tallyworks.plans import command
from tallyworks.sources.files import read_csv
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import load_table
from tallyworks.storage import JobOutputs, materialize


def load_reviews(
    spark: SparkSession,
    data_dir: str,
    spread: bool = False,
    reviews_csv: str | None = None,
) -> DataFrame:
    """Load reviews that have a quote and add the ``is_fresh`` label. Read `reviews_csv` instead of the table if set."""
    if reviews_csv:
        reviews = read_csv(spark, reviews_csv, SCHEMAS["movie_reviews"], multiLine=True)
    else:
        reviews = load_table(spark, data_dir, "movie_reviews", spread)
    return reviews.filter(col("quote").isNotNull()).withColumn(
        "is_fresh", col("fresh").eqNullSafe("fresh")
    )


def count_terms(texts: DataFrame) -> DataFrame:
    """Explode ``quote`` into one row per ``term`` with its ``occurrences``; both are null if it has no terms."""
    return texts.select(
        *texts.drop("quote").columns, inline_outer(bag_of_words(terms("quote")))
    )


def explode_distinct_terms(texts: DataFrame) -> DataFrame:
    """Explode ``quote`` into one row per distinct ``term``, for use when counts are not needed."""
    return texts.withColumn("term", explode(array_distinct(terms("quote")))).drop(
        "quote"
    )


def materialize_term_counts(reviews: DataFrame) -> DataFrame:
    """Materialize the output of `count_terms` so that multi-pass jobs tokenise the reviews only once."""
    return materialize(count_terms(reviews.select("review_id", "is_fresh", "quote")))


def class_sizes(reviews: DataFrame) -> tuple[int, int]:
    """Return the (fresh, rotten) review counts."""
    return tuple(reviews.agg(count_if("is_fresh"), count_if(~col("is_fresh"))).first())


def vocabulary(review_terms: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each ``term`` with its document frequency ``df`` and any additional aggregates."""
    return (
        review_terms.filter(col("term").isNotNull())
        .groupBy("term")
        .agg(F.count("*").alias("df"), *aggregates)
    )


def tfidf(num_reviews: int) -> Column:
    """Return the TF-IDF weight, occurrences * ln(num_reviews / df + 1)."""
    return col("occurrences") * log(num_reviews / col("df") + 1)


def tfidf_matrix(
    term_counts: DataFrame, vocab: DataFrame, num_reviews: int
) -> DataFrame:
    """Join term counts to a materialized `vocabulary`; add ``tfidf`` and ``unit_weight`` (L2-normalised per review)."""
    weighted = term_counts.join(broadcast_if_small(vocab), "term").withColumn(
        "tfidf", tfidf(num_reviews)
    )
    l2_norm = sqrt(
        F.sum(col("tfidf") * col("tfidf")).over(Window.partitionBy("review_id"))
    )
    return weighted.withColumn("unit_weight", col("tfidf") / l2_norm)


def most_associated_terms(
    review_terms: DataFrame, num_fresh: int, num_rotten: int, count: int
) -> DataFrame:
    """Return the top `count` terms by Pearson's chi-square of term presence against class, given the class sizes."""
    vocab = vocabulary(
        review_terms,
        count_if("is_fresh").alias("fresh_reviews"),
        count_if(~col("is_fresh")).alias("rotten_reviews"),
    )
    n = num_fresh + num_rotten
    doc_freq = col("df").cast("double")
    determinant = col("fresh_reviews") * float(num_rotten) - col(
        "rotten_reviews"
    ) * float(num_fresh)
    chi_square = try_divide(
        n * determinant * determinant,
        doc_freq * (n - doc_freq) * float(num_fresh * num_rotten),
    )
    scored = vocab.withColumn("chi_square", F.round(chi_square, 6)).dropna(
        subset=["chi_square"]
    )
    return top_k(scored, count, [desc("chi_square"), "term"])


@command
def review_term_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the indexed vocabulary and the sparse document-term matrix of counts and TF-IDF weights."""
    out = JobOutputs(spark, output, "review_term_matrix")
    term_counts = materialize_term_counts(load_reviews(spark, data_dir, spread=True))
    indexed_vocab = out.save(
        "vocabulary", with_position(vocabulary(term_counts), ["term"], "term_index")
    )
    matrix = tfidf_matrix(
        term_counts, indexed_vocab, load_reviews(spark, data_dir).count()
    )
    columns = [
        "review_id",
        "term",
        "term_index",
        "occurrences",
        "df",
        "tfidf",
        "unit_weight",
    ]
    return out.save("matrix", matrix.select(*columns))


@command
def review_document_frequency_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distribution of document frequencies, to help choose a cut-off for rare terms."""
    review_terms = explode_distinct_terms(load_reviews(spark, data_dir, spread=True))
    doc_freq_counts = (
        vocabulary(review_terms).groupBy("df").agg(F.count("*").alias("terms"))
    )
    return with_running_totals(doc_freq_counts, ["df"], ["terms"]).select(
        "df",
        "terms",
        col("running_terms").alias("cumulative_terms"),
        (col("running_terms") / col("total_terms")).alias("cumulative_share"),
    )


@command
def review_chi_square_terms(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Select the terms most associated with the label, ranked by chi-square."""
    review_terms = explode_distinct_terms(load_reviews(spark, data_dir, spread=True))
    selected = most_associated_terms(
        review_terms, *class_sizes(load_reviews(spark, data_dir)), count
    )
    return selected.select(
        "term", "rank", "fresh_reviews", "rotten_reviews", "chi_square"
    )
