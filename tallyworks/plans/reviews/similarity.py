"""Free-text and nearest-neighbour search over reviews using TF-IDF cosine similarity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, desc, lit, sqrt, when

from tallyworks.functions.text import terms
from tallyworks.operators.frames import create_local_df
from tallyworks.operators.joins import prepare_lookup
from tallyworks.operators.neighbours import nearest_neighbours
from tallyworks.operators.ordering import top_k
from tallyworks.plans import command
from tallyworks.plans.reviews.corpus import (
    load_reviews,
    explode_distinct_terms,
    materialize_term_counts,
    count_terms,
    tfidf,
    tfidf_matrix,
    vocabulary,
)
from tallyworks.storage import materialize

EXAMPLE_QUERIES = (
    "jealous gossip",
    "remarkable touching superb movie",
    "not good, NOT witty",
)


@command
def review_search(
    spark: SparkSession,
    data_dir: str,
    queries: Sequence[str] = EXAMPLE_QUERIES,
    hits: int = 10,
) -> DataFrame:
    """Return the top `hits` reviews for each free-text query, ranked by TF-IDF cosine similarity."""
    num_reviews = load_reviews(spark, data_dir).count()
    reviews = load_reviews(spark, data_dir, spread=True)
    vocab = materialize(vocabulary(explode_distinct_terms(reviews)))
    query_df = create_local_df(
        spark, zip(set(queries)), "query_text string"
    ).withColumn("quote", col("query_text"))
    weight = tfidf(num_reviews) / sqrt(
        F.sum(tfidf(num_reviews) ** 2).over(Window.partitionBy("query_text"))
    )
    query_weights = (
        count_terms(query_df)
        .join(vocab, "term")
        .select("query_text", "term", weight.alias("asked"))
    )
    has_query_term = arrays_overlap(terms("quote"), terms(lit(" ".join(queries))))
    term_counts = count_terms(
        reviews.select("review_id", when(has_query_term, col("quote")).alias("quote"))
    )
    matches = tfidf_matrix(term_counts, vocab, num_reviews).join(
        prepare_lookup(query_weights), "term"
    )
    cosine = F.round(F.sum(col("unit_weight") * col("asked")), 9)
    scored = matches.groupBy("review_id", "query_text").agg(cosine.alias("cosine"))
    top_hits = top_k(scored, hits, [desc("cosine"), "review_id"], by=["query_text"])
    return top_hits.select("query_text", "rank", "review_id", "cosine")


@command
def review_nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest neighbour for each review that has terms, with their exact cosine similarity."""
    term_counts = materialize_term_counts(load_reviews(spark, data_dir, spread=True))
    matrix = tfidf_matrix(
        term_counts,
        materialize(vocabulary(term_counts)),
        load_reviews(spark, data_dir).count(),
    )
    pairs = nearest_neighbours(
        matrix.filter("df > 1"), "review_id", "term", "unit_weight"
    )
    return (
        term_counts.filter(col("term").isNotNull())
        .select("review_id")
        .distinct()
        .join(pairs, "review_id", "left")
    )
