from tallyworks.operators.neighbours import nearest_neighbours
from tallyworks.plans.reviews.similarity import review_nearest_neighbour
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_rows,
    configured,
    generate_reviews,
    collect_task_metrics,
)


def test_shuffle_bytes_per_term_are_bounded(spark, tables):
    data_dir = tables(movie_reviews=generate_reviews(20_000, words=16))
    with configured(spark, NO_BROADCAST_CONFIG):
        metrics = collect_task_metrics(
            spark, lambda: review_nearest_neighbour(spark, data_dir).collect()
        )
    assert 0 < metrics["shuffled"] < 180 * 20_000 * 16


def test_breaks_ties_by_lowest_key_and_omits_isolated_documents(spark):
    entries = [(key, "a", 1.0) for key in (-5, 3, 9)] + [
        (4, "a", 0.6),
        (4, "b", 0.8),
        (7, "c", 1.0),
    ]
    matrix = spark.createDataFrame(entries, "id int, term string, weight double")
    actual = nearest_neighbours(matrix, "id", "term", "weight")
    assert_rows(actual, [(-5, 3, 1.0), (3, -5, 1.0), (9, -5, 1.0), (4, -5, 0.6)])
    assert nearest_neighbours(matrix.filter("id = 7"), "id", "term", "weight").isEmpty()
