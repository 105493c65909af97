from tallyworks.plans.reviews import sql, tuning
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    configured,
    generate_reviews,
    collect_task_metrics,
)


def test_shuffle_bytes_per_ngram_are_bounded(spark, tables):
    data_dir = tables(movie_reviews=generate_reviews(6000, words=20))

    def run_sweep() -> None:
        assert_matches_sql(
            tuning.review_ngram_sweep(spark, data_dir), sql.PHRASE_ACCURACIES, data_dir
        )

    with configured(spark, NO_BROADCAST_CONFIG):
        assert (
            0
            < collect_task_metrics(spark, run_sweep)["shuffled"]
            < 24 * 6000 * sum(range(15, 21))
        )
