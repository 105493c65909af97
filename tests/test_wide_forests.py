from pyspark.sql.functions import spark_partition_id

from tallyworks.models.classifiers import TREE_TASK_BYTES_CONF, fit_forest
from tallyworks.plans.reviews import alternatives
from tests.support import configured


def test_wide_training_table_has_bounded_partition_sizes(spark, tables, monkeypatch):
    reviews = [
        {"review_id": n, "fresh": "fresh" * (n % 2), "quote": f"term{n % 6}"}
        for n in range(4000)
    ]
    data_dir = tables(movie_reviews=reviews, lexicon=[])
    partition_sizes = []

    def fit_forest_spy(training, **kwargs):
        partition_sizes.extend(
            size for _, size in training.groupBy(spark_partition_id()).count().collect()
        )
        return fit_forest(training, **kwargs)

    monkeypatch.setattr(alternatives, "fit_forest", fit_forest_spy)
    with configured(spark, {TREE_TASK_BYTES_CONF: str(100 * 4 * 64)}):
        assert (
            alternatives.review_model_variants(
                spark, data_dir, slots=64, forest_depth=2
            ).count()
            == 2000
        )
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 150
