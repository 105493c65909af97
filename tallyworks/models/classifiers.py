"""Fit single Spark ML models on the ``features`` and ``target`` columns produced by `tallyworks.models.encoding`."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import ClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, spark_partition_id

from tallyworks.operators.frames import create_local_df

SEED = 42

TREE_TASK_BYTES_CONF = "spark.tallyworks.treeTaskBytes"
DEFAULT_TREE_TASK_BYTES = 256 << 20


@dataclass(frozen=True)
class Classifier:
    """A fitted binary classifier. With only one training class, `model` is None and that class is always predicted."""

    model: ClassificationModel | None
    true_share: float

    @classmethod
    def fit(cls, estimator: Estimator, train_df: DataFrame) -> "Classifier":
        positive_rate = train_df.agg(coalesce(avg("target"), lit(0.0))).first()[0]
        return cls(
            (
                estimator.setLabelCol("target").fit(train_df)
                if 0 < positive_rate < 1
                else None
            ),
            positive_rate,
        )

    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of the positive class."""
        return self._with_score(df, "probability", self.true_share)

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the signed margin, which is greater than zero for the positive class."""
        return self._with_score(df, "rawPrediction", 2 * self.true_share - 1)

    def importances(self, num_features: int) -> Sequence[float]:
        """Return the impurity-based feature importances of a tree model."""
        return (
            self.model.featureImportances.toArray()
            if self.model
            else [0.0] * num_features
        )

    def _with_score(
        self, df: DataFrame, vector_col: str, default_score: float
    ) -> DataFrame:
        if self.model is None:
            return df.withColumn("score", lit(default_score))
        return self.model.transform(df).select(
            *df.columns, vector_to_array(vector_col)[1].alias("score")
        )


def repartition_for_trees(train_df: DataFrame, key: str, width: int) -> DataFrame:
    """Repartition rows of `width` features if any partition would exceed the per-task memory limit.

    Spark ML trees cache four bytes per feature per row, even for sparse vectors. File size, which determines
    the input splits, is therefore a poor estimate of the memory a task needs.
    """
    limit_bytes = int(
        train_df.sparkSession.conf.get(
            TREE_TASK_BYTES_CONF, str(DEFAULT_TREE_TASK_BYTES)
        )
    )
    partition_sizes = train_df.groupBy(spark_partition_id()).agg(
        (4 * width * count("*")).alias("size")
    )
    largest_bytes, total_bytes = partition_sizes.agg(
        F.max("size"), F.sum("size")
    ).first()
    if not total_bytes or largest_bytes <= limit_bytes:
        return train_df
    # Row order determines the bootstrap samples, so sort to keep it deterministic after the shuffle.
    return train_df.repartition(
        math.ceil(total_bytes / limit_bytes), key
    ).sortWithinPartitions(key)


def fit_forest(
    train_df: DataFrame, trees: int, max_depth: int, split_features: int | str = "sqrt"
) -> Classifier:
    """Fit a random forest. `split_features` is the number of features per split or a Spark ML subset strategy."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=SEED)
    forest.setFeatureSubsetStrategy(str(split_features))
    return Classifier.fit(forest, train_df)


def rank_features(
    spark: SparkSession,
    names: Sequence[str],
    importances: Sequence[float],
    first: int | None = None,
) -> DataFrame:
    """Return ``feature``, ``importance`` and ``rank`` in descending order of importance, breaking ties by name."""
    ordered = sorted(
        zip(names, map(float, importances), strict=True),
        key=lambda pair: (-pair[1], pair[0]),
    )
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ordered[:first], 1)
    ]
    return create_local_df(spark, rows, "feature string, importance double, rank int")
