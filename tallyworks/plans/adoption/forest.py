"""Predict adoption with a random forest and rank features by importance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc

from tallyworks.models.classifiers import SEED, Classifier, fit_forest, rank_features
from tallyworks.models.searches import Fold, encoded_folds
from tallyworks.operators.frames import union_all
from tallyworks.operators.metrics import binary_metrics
from tallyworks.operators.sampling import with_stratified_folds
from tallyworks.parallel import run_concurrently
from tallyworks.plans import command
from tallyworks.plans.adoption.features import (
    ACTIVITY_COLUMNS,
    MARKETING_FLAGS,
    SOURCE_COLUMNS,
    user_features,
)
from tallyworks.sources.tables import load_table
from tallyworks.storage import JobOutputs, materialize

NUMERIC_FEATURES = [
    *ACTIVITY_COLUMNS,
    *SOURCE_COLUMNS,
    *MARKETING_FLAGS,
    "inviter_adopted",
]


@command
def adoption_forest_folds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folds: int = 10,
    trees: int = 500,
    max_depth: int = 4,
    split_features: int = 8,
) -> DataFrame:
    """Compute out-of-fold random forest scores for every user using stratified cross-validation.

    Writes the per-fold and mean F1, and saves the best fold's model, encoding and five most
    important features.
    """
    outputs = JobOutputs(spark, output, "adoption_forest_folds")
    accounts = load_table(spark, data_dir, "app_users")
    logins = load_table(spark, data_dir, "user_logins")
    users = user_features(accounts, logins).select(
        "user_id", "adopted", "org_id", *NUMERIC_FEATURES
    )
    users_with_folds = with_stratified_folds(
        materialize(users), "user_id", "adopted", folds, SEED
    )

    def fit_and_score(fold: Fold) -> tuple[Classifier, DataFrame]:
        forest = fit_forest(fold.fitting, trees, max_depth, split_features)
        return forest, materialize(
            forest.with_probability(fold.held_out).select(
                "user_id", "adopted", "fold", "score"
            )
        )

    with encoded_folds(
        users_with_folds, "adopted", ["org_id"], NUMERIC_FEATURES, folds
    ) as encoded:
        forests, fold_scores = zip(
            *run_concurrently(
                spark, [partial(fit_and_score, fold) for fold in encoded]
            ),
            strict=True,
        )
    scored = union_all(fold_scores)
    scores = outputs.save("scores", scored.withColumn("prediction", col("score") > 0.5))
    metrics = outputs.save(
        "fold_metrics", binary_metrics(scores, "adopted", "prediction", ["fold"])
    )
    outputs.save("mean_f1", metrics.agg(avg("f1").alias("mean_f1")))
    if best_metrics := metrics.orderBy(desc("f1"), "fold").first():
        best_forest = forests[best_metrics.fold]
        feature_space = encoded[best_metrics.fold].space
        feature_space.save(outputs.path("best_encoding"))
        if best_forest.model:
            best_forest.model.save(outputs.path("best_model"))
        outputs.save(
            "top_features",
            rank_features(
                spark,
                feature_space.names,
                best_forest.importances(len(feature_space.names)),
                first=5,
            ),
        )
    return scores
