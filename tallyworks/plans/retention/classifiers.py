"""Predict retention, tune the random forest and rank features by importance. 25% of riders are held out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.functions.hashing import is_holdout_25
from tallyworks.models.classifiers import SEED, fit_forest, rank_features
from tallyworks.models.encoding import FeatureSpace, binary_label
from tallyworks.models.kernel_svm import REG_PARAM, NUM_FOURIER_FEATURES, RadialSvm
from tallyworks.models.searches import encoded_folds, probability_forest, search_forests
from tallyworks.operators.frames import create_local_df, union_with_tag
from tallyworks.operators.metrics import roc_area, roc_points
from tallyworks.operators.sampling import with_stratified_folds
from tallyworks.parallel import run_concurrently
from tallyworks.plans import command
from tallyworks.plans.retention.cohort import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    rider_features,
)
from tallyworks.sources.tables import load_table
from tallyworks.storage import JobOutputs, materialize

TREES = 100


def _load_encoded_riders(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureSpace, DataFrame, DataFrame]:
    """Return the fitted feature space and the encoded training and test sets."""
    riders = materialize(
        rider_features(load_table(spark, data_dir, "riders", spread=True))
    )
    is_test = is_holdout_25("rider_id")
    feature_space = FeatureSpace.fit(
        riders.filter(~is_test), "active", CATEGORICAL_FEATURES, NUMERIC_FEATURES
    )
    encoded = materialize(
        feature_space.encode(riders).select("*", binary_label("active"))
    )
    return feature_space, encoded.filter(~is_test), encoded.filter(is_test)


@command
def retention_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trees: int = TREES,
    max_depth: int = 6,
    waves: int = NUM_FOURIER_FEATURES,
    penalty: float = REG_PARAM,
) -> DataFrame:
    """Score the held-out riders with a random forest and an RBF-kernel SVM.

    Writes each model's ROC curve and AUC, and the forest's five most important features.
    """
    outputs = JobOutputs(spark, output, "retention_models")
    feature_space, train_df, test_df = _load_encoded_riders(spark, data_dir)
    forest, svm = run_concurrently(
        spark,
        [
            lambda: fit_forest(train_df, trees, max_depth),
            lambda: RadialSvm.fit(train_df, "features", waves, penalty),
        ],
    )

    def apply_threshold(scored: DataFrame, threshold: float) -> DataFrame:
        return scored.select(
            "rider_id",
            "active",
            "score",
            (col("score") > threshold).alias("prediction"),
        )

    predictions = {
        "random_forest": apply_threshold(forest.with_probability(test_df), 0.5),
        "support_vector": apply_threshold(svm.with_margin(test_df), 0.0),
    }
    scores = outputs.save("scores", union_with_tag(predictions, "model"))
    roc_curves = outputs.save(
        "roc_points", roc_points(scores, "active", "score", ["model"])
    )
    outputs.save_all(
        roc_area=roc_area(roc_curves, ["model"]),
        top_features=rank_features(
            spark,
            feature_space.names,
            forest.importances(len(feature_space.names)),
            first=5,
        ),
    )
    return scores


@command
def retention_forest_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split_features: Sequence[int] = (3, 4, 5, 6),
    max_depth: Sequence[int] = (3, 4, 5),
    trees: Sequence[int] = (100, 150, 200),
    folds: int = 10,
) -> DataFrame:
    """Grid-search random forests with stratified cross-validation and flag the one with the best ROC AUC.

    Refits the best model on the full training set, then writes its ROC curve on the held-out riders
    and its five most important features.
    """
    outputs = JobOutputs(spark, output, "retention_forest_search")
    feature_space, train_df, test_df = _load_encoded_riders(spark, data_dir)
    folds_df = with_stratified_folds(
        train_df.drop("features", "target"), "rider_id", "active", folds, SEED
    )
    with encoded_folds(
        folds_df, "active", CATEGORICAL_FEATURES, NUMERIC_FEATURES, folds
    ) as encoded:
        cv_results = search_forests(encoded, "active", split_features, max_depth, trees)
    best_params = max(cv_results, key=lambda params: cv_results[params][0] or 0)
    train_count = train_df.count()
    if train_count:
        forest = probability_forest(train_df, *best_params)
        outputs.save_all(
            roc_points=roc_points(forest.transform(test_df), "active", "prediction"),
            top_features=rank_features(
                spark, feature_space.names, forest.importances(), first=5
            ),
        )
    return create_local_df(
        spark,
        [
            (*params, train_count, *metrics, params == best_params)
            for params, metrics in cv_results.items()
            if train_count
        ],
        "split_features int, max_depth int, trees int, n bigint, mean_auc double, mean_f1 double, best boolean",
    )


@command
def retention_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rider features by their impurity-based importance in a random forest."""
    feature_space, train_df, _ = _load_encoded_riders(spark, data_dir)
    forest = fit_forest(train_df, TREES, max_depth=5)
    return rank_features(
        spark, feature_space.names, forest.importances(len(feature_space.names))
    )
