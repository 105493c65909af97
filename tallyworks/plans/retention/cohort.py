"""Label and clean the cohort, and compare active and churned riders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, struct

from tallyworks.functions.calendar import parse_date
from tallyworks.functions.numeric import finite_or_null
from tallyworks.operators.frames import melt, with_indicators
from tallyworks.operators.metrics import roc_area, roc_points
from tallyworks.operators.sampling import sample_rows
from tallyworks.operators.summaries import class_balance, histogram
from tallyworks.operators.timeseries import with_recency_flag
from tallyworks.plans import command
from tallyworks.sources.files import read_json_documents
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import load_table
from tallyworks.storage import JobOutputs, materialize

# A rider is active if they took a trip within this many days of the cohort's latest trip.
ACTIVE_DAYS = 30
DEFAULT_PHONE = "iPhone"

RATINGS = ("avg_rating_by_driver", "avg_rating_of_driver")
CATEGORICAL_FEATURES = ("city", "phone")
NUMERIC_FEATURES = (
    "trips_in_first_30_days",
    "avg_dist",
    *RATINGS,
    "avg_surge",
    "surge_pct",
    "weekday_pct",
    "black_car_user",
)
HISTOGRAM_FEATURES = (
    *RATINGS,
    "avg_surge",
    "surge_pct",
    "trips_in_first_30_days",
    "weekday_pct",
)


def read_riders_json(spark: SparkSession, path: str) -> DataFrame:
    """Read riders from JSON array files and parse their date strings."""
    riders = read_json_documents(
        spark, path, SCHEMAS["riders"].replace(" date,", " string,")
    )
    return riders.withColumns(
        {name: parse_date(name) for name in ("signup_date", "last_trip_date")}
    )


def with_active(riders: DataFrame) -> DataFrame:
    return with_recency_flag(riders, "last_trip_date", ACTIVE_DAYS, "active")


def rider_features(riders: DataFrame) -> DataFrame:
    """Return each rider's label and features, imputing ratings with the column mean and phone with the default."""
    rating_means = riders.agg(
        struct(*(avg(finite_or_null(name)).alias(name) for name in RATINGS))
    ).scalar()
    imputed_ratings = {
        name: coalesce(finite_or_null(name), rating_means[name]) for name in RATINGS
    }
    imputed = (
        with_active(riders)
        .withColumns(imputed_ratings)
        .fillna({"phone": DEFAULT_PHONE})
    )
    return imputed.select(
        "rider_id", "active", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES
    )


@command
def retention_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    riders_json: str | None = None,
    max_indicators: int = 5_000,
) -> DataFrame:
    """Clean and label the riders; write the features with city and phone one-hot encoded, and the retention rate."""
    riders = (
        read_riders_json(spark, riders_json)
        if riders_json
        else load_table(spark, data_dir, "riders")
    )
    features = rider_features(riders)
    outputs = JobOutputs(spark, output, "retention_feature_table")
    saved_features = outputs.save(
        "features", with_indicators(features, CATEGORICAL_FEATURES, max_indicators)
    )
    outputs.save("retained_share", class_balance(saved_features, "active"))
    return saved_features.select(*features.columns)


@command
def retention_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate overall and by city, phone and premium car usage."""
    riders = with_active(load_table(spark, data_dir, "riders")).fillna(
        {"phone": DEFAULT_PHONE}
    )
    attributes = ["city", "phone", "black_car_user", "all"]
    unpivoted = melt(
        riders.withColumn("all", lit("all")),
        ["active"],
        attributes,
        "attribute",
        "category",
        "string",
    )
    groups = unpivoted.fillna({"category": "(missing)"}).groupBy(
        "attribute", "category"
    )
    counts = groups.agg(count("*").alias("riders"), count_if("active").alias("active"))
    return counts.withColumn("active_share", col("active") / col("riders"))


@command
def retention_histograms(
    spark: SparkSession, data_dir: str, bins: int = 5
) -> DataFrame:
    """Compute histograms of six numeric features, separately for active and churned riders."""
    riders = with_active(load_table(spark, data_dir, "riders"))
    unpivoted = melt(
        riders, ["active"], HISTOGRAM_FEATURES, "feature", "value", "double"
    )
    return histogram(unpivoted, "value", bins, ["feature", "active"]).withColumnRenamed(
        "rows", "riders"
    )


@command
def retention_roc_metrics(
    spark: SparkSession, data_dir: str, score: str = "trips_in_first_30_days"
) -> DataFrame:
    """Evaluate a column as a retention score: confusion matrix and rates at every threshold, and the ROC AUC."""
    roc_curve = materialize(
        roc_points(with_active(load_table(spark, data_dir, "riders")), "active", score)
    )
    return roc_curve.withColumn("auc", roc_area(roc_curve).scalar()).drop("area_step")


@command
def retention_preview(
    spark: SparkSession, data_dir: str, rows: int = 20, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of the feature table for inspecting the model inputs."""
    return sample_rows(
        rider_features(load_table(spark, data_dir, "riders")), "rider_id", rows, seed
    )
