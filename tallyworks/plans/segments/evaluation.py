"""Profile and evaluate a segmentation. These jobs use each customer's most frequent varietal as the segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyworks.models.silhouette import cluster_silhouettes
from tallyworks.operators.frames import melt
from tallyworks.operators.joins import prepare_lookup
from tallyworks.operators.metrics import labelling_agreement
from tallyworks.plans import command
from tallyworks.plans.segments.customers import (
    MISSING,
    OfferMatrix,
    most_frequent_per_customer,
    load_responses,
)
from tallyworks.storage import materialize, ensure_parallelism

OFFER_ATTRIBUTES = ("campaign", "varietal", "origin", "min_qty", "past_peak")


def profile_segments(responses: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the response count, customer count, share and lift per ``segment`` and offer category."""
    labelled = responses.join(
        prepare_lookup(segments.select("customer_name", "segment")), "customer_name"
    )
    unpivoted = melt(
        labelled,
        ["segment", "customer_name"],
        OFFER_ATTRIBUTES,
        "attribute",
        "category",
        "string",
    )
    counts = materialize(
        unpivoted.fillna({"category": MISSING})
        .groupBy("segment", "attribute", "category")
        .agg(
            count("*").alias("responses"),
            count_distinct("customer_name").alias("customers"),
        )
    )
    totals = {
        "of_segment": ["segment", "attribute"],
        "of_category": ["attribute", "category"],
        "of_all": ["attribute"],
    }
    profile = counts
    for total_col, group_keys in totals.items():
        profile = profile.join(
            counts.groupBy(*group_keys).agg(F.sum("responses").alias(total_col)),
            group_keys,
        )
    share = col("responses") / col("of_segment")
    lift = share / (col("of_category") / col("of_all"))
    return profile.select(*counts.columns, share.alias("share"), lift.alias("lift"))


@command
def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each segment by its response share per offer category and its lift over all customers."""
    responses = load_responses(spark, data_dir)
    return profile_segments(
        responses, most_frequent_per_customer(responses, "varietal", "segment")
    )


@command
def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's mean silhouette score using Euclidean distance."""
    responses = load_responses(spark, data_dir)
    matrix = OfferMatrix.of(responses)
    labelled = matrix.baskets.join(
        most_frequent_per_customer(responses, "varietal", "cluster"), "customer_name"
    )
    weighted_vectors = materialize(
        labelled.groupBy("cluster", "vector").agg(count("*").alias("weight"))
    )
    points = ensure_parallelism(weighted_vectors).withColumn("labelling", lit(0))
    scores = cluster_silhouettes(points, matrix.width)
    return scores.selectExpr("cluster as segment", "size as customers", "silhouette")


@command
def segment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement metrics between customers' most frequent varietal and most frequent origin."""
    responses = load_responses(spark, data_dir)
    labels = most_frequent_per_customer(responses, "varietal", "segment").join(
        most_frequent_per_customer(responses, "origin", "class"), "customer_name"
    )
    column_mapping = {
        "rows": "customers",
        "first_groups": "segments",
        "second_groups": "classes",
    }
    return labelling_agreement(labels, "segment", "class").withColumnsRenamed(
        column_mapping
    )
