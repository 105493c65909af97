"""Summary tables for exploratory charts of high earners in the census data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, try_divide, when

from tallyworks.functions.numeric import is_finite, sum_or_zero
from tallyworks.models.linear import correlation_table
from tallyworks.operators.frames import melt, union_with_tag
from tallyworks.operators.ordering import top_k
from tallyworks.operators.quantiles import box_statistics
from tallyworks.operators.summaries import class_balance
from tallyworks.parallel import run_concurrently
from tallyworks.plans import command
from tallyworks.plans.census.records import (
    NOT_MODELLED,
    NUMERIC_FEATURES,
    from_file,
    is_adult,
    load_records,
)
from tallyworks.storage import JobOutputs

STORY_ATTRIBUTES = (
    "sex",
    "education",
    "race",
    "maritalstatus",
    "majorindustrycode",
    "citizenship",
    "countryofbirth",
    "taxfilerstat",
    "previousstate",
    "householdsummary",
    "samehouse",
    "veteranadmin",
)

# Net gain thresholds for high and low earners. Gains at or below these are too common to be worth plotting.
NOTABLE_GAIN_HIGH = 10_000
NOTABLE_GAIN_LOW = 1_000


@command
def census_story(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the adult records for modelling and return each attribute's top ten categories by high-earner count.

    Also writes the class balance with and without children, and the correlations between numeric features.
    """
    outputs = JobOutputs(spark, output, "census_story")
    records = load_records(spark, data_dir)
    train_df = records.filter(from_file("train"))
    adults = train_df.filter(is_adult())
    complete_df = adults.dropna(subset=NUMERIC_FEATURES)
    balance_by_stage = {
        "all": class_balance(train_df, "label"),
        "adults": class_balance(adults, "label"),
    }
    run_concurrently(
        spark,
        [
            lambda: outputs.save(
                "adults",
                records.filter(is_adult()).drop(*NOT_MODELLED),
                partition_by=["src_file"],
            ),
            lambda: outputs.save(
                "class_balance", union_with_tag(balance_by_stage, "stage")
            ),
            lambda: outputs.save(
                "correlations", correlation_table(complete_df, NUMERIC_FEATURES)
            ),
        ],
    )
    answers = melt(
        adults, ["label"], STORY_ATTRIBUTES, "attribute", "category", "string"
    ).dropna()
    category_counts = class_balance(answers, "label", ["attribute", "category"]).filter(
        "positives > 0"
    )
    return top_k(
        category_counts, 10, [desc("positives"), "category"], by=["attribute"]
    ).select(
        "attribute", "category", "rank", "positives", "negatives", "positive_share"
    )


@command
def census_weighted_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high and low earners by age, with survey-weighted population estimates."""
    weight = when(
        is_finite("instanceweight") & (col("instanceweight") > 0), col("instanceweight")
    )
    grouped_by_age = (
        load_records(spark, data_dir).filter(col("age").isNotNull()).groupBy("age")
    )
    return grouped_by_age.agg(
        count_if("label").alias("positives"),
        count_if(~col("label")).alias("negatives"),
        sum_or_zero(weight).alias("population"),
        sum_or_zero(when(col("label"), weight)).alias("positive_population"),
    ).withColumn("weighted_share", try_divide("positive_population", "population"))


@command
def census_net_gain_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics per income class for net investment income above that class's threshold."""
    adults = load_records(spark, data_dir).filter(from_file("train") & is_adult())
    net_gain = (
        col("capttaingain").cast("bigint") + col("stockdivdend") - col("capitalloss")
    )
    above_threshold_df = adults.filter(
        net_gain > when(col("label"), NOTABLE_GAIN_HIGH).otherwise(NOTABLE_GAIN_LOW)
    )
    return box_statistics(
        above_threshold_df.select("label", net_gain.alias("gain")), "gain", ["label"]
    )
