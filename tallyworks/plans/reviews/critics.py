"""Fresh-rate statistics for prolific critics."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tallyworks.functions.numeric import has_multiple_values
from tallyworks.models.distributions import normality_statistic, zero_small_p_value
from tallyworks.operators.frames import create_local_df
from tallyworks.operators.summaries import histogram
from tallyworks.plans import command
from tallyworks.plans.reviews.corpus import load_reviews
from tallyworks.storage import JobOutputs

PROLIFIC_REVIEW_THRESHOLD = 100
_MIN_TEST_SAMPLE_SIZE = 8


def fresh_rates(reviews: DataFrame, more_than: int) -> DataFrame:
    """Return the fraction of fresh reviews for each critic whose review count exceeds `more_than`."""
    by_critic = reviews.filter(col("critic").isNotNull()).groupBy("critic")
    return by_critic.agg(
        count("*").alias("reviews"),
        count_distinct("rtid").alias("movies"),
        count_if("is_fresh").alias("fresh_reviews"),
        (count_if("is_fresh") / count("*")).alias("fresh_rate"),
    ).filter(col("reviews") > more_than)


@command
def critic_fresh_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    more_than: int = PROLIFIC_REVIEW_THRESHOLD,
) -> DataFrame:
    """Write each prolific critic's fresh rate and a ten-bin histogram of the rates."""
    out = JobOutputs(spark, output, "critic_fresh_rates")
    rates = out.save("rates", fresh_rates(load_reviews(spark, data_dir), more_than))
    out.save("rate_histogram", histogram(rates, "fresh_rate", 10))
    return rates


@command
def critic_rate_normality(
    spark: SparkSession, data_dir: str, more_than: int = PROLIFIC_REVIEW_THRESHOLD
) -> DataFrame:
    """Test prolific critics' rates for normality. Statistics are null for under eight critics or zero variance."""
    rates = fresh_rates(load_reviews(spark, data_dir), more_than)
    num_critics, has_variance, skewness, kurtosis = rates.agg(
        count("*"),
        has_multiple_values("fresh_rate"),
        F.skewness("fresh_rate"),
        F.kurtosis("fresh_rate"),
    ).first()
    stats = [None] * 4
    if num_critics >= _MIN_TEST_SAMPLE_SIZE and has_variance:
        k_squared = normality_statistic(num_critics, skewness, kurtosis)
        stats = [
            skewness,
            kurtosis,
            k_squared,
            zero_small_p_value(math.exp(-k_squared / 2)),
        ]
    schema = "critics bigint, skewness double, excess_kurtosis double, k_squared double, p_value double"
    return create_local_df(spark, [(num_critics, *stats)], schema)
