"""Batch and streaming jobs that label adopted users from their login activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    format_string,
    size,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.calendar import to_date, sunday_week_number
from tallyworks.operators.timeseries import (
    active_days,
    max_days_in_window,
    first_day_reaching_threshold,
)
from tallyworks.plans import command
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.tables import load_table, stream_parquet, get_table_path
from tallyworks.storage import JobOutputs
from tallyworks.streaming.sinks import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    upsert_into_table,
)

# A user counts as adopted after logging in on MIN_ACTIVE_DAYS distinct days within a window of PERIOD_DAYS days.
MIN_ACTIVE_DAYS = 3
PERIOD_DAYS = 7


def drop_null_timestamps(logins: DataFrame) -> DataFrame:
    return logins.filter(col("time_stamp").isNotNull())


def adoption_dates(logins: DataFrame) -> DataFrame:
    """Return each user's sorted active ``days`` and ``adopted_on`` (null if not adopted). Supports streaming input.

    Partial aggregation reduces logins to sets of days before the shuffle, so even a hot key, such as
    a service account with most of the logins, shuffles only a few small sets.
    """
    per_user = (
        drop_null_timestamps(logins)
        .groupBy("user_id")
        .agg(active_days("time_stamp").alias("days"))
    )
    return per_user.withColumn(
        "adopted_on", first_day_reaching_threshold("days", MIN_ACTIVE_DAYS, PERIOD_DAYS)
    )


def adopted_users(logins: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``adopted_on`` for each adopted user."""
    return (
        adoption_dates(logins)
        .filter(col("adopted_on").isNotNull())
        .select("user_id", "adopted_on")
    )


@command
def adopted_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label users who logged in on three days of any rolling seven-day window, and add their adoption date."""
    return adoption_dates(load_table(spark, data_dir, "user_logins")).select(
        "user_id",
        size("days").cast("bigint").alias("active_days"),
        max_days_in_window("days", PERIOD_DAYS).alias("best_week_days"),
        col("adopted_on").isNotNull().alias("adopted"),
        "adopted_on",
    )


@command
def adopted_users_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label users by the simpler calendar rule: three or more logins in one Sunday-based week."""
    year_and_week = year(to_date("time_stamp")) * 100 + sunday_week_number("time_stamp")
    logins = drop_null_timestamps(load_table(spark, data_dir, "user_logins"))
    weekly_counts = logins.groupBy("user_id", year_and_week.alias("week")).count()
    meets_threshold = col("count") >= MIN_ACTIVE_DAYS
    adoption_week = F.min(when(meets_threshold, col("week")))
    adoption_week_label = format_string(
        "%02d-%d", adoption_week % 100, floor(adoption_week / 100)
    )
    return weekly_counts.groupBy("user_id").agg(
        count("*").alias("active_weeks"),
        count_if(meets_threshold).alias("busy_weeks"),
        bool_or(meets_threshold).alias("adopted"),
        when(bool_or(meets_threshold), adoption_week_label).alias("first_busy_week"),
    )


def adopted_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the adopted users table under the output directory of `track_adoption`."""
    return KeyedTable(spark, f"{output_dir}/table", ["user_id"])


@command
def track_adoption(
    spark: SparkSession, logins: str, output: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Stream logins from a Parquet table and upsert into the adopted users table.

    The state is each user's set of active days, so arbitrarily late data can still move an adoption date earlier.
    """
    adopted = adopted_users(stream_parquet(spark, logins, "user_logins"))
    return upsert_into_table(
        adopted, adopted_table(spark, output), f"{output}/checkpoint", trigger
    )


@command
def adoption_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally process all available logins and return the adopted users."""
    output_dir = JobOutputs(spark, output, "adoption_stream").path("adopted")
    track_adoption(
        spark,
        get_table_path(data_dir, "user_logins"),
        output_dir,
        AVAILABLE_NOW_TRIGGER,
    )
    return adopted_table(spark, output_dir).read()
