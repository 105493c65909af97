"""Data quality checks for login events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, try_divide, when

from tallyworks.functions.calendar import to_date
from tallyworks.functions.numeric import sum_or_zero
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.plans import command
from tallyworks.sources.tables import load_table


@command
def login_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logins affected by each of six data quality issues. A login may have more than one."""
    users = load_table(spark, data_dir, "app_users").select(
        col("object_id").alias("user_id"), "creation_time"
    )
    logins = load_table(spark, data_dir, "user_logins")
    login_time = col("time_stamp")
    row_count = col("count")
    distinct_logins = (
        logins.groupBy("user_id", login_time)
        .count()
        .join(broadcast_if_small(users), "user_id", "left")
    )

    def count_logins_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, row_count))

    timestamped_count = count_logins_where(login_time.isNotNull())
    issues = {
        "null_time": count_logins_where(login_time.isNull()),
        "unknown_user": count_logins_where(col("creation_time").isNull()),
        "before_signup": count_logins_where(login_time < col("creation_time")),
        "repeated_login": timestamped_count - F.count(login_time),
        "shared_time": timestamped_count
        - logins.agg(count_distinct(login_time)).scalar(),
        "same_day": timestamped_count - count_distinct("user_id", to_date(login_time)),
    }
    counts = distinct_logins.agg(
        sum_or_zero(row_count).alias("logins"),
        *(count.alias(name) for name, count in issues.items())
    )
    return counts.unpivot("logins", list(issues), "issue", "row_count").select(
        "issue", "row_count", try_divide("row_count", "logins").alias("share")
    )
