"""Build the adoption feature table from accounts and logins, with one row per user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, weekday

from tallyworks.functions.calendar import WEEKDAYS, to_date
from tallyworks.functions.numeric import indicator
from tallyworks.operators.joins import with_membership
from tallyworks.operators.summaries import class_balance
from tallyworks.plans import command
from tallyworks.plans.adoption.labels import adopted_users, drop_null_timestamps
from tallyworks.sources.files import read_csv
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import load_table
from tallyworks.storage import JobOutputs

# Possible values of an account's creation_source.
CREATION_SOURCES = (
    "PERSONAL_PROJECTS",
    "GUEST_INVITE",
    "ORG_INVITE",
    "SIGNUP",
    "SIGNUP_GOOGLE_AUTH",
)
SOURCE_COLUMNS = {f"source_{source.lower()}": source for source in CREATION_SOURCES}
MARKETING_FLAGS = ("opted_in_to_mailing_list", "enabled_for_marketing_drip")

# For each time unit, maps each bucket to the name of its login count column.
_TIME_BUCKETS = {
    "month": {month: f"month_{month}" for month in range(1, 13)},
    "day": dict(enumerate(WEEKDAYS)),
    "hour": {hour: f"hour_{hour}" for hour in range(24)},
}
_COUNT_COLUMNS = [
    name for buckets in _TIME_BUCKETS.values() for name in buckets.values()
]
ACTIVITY_COLUMNS = [
    *_COUNT_COLUMNS,
    *(f"{unit}_{stat}" for unit in _TIME_BUCKETS for stat in ("average", "max")),
]


def read_accounts_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, SCHEMAS["app_users"], encoding="ISO-8859-1")


def read_logins_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, SCHEMAS["user_logins"], encoding="ISO-8859-1")


def activity_counts(logins: DataFrame) -> DataFrame:
    """Count each user's logins by month, weekday and hour, computing all three pivots in one aggregation."""
    day = to_date("time_stamp")
    time_parts = drop_null_timestamps(logins).select(
        "user_id",
        F.month(day).alias("month"),
        weekday(day).alias("day"),
        F.hour("time_stamp").alias("hour"),
    )
    counts = [
        expr(f"count_if({unit} = {bucket}) as {name}")
        for unit, buckets in _TIME_BUCKETS.items()
        for bucket, name in buckets.items()
    ]
    return time_parts.groupBy("user_id").agg(*counts)


def user_features(accounts: DataFrame, logins: DataFrame) -> DataFrame:
    """Build the label, account features and activity features for every user with an account or a login."""
    users = accounts.withColumnRenamed("object_id", "user_id").join(
        activity_counts(logins), "user_id", "full"
    )
    flags = {"adopted": "user_id", "inviter_adopted": "invited_by_user_id"}
    users = with_membership(users, adopted_users(logins).select("user_id"), flags)
    summaries = []
    for unit, buckets in _TIME_BUCKETS.items():
        summaries.append(
            expr(
                f"({' + '.join(buckets.values())}) div {len(buckets)} as {unit}_average"
            )
        )
        summaries.append(expr(f"greatest({', '.join(buckets.values())}) as {unit}_max"))
    return users.fillna(0, [*MARKETING_FLAGS, *_COUNT_COLUMNS]).select(
        "user_id",
        *flags,
        "org_id",
        *MARKETING_FLAGS,
        *(
            indicator(col("creation_source") == source).alias(name)
            for name, source in SOURCE_COLUMNS.items()
        ),
        *_COUNT_COLUMNS,
        *summaries,
    )


@command
def adoption_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    accounts_csv: str | None = None,
    logins_csv: str | None = None,
) -> DataFrame:
    """Write the feature table and its class balance. Either input may come from Latin-1 CSV exports."""
    outputs = JobOutputs(spark, output, "adoption_feature_table")
    accounts = (
        read_accounts_csv(spark, accounts_csv)
        if accounts_csv
        else load_table(spark, data_dir, "app_users")
    )
    logins = (
        read_logins_csv(spark, logins_csv)
        if logins_csv
        else load_table(spark, data_dir, "user_logins")
    )
    features = outputs.save("features", user_features(accounts, logins))
    outputs.save("class_balance", class_balance(features, "adopted"))
    return features
