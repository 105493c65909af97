"""Club reports on fees, members, high-cost bookings and revenue."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    lower,
    when,
)

from tallyworks.functions.numeric import is_finite
from tallyworks.plans import command
from tallyworks.sources.tables import load_table
from tallyworks.storage import JobOutputs

# Member ID used for guest bookings, which are charged at the guest rate.
GUEST_ID = 0

# A facility is expensive above this monthly maintenance cost; its fee is low if this many slots don't cover its cost.
HIGH_MAINTENANCE_THRESHOLD = 100
LOW_FEE_SLOTS = 5


def _slot_cost(is_guest: Column) -> Column:
    return when(is_guest, col("guestcost")).otherwise(col("membercost"))


def facility_fees(
    facilities: DataFrame, requested_ids: Sequence[int] = (1, 5)
) -> DataFrame:
    """Return fee flags and a cost rating for each facility with a non-null fee and a finite maintenance cost."""
    fee = col("membercost")
    maintenance_cost = col("monthlymaintenance")
    valid_df = facilities.filter(fee.isNotNull() & is_finite(maintenance_cost))
    return valid_df.select(
        "facid",
        "name",
        fee,
        maintenance_cost,
        (fee > 0).alias("charges_members"),
        ((fee > 0) & (fee * LOW_FEE_SLOTS < maintenance_cost)).alias("low_fee"),
        when(maintenance_cost > HIGH_MAINTENANCE_THRESHOLD, "expensive")
        .otherwise("cheap")
        .alias("rating"),
        col("facid").isin(*requested_ids).alias("requested"),
        valid_df.agg(count_if(fee == 0)).scalar().alias("free_facilities"),
    )


def newest_members(members: DataFrame) -> DataFrame:
    """Return the most recently joined members, including ties."""
    latest_joined_at = members.agg(F.max("joined_at")).scalar()
    return members.filter(col("joined_at") == latest_joined_at).select(
        "memid", "member_name", "joined_at"
    )


def facility_users(
    bookings: DataFrame, facilities: DataFrame, members: DataFrame, kind: str
) -> DataFrame:
    """List the distinct users of each facility whose name contains `kind` (ignoring case), sorted by member name."""
    matched = facilities.filter(lower("name").contains(kind.lower())).select(
        "facid", col("name").alias("facility")
    )
    users = bookings.join(matched, "facid").select("facility", "memid").distinct()
    named_users = users.join(members.filter(col("member_name").isNotNull()), "memid")
    return (
        named_users.select("facility", "member_name")
        .distinct()
        .orderBy("member_name", "facility")
    )


def costly_bookings(
    bookings: DataFrame,
    facilities: DataFrame,
    members: DataFrame,
    day: date,
    cost_limit: float,
) -> DataFrame:
    """Return the bookings on `day` that cost more than `cost_limit`, sorted by descending cost."""
    # A range filter on the raw column is pushed down to the Parquet scan; a filter on its date part is not.
    start, end = (
        lit(bound).cast("timestamp_ntz") for bound in (day, day + timedelta(days=1))
    )
    day_bookings = bookings.filter(
        (col("starttime") >= start) & (col("starttime") < end)
    )
    cost = col("slots") * _slot_cost(col("memid") == GUEST_ID)
    joined_df = day_bookings.join(facilities, "facid").join(members, "memid")
    costs = joined_df.select(
        col("name").alias("facility"), "member_name", cost.alias("cost")
    )
    return costs.filter(col("cost") > cost_limit).orderBy(
        desc("cost"), "facility", "member_name"
    )


def low_revenue_facilities(
    bookings: DataFrame, facilities: DataFrame, revenue_limit: float
) -> DataFrame:
    """Return the booked facilities with revenue below `revenue_limit`, sorted by ascending revenue.

    Slots are pre-aggregated by facility and rate, so even a popular facility has at most two rows in the price join.
    """
    usage = (
        bookings.filter(col("slots").isNotNull())
        .groupBy("facid", col("memid").eqNullSafe(GUEST_ID).alias("is_guest"))
        .agg(count("*").alias("bookings"), F.sum("slots").alias("slots"))
    )
    revenue_df = usage.join(facilities, "facid").withColumn(
        "revenue", col("slots") * _slot_cost(col("is_guest"))
    )
    totals = (
        revenue_df.filter(col("revenue").isNotNull())
        .groupBy("facid", "name")
        .agg(F.sum("bookings").alias("bookings"), F.sum("revenue").alias("revenue"))
    )
    return totals.filter(col("revenue") < revenue_limit).orderBy("revenue", "facid")


@command
def club_reports(
    spark: SparkSession,
    data_dir: str,
    output: str,
    day: str,
    kind: str = "tennis",
    cost_limit: float = 30,
    revenue_limit: float = 1000,
) -> None:
    """Write all five club reports. If absent, ``member_name`` is derived from ``firstname`` and ``surname``."""
    facilities, members, bookings = (
        load_table(spark, data_dir, t) for t in ("facilities", "members", "bookings")
    )
    if "member_name" not in members.columns:
        members = members.withColumn(
            "member_name", concat_ws(" ", "firstname", "surname")
        )
    outputs = JobOutputs(spark, output, "club_reports")
    outputs.save("facility_fees", facility_fees(facilities))
    outputs.save("newest_members", newest_members(members))
    outputs.save("facility_users", facility_users(bookings, facilities, members, kind))
    outputs.save(
        "costly_bookings",
        costly_bookings(
            bookings, facilities, members, date.fromisoformat(day), cost_limit
        ),
    )
    outputs.save(
        "low_revenue", low_revenue_facilities(bookings, facilities, revenue_limit)
    )
