"""Login volume over time: time series, seasonality and streaming counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    from_json,
    hour,
    lit,
    weekday,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyworks.functions.calendar import WEEKDAYS, bin_start, to_date
from tallyworks.functions.numeric import sum_or_zero
from tallyworks.operators.timeseries import count_series
from tallyworks.plans import command
from tallyworks.sources.files import read_json_documents
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.tables import load_table, stream_parquet, get_table_path
from tallyworks.storage import JobOutputs
from tallyworks.streaming.sinks import (
    DEFAULT_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    upsert_into_table,
)


def read_login_times_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files of the form ``{"login_time": [time, ...]}`` or ``[{"login_time": time}, ...]``."""
    login_time = col("login_time")
    time_array = coalesce(from_json(login_time, "array<string>"), array(login_time))
    raw_times = read_json_documents(spark, path, "login_time string").select(
        explode(time_array).alias("text")
    )
    return raw_times.select(col("text").try_cast("timestamp_ntz").alias("time_stamp"))


@command
def login_demand_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    times_json: str | None = None,
) -> DataFrame:
    """Write gap-filled 15-minute, hourly, daily and weekly login counts from the table or from JSON."""
    logins = (
        read_login_times_json(spark, times_json)
        if times_json
        else load_table(spark, data_dir, "user_logins")
    )
    series = count_series(logins, "time_stamp").withColumnRenamed("events", "logins")
    return JobOutputs(spark, output, "login_demand_series").save(
        "series", series, partition_by=["grain"]
    )


@command
def login_weekday_hour_heat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return an hour-by-weekday heatmap of login counts, and write the mean daily logins for each weekday."""
    hourly_counts = count_series(
        load_table(spark, data_dir, "user_logins"), "time_stamp", ["hour"]
    )
    day = to_date("bin_label")
    enriched = hourly_counts.withColumns(
        {"day": day, "weekday": weekday(day), "hour_of_day": hour("bin_label")}
    )
    day_count = count_distinct("day")
    weekday_means = enriched.groupBy(
        lit(list(WEEKDAYS))[col("weekday")].alias("weekday")
    ).agg(day_count.alias("days"), (F.sum("events") / day_count).alias("mean_logins"))
    JobOutputs(spark, output, "login_weekday_hour_heat").save(
        "weekday_means", weekday_means
    )

    all_hours = spark.range(0, 24, 1, 1).select(
        col("id").cast("int").alias("hour_of_day")
    )
    weekday_aggs = [
        sum_or_zero(when(col("weekday") == index, col("events"))).alias(name)
        for index, name in enumerate(WEEKDAYS)
    ]
    heatmap = (
        enriched.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("hour_of_day")
        .agg(*weekday_aggs)
    )
    return heatmap.withColumn("hour_mean", sum(map(col, WEEKDAYS)) / len(WEEKDAYS))


@command
def login_cycle_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and peak logins per 15-minute interval, including empty ones, by hour of day and by weekday.

    ``slot`` is the hour of day or the weekday index (Monday = 0).
    """
    series = count_series(
        load_table(spark, data_dir, "user_logins"), "time_stamp", ["15min"]
    )
    unpivoted = series.select(
        "events",
        hour("bin_label").alias("hour"),
        weekday(to_date("bin_label")).alias("weekday"),
    ).unpivot("events", ["hour", "weekday"], "cycle", "slot")
    return unpivoted.groupBy("cycle", "slot").agg(
        count("*").alias("intervals"),
        avg("events").alias("mean_logins"),
        F.max("events").alias("peak_logins"),
    )


def login_counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the counts table in the output directory of `track_login_counts`."""
    return KeyedTable(spark, f"{output_dir}/table", ["bin_start"])


@command
def track_login_counts(
    spark: SparkSession, logins: str, output: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Stream logins from a Parquet table and upsert their 15-minute counts.

    Late-arriving logins are always counted. No watermark is needed, as the state grows by only 96 rows a day.
    """
    valid_logins = stream_parquet(spark, logins, "user_logins").filter(
        col("time_stamp").isNotNull()
    )
    counts = valid_logins.groupBy(bin_start("time_stamp", 15).alias("bin_start")).agg(
        count("*").alias("logins")
    )
    return upsert_into_table(
        counts, login_counts_table(spark, output), f"{output}/checkpoint", trigger
    )


@command
def login_counts_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all available logins incrementally and return the 15-minute counts."""
    output_dir = JobOutputs(spark, output, "login_counts_stream").path("counts")
    track_login_counts(
        spark,
        get_table_path(data_dir, "user_logins"),
        output_dir,
        AVAILABLE_NOW_TRIGGER,
    )
    return login_counts_table(spark, output_dir).read()
