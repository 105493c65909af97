"""Time series operators: resampling, OHLC bars and rolling activity windows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    get,
    lit,
    struct,
    timestamp_add,
    transform,
    when,
)

from tallyworks.functions.calendar import bin_start, week_ending_sunday, to_date
from tallyworks.operators.frames import union_all
from tallyworks.storage import materialize

# Bin width in minutes for each grain. Weeks are labelled by their ending Sunday, other bins by their start.
GRAINS = {"15min": 15, "hour": 60, "day": 24 * 60, "week": 7 * 24 * 60}


def _bin_label(timestamp: Column | str, grain: str) -> Column:
    return (
        week_ending_sunday(timestamp)
        if grain == "week"
        else bin_start(timestamp, GRAINS[grain])
    )


def count_series(
    df: DataFrame, timestamp_col: str, grains: Sequence[str] = tuple(GRAINS)
) -> DataFrame:
    """Count ``events`` per ``grain`` and ``bin_label``, zero-filling gaps between the first and last event.

    Events are scanned once and counted at the finest grain, then rolled up to the coarser grains.
    """
    finest_bin = _bin_label(timestamp_col, min(grains, key=GRAINS.get)).alias("start")
    counts = materialize(
        df.filter(col(timestamp_col).isNotNull()).groupBy(finest_bin).count()
    )
    bounds = counts.agg(
        *(
            array(_bin_label(F.min("start"), grain), _bin_label(F.max("start"), grain))
            for grain in grains
        )
    ).first()
    grain_dfs = []
    for grain, (first, last) in zip(grains, bounds, strict=True):
        num_bins = (
            (last - first) // timedelta(minutes=GRAINS[grain]) + 1 if first else 0
        )
        origin = lit(first and first.isoformat()).cast("timestamp_ntz")
        bin_label = timestamp_add("MINUTE", col("id") * GRAINS[grain], origin)
        zeros = df.sparkSession.range(num_bins).select(lit(grain), bin_label, lit(0))
        observed = counts.select(lit(grain), _bin_label("start", grain), "count")
        grain_dfs.append(observed.union(zeros).toDF("grain", "bin_label", "events"))
    return (
        union_all(grain_dfs)
        .groupBy("grain", "bin_label")
        .agg(F.sum("events").alias("events"))
    )


def daily_ohlc(
    df: DataFrame,
    series_col: str,
    timestamp_col: str,
    tiebreaker_col: str,
    value_col: str,
) -> DataFrame:
    """Compute daily OHLC bars per series, with the event count and the change from the previous close."""
    event = struct(timestamp_col, tiebreaker_col, value_col)
    bars = df.groupBy(series_col, to_date(timestamp_col).alias("day")).agg(
        F.min(event)[value_col].alias("open"),
        F.max(value_col).alias("high"),
        F.min(value_col).alias("low"),
        F.max(event)[value_col].alias("close"),
        count("*").alias("volume"),
    )
    # With one row per day, each window partition is bounded by the date range regardless of event volume.
    previous_close = F.lag("close").over(Window.partitionBy(series_col).orderBy("day"))
    return bars.withColumn("close_change", col("close") - previous_close)


def active_days(timestamp: Column | str) -> Column:
    """Aggregate a group's events into a sorted array of distinct dates. Its size is bounded by the date range."""
    return array_sort(collect_set(to_date(timestamp)))


def first_day_reaching_threshold(
    days: Column | str, min_days: int, window_days: int
) -> Column:
    """Return the first of the sorted `days` whose trailing `window_days` window has at least `min_days` of them."""
    qualifying_days = F.filter(
        days,
        lambda day, index: datediff(day, get(days, index - min_days + 1)) < window_days,
    )
    return get(qualifying_days, 0)


def max_days_in_window(days: Column | str, window_days: int) -> Column:
    """Return the maximum number of the sorted `days` in any rolling window of `window_days` days."""

    def count_days_in_window(day: Column, index: Column) -> Column:
        in_window_flags = [
            datediff(day, get(days, index - lag)) < window_days
            for lag in range(window_days)
        ]
        return sum(when(in_window, 1).otherwise(0) for in_window in in_window_flags)

    return array_max(transform(days, count_days_in_window))


def with_recency_flag(
    df: DataFrame, date_col: str, max_age_days: int, output_col: str
) -> DataFrame:
    """Flag rows whose `date_col` is at most `max_age_days` before the table's latest date. Null dates yield false."""
    latest_date = df.agg(F.max(date_col)).scalar()
    return df.withColumn(
        output_col,
        coalesce(datediff(latest_date, date_col) <= max_age_days, lit(False)),
    )
