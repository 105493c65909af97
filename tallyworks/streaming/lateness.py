"""Optional event-time watermarking, which bounds state size at the cost of dropping late rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_diff, timestamp_micros

EVENT_TIME = "_event_time"


def with_event_time_watermark(
    df: DataFrame, time_col: str, max_delay: str
) -> DataFrame:
    """Add `EVENT_TIME` by interpreting the ``timestamp_ntz`` column `time_col` as UTC, with a `max_delay` watermark."""
    epoch_micros = timestamp_diff(
        "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), time_col
    )
    return df.withColumn(EVENT_TIME, timestamp_micros(epoch_micros)).withWatermark(
        EVENT_TIME, max_delay
    )
