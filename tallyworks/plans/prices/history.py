"""Parse stored API payloads into a price table and build price reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    last,
    median,
    posexplode,
    struct,
    transform,
    try_variant_get,
    when,
    year,
)

from tallyworks.functions.calendar import parse_date
from tallyworks.functions.json import number_value, parse_object, string_value
from tallyworks.functions.numeric import is_finite
from tallyworks.operators.ordering import top_k
from tallyworks.operators.timeseries import daily_ohlc
from tallyworks.parallel import run_concurrently
from tallyworks.plans import command
from tallyworks.sources.keyed_table import KeyedTable
from tallyworks.sources.tables import load_table
from tallyworks.storage import JobOutputs, materialize

# Parse entries as variants so that one malformed value does not invalidate the rest of the payload.
BODY_SCHEMA = "dataset struct<dataset_code variant, data array<variant>>"

# Array index of each numeric field in an entry; index 0 is the date.
FIELD_POSITIONS = {"open": 1, "high": 2, "low": 3, "close": 4, "volume": 6}


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload into ``ticker`` and ``entries``. Invalid ones get a null ticker and keep their ``body``."""
    parsed = payloads.withColumn(
        "dataset", parse_object("body", BODY_SCHEMA)["dataset"]
    )
    ticker = string_value(col("dataset.dataset_code"))
    return parsed.select(
        "payload_id",
        ticker.alias("ticker"),
        transform("dataset.data", _parse_entry).alias("entries"),
        when(ticker.isNull(), col("body")).alias("body"),
    )


def _parse_entry(entry: Column) -> Column:
    numeric_fields = [
        number_value(try_variant_get(entry, f"$[{position}]", "variant")).alias(name)
        for name, position in FIELD_POSITIONS.items()
    ]
    return struct(
        parse_date(try_variant_get(entry, "$[0]", "string")).alias("trade_date"),
        *numeric_fields,
    )


def latest_prices(parsed: DataFrame) -> DataFrame:
    """Deduplicate by ticker and date, taking all fields from the last entry in the latest payload."""
    entries = parsed.select(
        "ticker", "payload_id", posexplode("entries").alias("place", "entry")
    )
    valid_entries = entries.select("ticker", "entry.*", "payload_id", "place").dropna(
        subset=["ticker", "trade_date"]
    )
    latest_entries = top_k(
        valid_entries,
        1,
        [desc("payload_id"), desc("place")],
        by=["ticker", "trade_date"],
    )
    return latest_entries.drop("place", "rank")


def yearly_stats(prices: DataFrame) -> DataFrame:
    """Compute opening price extremes, largest price moves, and mean and median volume per ticker and year.

    Each group has at most 366 rows, so the window functions and the exact median are cheap.
    """
    year_window = Window.partitionBy("ticker", "trade_year").orderBy("trade_date")
    close = col("close")
    price_changes = prices.withColumn("trade_year", year("trade_date")).withColumns(
        {
            "step": close
            - last(close, ignorenulls=True).over(
                year_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "rise": close
            - F.min(close).over(year_window.rowsBetween(Window.unboundedPreceding, -1)),
        }
    )
    return price_changes.groupBy("ticker", "trade_year").agg(
        count("*").alias("days"),
        F.max("open").alias("highest_open"),
        F.min("open").alias("lowest_open"),
        F.max(col("high") - col("low")).alias("largest_range"),
        F.max("step").alias("largest_step"),
        F.max("rise").alias("largest_rise"),
        (F.max(close) - F.min(close)).alias("close_spread"),
        avg("volume").alias("mean_volume"),
        median("volume").alias("median_volume"),
    )


@command
def price_history_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert stored payloads into the price table under `output`, and quarantine the invalid ones.

    A row is only replaced by one from a later payload, so loads are idempotent and can run in any order.
    """
    outputs = JobOutputs(spark, output, "price_history_load")
    parsed = materialize(
        parse_payloads(load_table(spark, data_dir, "price_payloads", spread=True))
    )
    prices = KeyedTable(
        spark,
        outputs.path("prices"),
        ["ticker", "trade_date"],
        precedence=["payload_id"],
    )
    quarantine = KeyedTable(spark, outputs.path("quarantine"), ["payload_id"])
    invalid_payloads = parsed.filter(col("ticker").isNull()).select(
        "payload_id", "body"
    )
    run_concurrently(
        spark,
        [
            lambda: prices.upsert(latest_prices(parsed)),
            lambda: quarantine.upsert(invalid_payloads),
        ],
    )
    return prices.read()


@command
def price_year_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute yearly statistics per ticker directly from the stored payloads, and count the invalid payloads."""
    parsed = materialize(
        parse_payloads(load_table(spark, data_dir, "price_payloads", spread=True))
    )
    payload_counts = parsed.agg(
        count("*").alias("bodies"), count_if(col("ticker").isNull()).alias("unusable")
    )
    JobOutputs(spark, output, "price_year_report").save("body_counts", payload_counts)
    return yearly_stats(latest_prices(parsed))


@command
def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the timestamped values of each event type into daily OHLC bars."""
    events = load_table(spark, data_dir, "events").filter(
        "event_type is not null and ts is not null"
    )
    return daily_ohlc(
        events.filter(is_finite("value")), "event_type", "ts", "event_id", "value"
    )
