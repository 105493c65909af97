"""Load offer responses and encode customers as sparse binary vectors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
)

from tallyworks.operators.joins import broadcast_if_small
from tallyworks.operators.ordering import most_frequent, with_position
from tallyworks.sources.files import read_csv
from tallyworks.sources.tables import load_table
from tallyworks.storage import materialize, ensure_parallelism

OFFER_SCHEMA = "offer_id bigint, campaign string, varietal string, min_qty int, discount int, origin string, past_peak boolean"
RESPONSE_SCHEMA = "customer_name string, offer_id bigint"
MISSING = "(missing)"


def load_responses(
    spark: SparkSession,
    data_dir: str,
    offers_csv: str | None = None,
    responses_csv: str | None = None,
) -> DataFrame:
    """Load responses from the table or from two CSV files, dropping rows with a null customer or offer."""
    if bool(offers_csv) != bool(responses_csv):
        raise ValueError(
            "Give both the offers sheet and the responses sheet, or neither."
        )
    if offers_csv:
        offers = broadcast_if_small(read_csv(spark, offers_csv, OFFER_SCHEMA))
        responses = read_csv(spark, responses_csv, RESPONSE_SCHEMA).join(
            offers, "offer_id", "left"
        )
    else:
        responses = load_table(spark, data_dir, "offer_responses")
    return responses.filter("customer_name is not null and offer_id is not null")


def most_frequent_per_customer(
    responses: DataFrame, attribute: str, output_col: str
) -> DataFrame:
    """Return each customer's most frequent value of an offer attribute as `output_col`."""
    values = responses.select(
        "customer_name", coalesce(attribute, lit(MISSING)).alias(output_col)
    )
    return most_frequent(values, "customer_name", output_col)


def baskets(responses: DataFrame) -> DataFrame:
    """Collect each customer's distinct offers into the sorted array ``items``, bounded in size by the offer count."""
    return responses.groupBy("customer_name").agg(
        sort_array(collect_set("offer_id")).alias("items")
    )


@dataclass(frozen=True)
class OfferMatrix:
    """Sparse customer-offer matrix with `width` columns. Each ``vector`` holds a customer's offer indices."""

    width: int
    baskets: DataFrame

    @classmethod
    def of(cls, responses: DataFrame) -> "OfferMatrix":
        offers = with_position(
            responses.select("offer_id").distinct(), ["offer_id"], "place"
        )
        indexed_responses = responses.join(broadcast_if_small(offers), "offer_id")
        offer_indices = indexed_responses.select(
            "customer_name", col("place").cast("int").alias("offer_id")
        )
        return cls(
            offers.count(),
            materialize(baskets(offer_indices).withColumnRenamed("items", "vector")),
        )

    def customers(self) -> DataFrame:
        """Return each customer's offer count (``offers``) and ``vector``."""
        return ensure_parallelism(self.baskets).select(
            "customer_name", size("vector").alias("offers"), "vector"
        )

    def points(self) -> DataFrame:
        """Deduplicate baskets to one row per ``vector``, with the customer count as ``weight``."""
        return ensure_parallelism(
            materialize(self.baskets.groupBy("vector").agg(count("*").alias("weight")))
        )
