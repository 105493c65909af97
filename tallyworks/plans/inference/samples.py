"""Load and summarise the sample data and the two groups compared by the hypothesis tests."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, grouping, var_pop, when

from tallyworks.functions.numeric import is_finite, has_multiple_values
from tallyworks.sources.files import read_csv
from tallyworks.sources.tables import load_table

SIGNIFICANCE_LEVEL = 0.05
GROUP_A, GROUP_B = 0, 1


class SampleStats(NamedTuple):
    """Size, mean and population variance of a sample."""

    n: int
    mean: float
    variance: float

    @property
    def squared_error(self) -> float:
        """The squared standard error of the mean, based on the sample variance."""
        return self.variance / (self.n - 1)


def load_distances(
    spark: SparkSession, data_dir: str, values_csv: str | None = None
) -> DataFrame:
    """Load each rider's mean distance as ``value``, dropping null and non-finite values.

    ``group`` is `GROUP_A` for premium car users, `GROUP_B` for non-users and null if the flag is missing.
    If `values_csv` is set, read CSV files with a header and id, value and flag columns instead of the riders table.
    """
    schema = "rider_id bigint, avg_dist double, black_car_user boolean"
    riders = (
        read_csv(spark, values_csv, schema)
        if values_csv
        else load_table(spark, data_dir, "riders")
    )
    group = when(col("black_car_user"), GROUP_A).when(~col("black_car_user"), GROUP_B)
    return riders.select(
        "rider_id", col("avg_dist").alias("value"), group.alias("group")
    ).filter(is_finite("value"))


def summarise(
    values: DataFrame,
) -> tuple[SampleStats | None, SampleStats | None, SampleStats | None]:
    """Compute overall, group A and group B statistics in one scan; each is None if it has no values."""
    variance = when(has_multiple_values("value"), var_pop("value")).otherwise(0.0)
    rows = (
        values.rollup("group")
        .agg(grouping("group"), count("*"), avg("value"), variance)
        .collect()
    )
    stats_by_group = {
        "all" if is_total else group: SampleStats(*stats)
        for group, is_total, *stats in rows
    }
    return (
        stats_by_group.get("all"),
        stats_by_group.get(GROUP_A),
        stats_by_group.get(GROUP_B),
    )
