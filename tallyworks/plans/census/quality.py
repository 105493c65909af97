"""Data quality checks for the census records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trim, when

from tallyworks.operators.frames import melt
from tallyworks.operators.joins import prepare_lookup
from tallyworks.operators.summaries import profile
from tallyworks.plans import command
from tallyworks.plans.census.records import (
    ANSWER_TYPES,
    TEXT_ANSWERS,
    UNKNOWN,
    from_file,
    load_records,
)


def _melt_trimmed_answers(records: DataFrame) -> DataFrame:
    long_df = melt(
        records, ["record_id", "src_file"], TEXT_ANSWERS, "attribute", "value", "string"
    )
    return long_df.withColumn("value", trim("value"))


def allowed_values(records: DataFrame) -> DataFrame:
    """Return the distinct (``attribute``, ``value``) pairs in `records`, excluding missing and unknown values."""
    answers = _melt_trimmed_answers(records).filter(
        ~col("value").isin("", UNKNOWN.strip())
    )
    return answers.select("attribute", "value").distinct()


def domain_violations(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one row per record and text answer not found in `dictionary`, with the violation reason."""
    value = col("value")
    reason = when(value.isNull() | (value == ""), "missing").when(
        value == UNKNOWN.strip(), "unknown"
    )
    violations = _melt_trimmed_answers(records).join(
        prepare_lookup(dictionary), ["attribute", "value"], "left_anti"
    )
    return violations.select(
        "record_id",
        "attribute",
        "src_file",
        value.alias("found"),
        reason.otherwise("unlisted").alias("reason"),
    )


@command
def census_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, nulls, unknown markers and distinct values per answer column and source file."""
    return profile(
        load_records(spark, data_dir, spread=True),
        list(ANSWER_TYPES),
        ["src_file"],
        UNKNOWN,
    )


@command
def census_domain_check(
    spark: SparkSession, data_dir: str, dictionary: str | None = None
) -> DataFrame:
    """Validate text answers against a dictionary of allowed values and return the violations.

    `dictionary` is the path to a Parquet table of attribute and value. Defaults to the values in the training file.
    """
    records = load_records(spark, data_dir, spread=True)
    allowed_df = (
        spark.read.parquet(dictionary)
        if dictionary
        else allowed_values(records.filter(from_file("train")))
    )
    return domain_violations(records, allowed_df)


@command
def census_duplicates_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of records with identical answers in each source file, and flag those with conflicting labels."""
    answer_columns = [
        name for name in ANSWER_TYPES if name not in ("instanceweight", "income")
    ]
    groups = (
        load_records(spark, data_dir)
        .groupBy("src_file", *answer_columns)
        .agg(
            F.min("record_id").alias("first_record_id"),
            count("*").alias("records"),
            count_if("label").alias("positives"),
        )
    )
    has_label_conflict = col("positives").between(1, col("records") - 1)
    return groups.filter("records > 1").select(
        "first_record_id",
        "src_file",
        "records",
        "positives",
        has_label_conflict.alias("conflicting"),
    )
