"""Readers for raw text files, always with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.frames import collect_bounded


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    header: bool = True,
    **options: str | bool,
) -> DataFrame:
    """Read plain or compressed CSV files that escape quotes by doubling them.

    Columns are matched by position. Malformed records fail the job instead of being parsed as
    nulls. `options` are Spark CSV reader options, such as ``encoding`` or ``multiLine``.
    """
    return spark.read.options(**{"escape": '"', "mode": "FAILFAST", **options}).csv(
        path, schema, header=header
    )


def read_column_names(spark: SparkSession, path: str) -> list[str]:
    """Read column names from a single-line, tab-separated header file and lowercase them."""
    lines = collect_bounded(
        spark.read.text(path).filter("trim(value) != ''"), 1, f"line of names in {path}"
    )
    return [
        name.strip().lower()
        for line in lines
        for name in line.value.strip().split("\t")
    ]


def map_column_types(names: Sequence[str], types: Sequence[str]) -> dict[str, str]:
    """Map header column names to declared types, raising ValueError if the counts differ."""
    if len(names) != len(types):
        raise ValueError(
            f"The header file names {len(names)} columns, but records have {len(types)} fields."
        )
    return dict(zip(names, types, strict=True))


def read_json_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON files that each contain a single object or an array of objects.

    Multiline JSON is not splittable, so large inputs should be spread across many files.
    """
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
