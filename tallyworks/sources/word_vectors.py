"""Read word-vector text files, where each line is a word and its vector components separated by single spaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    substring_index,
)

from tallyworks.functions.numeric import is_finite
from tallyworks.operators.joins import prepare_lookup
from tallyworks.operators.ordering import with_running_totals
from tallyworks.storage import materialize

# Matches a word followed only by spaces and characters valid in decimal numbers.
_LINE_PATTERN = r"\A[^ ]+ [-+.0-9eE ]+\z"


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text as ``line_no`` (zero-based, files in name order) and ``line``, regardless of input splits.

    Lines are numbered within each split and offset by the line counts of the preceding splits, which avoids
    shuffling them.
    """
    split = struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    row_id = monotonically_increasing_id().alias("tick")
    lines_df = materialize(
        spark.read.text(path).select(split, row_id, col("value").alias("line"))
    )
    splits_df = lines_df.groupBy("split").agg(
        count("*").alias("size"), F.min("tick").alias("first_tick")
    )
    offset = col("running_size") - col("size") - col("first_tick")
    offsets_df = prepare_lookup(
        with_running_totals(splits_df, ["split"], ["size"]).select(
            "split", offset.alias("shift")
        )
    )
    return lines_df.join(offsets_df, "split").select(
        (col("tick") + col("shift")).alias("line_no"), "line"
    )


def read_word_vectors(
    spark: SparkSession, path: str, width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the valid vectors (``line_no``, ``word``, ``vector``) and the rejected lines (``line_no``, ``line``).

    A line is valid if it contains a word and exactly `width` finite numbers.
    """
    fields = F.split("line", " ")
    vector = F.slice(fields, 2, width + 1).try_cast("array<float>")
    parsed_df = read_numbered_lines(spark, path).withColumns(
        {"word": substring_index("line", " ", 1), "vector": vector}
    )
    all_finite = coalesce(forall("vector", is_finite), lit(False))
    is_valid = col("line").rlike(_LINE_PATTERN) & (size("vector") == width) & all_finite
    return (
        parsed_df.filter(is_valid).select("line_no", "word", "vector"),
        parsed_df.filter(~is_valid).select("line_no", "line"),
    )
