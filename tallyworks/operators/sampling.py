"""Splits, folds and resampling with exact sizes. Results are deterministic for a seed, regardless of row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tallyworks.functions.hashing import shuffle_key, uniform, uniform_int
from tallyworks.operators.ordering import top_k, with_position


def _shuffle_within_class(
    df: DataFrame, key_col: str, label_col: str, seed: int
) -> DataFrame:
    """Assign random positions that are contiguous per class, so any evenly spaced selection is stratified."""
    return with_position(
        df, [label_col, shuffle_key(seed, key_col), key_col], "_position"
    )


def with_stratified_folds(
    df: DataFrame, key_col: str, label_col: str, num_folds: int, seed: int
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class, fold sizes differ by at most one."""
    shuffled = _shuffle_within_class(df, key_col, label_col, seed)
    return shuffled.withColumn("fold", (col("_position") % num_folds).cast("int")).drop(
        "_position"
    )


def with_stratified_holdout(
    df: DataFrame, key_col: str, label_col: str, percent: int, num_folds: int, seed: int
) -> DataFrame:
    """Hold out `percent` of each class (``fold`` is null) and assign the rest evenly to folds."""
    prior_holdout_count = expr(f"_position * {percent:d} div 100")
    is_holdout = expr(f"(_position + 1) * {percent:d} div 100") > prior_holdout_count
    fold = when(~is_holdout, (col("_position") - prior_holdout_count) % num_folds).cast(
        "int"
    )
    return (
        _shuffle_within_class(df, key_col, label_col, seed)
        .withColumn("fold", fold)
        .drop("_position")
    )


def with_oversampled_copies(
    df: DataFrame, key_col: str, label_col: str, ratio: int, seed: int
) -> DataFrame:
    """Add ``copies``: 1 for a negative row, and the number of draws with replacement for a positive row.

    Exactly one draw is made for every `ratio` negative rows.
    """
    is_positive = col(label_col)
    positives, negatives = df.agg(count_if(is_positive), count_if(~is_positive)).first()
    draws = df.sparkSession.range(negatives // ratio if positives else 0)
    draw_counts = draws.groupBy(
        uniform_int(max(positives, 1), seed, "id").alias("_position")
    ).count()
    minority = with_position(df.filter(is_positive), [key_col], "_position").join(
        draw_counts, "_position", "left"
    )
    return minority.select(
        *df.columns, coalesce("count", lit(0)).alias("copies")
    ).unionByName(df.filter(~is_positive).withColumn("copies", lit(1).cast("bigint")))


def expand_copies(df: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in chunks to avoid building one huge array per row."""
    starts = sequence(lit(0), col("copies") - 1, lit(chunk))
    size = least(col("copies") - col("_start"), lit(chunk)).cast("int")
    return (
        df.filter(col("copies") > 0)
        .withColumn("_start", explode(starts))
        .withColumn("_copy", explode(array_repeat(lit(True), size)))
        .drop("copies", "_start", "_copy")
    )


def sample_rows(df: DataFrame, key_col: str, sample_size: int, seed: int) -> DataFrame:
    """Draw a uniform sample without replacement, numbered by ``rank``. Avoids a full shuffle."""
    return top_k(df, sample_size, [shuffle_key(seed, key_col), key_col])


def sample_with_replacement(
    df: DataFrame, key_col: str, sizes: Sequence[int], num_samples: int, seed: int
) -> DataFrame:
    """Draw `num_samples` samples of each size with replacement, returning one row of `df` per draw.

    Each draw picks an index below the row count. Only the distinct drawn indices need a row, and they
    are mapped to a random subset of the table, so the full table is scanned but never sorted.
    """
    row_count = df.count()
    draws = (
        df.sparkSession.range(1, num_samples + 1)
        .select(
            col("id").cast("int").alias("sample_no"),
            explode(lit(list(sizes))).alias("sample_size"),
        )
        .withColumn("draw_no", explode(sequence(lit(1), "sample_size")))
        .withColumn(
            "_ticket",
            uniform_int(max(row_count, 1), seed, "sample_size", "sample_no", "draw_no"),
        )
    )
    drawn_indices = with_position(
        draws.select("_ticket").distinct(), ["_ticket"], "_position"
    )
    # The subset is a prefix of a random permutation of the table. The probability that it is too small is below 1e-40.
    subset = df.filter(
        uniform(seed, key_col) * row_count < 2 * num_samples * sum(sizes) + 400
    )
    indexed_subset = with_position(
        subset, [uniform(seed, key_col), key_col], "_position"
    )
    return (
        draws.join(drawn_indices, "_ticket")
        .join(indexed_subset, "_position")
        .drop("_ticket", "_position")
    )


def priority_sample(
    df: DataFrame,
    key_col: str,
    weight_col: str,
    sample_size: int,
    seed: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sample at most `sample_size` rows per group, reweighted so that weighted sums are unbiased.

    Uses priority sampling (Duffield, Lund and Thorup, 2007): rows weighted above the threshold are always
    included, and a group that fits in the sample keeps all its rows and their original weights.
    """
    priority = col(weight_col) / (1 - uniform(seed, key_col))
    ranked = top_k(
        df.withColumn("_priority", priority),
        sample_size + 1,
        [desc("_priority"), key_col],
        by,
    )
    threshold = F.max(when(col("rank") > sample_size, col("_priority"))).over(
        Window.partitionBy(*by)
    )
    return (
        ranked.withColumn(weight_col, greatest(weight_col, threshold))
        .filter(col("rank") <= sample_size)
        .drop("_priority")
    )
