"""Numeric column expressions, with helpers for handling nulls, NaN, infinities and overflow."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    exp,
    from_json,
    greatest,
    least,
    lit,
    log1p,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import DataType


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def constant(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal that is sent to the JVM as one JSON string and constant-folded during query planning."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` references it multiple times."""
    return transform(array(value), body)[0]


def is_finite(column: Column | str) -> Column:
    """Return whether the value is finite: false for NaN and infinities, null for null input."""
    return F.abs(as_column(column).cast("double")) < math.inf


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    return when(is_finite(column), as_column(column).cast("double"))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def has_multiple_values(column: Column | str) -> Column:
    """Aggregate function: return whether the group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(column) < F.max(column)


def log_sigmoid(log_odds: Column) -> Column:
    """Convert `log_odds` to a log probability, avoiding overflow for large positive or negative inputs."""
    return least(log_odds, lit(0.0)) - log1p(exp(-F.abs(log_odds)))


def sigmoid(log_odds: Column) -> Column:
    """Convert `log_odds` to a probability."""
    return exp(log_sigmoid(log_odds))


def softmax(scores: Sequence[Column]) -> Column:
    """Return an array of probabilities proportional to the exponentials of `scores`."""
    exp_scores = [exp(score - greatest(*scores)) for score in scores]
    return array(*(value / sum(exp_scores) for value in exp_scores))


def dot_product(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def argmax(scores: Column | str) -> Column:
    """Return the zero-based index of the first maximum in an array."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")
