"""AdaBoost with decision stumps, which Spark ML does not provide.

Each stump takes one scan, in which tasks sum the class weights on the matching side of every candidate split.
Spark merges the partial sums and selects the best split, so categorical cardinality is unlimited. Sample weights
are recomputed from the previous stumps during that scan, so the cached DataFrame never changes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, percentile_approx, when

from tallyworks.functions.numeric import constant, finite_or_null
from tallyworks.operators.batches import to_vector
from tallyworks.operators.frames import cached

# Floating-point tolerance for treating an error rate as exactly 0 or 0.5.
_EPSILON = 1e-12

# The record with a null attribute holds the total weights over all rows.
_WEIGHT_SUMS_SCHEMA = "attribute string, category string, threshold double, false_weight double, true_weight double"


class Stump(NamedTuple):
    """A decision stump. A row matches if `attribute` equals `category` or is at most `threshold`; null never does."""

    attribute: str
    category: str | None
    threshold: float | None
    if_match: bool
    if_not: bool
    error: float
    vote: float


def _aggregate_votes(stumps: Sequence[Stump]) -> tuple[float, dict[tuple, float]]:
    """Return the base margin of a row that matches no split, and the delta for matching each distinct split."""
    base, on_match = 0.0, defaultdict(float)
    for stump in stumps:
        base += stump.vote if stump.if_not else -stump.vote
        on_match[stump[:3]] += 2 * stump.vote * (stump.if_match - stump.if_not)
    return base, on_match


def _sum_matching_weights(
    batches: Iterator[pa.RecordBatch],
    thresholds: dict[str, list[float]],
    base: float,
    on_match: dict[tuple, float],
) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _WEIGHT_SUMS_SCHEMA.split(", ")]
    types = [pa.string()] * 2 + [pa.float64()] * 3
    for batch in filter(len, batches):
        labels = to_vector(batch.columns[0])
        margins = np.full(len(batch), base)
        for (attribute, category, threshold), delta in on_match.items():
            values = batch[attribute]
            matches = (
                pc.less_equal(values, threshold)
                if category is None
                else pc.equal(values, category)
            )
            margins += delta * to_vector(matches.fill_null(False))
        weights = np.exp(np.where(labels, -0.5, 0.5) * margins)
        rows = [(None, None, None, *np.bincount(labels, weights, 2))]
        for attribute in batch.column_names[1:]:
            if attribute in thresholds:
                splits = [(None, cut) for cut in thresholds[attribute]]
                codes = np.searchsorted(
                    thresholds[attribute], to_vector(batch[attribute])
                )
            else:
                encoded = batch[attribute].dictionary_encode()
                splits = [
                    (category, None) for category in encoded.dictionary.to_pylist()
                ]
                codes = to_vector(encoded.indices.fill_null(len(splits)))
            sums = np.bincount(
                2 * codes + labels, weights, 2 * len(splits) + 2
            ).reshape(-1, 2)
            sums = sums.cumsum(axis=0) if attribute in thresholds else sums
            rows += [
                (attribute, *split, *split_sums)
                for split, split_sums in zip(splits, sums.tolist(), strict=False)
            ]
        yield pa.record_batch(
            list(map(pa.array, zip(*rows, strict=True), types)), names
        )


def _find_best_stump(
    df: DataFrame, thresholds: dict, stumps: Sequence[Stump], totals: np.ndarray
) -> tuple | None:
    """Return the split with the lowest Gini impurity given the class `totals`, and the class weights on each side."""
    base, on_match = _aggregate_votes(stumps)
    sum_weights = partial(
        _sum_matching_weights, thresholds=thresholds, base=base, on_match=on_match
    )
    partial_sums = df.mapInArrow(sum_weights, _WEIGHT_SUMS_SCHEMA)
    split_cols = Stump._fields[:3]
    sums = (
        partial_sums.groupBy(*split_cols)
        .sum("false_weight", "true_weight")
        .toDF(*split_cols, "no", "yes")
    )
    unmatched_no, unmatched_yes = (
        f"greatest({total!r}D - {name}, 0)"
        for total, name in zip(totals.tolist(), ("no", "yes"))
    )
    gini = "nvl(try_divide({0} * {1}, {0} + {1}), 0)".format
    impurity = expr(
        f"if(attribute is null, -1, {gini('no', 'yes')} + {gini(unmatched_no, unmatched_yes)})"
    )
    top_rows = sums.orderBy(impurity, *split_cols).take(2)
    if len(top_rows) < 2:
        return None
    total_weights, matched_weights = (np.array(row[3:]) for row in top_rows)
    return top_rows[1][:3], np.array(
        [matched_weights, np.maximum(total_weights - matched_weights, 0)]
    )


def fit_stumps(
    train_df: DataFrame,
    label_col: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
    max_stumps: int = 50,
    num_quantiles: int = 254,
) -> list[Stump]:
    """Fit up to `max_stumps` stumps by weighted Gini impurity, stopping before one with an error of 0 or 0.5.

    The candidate splits are every category and `num_quantiles` quantiles of each numeric column.
    """
    feature_cols = [
        *(col(name).cast("string") for name in categorical),
        *(col(name).cast("double") for name in numeric),
    ]
    probabilities = constant(np.linspace(0, 1, num_quantiles).tolist(), "array<double>")
    stumps = []
    with cached(train_df.select(label_col, *feature_cols)) as df:
        quantile_exprs = (
            percentile_approx(finite_or_null(name), probabilities) for name in numeric
        )
        num_false, num_true, *quantiles = df.agg(
            count_if(~col(label_col)), count_if(label_col), *quantile_exprs
        ).first()
        thresholds = {
            name: sorted(set(values or []))
            for name, values in zip(numeric, quantiles, strict=True)
        }
        totals = np.array([num_false, num_true], float)
        while len(stumps) < max_stumps and (
            best := _find_best_stump(df, thresholds, stumps, totals)
        ):
            split, leaf_weights = best
            error = float(leaf_weights.min(axis=1).sum() / leaf_weights.sum())
            if not _EPSILON < error < 0.5 - _EPSILON:
                break
            predictions, vote = leaf_weights.argmax(axis=1), math.log(
                (1 - error) / error
            )
            stumps.append(Stump(*split, *map(bool, predictions), error, vote))
            totals = (
                leaf_weights
                * np.exp(np.where(predictions[:, None] == [0, 1], -vote, vote) / 2)
            ).sum(axis=0)
    return stumps


def predict_log_odds(stumps: Sequence[Stump]) -> Column:
    """Estimate the log odds as the weighted votes for true minus those for false."""
    base, on_match = _aggregate_votes(stumps)
    margin = lit(base)
    for (attribute, category, threshold), delta in on_match.items():
        matches = (
            col(attribute) <= threshold
            if category is None
            else col(attribute).cast("string") == category
        )
        margin += when(matches, delta).otherwise(0.0)
    return margin
