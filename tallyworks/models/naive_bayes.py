"""Binary naive Bayes built on aggregations and joins. The vocabulary stays in a DataFrame regardless of its size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from tallyworks.functions.numeric import sum_or_zero
from tallyworks.models.encoding import category_counts, with_category_values
from tallyworks.operators.dictionary import WordDictionary
from tallyworks.operators.frames import create_local_df
from tallyworks.operators.joins import broadcast_if_small
from tallyworks.storage import materialize

# Fraction of the largest feature variance that is added to every class variance.
VARIANCE_SMOOTHING = 1e-9


def class_sum_aggregates(
    label_col: str, weight_col: str, condition: Column
) -> list[Column]:
    """Return ``in_true`` and ``in_false`` aggregates: per-class sums of `weight_col` over rows matching `condition`."""
    return [
        sum_or_zero(when(condition & col(label_col), col(weight_col))).alias("in_true"),
        sum_or_zero(when(condition & ~col(label_col), col(weight_col))).alias(
            "in_false"
        ),
    ]


def prior_log_odds(num_positive_docs: int, num_negative_docs: int) -> float | None:
    """Return the prior log odds of the positive class, or None if either class is missing."""
    return (
        math.log(num_positive_docs / num_negative_docs)
        if num_positive_docs and num_negative_docs
        else None
    )


def length_correction(
    positive_total: float, negative_total: float, smoothing: float
) -> float:
    """Return the log-odds correction per term occurrence for the classes' unequal total term counts."""
    return (
        math.log((negative_total + smoothing) / (positive_total + smoothing))
        if smoothing
        else 0.0
    )


@dataclass(frozen=True)
class TermBayes:
    """Multinomial naive Bayes. Tuples are ordered (positive class, negative class); `totals` include smoothing."""

    terms: DataFrame
    documents: tuple[int, int]
    totals: tuple[float, float]
    alpha: float

    @classmethod
    def fit(
        cls,
        vocabulary_df: DataFrame,
        document_counts: tuple[int, int],
        alpha: float = 1.0,
    ) -> "TermBayes":
        """Fit on a DataFrame of ``term``, ``in_true`` and ``in_false``, with additive smoothing `alpha`."""
        terms_df = materialize(vocabulary_df.select("term", "in_true", "in_false"))
        totals = terms_df.agg(
            F.sum(col("in_true") + alpha), F.sum(col("in_false") + alpha)
        ).first()
        return cls(
            terms_df, document_counts, tuple(total or 1.0 for total in totals), alpha
        )

    @property
    def prior(self) -> Column:
        """The prior log odds, or null if a class was missing from the training data."""
        return lit(prior_log_odds(*self.documents)).cast("double")

    @property
    def evidence(self) -> Column:
        """The log-likelihood ratio for one occurrence of each term in `terms`."""
        p_given_true, p_given_false = self._likelihoods()
        return log(p_given_true / p_given_false)

    def _likelihoods(self) -> list[Column]:
        class_totals = zip(("true", "false"), self.totals, strict=True)
        return [
            ((col(f"in_{label}") + self.alpha) / total).alias(f"p_given_{label}")
            for label, total in class_totals
        ]

    def probabilities(self) -> DataFrame:
        return self.terms.select("term", *self._likelihoods())

    def priors(self) -> DataFrame:
        rows = zip((True, False), self.documents, strict=True)
        class_counts_df = create_local_df(
            self.terms.sparkSession, rows, "label boolean, documents bigint"
        )
        return class_counts_df.withColumn(
            "prior", try_divide("documents", lit(sum(self.documents)))
        )

    def log_odds(
        self,
        document_terms_df: DataFrame,
        document_keys: Sequence[str],
        weight_col: str,
    ) -> DataFrame:
        """Score documents given as rows of ``term`` and `weight_col`. Out-of-vocabulary and null terms are ignored."""
        log_likelihood_ratio = sum_or_zero(col(weight_col) * self.evidence)
        joined_df = document_terms_df.join(
            broadcast_if_small(self.terms), "term", "left"
        )
        return joined_df.groupBy(*document_keys).agg(
            (self.prior + log_likelihood_ratio).alias("log_odds")
        )


def gaussian_log_odds(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit Gaussian naive Bayes and return the log odds of the positive class as a column expression.

    The result is null if a class is missing from the training data or all features are constant.
    """
    stats_df = train_df.rollup(label_col).agg(
        F.count("*").alias("n"),
        array(*map(avg, feature_cols)).alias("means"),
        array(*map(var_pop, feature_cols)).alias("variances"),
    )
    class_stats = {row[label_col]: row for row in stats_df.collect()}
    if len(class_stats) < 3 or not max(class_stats[None].variances):
        return lit(None).cast("double")
    smoothing = VARIANCE_SMOOTHING * max(class_stats[None].variances)

    def joint_log_likelihood(label: bool) -> Column:
        total = lit(math.log(class_stats[label].n))
        for name, mean, variance in zip(
            feature_cols,
            class_stats[label].means,
            class_stats[label].variances,
            strict=True,
        ):
            variance += smoothing
            total -= ((col(name) - mean) ** 2 / variance + math.log(variance)) / 2
        return total

    return joint_log_likelihood(True) - joint_log_likelihood(False)


def with_indicator_log_odds(
    df: DataFrame, train_df: DataFrame, categorical_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add ``evidence``, the Gaussian log-likelihood ratio summed over the one-hot encoded training categories.

    Each row starts from the all-zeros baseline and is corrected for its active categories, so the one-hot vectors are
    never materialised. Variances use add-one smoothed proportions, so a category unseen in a class cannot rule it out.
    """
    class_sizes = train_df.agg(count_if(label_col), count_if(~col(label_col))).first()
    counts_by_class = col("true_rows"), col("rows") - col("true_rows")

    def log_likelihood_ratio(value: int) -> Column:
        def log_density(count: Column, class_size: int) -> Column:
            variance = (
                (count + 1)
                / (class_size + 2)
                * (class_size - count + 1)
                / (class_size + 2)
            )
            return (
                -((value - count / max(class_size, 1)) ** 2 / variance + log(variance))
                / 2
            )

        positive_log_density, negative_log_density = map(
            log_density, counts_by_class, class_sizes
        )
        return positive_log_density - negative_log_density

    counts_df = materialize(category_counts(train_df, label_col, categorical_cols))
    baseline = counts_df.agg(
        coalesce(F.sum(log_likelihood_ratio(0)), lit(0.0))
    ).first()[0]
    corrections = WordDictionary(
        counts_df.select("category", log_likelihood_ratio(1) - log_likelihood_ratio(0))
    )
    encoded_df = with_category_values(df, categorical_cols, corrections, "evidence")
    return encoded_df.withColumn(
        "evidence", aggregate("evidence", lit(baseline), lambda acc, x: acc + x)
    )
