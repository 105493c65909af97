"""Hyperparameter tuning for the classifier: smoothing, minimum document frequency and n-gram length.

Naive Bayes depends only on counts, and one model's counts are sums or differences of another's. Each
search therefore counts once and scores once for all its candidates together.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from tallyworks.functions.hashing import is_holdout_25, is_holdout_30
from tallyworks.functions.numeric import constant, log_sigmoid, sum_or_zero
from tallyworks.functions.text import terms
from tallyworks.models.naive_bayes import (
    TermBayes,
    class_sum_aggregates,
    length_correction,
    prior_log_odds,
)
from tallyworks.models.phrases import compute_phrase_evidence
from tallyworks.operators.frames import create_local_df
from tallyworks.operators.joins import prepare_lookup
from tallyworks.operators.metrics import binary_metrics
from tallyworks.operators.ordering import ntile_boundaries
from tallyworks.plans import command
from tallyworks.plans.reviews.classifier import MIN_DF, TIE_MARGIN, classify
from tallyworks.plans.reviews.corpus import (
    class_sizes,
    load_reviews,
    materialize_term_counts,
)
from tallyworks.storage import JobOutputs, materialize

ALPHAS = (0.1, 1.0, 5.0, 10.0, 50.0)
FOLDS = 5


@dataclass(frozen=True)
class FoldCounts:
    """Counts for k-fold cross-validation, with the training reviews split evenly into contiguous id ranges.

    `cells` holds per-review term counts with their ``fold``. `terms` is a materialized table of out-of-fold
    occurrences (term, df, fold, in_true, in_false). `classes` holds the (fresh, rotten) counts outside each fold.
    """

    cells: DataFrame
    terms: DataFrame
    classes: Sequence[tuple[int, int]]

    @classmethod
    def count(
        cls,
        reviews: DataFrame,
        term_counts: DataFrame,
        min_df: int,
        num_folds: int = FOLDS,
    ) -> "FoldCounts":
        """Count the terms that occur in at least `min_df` of all reviews, test reviews included."""
        is_train = ~is_holdout_30("review_id")
        boundaries = ntile_boundaries(reviews.filter(is_train), "review_id", num_folds)
        fold = when(
            is_train,
            sum(
                ((col("review_id") >= start).cast("int") for start in boundaries),
                lit(0),
            ),
        )
        sizes = (
            reviews.groupBy(fold.alias("fold"), "is_fresh").count().dropna().collect()
        )
        class_counts = [
            tuple(
                sum(
                    n for i, is_fresh, n in sizes if i != held_out and is_fresh == label
                )
                for label in (True, False)
            )
            for held_out in range(num_folds)
        ]
        term_counts = term_counts.withColumn("fold", fold)
        per_fold = (
            term_counts.dropna(subset=["term"])
            .groupBy("term", "fold", "is_fresh")
            .agg(F.count("*").alias("df"), F.sum("occurrences").alias("occurrences"))
        )
        out_of_fold = [
            struct(*class_sum_aggregates("is_fresh", "occurrences", col("fold") != i))
            for i in range(num_folds)
        ]
        per_term = per_fold.groupBy("term").agg(
            F.sum("df").alias("df"), array(*out_of_fold).alias("without")
        )
        vocab = per_term.filter(col("df") >= min_df).select(
            "term", "df", posexplode("without").alias("fold", "sums")
        )
        return cls(
            term_counts.filter(is_train),
            materialize(vocab.select("term", "df", "fold", "sums.*")),
            class_counts,
        )

    def likelihoods(
        self, min_dfs: Sequence[int], alphas: Sequence[float]
    ) -> dict[tuple[int, float], float]:
        """Return the mean held-out log-likelihood across folds, keyed by (min_df, alpha) in ascending order.

        The result is empty if any fold's training data is missing a class.
        """
        priors = [prior_log_odds(*sizes) for sizes in self.classes]
        if None in priors:
            return {}
        candidates = sorted(set(product(min_dfs, alphas)))
        col_names = [f"candidate_{index}" for index in range(len(candidates))]
        evidence = self._evidence(candidates).toDF("term", "fold", *col_names)
        prior = constant(priors, "array<double>")[col("fold")]
        log_odds = (
            self.cells.join(prepare_lookup(evidence), ["term", "fold"], "left")
            .groupBy("review_id", "is_fresh", "fold")
            .agg(
                *(
                    (prior + sum_or_zero(col("occurrences") * col(name))).alias(name)
                    for name in col_names
                )
            )
        )
        sign = when(col("is_fresh"), 1).otherwise(-1)
        sums = log_odds.agg(
            *(F.sum(log_sigmoid(sign * col(name))) for name in col_names)
        )
        return {
            candidate: total / len(priors)
            for candidate, total in zip(candidates, sums.first(), strict=True)
        }

    def refit(self, alpha: float) -> TermBayes:
        """Fit on all k folds without rereading the corpus; the out-of-fold counts include each review k - 1 times."""
        repeats = len(self.classes) - 1
        aggregates = (
            (F.sum(name) / repeats).alias(name) for name in ("in_true", "in_false")
        )
        class_counts = tuple(
            sum(sizes) // repeats for sizes in zip(*self.classes, strict=True)
        )
        return TermBayes.fit(
            self.terms.groupBy("term").agg(*aggregates), class_counts, alpha
        )

    def _evidence(self, candidates: Sequence[tuple[int, float]]) -> DataFrame:
        """Return the log-likelihood ratio per term and fold for each candidate, fitted on the other folds."""
        totals_df = (
            self.terms.withColumn(
                "min_df", explode(lit(sorted({min_df for min_df, _ in candidates})))
            )
            .filter("df >= min_df")
            .groupBy("min_df", "fold")
            .agg(F.sum("in_true"), F.sum("in_false"), F.count("*"))
        )
        totals = {
            (min_df, fold): counts for min_df, fold, *counts in totals_df.collect()
        }

        def log_likelihood_ratio(min_df: int, alpha: float) -> Column:
            by_fold = [
                totals.get((min_df, fold), (0, 0, 0))
                for fold in range(len(self.classes))
            ]
            corrections = [
                length_correction(in_true, in_false, alpha * size)
                for in_true, in_false, size in by_fold
            ]
            ratio = (col("in_true") + alpha) / (col("in_false") + alpha)
            return when(
                col("df") >= min_df,
                log(ratio) + constant(corrections, "array<double>")[col("fold")],
            )

        return self.terms.select(
            "term",
            "fold",
            *(log_likelihood_ratio(*candidate) for candidate in candidates),
        )


@command
def review_alpha_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    alphas: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Tune smoothing by five-fold cross-validated log-likelihood; refit the best model and write its test metrics."""
    term_counts = materialize_term_counts(load_reviews(spark, data_dir, spread=True))
    fold_counts = FoldCounts.count(load_reviews(spark, data_dir), term_counts, MIN_DF)
    scores = {
        alpha: score
        for (_, alpha), score in fold_counts.likelihoods([MIN_DF], alphas).items()
    }
    best_alpha = max(scores, key=scores.get, default=None)
    if scores:
        predictions = classify(
            fold_counts.refit(best_alpha),
            term_counts.filter(is_holdout_30("review_id")),
        )
        metrics = binary_metrics(predictions, "is_fresh", "prediction").withColumn(
            "alpha", lit(best_alpha)
        )
        JobOutputs(spark, output, "review_alpha_search").save("test_metrics", metrics)
    rows = [(alpha, score, alpha == best_alpha) for alpha, score in scores.items()]
    return create_local_df(spark, rows, "alpha double, score double, best boolean")


@command
def review_vocabulary_search(
    spark: SparkSession,
    data_dir: str,
    min_dfs: Sequence[int] = (1, 3, 10, 30),
    alphas: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Grid-search minimum document frequency and smoothing by five-fold cross-validated log-likelihood."""
    term_counts = materialize_term_counts(load_reviews(spark, data_dir, spread=True))
    scores = FoldCounts.count(
        load_reviews(spark, data_dir), term_counts, min(min_dfs)
    ).likelihoods(min_dfs, alphas)
    best_candidate = max(scores, key=scores.get, default=None)
    rows = [
        (*candidate, score, candidate == best_candidate)
        for candidate, score in scores.items()
    ]
    return create_local_df(
        spark, rows, "min_df int, alpha double, score double, best boolean"
    )


@command
def review_ngram_sweep(
    spark: SparkSession, data_dir: str, longest: int = 6
) -> DataFrame:
    """Compute accuracy for each maximum n-gram length from 1 to `longest`, holding out 25% of the reviews."""
    lengths = range(1, longest + 1)
    is_test = is_holdout_25("review_id")
    reviews = load_reviews(spark, data_dir, spread=True)
    tokenised = materialize(
        reviews.select("review_id", "is_fresh", terms("quote").alias("terms"))
    )
    prior = prior_log_odds(*class_sizes(tokenised.filter(~is_test)))
    totals, evidence = compute_phrase_evidence(
        tokenised, "review_id", "is_fresh", ~is_test, longest
    )
    vocab_sizes, is_correct_cols = [], []
    for max_n in lengths:
        vocab_size, in_true, in_false = (
            sum(row[field] for row in totals if row.n <= max_n) for field in (1, 2, 3)
        )
        corrected = col("evidence") + col("phrases") * length_correction(
            in_true, in_false, vocab_size
        )
        log_odds = lit(prior).cast("double") + sum_or_zero(
            when(col("n") <= max_n, corrected)
        )
        vocab_sizes.append(vocab_size)
        is_correct_cols.append((log_odds > TIE_MARGIN) == col("is_fresh"))
    all_reviews = evidence.unionByName(
        tokenised.filter(F.size("terms") == 0).drop("terms"), allowMissingColumns=True
    )
    evaluated = all_reviews.groupBy("review_id", "is_fresh").agg(
        array(*is_correct_cols).alias("right")
    )
    rows = (
        evaluated.groupBy(is_test)
        .agg(*(avg(col("right")[n - 1].cast("int")) for n in lengths))
        .collect()
    )
    accuracies = {is_holdout: values for is_holdout, *values in rows}
    columns = (
        lengths,
        vocab_sizes,
        *(accuracies.get(is_holdout, [None] * longest) for is_holdout in (False, True)),
    )
    schema = "max_n int, vocabulary bigint, train_accuracy double, test_accuracy double"
    return create_local_df(spark, zip(*columns, strict=True), schema)
