"""Latent Dirichlet allocation using variational Bayes, with inference vectorised across documents.

The model and random draws match Spark ML's online optimiser on full batches, so the same seed gives the same topics.
Spark ML infers one document at a time, and on short documents that overhead far exceeds the computation itself.
"""

import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id, unwrap_udt

from tallyworks.operators.batches import BatchAggregator, from_matrix, to_vector
from tallyworks.operators.frames import cached
from tallyworks.operators.packed import find_runs

# With equal priors, most of the probability mass falls on unused term indices and the model collapses to one topic.
_DOC_TOPIC_PRIOR = 1.0
_TOPIC_TERM_PRIOR = 0.01

# A topic mixture has converged once its mean absolute change in an iteration is at most this value.
_TOLERANCE = 1e-3

# Fitted Spark ML models use this seed for inference, regardless of the training seed.
_INFERENCE_SEED = 1421925485

# Small enough that a block's term weights for all topics fit in the CPU cache.
_TERMS_PER_BLOCK = 1 << 13

# Series coefficients of digamma(x + 1/2) - log(x) in powers of 1 / x^2, highest order first.
_DIGAMMA_SERIES_COEFFICIENTS = (
    8191 / 98304,
    -1414477 / 67092480,
    511 / 67584,
    -127 / 30720,
    31 / 8064,
    -7 / 960,
    1 / 24,
)


def _exp_digamma(values: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) using the recurrence relation and the asymptotic series at x + 6.

    Intermediate arrays are updated in place because this is the hot path of inference.
    """
    shifted = values + 5.5
    inverse_square = 1 / (shifted * shifted)
    series = inverse_square * _DIGAMMA_SERIES_COEFFICIENTS[0]
    for coefficient in _DIGAMMA_SERIES_COEFFICIENTS[1:]:
        series += coefficient
        series *= inverse_square
    product = values * (values + 5)
    series -= (
        (shifted - 3)
        * ((6 * product + 40) * product + 48)
        / (((product + 10) * product + 24) * product)
    )
    return np.multiply(np.exp(series, out=series), shifted, out=series)


def _exp_dirichlet_expectation(concentrations: np.ndarray) -> np.ndarray:
    """Return exp(E[log p]), the geometric mean of each term's probability, indexed by (topic, term)."""
    return np.ascontiguousarray(
        (_exp_digamma(concentrations) / _exp_digamma(concentrations.sum(axis=0))).T
    )


def _init_concentrations(
    spark: SparkSession, seeds: Iterable[int], topics: int
) -> list[np.ndarray]:
    """Draw near-uniform initial concentrations for inference, one array per 64-bit seed."""
    sc, concentrations = spark.sparkContext, []
    rng = sc._jvm.org.apache.commons.math3.random.MersenneTwister()
    distributions = sc._jvm.breeze.stats.distributions
    seed_parts = sc._gateway.new_array(sc._jvm.int, 2)
    gamma = distributions.Gamma(100.0, 0.01, distributions.RandBasis(rng))
    for seed in seeds:
        seed_parts[0], seed_parts[1] = struct.unpack(">ii", struct.pack(">q", seed))
        rng.setSeed(seed_parts)
        concentrations.append(np.array([gamma.draw() for _ in range(topics)]))
    return concentrations


def _iter_blocks(
    vectors: pa.StructArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, term indices, counts) for blocks of sparse vectors with the same number of terms.

    Term indices and counts are indexed by (term, document).
    """
    lengths = to_vector(vectors.field("indices").value_lengths())
    term_indices, counts = (
        to_vector(vectors.field(name).flatten()) for name in ("indices", "values")
    )
    offsets = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    for start, size in zip(*find_runs(lengths[order]), strict=True):
        if length := lengths[order[start]]:
            for rows in np.array_split(
                order[start : start + size],
                min(size * length // _TERMS_PER_BLOCK + 1, size),
            ):
                positions = offsets[rows] + np.arange(length)[:, None]
                yield rows, term_indices[positions], counts[positions]


def _count_probability_ratios(
    weights: np.ndarray, counts: np.ndarray, doc_topic: np.ndarray
) -> np.ndarray:
    """Divide each term's count by its probability in the document."""
    return counts / (np.einsum("ktd,kd->td", weights, doc_topic) + 1e-100)


def _infer_concentrations(
    weights: np.ndarray, counts: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Infer concentrations indexed by (topic, document) from `weights` indexed by (topic, term, document)."""
    rows = np.arange(counts.shape[1])
    result, active = initial[:, None].repeat(len(rows), axis=1), np.ones(
        len(rows), bool
    )
    current = result.copy()
    while len(rows):
        previous = current
        doc_topic = _exp_digamma(current)
        current = _DOC_TOPIC_PRIOR + doc_topic * np.einsum(
            "ktd,td->kd", weights, _count_probability_ratios(weights, counts, doc_topic)
        )
        converged = np.flatnonzero(
            active
            & (np.abs(current - previous).sum(axis=0) <= _TOLERANCE * len(initial))
        )
        result[:, rows[converged]], active[converged] = current[:, converged], False
        if np.count_nonzero(active) < 0.75 * len(rows):
            remaining = (
                array.compress(active, axis=-1)
                for array in (rows, current, weights, counts, active)
            )
            rows, current, weights, counts, active = remaining
    return result


def _expected_counts(
    batch: pa.RecordBatch, weights: Broadcast, guesses: list[np.ndarray]
) -> np.ndarray:
    """Compute a batch's expected topic-term counts. A document sampled multiple times is inferred only once."""
    totals = np.zeros(weights.value.shape)
    initial = guesses[TaskContext.get().partitionId()]
    run_starts, run_lengths = find_runs(to_vector(batch["row"]))
    for rows, term_indices, counts in _iter_blocks(batch["counts"].take(run_starts)):
        block_weights = weights.value.take(term_indices, axis=1)
        doc_topic = _exp_digamma(_infer_concentrations(block_weights, counts, initial))
        ratios = _count_probability_ratios(
            block_weights, counts * run_lengths[rows], doc_topic
        )
        for total, doc_weights in zip(totals, doc_topic, strict=True):
            # View as the built-in float dtype, since an unpickled dtype triggers the slow path of np.add.at.
            np.add.at(
                total, term_indices.ravel(), (ratios * doc_weights).ravel().view(float)
            )
    return totals * weights.value


@dataclass(frozen=True)
class Topics:
    """An LDA model for documents given as sparse count vectors in a ``features`` column.

    `concentrations` has one row per term index and one column per topic.
    """

    concentrations: np.ndarray
    guess: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, topics: int, passes: int, seed: int) -> "Topics":
        """Fit the model, training each pass on a new full-size sample of `docs` drawn with replacement."""
        spark = docs.sparkSession
        rng = spark.sparkContext._jvm.java.util.Random(seed)
        # Skip the first seed, which Spark ML uses to initialise the topics.
        rng.nextLong()
        indexed = docs.select(
            unwrap_udt("features").alias("counts"),
            monotonically_increasing_id().alias("row"),
        )
        with cached(indexed) as vectors:
            initial_model = LDA(k=topics, maxIter=0, seed=seed).fit(docs.limit(1))
            concentrations, num_partitions = (
                initial_model.topicsMatrix().toArray(),
                vectors.rdd.getNumPartitions(),
            )
            for iteration in range(1, passes + 1):
                sample, init_seed = (
                    vectors.sample(True, 1.0, rng.nextLong()),
                    rng.nextLong(),
                )
                guesses = _init_concentrations(
                    spark, range(init_seed, init_seed + num_partitions), topics
                )
                weights = spark.sparkContext.broadcast(
                    _exp_dirichlet_expectation(concentrations)
                )
                counts = BatchAggregator(sample).total(
                    partial(_expected_counts, weights=weights, guesses=guesses)
                )
                weights.destroy()
                if counts is not None and counts.any():
                    step_size = (1024 + iteration) ** -1e-9
                    concentrations = (1 - step_size) * concentrations + step_size * (
                        counts.T + _TOPIC_TERM_PRIOR
                    )
        return cls(
            concentrations, *_init_concentrations(spark, [_INFERENCE_SEED], topics)
        )

    def with_mixture(self, docs: DataFrame) -> DataFrame:
        """Add a ``mixture`` vector with each document's topic distribution, or all zeros if it has no terms."""
        weights = _exp_dirichlet_expectation(self.concentrations)
        initial = self.guess

        @arrow_udf("array<double>")
        def infer_mixtures(vectors: pa.Array) -> pa.Array:
            proportions = np.zeros((len(vectors), len(initial)))
            for rows, term_indices, counts in _iter_blocks(vectors):
                inferred = _infer_concentrations(
                    weights.take(term_indices, axis=1), counts, initial
                )
                proportions[rows] = (inferred / inferred.sum(axis=0)).T
            return from_matrix(proportions)

        return docs.withColumn(
            "mixture", array_to_vector(infer_mixtures(unwrap_udt("features")))
        )

    def leading_slots(self, top_n: int) -> list[dict[int, float]]:
        """Return each topic's `top_n` term indices and their probabilities, most probable first."""
        topic_term = (self.concentrations / self.concentrations.sum(axis=0)).T
        return [
            {int(i): float(probs[i]) for i in np.argsort(-probs, kind="stable")[:top_n]}
            for probs in topic_term
        ]
