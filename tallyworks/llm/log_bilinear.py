"""A log-bilinear trigram model (Mnih and Hinton, 2007) trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the two preceding tokens are linearly projected to a predicted embedding. A token's score is the dot
product of its output embedding with that prediction, plus its bias and its unigram log-probability. Token ids start at
0, and the id after the last token is the start-of-text padding used in contexts.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

CONTEXT_TOKENS = 2

_NOISE_SAMPLES = 8
_TOKENS_SHARING_NOISE = 32
_MINIBATCH_SIZE = 2048
_LEARNING_RATE = 0.1
_CONTEXTS_PER_PRODUCT = 128


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Apply ``np.add.at`` to whole rows, using its much faster path for flat arrays."""
    flat_indices = (
        np.arange(table.size).reshape(table.shape).take(row_indices.ravel(), axis=0)
    )
    np.add.at(table.ravel(), flat_indices.ravel(), values.ravel())


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model. `unigram` is the noise distribution; `weights` is a flat vector of all trained parameters."""

    unigram: np.ndarray
    dimensions: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, unigram: np.ndarray, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialize a model that predicts the `unigram` distribution in every context."""
        n_params = (
            2 * len(unigram) + 1 + CONTEXT_TOKENS * dimensions
        ) * dimensions + len(unigram)
        model = cls(unigram, dimensions, np.zeros(n_params, np.float32))
        input_emb, projection, _, _ = model.tables(model.weights)
        input_emb[:] = np.random.default_rng(seed).normal(0, 0.1, input_emb.shape)
        projection[:] = (
            np.tile(np.eye(dimensions), (CONTEXT_TOKENS, 1)) / CONTEXT_TOKENS
        )
        return model

    def tables(self, vector: np.ndarray) -> list[np.ndarray]:
        """Split a parameter vector into views: input embeddings, position projections, output embeddings and biases."""
        vocab_size = len(self.unigram)
        dim = self.dimensions
        *matrices, biases = np.split(
            vector, np.cumsum([vocab_size + 1, CONTEXT_TOKENS * dim, vocab_size]) * dim
        )
        return [*(matrix.reshape(-1, dim) for matrix in matrices), biases]

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE log-likelihood of distinguishing each target from the noise samples.

        The examples are split into equal-sized groups, one per row of `noise`.
        """
        input_emb, projection, output_emb, biases = self.tables(self.weights)
        context_emb = input_emb.take(contexts.ravel(), axis=0).reshape(len(targets), -1)
        predicted = context_emb @ projection
        grouped = predicted.reshape(len(noise), -1, self.dimensions)
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb.take(noise, axis=0)
        offsets = biases - np.float32(np.log(noise.shape[1]))
        grad_target_logits = _sigmoid(
            -np.einsum("nd,nd->n", predicted, target_emb) - offsets[targets]
        )
        grad_noise_logits = -_sigmoid(
            noise_emb @ grouped.mT + offsets[noise][:, :, None]
        )
        grad_predicted = grad_target_logits[:, None] * target_emb + (
            grad_noise_logits.mT @ noise_emb
        ).reshape(predicted.shape)

        # An unpickled array has a copy of its dtype, which would force np.add.at onto its slow, generic path.
        gradient = np.zeros(len(self.weights), self.weights.dtype.type)
        grad_input_emb, grad_projection, grad_output_emb, grad_biases = self.tables(
            gradient
        )
        _scatter_add_rows(grad_input_emb, contexts, grad_predicted @ projection.T)
        grad_projection[:] = context_emb.T @ grad_predicted
        _scatter_add_rows(
            grad_output_emb, targets, grad_target_logits[:, None] * predicted
        )
        _scatter_add_rows(grad_output_emb, noise, grad_noise_logits @ grouped)
        np.add.at(grad_biases, targets, grad_target_logits)
        np.add.at(grad_biases, noise.ravel(), grad_noise_logits.sum(axis=2).ravel())
        return gradient

    def trained_on(
        self, examples: Iterable[tuple[np.ndarray, np.ndarray]], seed: int
    ) -> tuple["LogBilinear", int]:
        """Run one AdaGrad pass over (contexts, targets) blocks and return the trained copy and the example count."""
        model = replace(self, weights=self.weights.copy())
        grad_sq_sum = np.ones_like(self.weights)
        n_examples = 0
        rng = np.random.default_rng(seed)
        noise_cdf = np.cumsum(self.unigram)[:-1]
        for contexts, targets in examples:
            n_examples += len(targets)
            # Pad the last group by repeating examples.
            order = np.resize(
                rng.permutation(len(targets)),
                len(targets) + -len(targets) % _TOKENS_SHARING_NOISE,
            )
            for batch_indices in np.split(
                order, range(_MINIBATCH_SIZE, len(order), _MINIBATCH_SIZE)
            ):
                noise = noise_cdf.searchsorted(
                    rng.random(
                        (len(batch_indices) // _TOKENS_SHARING_NOISE, _NOISE_SAMPLES)
                    )
                )
                gradient = model.gradient(
                    contexts.take(batch_indices, axis=0), targets[batch_indices], noise
                )
                grad_sq_sum += gradient * gradient
                model.weights[:] += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        return model, n_examples


class NormalisedScorer:
    """Compute exact log-probabilities under a model, caching the softmax denominator for each context."""

    def __init__(self, model: LogBilinear):
        self._inputs, self._mixing, self._outputs, biases = model.tables(model.weights)
        self._offsets = (biases + np.log(model.unigram)).astype(np.float32)
        self._shape = (len(self._inputs),) * CONTEXT_TOKENS
        self._log_sums = np.full(np.prod(self._shape), np.nan, np.float32)

    def _predicted(self, contexts: np.ndarray) -> np.ndarray:
        return (
            self._inputs.take(contexts.ravel(), axis=0).reshape(-1, len(self._mixing))
            @ self._mixing
        )

    def _normalise(self, context_ids: np.ndarray) -> None:
        predicted = self._predicted(
            np.column_stack(np.unravel_index(context_ids, self._shape))
        )
        output_emb = np.ascontiguousarray(self._outputs.T)
        exp_offsets = np.exp(self._offsets)
        for start in range(0, len(context_ids), _CONTEXTS_PER_PRODUCT):
            chunk = slice(start, start + _CONTEXTS_PER_PRODUCT)
            scores = predicted[chunk] @ output_emb
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            self._log_sums[context_ids[chunk]] = max_scores + np.log(
                np.exp(scores, out=scores) @ exp_offsets
            )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        context_ids = np.ravel_multi_index(tuple(contexts.T), self._shape)
        self._normalise(np.unique(context_ids[np.isnan(self._log_sums[context_ids])]))
        scores = np.einsum(
            "nd,nd->n", self._predicted(contexts), self._outputs.take(targets, axis=0)
        )
        return scores + self._offsets[targets] - self._log_sums[context_ids]
