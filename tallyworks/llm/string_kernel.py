"""The gap-weighted subsequence kernel of order three (Lodhi et al., 2002) and a support vector machine (SVM) using it.

A string's features are its three-symbol subsequences, weighted by `decay` per skipped symbol and L2-normalised.
Inserting a character therefore reduces some of a word's feature weights but removes no features.
Strings are encoded as matrix rows of symbols less than `ALPHABET_SIZE`, zero-padded to `MAX_STRING_LENGTH`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

ALPHABET_SIZE = 64
MAX_STRING_LENGTH = 16
SUBSEQUENCE_LENGTH = 3

_CELLS_PER_STEP = 1 << 17
_NEWTON_STEPS = 100


def _feature_norms(strings: np.ndarray, decay: float) -> np.ndarray:
    """Compute feature norms of equal-length strings by summing over the matches around each matching middle symbol."""
    count, length = strings.shape
    gaps = np.arange(length)[:, None] - np.arange(length) - 1
    gap_weights = np.where(gaps >= 0, decay ** np.maximum(gaps, 0), 0).astype(
        np.float32
    )
    matches = (strings[:, :, None] == strings[:, None, :]).astype(np.float32)

    def sum_matches(weights: np.ndarray) -> np.ndarray:
        partial_sums = (matches.reshape(-1, length) @ weights).reshape(matches.shape)
        return (partial_sums.mT.reshape(-1, length) @ weights).reshape(count, -1)

    return np.sqrt(
        np.einsum(
            "np,np->n",
            matches.reshape(count, -1) * sum_matches(gap_weights),
            sum_matches(gap_weights.T),
        )
    )


def _extract_features(
    strings: np.ndarray, decay: float, max_cells: int = _CELLS_PER_STEP
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, feature ids (subsequence x row), gap weights and norms per batch of equal-length strings."""
    lengths = np.count_nonzero(strings, axis=1)
    for length in range(SUBSEQUENCE_LENGTH, MAX_STRING_LENGTH + 1):
        first, middle, last = np.array(
            list(combinations(range(length), SUBSEQUENCE_LENGTH))
        ).T
        gap_weights = (decay ** (last - first - 2)).astype(np.float32)
        indices = np.flatnonzero(lengths == length)
        batch_size = max(max_cells // len(first), 1)
        for start in range(0, len(indices), batch_size):
            rows = indices[start : start + batch_size]
            batch = strings[rows, :length]
            symbols = np.ascontiguousarray(batch.T, np.int64)
            feature_ids = (
                (symbols * ALPHABET_SIZE**2)[first]
                + (symbols * ALPHABET_SIZE)[middle]
                + symbols[last]
            )
            yield rows, feature_ids, gap_weights, _feature_norms(batch, decay)


class NystromMap:
    """Nystrom feature map: projects onto the span of the landmark strings, where dot products give the kernel."""

    def __init__(self, landmarks: np.ndarray, decay: float):
        self.decay = decay
        batches = list(_extract_features(landmarks, decay))
        active_features = np.unique(
            np.concatenate([feature_ids.ravel() for _, feature_ids, _, _ in batches])
        )
        self._slot = np.zeros(ALPHABET_SIZE**SUBSEQUENCE_LENGTH, np.int64)
        self._slot[active_features] = np.arange(1, len(active_features) + 1)
        self._vectors = np.zeros((len(active_features) + 1, len(landmarks)), np.float32)
        for rows, feature_ids, gap_weights, norms in batches:
            np.add.at(
                self._vectors,
                (self._slot[feature_ids], rows),
                gap_weights[:, None] / norms,
            )
        eigenvalues, eigenvectors = np.linalg.eigh(
            (self._vectors.T @ self._vectors).astype(float)
        )
        self._whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )

    def kernel(self, strings: np.ndarray) -> np.ndarray:
        """Compute the kernel between each string and each landmark; strings too short for a subsequence get 0."""
        values = np.zeros((len(strings), self._vectors.shape[1]))
        for rows, feature_ids, gap_weights, norms in _extract_features(
            strings, self.decay, _CELLS_PER_STEP // 32
        ):
            values[rows] = (
                np.tensordot(gap_weights, self._vectors[self._slot[feature_ids]], 1)
                / norms[:, None]
            )
        return values

    def coordinates(self, strings: np.ndarray) -> np.ndarray:
        return self.kernel(strings) @ self._whitening

    def feature_weights(self, coefs: np.ndarray) -> np.ndarray:
        """Convert coefficients in the Nystrom basis to one weight per subsequence."""
        return (self._vectors @ (self._whitening @ coefs))[self._slot].astype(
            np.float32
        )


@dataclass(frozen=True)
class StringMachine:
    """A trained SVM. The sum over landmarks is precomputed in `weights`, so their count does not affect scoring cost."""

    weights: np.ndarray
    bias: float
    decay: float

    @classmethod
    def constant(cls, margin: float) -> "StringMachine":
        return cls(np.zeros(ALPHABET_SIZE**SUBSEQUENCE_LENGTH, np.float32), margin, 1.0)

    def margins(self, strings: np.ndarray) -> np.ndarray:
        margins = np.full(len(strings), self.bias)
        for rows, feature_ids, gap_weights, norms in _extract_features(
            strings, self.decay
        ):
            margins[rows] += gap_weights @ self.weights.take(feature_ids) / norms
        return margins


def fit_svm(
    feature_map: NystromMap, strings: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> StringMachine:
    """Fit an SVM by minimising the L2-regularised squared hinge loss, weighted by `costs`, with damped Newton steps."""
    signed_features = (
        np.column_stack([feature_map.coordinates(strings), np.ones(len(strings))])
        * labels[:, None]
    )

    def objective(candidate: np.ndarray) -> float:
        return (
            candidate @ candidate
            + costs @ np.maximum(1 - signed_features @ candidate, 0) ** 2
        )

    coefs = np.zeros(signed_features.shape[1])
    for _ in range(_NEWTON_STEPS):
        violates_margin = signed_features @ coefs < 1
        weighted = signed_features[violates_margin].T * costs[violates_margin]
        newton_coefs = np.linalg.solve(
            np.eye(len(coefs)) + weighted @ signed_features[violates_margin],
            weighted.sum(axis=1),
        )
        previous_loss = objective(coefs)
        coefs = min(
            (coefs + (newton_coefs - coefs) / 2**halvings for halvings in range(8)),
            key=objective,
        )
        if objective(coefs) > previous_loss * (1 - 1e-6):
            break
    return StringMachine(
        feature_map.feature_weights(coefs[:-1]), float(coefs[-1]), feature_map.decay
    )
