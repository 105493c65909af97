"""Cheap necessary conditions for a passage match, used to prune candidate text pairs in bulk before alignment."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tallyworks.llm.words import SHORT_HASH_DTYPE, flat_values, concat_ranges
from tallyworks.operators.packed import find_runs

# Sequence identity is scaled by this factor and rounded down so it can be compared as an integer.
_IDENTITY_STEPS = 100

# Dtypes for the low bits of a word hash. Truncation only adds collisions, so it cannot cause false negatives.
WORD_BYTE = np.dtype("u1")
HALF_WORD = np.dtype("<u2")


def truncate_hashes(texts: pa.Array, kind: np.dtype) -> pa.Array:
    """Truncate the word hashes in each row to the dtype `kind`."""
    hashes, bounds = flat_values(texts, SHORT_HASH_DTYPE)
    hashes = hashes.astype(kind)
    offsets = (bounds * kind.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)]
    )


def shared_bigram_upper_bound(
    targets: pa.Array, sources: pa.Array, source_dtype: np.dtype = SHORT_HASH_DTYPE
) -> np.ndarray:
    """Return an upper bound on the number of bigrams shared by each pair of target and source word hash rows."""
    key_dtype = np.min_scalar_type(len(targets) << 17)

    def pack_bigram_keys(texts: pa.Array, kind: np.dtype, side: int) -> np.ndarray:
        hashes, bounds = flat_values(texts, kind)
        hashes = hashes.astype(WORD_BYTE).astype(key_dtype)
        row_tags = (np.arange(len(texts), dtype=key_dtype) << 17 | side).repeat(
            np.diff(bounds)
        )
        return row_tags | hashes << 9 | np.roll(hashes, -1) << 1

    keys = np.sort(
        np.append(
            pack_bigram_keys(targets, SHORT_HASH_DTYPE, 0),
            pack_bigram_keys(sources, source_dtype, 1),
        )
    )
    matches = np.flatnonzero(keys[:-1] ^ keys[1:] == 1) + 1
    counts = (
        matches - np.searchsorted(keys, keys[matches - 1]),
        np.searchsorted(keys, keys[matches], "right") - matches,
    )
    return np.bincount(
        (keys[matches] >> 17).astype(np.int64), np.minimum(*counts), len(targets)
    )


class SourceIndex:
    """Inverted word index over source text segments, for screening one target against all of them at once."""

    def __init__(self, segments: Sequence[bytes], kind: np.dtype = SHORT_HASH_DTYPE):
        self._size, self._kind = len(segments), kind
        segment_ids = np.repeat(
            np.arange(self._size),
            [len(segment) // kind.itemsize for segment in segments],
        )
        hashes = np.frombuffer(b"".join(segments), kind).astype(np.int64)
        postings, self._counts = np.unique(
            hashes * self._size + segment_ids, return_counts=True
        )
        self._words, self._owners = np.divmod(postings, self._size)

    def possible(
        self,
        target: bytes,
        allowed_mask: np.ndarray,
        min_words: int,
        min_identity: float,
    ) -> np.ndarray:
        """Return the indices of the segments in `allowed_mask` that may share a passage with `target`.

        A segment qualifies if, for some span of at least `min_words` words in `target`, it contains the span's first
        and last words and at least a `min_identity` fraction of the span's words.
        """
        hashes, inverse, counts = np.unique(
            np.frombuffer(target, self._kind), return_inverse=True, return_counts=True
        )
        starts = np.searchsorted(self._words, hashes)
        lengths = np.searchsorted(self._words, hashes, "right") - starts
        posting_idx = concat_ranges(starts, lengths)
        shared_counts = np.zeros((len(hashes), self._size), np.int32)
        word_idx = np.repeat(np.arange(len(hashes)), lengths)
        shared_counts[word_idx, self._owners[posting_idx]] = np.minimum(
            self._counts[posting_idx], counts[word_idx]
        )
        candidates = np.flatnonzero(
            allowed_mask & (shared_counts.sum(axis=0) >= int(min_words * min_identity))
        )
        if not len(candidates) or len(inverse) < min_words:
            return candidates[:0]
        has_word = (shared_counts[:, candidates] > 0)[inverse]
        threshold = math.floor(min_identity * _IDENTITY_STEPS)
        scores = has_word * np.int32(_IDENTITY_STEPS) - threshold
        prefix_sums = scores.cumsum(axis=0, dtype=np.int32)
        running_min = np.minimum.accumulate(
            np.where(has_word, prefix_sums - scores, np.iinfo(np.int32).max), axis=0
        )
        ends = slice(min_words - 1, None)
        return candidates[
            (
                has_word[ends]
                & (prefix_sums[ends] >= running_min[: len(inverse) - min_words + 1])
            ).any(axis=0)
        ]
