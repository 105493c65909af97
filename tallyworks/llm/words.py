"""Tokenization, shingling and MinHash for a block of texts, using flat arrays of 64-bit hashes.

Ragged data is stored as a flat array plus `bounds`: text ``i`` spans entries ``bounds[i]`` up to ``bounds[i + 1]``.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.texts import row_blocks, text_blocks, valid_utf8_text

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Truncated word hash, used when whole texts are stored for word-by-word comparison.
SHORT_HASH_DTYPE = np.dtype("<u4")

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_COUNT_BLOCK_BYTES = 32 << 20


def _build_translation_table(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


# Tokenization modes, defined as byte translation tables that map every separator to a space.
VERBATIM = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower=True)
UNPUNCTUATED = _build_translation_table(
    string.whitespace + string.punctuation, lower=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer to produce a new hash."""
    return mix64(hashes + values.astype(np.uint64) * GOLDEN_RATIO)


def counts_to_bounds(counts: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text that each entry belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that begin at `starts` and have lengths `counts`."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def concat_utf8(texts: pa.Array, terminator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts as UTF-8 with `terminator` after each, returning the bytes and each text's bounds."""
    joined = terminator.join(
        [*texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b""]
    )
    return joined, counts_to_bounds(
        pc.binary_length(texts).to_numpy() + len(terminator)
    )


def flat_values(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat `dtype` view of a binary column without nulls, along with each row's bounds."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data[bounds[0] : bounds[-1]], dtype),
        (bounds - bounds[0]) // dtype.itemsize,
    )


@dataclass(frozen=True)
class Words:
    """A tokenized block of texts. `starts`, `ends` and `text_bounds` are byte offsets into `data`."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def split_words(texts: pa.Array, reading: bytes = LOWER_CASE) -> Words:
    """Tokenize non-null texts using the translation table `reading` and hash each word."""
    joined, text_bounds = concat_utf8(texts, b" ")
    padded = joined.translate(reading) + b" " * 8
    data = np.frombuffer(padded, np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(data != ord(" "), prepend=False)).reshape(-1, 2).T.copy()
    )
    uint64_windows = np.ndarray(len(joined), "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            uint64_windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
            remaining,
        )

    hashes = hash_chunks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    offsets = np.repeat(starts[long_words], extra_chunks) + 8 * concat_ranges(
        1, extra_chunks
    )
    np.add.at(
        hashes,
        np.repeat(long_words, extra_chunks),
        hash_chunks(offsets, np.repeat(ends[long_words], extra_chunks) - offsets),
    )
    return Words(
        data, text_bounds, starts, ends, hashes, np.searchsorted(starts, text_bounds)
    )


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `width` words, in order, along with their bounds.

    A text with fewer words, including an empty one, produces a single shingle covering the whole text.
    """
    padding = np.maximum(width - words.counts, 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    rolling_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    counts = words.counts + padding - width + 1
    return mix64(
        rolling_hashes[
            concat_ranges(counts_to_bounds(words.counts + padding)[:-1], counts)
        ]
    ), counts_to_bounds(counts)


def permuted_ranks(hashes: np.ndarray, num_perm: int) -> Iterator[np.ndarray]:
    """Yield the 32-bit ranks of the hashes under each of `num_perm` fixed pseudo-random permutations."""
    short_hashes = hashes.astype(np.uint32)
    for multiplier in (
        mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        yield short_hashes * multiplier


def min_hashes(hashes: np.ndarray, bounds: np.ndarray, num_perm: int) -> np.ndarray:
    """Compute a MinHash signature of `num_perm` values for each non-empty set of hashes, one per row."""
    return np.column_stack(
        [
            np.minimum.reduceat(ranks, bounds[:-1])
            for ranks in permuted_ranks(hashes, num_perm)
        ]
    )


def count_words(docs: DataFrame, reading: bytes, group: Column) -> DataFrame:
    """Count the occurrences of each word hash per integer `group`, returning (group, word, n) rows.

    Each task pre-aggregates its counts, so a frequent word is shuffled once per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches, _COUNT_BLOCK_BYTES):
            for group_id in rows["group"].unique():
                blocks = text_blocks(
                    [rows["text"].filter(pc.equal(rows["group"], group_id))]
                )
                hashes = np.concatenate(
                    [split_words(block, reading).hashes for block in blocks]
                )
                word_hashes, counts = np.unique(
                    hashes.view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "group": pa.repeat(group_id, len(word_hashes)),
                        "word": word_hashes,
                        "n": counts,
                    }
                )

    texts_df = docs.select(
        group.cast("int").alias("group"), valid_utf8_text().alias("text")
    )
    partial_counts = texts_df.mapInArrow(
        count_partition, "group int, word bigint, n bigint"
    )
    return partial_counts.groupBy("group", "word").agg(F.sum("n").alias("n"))
