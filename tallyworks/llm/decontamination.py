"""Find benchmark items inside training documents by size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. Items are therefore partitioned by
shingle count, as in LSH Ensemble (Zhu et al., 2016), and each partition is probed with the MinHash values of document
windows sized to its upper bound. If s of an item's q shingles occur anywhere in a document, each of its MinHash values
collides with some window of w shingles with probability at least s / (q + w - 1), regardless of document length.
This bound determines the number of hash functions for each partition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tallyworks.llm.texts import (
    row_blocks,
    text_blocks,
    text_key,
    valid_utf8_text,
    join_results,
)
from tallyworks.llm.words import (
    UNPUNCTUATED,
    counts_to_bounds,
    min_hashes,
    permuted_ranks,
    concat_ranges,
    shingles,
    split_words,
)
from tallyworks.operators.frames import union_all
from tallyworks.storage import materialize

_FILTER_SLOTS_PER_KEY = 32


@dataclass(frozen=True)
class ContainmentSearchConfig:
    """Search settings. An item has leaked into a document with at least a `containment` fraction of its shingles.

    Shingles are `shingle_words` words long, and `recall` is the minimum probability of detecting a leak. The benchmark
    is indexed in blocks of about `block_bytes` of text, which bounds the size of the index sent to each task; each
    block costs one scan of the documents.
    """

    shingle_words: int = 5
    containment: float = 0.8
    recall: float = 0.9999
    block_bytes: int = 8 << 20

    def hashes_needed(self, item_size: int, window: int) -> int:
        collision_prob = self.containment * item_size / (item_size + window - 1)
        return (
            1
            if collision_prob >= 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
        )


class _SizePartition:
    """MinHash index of the items whose sizes round up to `window`, with values sorted per hash function."""

    def __init__(
        self,
        window: int,
        items: np.ndarray,
        sets: list[np.ndarray],
        config: ContainmentSearchConfig,
    ):
        sizes = list(map(len, sets))
        self.window = window
        self.hashes = config.hashes_needed(min(sizes), window)
        signatures = min_hashes(
            np.concatenate(sets), counts_to_bounds(sizes), self.hashes
        ).T
        order = np.argsort(signatures, axis=1)
        self._values = np.take_along_axis(signatures, order, axis=1)
        self._items = items[order]
        self._mask = (1 << (len(items) * _FILTER_SLOTS_PER_KEY).bit_length()) - 1
        self._maybe_present = np.zeros((self.hashes, self._mask + 1), bool)
        np.put_along_axis(self._maybe_present, signatures & self._mask, True, axis=1)

    def windows(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting shingle offset and document index of each window."""
        counts = -(-np.diff(bounds) // self.window)
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        return bounds[doc_indices] + self.window * concat_ranges(0, counts), doc_indices

    def collisions(
        self,
        hash_idx: int,
        ranks: np.ndarray,
        window_starts: np.ndarray,
        doc_indices: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) for each window whose MinHash value collides for this hash function."""
        minima = np.minimum.reduceat(ranks, window_starts)
        filter_hits = np.flatnonzero(
            self._maybe_present[hash_idx].take(minima & self._mask)
        )
        lows, highs = (
            np.searchsorted(self._values[hash_idx], minima[filter_hits], side)
            for side in ("left", "right")
        )
        for doc_idx, low, high in np.column_stack(
            [doc_indices[filter_hits], lows, highs]
        )[lows < highs].tolist():
            yield doc_idx, self._items[hash_idx, low:high]


class _ItemIndex:
    def __init__(self, items: pa.Table, config: ContainmentSearchConfig):
        self._search = config
        self._item_ids = items["item_id"].combine_chunks()
        self._sets = []
        for texts in text_blocks(items["text"].chunks):
            words = split_words(texts, UNPUNCTUATED)
            hashes, bounds = shingles(words, config.shingle_words)
            for (start, end), n_words in zip(
                pairwise(bounds), words.counts, strict=True
            ):
                self._sets.append(np.unique(hashes[start : end if n_words else start]))
        window_sizes = np.array(
            [
                len(item_set) and 1 << (len(item_set) - 1).bit_length()
                for item_set in self._sets
            ]
        )
        self._partitions = []
        for window in np.unique(window_sizes[window_sizes > 0]).tolist():
            members = np.flatnonzero(window_sizes == window).astype(np.int32)
            self._partitions.append(
                _SizePartition(
                    window, members, [self._sets[item] for item in members], config
                )
            )

    def _candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[int, list[np.ndarray]]:
        windows = [partition.windows(bounds) for partition in self._partitions]
        candidates = {}
        n_hashes = max((partition.hashes for partition in self._partitions), default=0)
        for hash_idx, ranks in enumerate(permuted_ranks(hashes, n_hashes)):
            for partition, partition_windows in zip(
                self._partitions, windows, strict=True
            ):
                if hash_idx < partition.hashes:
                    for doc_idx, items in partition.collisions(
                        hash_idx, ranks, *partition_windows
                    ):
                        candidates.setdefault(doc_idx, []).append(items)
        return candidates

    def _verified(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        hashes, bounds = shingles(
            split_words(texts, UNPUNCTUATED), self._search.shingle_words
        )
        for doc_idx, candidates in self._candidates(hashes, bounds).items():
            doc_hashes = np.sort(hashes[bounds[doc_idx] : bounds[doc_idx + 1]])
            for item in np.unique(np.concatenate(candidates)).tolist():
                item_hashes = self._sets[item]
                containment = np.mean(
                    doc_hashes.take(
                        np.searchsorted(doc_hashes, item_hashes), mode="clip"
                    )
                    == item_hashes
                )
                if containment >= self._search.containment:
                    yield doc_idx, item, containment

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_blocks(batches):
            if matches := list(self._verified(rows["text"])):
                doc_indices, items, scores = map(list, zip(*matches, strict=True))
                keys = rows["key"].take(doc_indices)
                item_ids = self._item_ids.take(items)
                yield pa.record_batch(
                    {"key": keys, "item_id": item_ids, "containment": scores}
                )


def _find_leaks_by_text(
    docs: DataFrame, benchmark: DataFrame, config: ContainmentSearchConfig
) -> DataFrame:
    items = materialize(
        benchmark.select(
            col("item_id").cast("bigint"), valid_utf8_text().alias("text")
        ).distinct()
    )
    n_blocks = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // config.block_bytes + 1
    texts = docs.select(text_key().alias("key"), valid_utf8_text().alias("text"))

    def find_block_leaks(block: int) -> DataFrame:
        index = _ItemIndex(
            items.filter(
                pmod(xxhash64("item_id", "text"), n_blocks) == block
            ).toArrow(),
            config,
        )
        return materialize(
            texts.mapInArrow(
                index.leaks, "key binary, item_id bigint, containment double"
            )
        )

    leaks = union_all(map(find_block_leaks, range(n_blocks))).groupBy("key")
    return leaks.agg(
        array_sort(collect_set("item_id")).alias("items"),
        F.max("containment").alias("containment"),
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Add ``contaminated``, ``leaked_items`` (sorted ids) and ``containment`` (the maximum over leaked items, or 0).

    `benchmark` has the columns ``item_id`` and ``text``. Word matching ignores ASCII case and punctuation, and
    every candidate is verified by its exact containment in the whole document.

    Every row gets a result, including duplicates. Null or empty texts are clean, and items with no words never match.
    An item shorter than a shingle is too weak a signal, so it only matches a document with exactly the same words.
    Duplicate items are listed once; an item with a null id flags the document but is not listed. Other columns of
    `docs` pass through regardless of type, except that those with the same names as the new columns are overwritten.
    """
    joined, result_col = join_results(
        docs, _find_leaks_by_text(docs, benchmark, config), text_key()
    )
    new_columns = {
        "contaminated": col(result_col).isNotNull(),
        "leaked_items": coalesce(col(result_col)["items"], array()),
        "containment": coalesce(col(result_col)["containment"], lit(0.0)),
    }
    return joined.withColumns(new_columns).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentSearchConfig = ContainmentSearchConfig(),
) -> DataFrame:
    """Drop the rows that `with_contamination` would flag, leaving the columns unchanged."""
    joined, result_col = join_results(
        docs, _find_leaks_by_text(docs, benchmark, config), text_key()
    )
    return joined.filter(col(result_col).isNull()).drop(result_col)
