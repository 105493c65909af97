"""Find the exact repeats that seed chaining misses.

Chaining pairs a seed only with its first occurrence, so it misses a passage whose seeds first occur in scattered
fragments. However, every seed in a repeated word window is shared by all texts containing that window. Windows are
therefore extracted only from ranges of shared seeds, and any window not covered by an alignment is looked up among
them by fingerprint. This finds every remaining repeat without a self-join on seeds.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    lit,
    sort_array,
    struct,
)

from tallyworks.llm.texts import arrow_schema, to_record_batch, iter_struct_lists
from tallyworks.llm.words import SHORT_HASH_DTYPE, mix64
from tallyworks.operators.joins import prepare_lookup
from tallyworks.storage import materialize

PASSAGES_SCHEMA = """doc_id bigint, version int, source_id bigint, start int, end int, source_start int, source_end int,
    identity double"""

_TEXT_KEYS = ["doc_id", "version"]
_WINDOWS_SCHEMA = (
    "doc_id bigint, version int, start int, fingerprint bigint, in_doubt boolean"
)
_WINDOWS_PER_BATCH = 1 << 17


def _window_start_mask(size: int, spans: Iterable[tuple], width: int = 1) -> np.ndarray:
    """Return a mask of length `size` marking the starts of windows of `width` that fit within one of the spans."""
    mask = np.zeros(size, bool)
    for start, end, *_ in spans:
        mask[start : end - width + 1] = True
    return mask


def _candidate_windows(text: dict, coefficients: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the windows that may first occur in this text, flagging possible repeats that contain unaligned words."""
    words = np.frombuffer(text["words"], SHORT_HASH_DTYPE)
    width = len(coefficients)
    aligned = text["aligned"]
    n_windows = max(len(words) - width + 1, 0)
    is_exact_match = _window_start_mask(
        n_windows,
        ((start, end) for start, end, identity in aligned if identity == 1),
        width,
    )
    starts = np.flatnonzero(
        _window_start_mask(n_windows, text["shared"]) & ~is_exact_match
    )
    cum_unaligned = np.append(0, np.cumsum(~_window_start_mask(len(words), aligned)))
    needs_lookup = _window_start_mask(n_windows, text["seen_before"])[starts] & (
        cum_unaligned[starts + width] > cum_unaligned[starts]
    )
    fingerprints = (
        np.correlate(words.astype(np.uint64), coefficients)[starts].view(np.int64)
        if len(starts)
        else starts
    )
    return (
        *(np.full(len(starts), text[name]) for name in _TEXT_KEYS),
        starts,
        fingerprints,
        needs_lookup,
    )


def _extract_windows(texts: DataFrame, width: int) -> DataFrame:
    schema = arrow_schema(_WINDOWS_SCHEMA)

    def build_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        coefficients = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
        buffer = []
        n_buffered = 0
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in (*_TEXT_KEYS, "words")
            }
            columns |= {
                name: iter_struct_lists(batch[name], "start", "end")
                for name in ("shared", "seen_before")
            }
            columns["aligned"] = iter_struct_lists(
                batch["aligned"], "start", "end", "identity"
            )
            for row_number, text in enumerate(zip(*columns.values(), strict=True), 1):
                buffer.append(
                    _candidate_windows(
                        dict(zip(columns, text, strict=True)), coefficients
                    )
                )
                n_buffered += len(buffer[-1][0])
                if n_buffered >= _WINDOWS_PER_BATCH or row_number == len(batch):
                    yield pa.record_batch(
                        list(map(np.concatenate, zip(*buffer, strict=True))),
                        schema=schema,
                    )
                    buffer, n_buffered = [], 0

    return texts.mapInArrow(build_window_batches, _WINDOWS_SCHEMA)


def _merge_windows(repeats: list[dict], width: int) -> Iterator[tuple[int, ...]]:
    """Merge one text's sorted repeated windows into passages, dropping those covered by their neighbours."""
    passages: list[tuple[int, int, tuple[int, int, int]]] = []
    for repeat in repeats:
        start, end = repeat["start"], repeat["start"] + width
        diagonal = (
            repeat["source_id"],
            repeat["source_version"],
            repeat["source_start"] - start,
        )
        if passages and passages[-1][2] == diagonal and passages[-1][1] >= start:
            start = passages.pop()[0]
        elif len(passages) > 1 and passages[-2][1] >= start:
            passages.pop()
        passages.append((start, end, diagonal))
    return (
        (source_id, start, end, start + offset, end + offset)
        for start, end, (source_id, _, offset) in passages
    )


def find_remaining_repeats(texts: DataFrame, width: int) -> DataFrame:
    """Return passages that, with the aligned ones, cover every `width`-word window also found in a lower ``doc_id``.

    `texts` has one (doc_id, version, words, shared, seen_before, aligned) row per text. ``words`` holds the word
    fingerprints. ``shared`` and ``seen_before`` hold the start ranges of windows whose seeds all occur in other texts
    or in earlier texts, respectively. ``aligned`` holds the (start, end, identity) of any aligned passages.
    """
    schema = arrow_schema(PASSAGES_SCHEMA)

    def build_passage_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = [
                (text, passage)
                for text in batch.to_pylist()
                for passage in _merge_windows(text["repeats"], width)
            ]
            yield to_record_batch(
                [
                    (text["doc_id"], text["version"], *passage, 1.0)
                    for text, passage in passages
                ],
                schema,
            )

    def is_uncovered(span: Column) -> Column:
        start = span["start"]
        end = span["end"] + width - 1
        is_covered = exists(
            "aligned",
            lambda passage: (passage["start"] <= start) & (end <= passage["end"]),
        )
        return ~coalesce(is_covered, lit(False))

    candidates = materialize(
        _extract_windows(
            texts.filter(exists("seen_before", is_uncovered)), width
        ).filter("in_doubt")
    )
    lookup_keys = prepare_lookup(candidates.select("fingerprint").distinct())
    occurrences = _extract_windows(texts, width).join(
        lookup_keys, "fingerprint", "left_semi"
    )
    earliest = F.min(struct(*_TEXT_KEYS, "start")).alias("first")
    first_occurrences = occurrences.groupBy("fingerprint").agg(
        earliest, F.max("doc_id").alias("last_id")
    )
    sources = first_occurrences.filter(col("last_id") > col("first.doc_id")).select(
        "fingerprint", "first.*"
    )
    source_cols = ["source_id", "source_version", "source_start"]
    repeats = candidates.join(
        prepare_lookup(sources.toDF("fingerprint", *source_cols)), "fingerprint"
    ).filter("doc_id > source_id")
    by_text = repeats.groupBy(*_TEXT_KEYS).agg(
        sort_array(collect_list(struct("start", *source_cols))).alias("repeats")
    )
    return by_text.mapInArrow(build_passage_batches, PASSAGES_SCHEMA)
