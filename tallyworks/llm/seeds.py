"""Find the word n-grams (seeds) shared between texts, along with the location of each one's first occurrence.

There are as many seeds as words, so each is shuffled only once, in a compressed bundle. Shared seeds are then
shuffled back to their texts in the same format.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from tallyworks.llm.texts import block_slices, list_array, struct_array
from tallyworks.llm.words import (
    GOLDEN_RATIO,
    SHORT_HASH_DTYPE,
    counts_to_bounds,
    combine_hashes,
    flat_values,
    mix64,
    bounds_to_row_indices,
    concat_ranges,
)
from tallyworks.operators.frames import union_all
from tallyworks.operators.packed import (
    BUNDLE_SCHEMA,
    pack_bundles,
    chunks,
    from_byte_planes,
    hash_to_group,
    required_group_count,
    map_groups,
    find_runs,
    to_byte_planes,
)
from tallyworks.storage import materialize, new_scratch_path, scratch_scope, write_table

# A location (``place``) packs the word position into this many low bits and the text version into the high bits.
POSITION_BITS = 32

# Entry fields: a shared seed's position in a text, the id and location of its first occurrence, and its text count.
_ENTRY_FIELDS = 4

# Seeds are shuffled in this many sequential parts, so only one part is on disk at a time.
_NUM_PARTS = 2
_CHUNKS_PER_TASK = 4

# The high bits of a seed's hash determine its group, so only the low bits need to be shuffled.
_WITHIN_GROUP_MASK = (1 << 48) - 1

# Size limit and layout of the seed bitmap. Each bit covers a few words of the text where a seed first occurs.
_MAX_SKETCH_BITS = 1 << 26
_WORDS_PER_BIT = 8
_DOC_ID_BIT_STRIDE = 1_000_003

_SEED, _DOC_ID, _PLACE, _TEXTS = range(4)
_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_SHARED_SEEDS_SCHEMA = f"""doc_id bigint, version int, old binary, old_count bigint, new binary, shared {_SPANS_TYPE},
    seen_before {_SPANS_TYPE}, densest bigint"""
_POSTINGS_SCHEMA = (
    "first_id bigint, first_place bigint, source_id bigint, source_place bigint"
)


def _find_repeated_seeds(
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of candidate duplicates, as one ascending run per seed, and each run's start and length.

    Sorting is several times faster than argsort, so each seed's high bits are dropped to make room for its index.
    """
    index_bits = len(seeds).bit_length()
    packed = seeds << index_bits
    packed |= np.arange(len(seeds))
    packed.sort()
    matches_previous = np.zeros(len(seeds) + 1, bool)
    matches_previous[1:-1] = (packed[1:] ^ packed[:-1]).view(
        np.uint64
    ) < 1 << index_bits
    packed = packed.compress(matches_previous[1:] | matches_previous[:-1])
    order = packed & (1 << index_bits) - 1
    low_bits = packed >> index_bits
    full_hashes = seeds[order]
    collisions = np.unique(
        low_bits[1:][
            (low_bits[1:] == low_bits[:-1]) & (full_hashes[1:] != full_hashes[:-1])
        ]
    )
    starts = np.searchsorted(low_bits, collisions)
    ties = concat_ranges(
        starts, np.searchsorted(low_bits, collisions, "right") - starts
    )
    sorted_ties = ties[np.lexsort((full_hashes[ties], low_bits[ties]))]
    order[ties], full_hashes[ties] = order[sorted_ties], full_hashes[sorted_ties]
    return order, *find_runs(full_hashes)


def _extract_occurrences(batch: pa.RecordBatch, width: int, part: int) -> np.ndarray:
    """Return (seed, doc_id, place, texts) records for one part of the seeds; ``texts`` is 1 once per seed and text."""
    word_hashes, bounds = flat_values(batch["words"], SHORT_HASH_DTYPE)
    word_hashes = mix64(word_hashes.astype(np.uint64))
    rolling_hashes = word_hashes[: len(word_hashes) - width + 1].copy()
    for offset in range(1, width):
        rolling_hashes *= GOLDEN_RATIO
        rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
    in_part = (rolling_hashes >> 32) * _NUM_PARTS >> 32 == part
    in_part[bounds[1:-1, None] - np.arange(1, width)] = False
    starts = np.flatnonzero(in_part)
    seeds = mix64(rolling_hashes[starts])
    seed_bounds = np.searchsorted(starts, bounds)
    order, _, sizes = _find_repeated_seeds(
        seeds.view(np.int64) + bounds_to_row_indices(seed_bounds)
    )
    ordinals = np.zeros(len(seeds), np.int64)
    ordinals[order] = concat_ranges(0, sizes)
    repeats = np.flatnonzero(ordinals > 0)
    counts = np.diff(seed_bounds)
    doc_ids, versions = (
        batch[name].to_numpy().astype(np.int64) for name in ("doc_id", "version")
    )
    records = np.empty((len(seeds) + len(repeats), _TEXTS + 1), np.int64)
    base = records[: len(seeds)]
    salted = records[len(seeds) :]
    base[:, _SEED], base[:, _DOC_ID], base[:, _TEXTS] = (
        seeds.view(np.int64),
        doc_ids.repeat(counts),
        ordinals == 0,
    )
    base[:, _PLACE] = ((versions << POSITION_BITS) - bounds[:-1]).repeat(
        counts
    ) + starts
    # Also emit each repeat salted with its occurrence number, so repeats in duplicate texts match up in order.
    salted[:] = base.take(repeats, axis=0)
    salted[:, _SEED], salted[:, _TEXTS] = (
        combine_hashes(seeds[repeats], ordinals[repeats]).view(np.int64),
        1,
    )
    return records


def _match_first_occurrences(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each seed's later occurrences and of their corresponding first occurrences.

    Updates ``texts`` on each first occurrence in place to the total for its seed.
    """
    order, starts, sizes = _find_repeated_seeds(records[:, _SEED])
    _, doc_id, location, text_counts = records.take(order, axis=0).T
    location = np.where(
        doc_id == np.minimum.reduceat(doc_id, starts).repeat(sizes),
        location,
        np.iinfo(np.int64).max,
    )
    min_indices = np.flatnonzero(
        location == np.minimum.reduceat(location, starts).repeat(sizes)
    )
    first_indices = order[min_indices[np.searchsorted(min_indices, starts)]]
    records[first_indices, _TEXTS] = np.add.reduceat(text_counts, starts)
    first_indices = first_indices.repeat(sizes)
    repeats = np.flatnonzero(order != first_indices)
    return order[repeats], first_indices[repeats]


def _partition_occurrences(
    batches: Iterator[pa.RecordBatch], width: int, part: int, groups: int
) -> Iterator[pa.RecordBatch]:
    """Partition occurrences by seed hash, pre-aggregating text counts within each chunk.

    A seed's first occurrence in a chunk is the leading record and carries the count; the rest are trailing records.
    """
    blocks = (batch[rows] for batch in batches for rows in block_slices(batch["words"]))
    for records in chunks(_extract_occurrences(block, width, part) for block in blocks):
        group_ids = hash_to_group(records[:, _SEED], groups)
        is_leading = np.ones(len(records), bool)
        is_leading[_match_first_occurrences(records)[0]] = False
        records[:, _SEED] &= _WITHIN_GROUP_MASK
        yield pack_bundles(records.compress(is_leading, axis=0), group_ids[is_leading])
        yield pack_bundles(
            records.compress(~is_leading, axis=0)[:, :_TEXTS],
            group_ids[~is_leading],
            trails=True,
        )


def _resolve_shared_seeds(
    leading: np.ndarray, trailing: Iterator[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield (doc_id, place, source_id, source_place, texts) records for each occurrence of a shared seed.

    The last three fields are zero for the text where a seed first occurs, which only needs it marked as shared.
    """

    def build_results(occurrences: np.ndarray, sources: np.ndarray) -> np.ndarray:
        same_version = (
            occurrences[:, _PLACE] ^ sources[:, _PLACE]
        ) >> POSITION_BITS == 0
        sources[same_version & (occurrences[:, _DOC_ID] == sources[:, _DOC_ID])] = 0
        return np.column_stack([*occurrences.T[_DOC_ID:_TEXTS], *sources.T[_DOC_ID:]])

    (repeats, first_indices), source_indices = _match_first_occurrences(
        leading
    ), np.arange(len(leading))
    is_shared = leading[:, _TEXTS] > 1
    source_indices[repeats], is_shared[repeats] = first_indices, True
    shared_indices = np.flatnonzero(is_shared)
    yield build_results(
        leading.take(shared_indices, axis=0),
        leading.take(source_indices[shared_indices], axis=0),
    )
    first_records = leading.take(
        shared_indices[source_indices[shared_indices] == shared_indices], axis=0
    )
    seed_index = pd.Index(first_records[:, _SEED])
    for records in trailing:
        matches = seed_index.get_indexer(records[:, _SEED])
        yield build_results(
            records.compress(matches >= 0, axis=0),
            first_records.take(matches[matches >= 0], axis=0),
        )


def _partition_results_by_text(
    answers: Iterator[np.ndarray], groups: int
) -> Iterator[pa.RecordBatch]:
    """Partition results into bundles by doc_id, sorting them by text count to improve compression."""
    for records in chunks(answers):
        records = records.take(
            records[:, -1].astype(np.uint16).argsort(kind="stable"), axis=0
        )
        yield pack_bundles(records, hash_to_group(records[:, 0], groups))


def unpack_entries(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode a non-empty entry column from `find_shared_seeds` into one array per field, plus the row bounds."""
    values = column.to_numpy(zero_copy_only=False)
    entries, sizes = from_byte_planes(
        (value[:_ENTRY_FIELDS], value[_ENTRY_FIELDS:]) for value in values
    )
    return list(entries.T), counts_to_bounds(sizes)


def _group_by_text(
    answers: np.ndarray, _: Iterator[np.ndarray], width: int, window: int
) -> Iterator[pa.RecordBatch]:
    version, position = (
        answers[:, 1] >> POSITION_BITS,
        answers[:, 1] & (1 << POSITION_BITS) - 1,
    )
    keys = (
        pd.factorize(answers[:, 0], sort=True)[0] * (version.max() + 1) + version
    ) << POSITION_BITS | position
    order = np.argsort(keys)
    starts, sizes = find_runs(keys[order])
    ties = concat_ranges(starts[sizes > 1], sizes[sizes > 1])
    order[ties] = order[ties][np.lexsort(answers[order[ties]].T[::-1])]
    doc_id, _, source_id, source_location, text_counts = answers.take(order, axis=0).T
    version, position = version[order], position[order]
    entries = np.column_stack([position, source_id, source_location, text_counts])
    text_starts = find_runs(doc_id, version)[0]
    bounds = np.append(text_starts, len(order))

    def pack_entries(indices: np.ndarray) -> pa.Array:
        (layout, planes), text_ranges = to_byte_planes(entries, indices), pairwise(
            np.searchsorted(indices, bounds).tolist()
        )
        return pa.array(
            [
                layout + planes[:, start:end].copy().tobytes()
                for start, end in text_ranges
            ],
            pa.binary(),
        )

    def find_window_starts(indices: np.ndarray) -> pa.Array:
        gaps = np.cumsum(np.diff(position[indices], prepend=0) > 1)
        starts, sizes = find_runs(doc_id[indices], version[indices], gaps)
        first = indices[starts]
        last = indices[starts + sizes - 1]
        start = position[first]
        end = position[last] + 1 + width - window
        spans = struct_array(start=start[start < end], end=end[start < end])
        return list_array(spans, np.searchsorted(first[start < end], bounds))

    def compute_max_coverage(indices: np.ndarray) -> np.ndarray:
        sorted_keys = keys[order[indices]]
        max_coverage = np.zeros(len(text_starts), np.int64)
        covered = np.cumsum(np.minimum(np.diff(sorted_keys, prepend=0), width))
        window_coverage = (
            covered[np.searchsorted(sorted_keys, sorted_keys + window + width - 1) - 1]
            - covered
            + width
        )
        np.maximum.at(
            max_coverage, bounds_to_row_indices(bounds)[indices], window_coverage
        )
        return max_coverage

    old_indices, new_indices = (
        np.flatnonzero((text_counts > 0) & mask)
        for mask in (source_id < doc_id, source_id == doc_id)
    )
    columns = {
        "doc_id": doc_id[text_starts],
        "version": version[text_starts].astype(np.int32),
        "old": pack_entries(old_indices),
        "old_count": np.diff(np.searchsorted(old_indices, bounds)),
        "new": pack_entries(new_indices),
        "shared": find_window_starts(np.arange(len(order))),
        "seen_before": find_window_starts(old_indices),
        "densest": compute_max_coverage(old_indices),
    }
    yield pa.record_batch(columns)


def find_shared_seeds(
    texts_df: DataFrame, width: int, min_words: float, window: int
) -> DataFrame:
    """Materialize one row per text of at least `min_words` words that shares a `width`-word seed with another text.

    `texts_df` is a materialized table, unique on (doc_id, version), with word hashes in ``words``. Each shared seed has
    an entry, decoded with `unpack_entries`. The output columns include:

    - ``old``: the ``old_count`` entries whose seed occurs under a lower id, ordered by position.
    - ``new``: the entries whose seed first occurs in another text with the same id.
    - ``shared``: the (start, end) ranges of start positions of `window`-word windows whose seeds are all shared.
    - ``seen_before``: the same, for windows whose seeds are all in ``old``.
    - ``densest``: an upper bound on the number of words covered by ``old`` seeds in any window.
    """
    word_count = length("words") / SHORT_HASH_DTYPE.itemsize
    path = new_scratch_path(texts_df.sparkSession)
    texts_df = texts_df.where(word_count >= max(min_words, width))
    total_words = int(texts_df.agg(F.sum(word_count)).first()[0] or 0)
    seed_groups = required_group_count(total_words // _NUM_PARTS)
    text_groups = required_group_count(total_words)
    texts_df = texts_df.coalesce(
        max(
            texts_df.sparkSession.sparkContext.defaultParallelism,
            seed_groups // _CHUNKS_PER_TASK,
        )
    )

    def resolve_part(part: int) -> DataFrame:
        bundles_df = texts_df.mapInArrow(
            partial(_partition_occurrences, width=width, part=part, groups=seed_groups),
            BUNDLE_SCHEMA,
        )
        return materialize(
            map_groups(
                bundles_df,
                seed_groups,
                _resolve_shared_seeds,
                gather=partial(_partition_results_by_text, groups=text_groups),
            )
        )

    with scratch_scope(texts_df.sparkSession):
        aggregate_by_text = partial(_group_by_text, width=width, window=window)
        return write_table(
            map_groups(
                union_all(map(resolve_part, range(_NUM_PARTS))),
                text_groups,
                aggregate_by_text,
                _SHARED_SEEDS_SCHEMA,
            ),
            path,
        )


def _build_seed_bitmap(seeds_df: DataFrame) -> np.ndarray:
    """Build a bitmap with the bit set for every (first_id, first_place) in the materialized `seeds_df`."""
    num_bits = min(64 << (seeds_df.count() // 16).bit_length(), _MAX_SKETCH_BITS)
    bit_expr = f"pmod(pmod(first_id, {num_bits}) * {_DOC_ID_BIT_STRIDE} + first_place div {_WORDS_PER_BIT}, {num_bits}) as bit"
    bitmap_df = (
        seeds_df.selectExpr(bit_expr)
        .groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
    )
    (indices, values), bitmap = bitmap_df.toArrow().columns, np.zeros(
        num_bits // 64, np.int64
    )
    bitmap[indices.to_numpy()] = values.to_numpy()
    return bitmap


def find_additional_postings(shared_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Return (first_id, first_place, source_id, source_place) rows for a seed's first occurrence in each later text.

    Only seeds in the materialized `seeds_df` are included; a bitmap prefilter drops most others before rows are built.
    Seeds shared by only two texts are omitted, since the second text cannot be the source of any other.
    """
    bitmap = _build_seed_bitmap(seeds_df)

    def extract_block_postings(block: pa.RecordBatch, name: str) -> pa.RecordBatch:
        (position, first_id, first_location, text_counts), bounds = unpack_entries(
            block[name]
        )
        bit = (
            first_id * _DOC_ID_BIT_STRIDE + first_location // _WORDS_PER_BIT
            & 64 * len(bitmap) - 1
        )
        candidates = np.flatnonzero(
            (bitmap[bit >> 6] >> (bit & 63) & 1 > 0) & (text_counts > 2)
        )
        position, first_id, first_location = (
            field[candidates] for field in (position, first_id, first_location)
        )
        row = bounds_to_row_indices(np.searchsorted(candidates, bounds))
        is_first = (
            ~pd.Series(
                combine_hashes(
                    combine_hashes(mix64(first_id.view(np.uint64)), first_location), row
                )
            )
            .duplicated()
            .to_numpy()
        )
        doc_id, version = (
            block[key].to_numpy().astype(np.int64)[row[is_first]]
            for key in ("doc_id", "version")
        )
        location = version << POSITION_BITS | position[is_first]
        return pa.record_batch(
            [first_id[is_first], first_location[is_first], doc_id, location],
            _POSTINGS_SCHEMA.split()[::2],
        )

    def extract_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in ("old", "new"):
                non_empty = batch.filter(
                    pc.greater(pc.binary_length(batch[name]), _ENTRY_FIELDS)
                )
                yield from (
                    extract_block_postings(non_empty[rows], name)
                    for rows in block_slices(non_empty[name])
                )

    postings_df = shared_df.select("doc_id", "version", "old", "new").mapInArrow(
        extract_postings, _POSTINGS_SCHEMA
    )
    return postings_df.join(seeds_df, ["first_id", "first_place"], "left_semi")
