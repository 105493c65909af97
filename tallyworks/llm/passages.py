"""Detect and remove passages that duplicate earlier documents, either exactly or with edits.

Uses the seed-chain-align approach of read mappers. Seeds are word n-grams, short enough that the edits in a passage
cannot break all of them. Each occurrence of a seed is joined to its first occurrence, which keeps the work linear even
if a third of the corpus repeats one passage. The matches between two documents are chained, and the words around each
chain, however short, are fetched and aligned. Spans of shared seeds not yet covered by a passage are then aligned with
the other documents containing those seeds, until they are covered or no candidates remain. Finally,
`find_remaining_repeats` ensures that no exact repeat is missed.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    element_at,
    exists,
    expr,
    flatten,
    floor,
    greatest,
    lag,
    lit,
    octet_length,
    pmod,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
)

from tallyworks.llm.chaining import Aligner, Match, MatchRanges, chains
from tallyworks.llm.exact_repeats import PASSAGES_SCHEMA, find_remaining_repeats
from tallyworks.llm.screening import (
    HALF_WORD,
    WORD_BYTE,
    SourceIndex,
    truncate_hashes,
    shared_bigram_upper_bound,
)
from tallyworks.llm.seeds import (
    POSITION_BITS,
    find_additional_postings,
    find_shared_seeds,
    unpack_entries,
)
from tallyworks.llm.texts import (
    arrow_schema,
    to_record_batch,
    block_slices,
    list_array,
    map_text_blocks,
    struct_array,
    iter_struct_lists,
    temp_column_name,
    valid_utf8_text,
    join_results,
)
from tallyworks.llm.words import (
    SHORT_HASH_DTYPE,
    counts_to_bounds,
    flat_values,
    bounds_to_row_indices,
    concat_ranges,
    split_words,
)
from tallyworks.operators.frames import union_all
from tallyworks.operators.joins import prepare_lookup, broadcast_if_small
from tallyworks.operators.packed import find_runs
from tallyworks.storage import materialize, materialize_bucketed, short_lived_shuffles

_WORD_PATTERN = re.compile(rb"\S+\s*")
_ANCHORS_PER_BLOCK = 1 << 15
_MATCHES_PER_BLOCK = 1 << 12
_ROWS_PER_TASK = 30_000
_WORDS_PER_ROW = 256
_SOURCE_BATCH_GROWTH = 16
_SOURCES_PER_TILE = 1024
_TEXT_BYTES_PER_BUCKET = 16 << 20

# Skew threshold: a source with more chains than this would make the task that reads its bucket a straggler.
_CHAINS_PER_SOURCE = 50_000

# Seeds that first occur in the same span of this many words have similar posting lists, so they are screened together.
_WORDS_PER_SPAN = 256

# Up to this document frequency, aligning a seed's documents directly is faster than screening them first.
_LOW_DOC_FREQUENCY = 4

# Number of integers that encode a single-match chain: its word range, followed by the match.
_ISOLATED_MATCH_SIZE = 5

_TEXT_KEYS = ["doc_id", "version"]
_SEED_KEYS = ["first_id", "first_place"]
_PROBES_SCHEMA = (
    "doc_id bigint, version int, position bigint, first_id bigint, first_place bigint"
)
_PAIR_SCHEMA = "doc_id bigint, version int, source_id bigint, source_version int"
_CHAINS_SCHEMA = f"{_PAIR_SCHEMA}, first int, last int, source_first int, source_last int, chains array<array<int>>"


@dataclass(frozen=True)
class PassageSearchConfig:
    """Search settings. A passage needs at least `min_words` words and `min_identity` word identity with its source.

    Seeds are n-grams of `seed_words` words. A chain is penalised by `gap_cost` per word between its matches, is split
    at gaps of more than `max_gap` edits, and may be extended by up to `reach` words at either end.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 4
    gap_cost: float = 0.05
    max_gap: int = 10
    reach: int = 64

    def __post_init__(self) -> None:
        if self.min_seeds < 1:
            raise ValueError(
                "A passage so short or so much edited may hold no seed; lower seed_words."
            )

    @property
    def min_seeds(self) -> int:
        return self.min_shared_runs(self.seed_words)

    def min_shared_runs(self, width: int) -> int:
        """Return the minimum number of `width`-grams a passage shares with its source. An edit breaks at most `width`."""
        max_broken = round(self.min_words * (1 - self.min_identity) * width, 6)
        return math.floor(self.min_words - max_broken) - width + 1


def _text_version() -> Column:
    """Hash the text to distinguish different texts with the same id."""
    return F.hash(col("text").cast("string"))


def _select_versioned_texts(docs: DataFrame) -> DataFrame:
    valid_docs = docs.where(col("doc_id").isNotNull())
    return valid_docs.select(
        col("doc_id").cast("bigint"),
        _text_version().alias("version"),
        valid_utf8_text().alias("text"),
    )


def _seed_density_slack(
    ranks: np.ndarray,
    distances: np.ndarray,
    bounds: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    """For each seed, return the density slack, in words, of the best surrounding window of at least `min_seeds` seeds.

    `ranks` and `distances` give the offsets, in seeds and in words, of its neighbours and itself. The required density
    is one seed per word, minus the seeds broken at the maximum edit rate. Negative slack means the seeds are too sparse.
    """
    max_rank = config.min_seeds - 1
    min_density = 1 - config.seed_words * (1 - config.min_identity)
    slack = np.full((2 * max_rank + 1, len(bounds) - 1), -np.inf)
    flat_idx = (ranks.clip(-max_rank, max_rank) + max_rank) * slack.shape[
        1
    ] + bounds_to_row_indices(bounds)
    np.maximum.at(
        slack.ravel(), flat_idx, np.abs(ranks) / min_density - np.abs(distances)
    )
    left_slack = np.maximum.accumulate(slack[: max_rank + 1])
    right_slack = np.maximum.accumulate(slack[::-1][: max_rank + 1])
    return (
        (left_slack + right_slack[::-1]).max(axis=0)
        + config.seed_words * (1 / min_density - 1)
    ).round(6)


def _candidate_seed_mask(
    row: np.ndarray,
    position: np.ndarray,
    source_id: np.ndarray,
    doc_freq: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    """Return the indices of seeds that may belong to a passage copied from the document where they first occur.

    Inputs must be sorted by row and position. A source cannot contain a seed that first occurs in a later document, or
    one from an earlier document with a `doc_freq` of two. Around the seeds that first occur in it, the remaining seeds
    must be as numerous and dense as in a passage. This rules out most spurious matches without reading the source.
    """
    gap_radius = config.max_gap * config.seed_words + config.min_seeds
    radius = config.max_gap + config.seed_words + max(config.reach, gap_radius)
    packed_positions = row << POSITION_BITS | position
    order = np.lexsort((source_id, row))
    starts, sizes = find_runs(row[order], source_id[order])
    pair_seed_counts = sizes.repeat(sizes)
    supported = pair_seed_counts >= config.min_seeds
    undecided = np.flatnonzero(~supported)
    query_idx = order[undecided]
    window_starts = np.searchsorted(
        packed_positions, packed_positions[query_idx] - radius
    )
    counts = (
        np.searchsorted(packed_positions, packed_positions[query_idx] + radius, "right")
        - window_starts
    )
    neighbours = concat_ranges(window_starts, counts)
    neighbour_source = source_id[neighbours]
    query_source = source_id[query_idx].repeat(counts)
    eligible = np.flatnonzero(
        (neighbour_source == query_source)
        | (neighbour_source < query_source) & (doc_freq > 2)[neighbours]
    )
    bounds = np.searchsorted(eligible, counts_to_bounds(counts))
    query_ranks = np.searchsorted(
        eligible, counts_to_bounds(counts)[:-1] + query_idx - window_starts
    )
    candidates = np.flatnonzero(np.diff(bounds) >= config.min_seeds)
    counts = np.diff(bounds)[candidates]
    undecided = undecided[candidates]
    neighbour_ranks = concat_ranges(bounds[candidates], counts)
    distances = position[neighbours[eligible[neighbour_ranks]]] - position[
        query_idx[candidates]
    ].repeat(counts)
    slack = _seed_density_slack(
        neighbour_ranks - query_ranks[candidates].repeat(counts),
        distances,
        counts_to_bounds(counts),
        config,
    )
    # An alignment may begin between two seeds of a match.
    supported[undecided] = (
        slack + np.where(pair_seed_counts[undecided] > 1, config.max_gap, 0) >= 0
    )
    return order[np.logical_or.reduceat(supported, starts).repeat(sizes)]


def _merge_anchors(
    batch: pa.RecordBatch, config: PassageSearchConfig, first_holders: bool
) -> np.ndarray:
    """Merge nearby anchors on the same diagonal into rows of a document pair and a `Match`, grouped by pair."""
    anchors = batch["anchors"]
    if first_holders:
        (target, source_id, source_location, doc_freq), bounds = unpack_entries(anchors)
        if not len(
            selected := _candidate_seed_mask(
                row := bounds_to_row_indices(bounds),
                target,
                source_id,
                doc_freq,
                config,
            )
        ):
            return np.zeros((0, 7), np.int64)
    else:
        target, source_id, source_location = (
            field.to_numpy() for field in anchors.flatten().flatten()
        )
        row = np.repeat(np.arange(len(batch)), anchors.value_lengths())
        selected = np.lexsort((target, source_id, row))
    row, target, source_id, source_location = (
        field[selected] for field in (row, target, source_id, source_location)
    )
    diagonal_keys = [
        row,
        source_id,
        source_location >> POSITION_BITS,
        target - (source_location & (1 << POSITION_BITS) - 1),
    ]
    # Most anchors are consecutive on their diagonal, so sort only the endpoints of each run.
    starts, sizes = find_runs(*diagonal_keys, target - np.arange(len(target)))
    keys = np.stack(
        [
            *(field[starts] for field in (*diagonal_keys, target)),
            target[starts] + sizes - 1,
        ]
    )
    keys = keys[:, np.lexsort(keys[-2::-1])]
    is_new_match = np.diff(keys[:-2]).any(axis=0) | (
        keys[-2, 1:] - keys[-1, :-1] > config.max_gap
    )
    match_starts = np.flatnonzero(np.append(True, is_new_match))
    row, source_id, source_version, diagonal, target = keys[:-1, match_starts]
    lengths = np.maximum.reduceat(keys[-1], match_starts) - target + config.seed_words
    doc_id, version = (batch[name].to_numpy()[row] for name in ("doc_id", "version"))
    return np.column_stack(
        [doc_id, version, source_id, source_version, target, target - diagonal, lengths]
    )


def _split_isolated_matches(
    matches: np.ndarray, config: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split matches into isolated ones, excluding those contained in a long match, and ones that need chaining."""
    *pair, target_pos, source_pos, length = matches.T
    (starts, sizes), is_long = find_runs(*pair), length >= config.min_words
    overlap = (
        np.maximum.reduceat(source_pos, starts)
        <= np.minimum.reduceat(source_pos + length, starts) - config.seed_words
    )
    is_isolated = (overlap & (np.add.reduceat(is_long, starts) <= 1)).repeat(sizes)
    long_start, long_end = (
        np.add.reduceat(pos * is_long, starts).repeat(sizes)
        for pos in (target_pos, target_pos + length)
    )
    return (
        matches[
            is_isolated
            & (is_long | (target_pos < long_start) | (target_pos + length > long_end))
        ],
        matches[~is_isolated],
    )


def _build_chains(
    anchors: DataFrame, config: PassageSearchConfig, first_holders: bool = False
) -> DataFrame:
    """Build candidate chains for alignment, with the word ranges they need from both texts.

    Nearby chains that need the same source range share a row. Each is encoded as its range followed by its matches.
    With `first_holders`, a text's anchors are the packed entries of all its previously seen seeds.
    """
    schema = arrow_schema(_CHAINS_SCHEMA)

    def build_isolated_chains(merged: np.ndarray) -> pa.RecordBatch:
        *pair, target_pos, source_pos, length = merged.T
        first, source_first = (
            np.maximum(pos - config.reach, 0) for pos in (target_pos, source_pos)
        )
        last, source_last = (
            pos + length + config.reach for pos in (target_pos, source_pos)
        )
        keys = np.stack([*pair, source_first, source_last, last // _WORDS_PER_ROW])
        order = np.lexsort(keys[::-1])
        starts, sizes = find_runs(*keys[:, order])
        flat = np.column_stack(
            [first, last, target_pos - first, source_pos - source_first, length]
        )[order]
        start = np.minimum.reduceat(flat[:, 0], starts)
        end = np.maximum.reduceat(flat[:, 1], starts)
        flat[:, :2] -= start.repeat(sizes)[:, None]
        encoded_chains = list_array(
            list_array(flat.ravel(), np.arange(len(flat) + 1) * flat.shape[1]),
            counts_to_bounds(sizes),
        )
        *pair, source_first, source_last, _ = keys[:, order[starts]]
        return pa.record_batch(
            [*pair, start, end, source_first, source_last, encoded_chains], schema.names
        ).cast(schema)

    def iter_chain_rows(merged: np.ndarray) -> Iterator[tuple]:
        for pair, pair_matches in groupby(merged.tolist(), key=lambda match: match[:4]):
            matches, long_matches, rows = (
                sorted(Match(*match[4:]) for match in pair_matches),
                [],
                {},
            )
            for chain in chains(matches, config.seed_words, config.gap_cost):
                head, tail = chain[0], chain[-1]
                # Periodic text produces a chain on every diagonal, all contained in the long match of a better chain.
                if not any(
                    pos <= head.target and tail.target + tail.length <= pos + n
                    for pos, _, n in long_matches
                ):
                    long_matches += [
                        match for match in chain if match.length >= config.min_words
                    ]
                    first, source_first = (
                        max(pos - config.reach, 0) for pos in head[:2]
                    )
                    last, source_last = (
                        pos + tail.length + config.reach for pos in tail[:2]
                    )
                    flat = [
                        n
                        for target, source, length in chain
                        for n in (target - first, source - source_first, length)
                    ]
                    rows.setdefault(
                        (source_first, source_last, last // _WORDS_PER_ROW), []
                    ).append((first, last, flat))
            for (source_first, source_last, _), row_chains in rows.items():
                start, end = min(row_chains)[0], max(last for _, last, _ in row_chains)
                encoded_chains = [
                    [first - start, last - start, *flat]
                    for first, last, flat in row_chains
                ]
                yield *pair, start, end, source_first, source_last, encoded_chains

    def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = (
                counts_to_bounds(batch["count"].to_numpy())[:-1] // _ANCHORS_PER_BLOCK
            )
            for start, size in zip(*find_runs(block_ids), strict=True):
                isolated, chainable = _split_isolated_matches(
                    _merge_anchors(batch.slice(start, size), config, first_holders),
                    config,
                )
                yield build_isolated_chains(isolated)
                yield to_record_batch(list(iter_chain_rows(chainable)), schema)

    count = col("old_count") if first_holders else F.size("anchors")
    return (
        anchors.select(*_TEXT_KEYS, "anchors", count.alias("count"))
        .where("count > 0")
        .mapInArrow(chain_batches, _CHAINS_SCHEMA)
    )


def _materialize_word_hashes(docs: DataFrame) -> DataFrame:
    """Materialize each text's word hashes as (doc_id, version, text_hash, words), bucketed by ``doc_id``.

    Here ``version`` is a zero-based index of the distinct texts per id, which is far cheaper to shuffle than their hash.
    """

    def hash_words(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in map(split_words, blocks):
            short_hashes = words.hashes.astype(SHORT_HASH_DTYPE)
            yield pa.array(
                [
                    short_hashes[start:end].tobytes()
                    for start, end in pairwise(words.bounds)
                ],
                pa.binary(),
            )

    total_bytes = (
        docs.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = parallelism * (
        total_bytes // (parallelism * _TEXT_BYTES_PER_BUCKET) + 1
    )
    texts = (
        _select_versioned_texts(docs)
        .select(*_TEXT_KEYS, map_text_blocks(hash_words, "binary"))
        .toDF("doc_id", "text_hash", "words")
    )
    version_window = Window.partitionBy("doc_id").orderBy("text_hash")
    version_cols = {
        "version": dense_rank().over(version_window) - 1,
        "previous": lag("text_hash").over(version_window),
    }
    deduplicated = (
        texts.repartition(num_buckets, "doc_id")
        .withColumns(version_cols)
        .where("previous is distinct from text_hash")
    )
    # Disable compression: hashes compress poorly, and every join rereads them.
    return materialize_bucketed(
        deduplicated.select(*_TEXT_KEYS, "text_hash", "words"),
        "doc_id",
        num_buckets,
        compression="none",
    )


def _with_words(df: DataFrame, texts: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``words``, the word hashes in the range [``first``, ``last``). With `prefix`, do so for the source text."""
    doc_id = col(f"{prefix}id" if prefix else "doc_id")
    version, first, last = (col(prefix + name) for name in ("version", "first", "last"))
    # A direct equality would make the version a second join key, forcing Spark to shuffle the bucketed table.
    join_condition = (doc_id == col("text_id")) & (version - col("text_version") == 0)
    joined = df.join(
        texts.toDF("text_id", "text_version", "text_words"), join_condition
    )
    hash_size = SHORT_HASH_DTYPE.itemsize
    words = substring("text_words", hash_size * first + 1, hash_size * (last - first))
    return joined.select(*df.columns, words.alias(f"{prefix}words"))


def _truncate_hash_column(df: DataFrame, column: str, dtype: np.dtype) -> DataFrame:
    """Truncate a column's word hashes to `dtype` to reduce shuffle size when they are only needed for screening."""

    def truncate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows] for batch in batches for rows in block_slices(batch[column])
        ):
            yield block.set_column(
                block.schema.get_field_index(column),
                column,
                truncate_hashes(block[column], dtype),
            )

    return df.mapInArrow(truncate_batches, df.schema)


def _estimate_num_tasks(materialized_df: DataFrame) -> int:
    """Estimate a task count from the row count. On small tables, the overhead of one task per bucket would dominate."""
    return max(
        materialized_df.sparkSession.sparkContext.defaultParallelism,
        materialized_df.count() // _ROWS_PER_TASK,
    )


def _with_source_words(chains_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``source_words`` to chains, spreading those of skewed sources across many tasks."""
    skewed_ids = (
        chains_df.groupBy("source_id")
        .count()
        .where(col("count") > _CHAINS_PER_SOURCE)
        .select("source_id")
    )
    if skewed_ids.isEmpty():
        return _with_words(chains_df, texts, "source_")
    skewed_ids = prepare_lookup(skewed_ids)
    skewed_texts = prepare_lookup(
        texts.join(skewed_ids.toDF("doc_id"), "doc_id", "left_semi")
    )
    unskewed_chains = chains_df.join(skewed_ids, "source_id", "left_anti")
    return union_all(
        [
            _with_words(chains_df, skewed_texts, "source_"),
            _with_words(unskewed_chains, texts, "source_"),
        ]
    )


def _drop_spurious_matches(
    chains_df: DataFrame, texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Drop short isolated matches whose contexts share too few bigrams, and materialize the remaining chains.

    Such matches grow superlinearly with corpus size, so only one byte per word is shuffled to filter them out.
    """
    min_bigrams = config.min_shared_runs(2)
    num_tasks = _estimate_num_tasks(chains_df)

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows] for batch in batches for rows in block_slices(batch["words"])
        ):
            is_candidate = (
                shared_bigram_upper_bound(
                    block["words"], block["source_words"], WORD_BYTE
                )
                >= min_bigrams
            )
            yield block.drop_columns(["words", "source_words"]).filter(is_candidate)

    chain_values = flatten("chains")
    is_short_isolated = (F.size(chain_values) == _ISOLATED_MATCH_SIZE) & (
        element_at(chain_values, -1) <= min_bigrams
    )
    with_source = _with_source_words(
        chains_df.where(is_short_isolated), texts
    ).coalesce(num_tasks)
    text_pairs = _with_words(
        _truncate_hash_column(with_source, "source_words", WORD_BYTE), texts
    ).coalesce(num_tasks)
    return materialize(
        union_all(
            [
                text_pairs.mapInArrow(screen_batches, _CHAINS_SCHEMA),
                chains_df.where(~is_short_isolated),
            ]
        )
    )


def _align_block(
    block: pa.RecordBatch, aligner: Aligner, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the passages for a block of chains and their words. Only chains with edits are aligned individually."""

    def flatten_words(column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, bounds = flat_values(block[column], SHORT_HASH_DTYPE)
        return words, bounds[row], bounds[row + 1]

    def build_passage_batch(
        chain_idx: np.ndarray, endpoints: np.ndarray, identity: np.ndarray
    ) -> pa.RecordBatch:
        *keys, target_pos, source_pos = (
            block.select([*_TEXT_KEYS, "source_id", "first", "source_first"])
            .take(row[chain_idx])
            .columns
        )
        shifts = np.repeat(
            [
                target_pos.to_numpy() - offset[chain_idx],
                source_pos.to_numpy() - source_first[chain_idx],
            ],
            2,
            axis=0,
        )
        return pa.record_batch(
            [*keys, *(endpoints + shifts), identity], schema.names
        ).cast(schema)

    row = np.repeat(np.arange(len(block)), block["chains"].value_lengths())
    encoded_chains = block["chains"].flatten()
    chain_values = encoded_chains.flatten().to_numpy()
    bounds = counts_to_bounds(encoded_chains.value_lengths().to_numpy())
    (words, offset, limit), (source_words, source_first, source_last) = map(
        flatten_words, ("words", "source_words")
    )
    first, last, target_pos, source_pos, length = (
        chain_values[bounds[:-1] + field] for field in range(_ISOLATED_MATCH_SIZE)
    )
    first = offset + first
    last = np.minimum(offset + last, limit)
    target_ranges = np.stack(
        [first, first + target_pos, first + target_pos + length, last]
    )
    source_ranges = np.stack(
        [
            source_first,
            source_first + source_pos,
            source_first + source_pos + length,
            source_last,
        ]
    )
    has_edits = np.diff(bounds) > _ISOLATED_MATCH_SIZE
    isolated = np.flatnonzero(~has_edits)
    for chain_idx in (
        isolated[i : i + _MATCHES_PER_BLOCK]
        for i in range(0, len(isolated), _MATCHES_PER_BLOCK)
    ):
        target = MatchRanges(words, *target_ranges[:, chain_idx])
        source = MatchRanges(source_words, *source_ranges[:, chain_idx])
        is_resolved, left_ext, right_ext = aligner.align_verbatim(target, source)
        endpoints = np.stack(
            [
                target.start - left_ext,
                target.end + right_ext,
                source.start - left_ext,
                source.end + right_ext,
            ]
        )
        has_edits[chain_idx], is_passage = ~is_resolved, is_resolved & (
            endpoints[1] - endpoints[0] >= aligner.min_words
        )
        yield build_passage_batch(
            chain_idx[is_passage], endpoints[:, is_passage], np.ones(is_passage.sum())
        )
    alignments = []
    for chain_idx in np.flatnonzero(has_edits).tolist():
        matches = list(
            map(
                Match._make,
                chain_values[bounds[chain_idx] + 2 : bounds[chain_idx + 1]]
                .reshape(-1, 3)
                .tolist(),
            )
        )
        sequences = (
            words[first[chain_idx] : last[chain_idx]],
            source_words[source_first[chain_idx] : source_last[chain_idx]],
        )
        alignments += [
            (chain_idx, alignment[:4], alignment.identity)
            for alignment in aligner.align(matches, *sequences)
        ]
    if alignments:
        chain_idx, endpoints, identity = map(np.array, zip(*alignments, strict=True))
        yield build_passage_batch(
            chain_idx,
            endpoints.T
            + np.repeat([first[chain_idx], source_first[chain_idx]], 2, axis=0),
            identity,
        )


def _align_chains(
    chains_df: DataFrame, texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Align materialized chains using the word hashes in `texts` and return the resulting passages."""
    aligner = Aligner(
        config.min_words, config.min_identity, config.max_gap, config.reach
    )
    schema = arrow_schema(PASSAGES_SCHEMA)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows] for batch in batches for rows in block_slices(batch["words"])
        ):
            candidates = block.filter(
                shared_bigram_upper_bound(block["words"], block["source_words"])
                >= config.min_shared_runs(2)
            )
            if len(candidates):
                yield from _align_block(candidates, aligner, schema)

    text_pairs = _with_words(_with_source_words(chains_df, texts), texts)
    return text_pairs.coalesce(_estimate_num_tasks(chains_df)).mapInArrow(
        align_batches, PASSAGES_SCHEMA
    )


def _with_cuts(df: DataFrame, passages: DataFrame) -> DataFrame:
    cuts = passages.groupBy(*_TEXT_KEYS).agg(
        collect_set(struct("start", "end")).alias("cuts")
    )
    return df.join(prepare_lookup(cuts), _TEXT_KEYS, "left").withColumn(
        "cuts", coalesce("cuts", array())
    )


def _rarest_seed_mask(
    positions: np.ndarray,
    doc_freq: np.ndarray,
    cuts: list[tuple],
    config: PassageSearchConfig,
) -> np.ndarray:
    """Return the indices of seeds that are the rarest in some set of uncut seeds covering half a `min_words` window.

    A source containing such a set also contains its rarest seed, so postings of more frequent seeds need not be fetched.
    """
    width = config.min_words
    min_coverage = config.min_words // 2
    is_uncut = np.ones(positions.max() + width, bool)
    for start, end in cuts:
        is_uncut[start:end] = False
    uncut_cumsum = np.append(0, is_uncut.cumsum())
    candidates = np.flatnonzero(
        uncut_cumsum[positions + config.seed_words] > uncut_cumsum[positions]
    )
    if len(candidates) * config.seed_words < min_coverage:
        return candidates[:0]
    spans = positions[:, None] + np.arange(config.seed_words)
    candidates = candidates[np.argsort(doc_freq[candidates], kind="stable")]
    ranks = np.arange(1, len(candidates) + 1)
    max_ranks = np.zeros(len(is_uncut), np.int64)
    np.maximum.at(max_ranks, spans[candidates].ravel(), ranks.repeat(config.seed_words))
    coverage_cumsum = counts_to_bounds(max_ranks > 0)
    rank_limits = np.zeros_like(max_ranks)
    starts = np.flatnonzero(
        coverage_cumsum[width:] - coverage_cumsum[:-width] >= min_coverage
    )
    windows = starts[:, None] + np.arange(width)
    np.maximum.at(
        rank_limits,
        windows.ravel(),
        np.partition(max_ranks[windows], -min_coverage)[:, -min_coverage].repeat(width),
    )
    return candidates[ranks <= rank_limits[spans[candidates]].max(axis=1)]


def _select_probes(
    shared_seeds: DataFrame,
    texts: DataFrame,
    passages: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Select seeds not covered by `passages` that may lead to additional sources, keyed by their first occurrence."""
    schema = arrow_schema(_PROBES_SCHEMA)

    def build_probe_batch(block: pa.RecordBatch) -> pa.RecordBatch:
        (position, *seed_keys, doc_freq), bounds = unpack_entries(block["seeds"])
        by_text = zip(
            pairwise(bounds.tolist()),
            iter_struct_lists(block["cuts"], "start", "end"),
            strict=True,
        )
        probe_idx = np.concatenate(
            [
                lo + _rarest_seed_mask(position[lo:hi], doc_freq[lo:hi], cuts, config)
                for (lo, hi), cuts in by_text
            ]
        )
        text_keys = (
            block.select(_TEXT_KEYS)
            .take(bounds_to_row_indices(bounds)[probe_idx])
            .columns
        )
        return pa.record_batch(
            [*text_keys, *(field[probe_idx] for field in (position, *seed_keys))],
            schema=schema,
        )

    def iter_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_probe_batch(batch[rows])
            for batch in batches
            for rows in block_slices(batch["seeds"])
        )

    eligible_texts = texts.where(
        F.length("words") >= SHORT_HASH_DTYPE.itemsize * config.min_words
    ).select(*_TEXT_KEYS)
    candidates = shared_seeds.where(
        col("old_count") * config.seed_words >= max(config.min_words // 2, 1)
    )
    candidates = candidates.where(col("densest") >= config.min_words // 2).select(
        *_TEXT_KEYS, col("old").alias("seeds")
    )
    return materialize(
        _with_cuts(
            candidates.join(prepare_lookup(eligible_texts), _TEXT_KEYS), passages
        ).mapInArrow(iter_probe_batches, _PROBES_SCHEMA)
    )


def _find_candidate_sources(
    probes: DataFrame,
    postings: DataFrame,
    texts: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Return (doc_id, version, source_id) pairs of probed texts and earlier documents that may share a passage.

    The words around a span of frequent seeds are sent to one task per tile of their postings. The many pairs that share
    nothing else are therefore never shuffled, and are screened once regardless of how many of those seeds they share.
    """
    # Any longer passage contains a qualifying passage of at most this length.
    margin = math.ceil(
        max(config.reach, 2 * config.min_words + config.max_gap) / config.min_identity
    )
    span_keys = ["first_id", "stretch"]
    schema_ddl = "doc_id bigint, version int, source_id bigint"
    tile_keys = [*span_keys, "tile"]
    schema = arrow_schema(schema_ddl)

    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = []
        rows = (
            row for batch in batches for row in batch.to_pandas().to_dict("records")
        )
        for (*_, is_query), group in groupby(rows, itemgetter(*tile_keys, "asks")):
            if not is_query:
                ids, source_words = zip(
                    *map(itemgetter("doc_id", "words"), group), strict=True
                )
                ids, source_index = np.array(ids), SourceIndex(source_words, HALF_WORD)
                continue
            for query in group:
                candidates = source_index.possible(
                    query["words"],
                    ids < query["doc_id"],
                    config.min_words,
                    config.min_identity,
                )
                pairs += [
                    (query["doc_id"], query["version"], source_id)
                    for source_id in ids[candidates].tolist()
                ]
                if len(pairs) >= _ANCHORS_PER_BLOCK:
                    yield to_record_batch(pairs, schema)
                    pairs = []
        yield to_record_batch(pairs, schema)

    def compute_span_bounds(seeds: DataFrame) -> DataFrame:
        grouped = seeds.withColumn(
            "stretch", expr(f"first_place div {_WORDS_PER_SPAN}")
        ).groupBy(*span_keys, *_TEXT_KEYS)
        return grouped.agg(
            F.min("position").alias("first"), F.max("position").alias("last")
        )

    rare, frequent = (
        postings.where((col("texts") <= _LOW_DOC_FREQUENCY) == is_rare)
        for is_rare in (True, False)
    )
    version = shiftright("source_place", POSITION_BITS).cast("int")
    position = pmod("source_place", lit(1 << POSITION_BITS))
    sources = frequent.select(*_SEED_KEYS, "source_id", version, position).toDF(
        *_SEED_KEYS, *_TEXT_KEYS, "position"
    )
    seeds = prepare_lookup(
        frequent.select(*_SEED_KEYS)
        .distinct()
        .join(probes.select(*_SEED_KEYS).distinct(), _SEED_KEYS)
    )
    sources = compute_span_bounds(sources.join(seeds, _SEED_KEYS, "left_semi"))
    row_number = F.row_number().over(
        Window.partitionBy(*span_keys).orderBy(*_TEXT_KEYS)
    )
    sources = materialize(
        sources.withColumn("tile", floor(row_number / _SOURCES_PER_TILE))
    )
    queries = compute_span_bounds(probes.join(seeds, _SEED_KEYS, "left_semi"))
    tiles = sources.groupBy(*tile_keys).agg(F.min("doc_id").alias("earliest"))
    tiled_queries = (
        queries.join(tiles, span_keys).where("earliest < doc_id").drop("earliest")
    )
    combined = sources.withColumn("asks", lit(False)).unionByName(
        tiled_queries.withColumn("asks", lit(True))
    )
    first = greatest(col("first") - margin, lit(0))
    last = col("last") + config.seed_words + margin
    combined = combined.withColumns({"first": first, "last": last})
    combined = (
        _with_words(combined, texts)
        .drop("first", "last")
        .coalesce(_estimate_num_tasks(sources))
    )
    # Rows in a tile share a span of words, so sorting them together improves shuffle compression.
    partitioned = _truncate_hash_column(
        combined.sortWithinPartitions(*tile_keys), "words", HALF_WORD
    ).repartition(*tile_keys)
    screened = partitioned.sortWithinPartitions(*tile_keys, "asks").mapInArrow(
        screen_batches, schema_ddl
    )
    if not rare.isEmpty():
        screened = screened.union(
            probes.join(rare, _SEED_KEYS)
            .where("source_id < doc_id")
            .select(*screened.columns)
        )
    return materialize(screened.distinct())


def _find_common_seeds(
    candidates: DataFrame, probes: DataFrame, postings: DataFrame
) -> DataFrame:
    """Join each text's `probes` to their locations in its candidate sources.

    Few of the probes occur in any one source, so a per-source Bloom filter on ``first_id`` drops most before the shuffle.
    """
    source_postings = postings.join(
        broadcast_if_small(candidates.select("source_id")), "source_id", "left_semi"
    )
    bit = expr("shiftleft(1L, pmod(hash(first_id), 64))")
    with_bitmasks = candidates.join(
        source_postings.groupBy("source_id").agg(bit_or(bit).alias("bits")), "source_id"
    )
    filtered_probes = (
        prepare_lookup(with_bitmasks)
        .join(probes, _TEXT_KEYS)
        .where(bit.bitwiseAND(col("bits")) != 0)
    )
    return filtered_probes.join(source_postings, [*_SEED_KEYS, "source_id"])


def _with_additional_sources(
    passages: DataFrame,
    probes: DataFrame,
    shared_seeds: DataFrame,
    texts: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Add the passages whose source does not contain the first occurrence of any of their seeds.

    Postings are processed in id order in growing batches, so a widely duplicated passage is resolved in the first batch.
    """
    if probes.isEmpty():
        return passages
    seeds = prepare_lookup(probes.select(*_SEED_KEYS).distinct())
    postings = find_additional_postings(shared_seeds, seeds).union(
        seeds.select(*_SEED_KEYS, *_SEED_KEYS)
    )
    seed_window = Window.partitionBy(*_SEED_KEYS).orderBy("source_id")
    unbounded_window = seed_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "turn": dense_rank().over(seed_window),
        "texts": F.count("*").over(unbounded_window),
    }
    ranked_postings = materialize(postings.withColumns(window_cols))
    anchors = collect_list(struct("position", "source_id", "source_place")).alias(
        "anchors"
    )
    earliest_source = F.min(
        struct("source_id", "source_start", "source_end", "identity")
    ).alias("source")
    start = col("position")
    end = col("position") + config.seed_words
    is_covered = exists(
        "cuts", lambda cut: (cut["start"] <= start) & (end <= cut["end"])
    )
    end_rank = 0
    max_rank = ranked_postings.agg(F.max("turn")).first()[0]
    while True:
        start_rank = end_rank + 1
        end_rank = max(end_rank, 1) * _SOURCE_BATCH_GROWTH
        batch = ranked_postings.where(col("turn").between(start_rank, end_rank))
        candidates = _find_candidate_sources(probes, batch, texts, config)
        pairs = _find_common_seeds(candidates, probes, batch).repartition(
            *_TEXT_KEYS, "source_id"
        )
        chains_df = materialize(
            _build_chains(pairs.groupBy(*_TEXT_KEYS, "source_id").agg(anchors), config)
        )
        new_passages = (
            _align_chains(chains_df, texts, config)
            .groupBy(*_TEXT_KEYS, "start", "end")
            .agg(earliest_source)
        )
        new_passages = materialize(
            new_passages.select(*_TEXT_KEYS, "start", "end", "source.*")
        )
        passages = passages.unionByName(new_passages)
        if end_rank >= max_rank:
            return passages
        next_sources = (
            ranked_postings.where(col("turn") == end_rank + 1)
            .select(*_SEED_KEYS, "source_id")
            .distinct()
        )
        pending_probes = (
            probes.join(prepare_lookup(next_sources), _SEED_KEYS)
            .where("source_id < doc_id")
            .drop("source_id")
        )
        probes = materialize(
            _with_cuts(pending_probes, new_passages).where(~is_covered).drop("cuts")
        )
        if probes.isEmpty():
            return passages


def _find_exact_repeat_candidates(
    shared_seeds: DataFrame,
    aligned: DataFrame,
    texts: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Return texts that may contain an exact repeat, with their passages so far and words through the last shared span."""
    passages_by_text = aligned.groupBy(*_TEXT_KEYS).agg(
        collect_set(struct("start", "end", "identity")).alias("aligned")
    )
    spans = shared_seeds.where(F.size("shared") > 0).select(
        *_TEXT_KEYS, "shared", "seen_before"
    )
    candidates = materialize(spans.join(passages_by_text, _TEXT_KEYS, "left"))
    range_cols = {
        "first": lit(0),
        "last": array_max("shared.end") + config.min_words - 1,
    }
    return (
        _with_words(candidates.withColumns(range_cols), texts)
        .drop(*range_cols)
        .coalesce(_estimate_num_tasks(candidates))
    )


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return repeated passages as (doc_id, version, source_id, start, end, source_start, source_end, identity).

    Offsets are in words, with exclusive ends. Words are split on ASCII whitespace and compared ignoring ASCII case. The
    source is the lowest-id document containing the passage or its seeds. ``version`` is a hash of the text, which
    distinguishes rows with the same id.

    Every run of `min_words` words that appears verbatim in a lower-id document is covered. An edited passage is aligned
    if one of its seeds first occurs in its source. Where seeds seen in lower-id documents fill half of a `min_words`
    window and are not yet covered by a passage, all other documents containing them are tried too.

    Only repeats across different ids count, so duplicate rows and repetition within a text are not reported.
    Rows with a null id or text are skipped. Other columns are ignored.
    """
    with short_lived_shuffles(docs.sparkSession):
        texts = _materialize_word_hashes(docs)
        words = texts.drop("text_hash")
        shared_seeds = find_shared_seeds(
            words,
            config.seed_words,
            config.min_words * config.min_identity,
            config.min_words,
        )
        chains_df = materialize(
            _build_chains(
                shared_seeds.withColumnRenamed("old", "anchors"),
                config,
                first_holders=True,
            )
        )
        # Force a sort-merge join: chains may look small enough to broadcast, but are far larger in memory than on disk.
        bucketed = words.hint("merge")
        aligned = materialize(
            _align_chains(
                _drop_spurious_matches(chains_df, bucketed, config), bucketed, config
            ).distinct()
        )
        aligned = _with_additional_sources(
            aligned,
            _select_probes(shared_seeds, words, aligned, config),
            shared_seeds,
            bucketed,
            config,
        )
        exact_candidates = _find_exact_repeat_candidates(
            shared_seeds, aligned, bucketed, config
        )
        passages = aligned.union(
            find_remaining_repeats(exact_candidates, config.min_words)
        )
    versioned = passages.join(texts.drop("words"), _TEXT_KEYS).withColumn(
        "version", col("text_hash")
    )
    return versioned.select(*passages.columns)


def _remove_passages(text: bytes, passages: list[tuple]) -> tuple[bytes, int]:
    """Remove the sorted `passages` and their trailing whitespace. Return the text and the number of words removed."""
    words = _WORD_PATTERN.findall(text)
    kept_words = []
    pos = 0
    for start, end in passages:
        kept_words += words[pos:start]
        pos = max(pos, end)
    kept_words += words[pos:]
    return text[: len(text) - len(text.lstrip())] + b"".join(kept_words), len(
        words
    ) - len(kept_words)


def drop_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` from ``text``, keeping each only in its first document.

    Adds ``removed_words`` and ``passages``, an array of (start, end, source_id, source_start, source_end, identity) with
    word offsets into the original texts. Every row is kept, even if all its words are removed. Duplicate rows get the
    same result, and rows with a null id or text are left unchanged. Other columns of any type pass through, except that
    columns with the same names as the new ones are overwritten.
    """

    def deduplicate_texts(texts: pa.Array, passages: pa.Array) -> pa.Array:
        text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        pairs = zip(
            text_bytes, iter_struct_lists(passages, "start", "end"), strict=True
        )
        results = [
            _remove_passages(text, spans) if spans else (None, 0)
            for text, spans in pairs
        ]
        cleaned_texts, removed_counts = (
            [result[i] for result in results] for i in range(2)
        )
        return struct_array(
            text=pa.array(cleaned_texts, pa.string()),
            removed=pa.array(removed_counts, pa.int64()),
        )

    passage = struct(
        "start", "end", "source_id", "source_start", "source_end", "identity"
    )
    passages_by_text = find_repeated_passages(docs, config).groupBy(
        struct("doc_id", "version").alias("key")
    )
    passages_by_text = passages_by_text.agg(
        sort_array(collect_list(passage)).alias("passages")
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), _text_version().alias("version")
    )
    joined, lookup_col = join_results(docs, passages_by_text, join_key)
    passages = col(lookup_col)["passages"]
    result_col = temp_column_name()
    affected_text = when(passages.isNotNull(), valid_utf8_text())
    deduplicated = joined.withColumn(
        result_col,
        arrow_udf(deduplicate_texts, "struct<text string, removed bigint>")(
            affected_text, passages
        ),
    )
    output_cols = {
        "text": coalesce(col(result_col)["text"], "text"),
        "removed_words": col(result_col)["removed"],
        "passages": coalesce(passages, array()),
    }
    return deduplicated.withColumns(output_cols).drop(lookup_col, result_col)
