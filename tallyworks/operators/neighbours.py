"""Linear-time approximate nearest neighbour search over sparse unit vectors.

Among documents containing a given set of terms, the one with the most weight on those terms is the
closest to any of the others, unless a pair shares additional terms. Each document therefore emits
signatures as blocking keys: each term, each pair of its top-weighted terms, and its top 3, 4, 6, ...
terms combined. It is compared with the top-ranked document for each signature, or with the second if
it ranks first itself. This avoids a self-join within groups, however frequent a term or text is.
Every term is a signature, so a document gets a neighbour whenever it shares a term with another.

Each document has dozens of signatures and candidates, so they are shuffled in compressed bundles.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyworks.operators.frames import partition_by_key
from tallyworks.operators.packed import (
    BUNDLE_SCHEMA,
    CHUNK_RECORDS,
    pack_bundles,
    chunks,
    hash_to_group,
    required_group_count,
    map_groups,
    iter_record_chunks,
    find_runs,
)
from tallyworks.storage import materialize

_PAIRED_TERMS = 6
_PREFIX_LENGTHS = (3, 4, 6, 9, 14, 20)
_SUBSETS = [*combinations(range(_PAIRED_TERMS), 2), *map(range, _PREFIX_LENGTHS)]

# Expected number of neighbour cells (sparse matrix entries) per document cell, used to size the document groups.
_CANDIDATES_PER_CELL = 2


def _build_signatures(documents: DataFrame, key_col: str) -> DataFrame:
    """Return one row per document and ``signature``, with the total weight of its terms as ``mass``.

    ``cells`` must be sorted by descending weight.
    """

    def merge_cells(indices: Sequence[int]) -> Column:
        """Combine the cells at `indices` into one, whose fields are null if the document has too few cells."""
        terms, weights = (
            [f"get(cells, {index}).{field}" for index in indices]
            for field in ("term", "weight")
        )
        return expr(
            f"named_struct('weight', {' + '.join(weights)}, 'term', {' ^ '.join(terms)})"
        )

    signatures = documents.select(
        key_col, inline(concat("cells", array(*map(merge_cells, _SUBSETS), "whole")))
    )
    return signatures.toDF(key_col, "mass", "signature").where(
        col("signature").isNotNull()
    )


def _top_two_per_signature(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the (signature, key, mass) records that rank first and second by mass per signature."""
    order, top_indices = np.argsort(records[:, 0]), []
    for _ in range(2):
        best = np.arange(len(order))
        for values in (-records[:, 2].view(np.float64), records[:, 1]):
            starts, sizes = find_runs(records[order[best], 0])
            candidate_values = values[order[best]]
            best = best[
                candidate_values
                == np.minimum.reduceat(candidate_values, starts).repeat(sizes)
            ]
        best = best[find_runs(records[order[best], 0])[0]]
        top_indices.append(order[best])
        order = np.delete(order, best)
    return tuple(top_indices)


def _bundle_signatures(
    batches: Iterator[pa.RecordBatch], groups: int
) -> Iterator[pa.RecordBatch]:
    """Pack records into bundles by signature hash.

    Only a signature's top two records in a chunk can be its top two overall, so the mass is dropped from the rest.
    """
    for records in iter_record_chunks(batches):
        is_top_two = (
            np.bincount(
                np.concatenate(_top_two_per_signature(records)), minlength=len(records)
            )
            > 0
        )
        rest = records[~is_top_two, :2]
        for subset, is_trailing in (
            (records[is_top_two], False),
            (rest[np.argsort(rest[:, 0], kind="stable")], True),
        ):
            yield pack_bundles(subset, hash_to_group(subset[:, 0], groups), is_trailing)


def _candidates(
    leading: np.ndarray, trailing: Iterator[np.ndarray], groups: int
) -> Iterator[pa.RecordBatch]:
    """Generate (key, neighbour) candidate pairs for each signature and route them to the neighbour's group."""
    top_records, second_records = (
        leading[indices] for indices in _top_two_per_signature(leading)
    )
    top_keys = top_records[np.searchsorted(top_records[:, 0], second_records[:, 0]), 1]
    differs = top_keys != second_records[:, 1]
    index, top_keys, second_keys = (
        pd.Index(second_records[differs, 0]),
        top_keys[differs],
        second_records[differs, 1],
    )

    def build_pairs(records: np.ndarray) -> np.ndarray:
        matches = index.get_indexer(records[:, 0])
        keys = records[matches >= 0, 1]
        matches = matches[matches >= 0]
        return np.column_stack(
            [
                keys,
                np.where(
                    top_keys[matches] == keys, second_keys[matches], top_keys[matches]
                ),
            ]
        )

    for pairs in map(
        _deduplicate_pairs, chunks(map(build_pairs, chain([leading], trailing)))
    ):
        yield pack_bundles(pairs, hash_to_group(pairs[:, 1], groups), trails=True)


def _deduplicate_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the distinct pairs, sorted by neighbour so that repeated values compress well."""
    pairs = pairs.take(np.lexsort(pairs.T), axis=0)
    return pairs[find_runs(*pairs.T)[0]]


def _bundle_cells(
    batches: Iterator[pa.RecordBatch], groups: int
) -> Iterator[pa.RecordBatch]:
    return (
        pack_bundles(cells, hash_to_group(cells[:, 0], groups))
        for cells in iter_record_chunks(batches)
    )


def _iter_cell_indices(
    keys: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching indices into `keys` and `cells` in chunks of whole documents. `cells` must be sorted by key."""
    starts, sizes = find_runs(cells[:, 0])
    matches = np.searchsorted(cells[starts, 0], keys)
    for chunk in np.split(
        np.arange(len(keys)), find_runs(sizes[matches].cumsum() // CHUNK_RECORDS)[0][1:]
    ):
        start = starts[matches[chunk]]
        size = sizes[matches[chunk]]
        yield chunk.repeat(size), np.arange(size.sum()) + (
            start + size - size.cumsum()
        ).repeat(size)


def _route_candidates(
    cells: np.ndarray, candidates: Iterator[np.ndarray], groups: int
) -> Iterator[pa.RecordBatch]:
    """Route each candidate pair to its key's group, sending the neighbour's `cells` once per target group."""
    cells = cells.take(np.argsort(cells[:, 0], kind="stable"), axis=0)
    for pairs in map(_deduplicate_pairs, candidates):
        group_ids = hash_to_group(pairs[:, 0], groups)
        yield pack_bundles(pairs, group_ids, trails=True)
        requests = _deduplicate_pairs(np.column_stack([group_ids, pairs[:, 1]]))
        for request_indices, cell_indices in _iter_cell_indices(requests[:, 1], cells):
            yield pack_bundles(
                cells.take(cell_indices, axis=0),
                requests[request_indices, 0].astype(group_ids.dtype),
            )


def _select_nearest_candidates(
    cells: np.ndarray, candidates: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield each key's nearest neighbours per chunk of `candidates`. `cells` must cover both sides of each pair."""
    term_codes, terms = pd.factorize(cells[:, 1], sort=True)
    key_codes, keys = pd.factorize(cells[:, 0], sort=True)
    cell_codes, first_indices = np.unique(
        key_codes * len(terms) + term_codes, return_index=True
    )
    cells = cells.take(first_indices, axis=0)
    term_codes = term_codes[first_indices]
    lookup = pd.Index(cell_codes)
    weights = cells[:, 2].view(np.float64)
    for key, neighbour in map(np.transpose, candidates):
        cosine = np.zeros(len(key))
        key_offsets = np.searchsorted(keys, key) * len(terms)
        for pair_rows, cell_rows in _iter_cell_indices(neighbour, cells):
            matches = lookup.get_indexer(key_offsets[pair_rows] + term_codes[cell_rows])
            cosine += np.bincount(
                pair_rows,
                np.where(matches < 0, 0, weights[matches] * weights[cell_rows]),
                len(key),
            )
        pairs = pd.DataFrame({"key": key, "neighbour_id": neighbour, "cosine": cosine})
        nearest = pairs[pairs.cosine == pairs.groupby("key").cosine.transform("max")]
        yield pa.RecordBatch.from_pandas(nearest, preserve_index=False)


def nearest_neighbours(
    matrix: DataFrame, key_col: str, term_col: str, weight_col: str
) -> DataFrame:
    """Return `key_col`, ``neighbour_id`` and their exact ``cosine`` for each document that shares a term with another.

    `matrix` has one row per document and term, with weights L2-normalised per document. Terms that
    occur in only one document may be omitted. Keys must be integers, and ties are broken by the lowest key.
    """
    cell = struct(
        col(weight_col).cast("double").alias("weight"), xxhash64(term_col).alias("term")
    )
    grouped = partition_by_key(matrix.dropna(subset=[key_col]), key_col).groupBy(
        key_col
    )
    # Add a signature for the document's full term set, unless another signature already covers it.
    all_terms = struct(
        F.sum(weight_col).alias("weight"), bit_xor(xxhash64(term_col)).alias("term")
    )
    full_signature = when(~count("*").isin(1, 2, *_PREFIX_LENGTHS), all_terms)
    vectors = grouped.agg(
        sort_array(collect_list(cell), asc=False).alias("cells"),
        full_signature.alias("whole"),
    )
    documents = materialize(vectors.withColumn(key_col, col(key_col).cast("bigint")))
    num_cells, num_documents = documents.agg(
        coalesce(F.sum(F.size("cells")), lit(0)), count("*")
    ).first()
    groups = required_group_count(_CANDIDATES_PER_CELL * num_cells)
    signature_groups = required_group_count(
        num_cells + num_documents * (len(_SUBSETS) + 1)
    )
    signatures = _build_signatures(documents, key_col).select(
        "signature", key_col, "mass"
    )
    signature_bundles = signatures.mapInArrow(
        partial(_bundle_signatures, groups=signature_groups), BUNDLE_SCHEMA
    )
    candidates = map_groups(
        signature_bundles, signature_groups, partial(_candidates, groups=groups)
    )
    cells = documents.select(key_col, inline("cells")).select(key_col, "term", "weight")
    cells = cells.mapInArrow(partial(_bundle_cells, groups=groups), BUNDLE_SCHEMA)
    routed = map_groups(
        cells.union(candidates), groups, partial(_route_candidates, groups=groups)
    )
    scored = map_groups(
        cells.union(routed),
        groups,
        _select_nearest_candidates,
        "key bigint, neighbour_id bigint, cosine double",
    )
    key_type = matrix.schema[key_col].dataType
    nearest = min_by("neighbour_id", struct(-col("cosine"), "neighbour_id")).cast(
        key_type
    )
    return scored.groupBy(col("key").cast(key_type).alias(key_col)).agg(
        nearest.alias("neighbour_id"), least(F.max("cosine"), lit(1.0)).alias("cosine")
    )
