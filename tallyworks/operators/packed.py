"""Shuffle billions of small integer records as compressed bundles, at a fraction of the cost of one row per record.

Records are the rows of an int64 matrix. Each map task assigns its records to numbered groups and emits one bundle per
group. A group's leading records are loaded at once and its trailing records are streamed in chunks, so memory stays
bounded for a hot key as long as every map task marks only a few of its records as leading.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BUNDLE_SCHEMA = "group int, trails boolean, records int, fields int, bundle binary"

# Approximate maximum number of records a task holds in memory.
CHUNK_RECORDS = 1 << 19

# Records per block, sized to fit in the CPU cache while their bytes are transposed.
_SLAB_RECORDS = 1 << 13

_GROUPS_PER_TASK = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def required_group_count(record_count: int) -> int:
    """Return the number of groups needed to hold `record_count` leading records."""
    return record_count // CHUNK_RECORDS + 1


def hash_to_group(keys: np.ndarray, groups: int) -> np.ndarray:
    """Hash int64 keys evenly across `groups` groups, regardless of patterns in the keys."""
    return ((keys.view(np.uint64) * _HASH_MULTIPLIER >> 32) * groups >> 32).astype(
        np.min_scalar_type(groups)
    )


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all `keys` are constant."""
    changes = np.zeros(len(keys[0]) + 1, bool)
    changes[0] = changes[-1] = True
    for key in keys:
        changes[1:-1] |= key[1:] != key[:-1]
    bounds = np.flatnonzero(changes)
    return bounds[:-1], bounds[1:] - bounds[:-1]


def chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate matrices into non-empty chunks of about `CHUNK_RECORDS` records, never splitting an input."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part)
        if size >= CHUNK_RECORDS:
            chunk = np.concatenate(buffer)
            buffer = []
            size = 0
            yield chunk
    if size:
        yield np.concatenate(buffer)


def iter_record_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Convert batches of non-null bigint and double columns to `chunks`. Doubles are bit-cast to int64."""
    return chunks(
        np.column_stack([column.to_numpy().view(np.int64) for column in batch.columns])
        for batch in batches
    )


def to_byte_planes(
    records: np.ndarray, row_indices: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Transpose the selected records into one plane per byte position, so that they compress well.

    Positions that are zero in all records are omitted. Returns a layout bitmask of the stored positions and the planes.
    """
    used = (
        np.array([np.bitwise_or.reduce(field) for field in records.T]).view(np.uint8)
        > 0
    )
    used[0] = True
    planes = np.empty((used.sum(), len(row_indices)), np.uint8)
    for start in range(0, len(row_indices), _SLAB_RECORDS):
        block = records.take(row_indices[start : start + _SLAB_RECORDS], axis=0).view(
            np.uint8
        )
        for plane, byte_index in zip(planes, np.flatnonzero(used), strict=True):
            plane[start : start + _SLAB_RECORDS] = block[:, byte_index]
    return np.packbits(used).tobytes(), planes


def from_byte_planes(
    parts: Iterable[tuple[bytes, bytes]],
) -> tuple[np.ndarray, list[int]]:
    """Decode one or more (layout, planes) pairs from `to_byte_planes` into records and per-part record counts."""
    reshaped = [
        (
            mask,
            np.frombuffer(data, np.uint8).reshape(int.from_bytes(mask).bit_count(), -1),
        )
        for mask, data in parts
    ]
    sizes = [planes.shape[1] for _, planes in reshaped]
    offset = 0
    records = np.zeros((sum(sizes), 8 * len(reshaped[0][0])), np.uint8)
    for layout, layout_parts in groupby(reshaped, itemgetter(0)):
        planes = np.concatenate(
            [part_planes for _, part_planes in layout_parts], axis=1
        )
        byte_indices = np.flatnonzero(np.unpackbits(np.frombuffer(layout, np.uint8)))
        for block in (
            planes[:, start : start + _SLAB_RECORDS]
            for start in range(0, planes.shape[1], _SLAB_RECORDS)
        ):
            for plane, byte_index in zip(block, byte_indices, strict=True):
                records[offset : offset + len(plane), byte_index] = plane
            offset += block.shape[1]
    return records.view(np.int64), sizes


def pack_bundles(
    records: np.ndarray, groups: np.ndarray, trails: bool = False
) -> pa.RecordBatch:
    """Pack records into one `BUNDLE_SCHEMA` row per group ID in `groups`, preserving order within each bundle."""
    order = np.argsort(groups, kind="stable")
    codec = pa.Codec("zstd")
    starts, sizes = find_runs(groups[order])
    layout, planes = to_byte_planes(np.ascontiguousarray(records), order)
    # Compress the key (the first field) separately: its high-entropy bytes would hurt compression of the other fields.
    parts = [part for part in np.split(planes, [layout[0].bit_count()]) if len(part)]

    def compress_bundle(start: int, end: int) -> bytes:
        return b"".join(
            [
                layout,
                *(
                    codec.compress(part[:, start:end].ravel(), asbytes=True)
                    for part in parts
                ),
            ]
        )

    columns = {
        "group": groups[order[starts]].astype(np.int32),
        "trails": np.full(len(starts), trails),
        "records": sizes.astype(np.int32),
        "fields": np.full(len(starts), records.shape[1], np.int32),
        "bundle": pa.array(
            list(map(compress_bundle, starts, starts + sizes)), pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _unpack_bundles(rows: Iterable[dict]) -> np.ndarray:
    codec = pa.Codec("zstd")

    def decompress_bundle(row: dict) -> tuple[bytes, bytes]:
        layout = row["bundle"][: row["fields"]]
        data = memoryview(row["bundle"])[row["fields"] :]
        return layout, codec.decompress(
            data, int.from_bytes(layout).bit_count() * row["records"], asbytes=True
        )

    return from_byte_planes(map(decompress_bundle, rows))[0]


def _iter_unpacked_chunks(rows: Iterable[dict]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += row["records"]
        if size >= CHUNK_RECORDS:
            yield _unpack_bundles(buffer)
            buffer, size = [], 0
    if buffer:
        yield _unpack_bundles(buffer)


def map_groups(
    bundles: DataFrame,
    groups: int,
    func: Callable[[np.ndarray, Iterator[np.ndarray]], Iterable],
    schema: str = BUNDLE_SCHEMA,
    gather: Callable[[Iterator], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Shuffle `bundles` and call `func` with the leading and trailing records of each group that has leading records.

    `func` yields record batches, or values that `gather` combines into batches across all groups in a partition.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group_rows in groupby(rows, itemgetter("group")):
            sections = groupby(group_rows, itemgetter("trails"))
            is_trailing, first_section = next(sections)
            if not is_trailing:
                yield from func(
                    _unpack_bundles(first_section),
                    _iter_unpacked_chunks(
                        row for _, section in sections for row in section
                    ),
                )

    parallelism = bundles.sparkSession.sparkContext.defaultParallelism
    partitioned = bundles.repartition(
        max(groups // _GROUPS_PER_TASK, min(groups, 4 * parallelism)), "group"
    )
    return partitioned.sortWithinPartitions("group", "trails").mapInArrow(
        lambda batches: gather(process_partition(batches)), schema
    )
