import numpy as np
import pyarrow as pa

from tallyworks.operators.packed import (
    BUNDLE_SCHEMA,
    pack_bundles,
    from_byte_planes,
    hash_to_group,
    map_groups,
    iter_record_chunks,
    to_byte_planes,
)
from tests.support import assert_rows


def test_map_groups_delivers_trailing_records_after_leading_records(spark):
    keys = [-(1 << 63), -1, *range(50), (1 << 63) - 1]
    df = spark.createDataFrame(
        [(key, copy) for copy in range(4) for key in keys], "key bigint, copy bigint"
    )

    def pack_batches(batches):
        for records in iter_record_chunks(batches):
            for is_trailing in (True, False):
                subset = records[(records[:, 1] > 0) == is_trailing]
                yield pack_bundles(subset, hash_to_group(subset[:, 0], 7), is_trailing)

    def flag_matching_keys(leading, trailing):
        for key, copy in map(np.transpose, trailing):
            yield pa.record_batch(
                {"key": key, "copy": copy, "led": np.isin(key, leading[:, 0])}
            )

    actual = map_groups(
        df.mapInArrow(pack_batches, BUNDLE_SCHEMA),
        7,
        flag_matching_keys,
        "key bigint, copy bigint, led boolean",
    )
    assert_rows(actual, [(key, copy, True) for key in keys for copy in (1, 2, 3)])


def test_byte_planes_omit_unused_bytes_and_round_trip():
    small = np.column_stack(
        [np.arange(20_000), np.zeros(20_000, np.int64), np.arange(20_000) % 3 << 32]
    )
    extreme = np.array([[-(1 << 63), -1, (1 << 63) - 1], [0, 0, 0]])
    arrays = [small, small[:0], extreme, extreme[1:], small, small]
    encoded = [
        to_byte_planes(records, np.arange(len(records))[::-1]) for records in arrays
    ]
    assert [len(planes) for _, planes in encoded] == [3, 1, 18, 1, 3, 3]
    decoded, sizes = from_byte_planes(
        (layout, planes.tobytes()) for layout, planes in encoded
    )
    assert sizes == list(map(len, arrays))
    assert np.array_equal(
        decoded, np.concatenate([records[::-1] for records in arrays])
    )
