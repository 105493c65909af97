"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.streaming.lateness import EVENT_TIME, with_event_time_watermark


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], time_col: str, max_delay: str | None = None
) -> DataFrame:
    """Keep one complete row per key. State holds only the keys, and never expires unless `max_delay` is set.

    Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would be shuffled to one
    task. To limit this skew, each Arrow batch is deduplicated first.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    pre_deduped_df = df.mapInArrow(deduplicate_batches, df.schema)
    if max_delay is None:
        return pre_deduped_df.dropDuplicates(keys)
    return (
        with_event_time_watermark(pre_deduped_df, time_col, max_delay)
        .dropDuplicatesWithinWatermark(keys)
        .drop(EVENT_TIME)
    )
