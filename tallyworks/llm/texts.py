"""How texts reach the array code inside tasks, and how findings get back to their documents."""

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.operators.joins import prepare_lookup

# Small enough for a block's working arrays to stay in the processor's cache.
BLOCK_BYTES = 1 << 19


def valid_utf8_text(name: str = "text") -> Column:
    """A text column as valid UTF-8, with null read as empty."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def text_key() -> Column:
    """Sixteen bytes that stand for a row's text. Unlike ``doc_id`` they are never null, and copies share them."""
    return unhex(md5(coalesce(col("text").cast("string"), lit(""))))


def temp_column_name() -> str:
    """A name for a working column that cannot clash with a column of the caller's."""
    return f"_work{uuid4().int}"


def join_results(
    docs: DataFrame, findings: DataFrame, key: Column
) -> tuple[DataFrame, str]:
    """Attach to each document the row of `findings` whose unique column ``key`` equals its `key`.

    Returns the documents and the name of their new struct column, which is null where nothing was found.
    """
    name = temp_column_name()
    joined_on = temp_column_name()
    lookup = prepare_lookup(
        findings.select("key", struct(*findings.drop("key").columns).alias("found"))
    )
    return (
        docs.join(lookup.toDF(joined_on, name), key == col(joined_on), "left").drop(
            joined_on
        ),
        name,
    )


def block_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut a column into runs of about `limit` bytes. A text is never cut, so a long one makes its block longer."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    firsts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def text_blocks(
    columns: Iterable[pa.Array], limit: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """The texts of successive columns, in non-empty blocks of about `limit` bytes."""
    return (texts[rows] for texts in columns for rows in block_slices(texts, limit))


def row_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of successive batches, in non-empty blocks with about `limit` bytes of ``text``."""
    return (
        batch[rows] for batch in batches for rows in block_slices(batch["text"], limit)
    )


def map_text_blocks(
    task: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    kind: str,
    limit: int = BLOCK_BYTES,
) -> Column:
    """A column computed from ``text``. `task` turns one partition's blocks of texts into equally long results."""

    def over_blocks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from task(text_blocks(columns, limit))

    return arrow_udf(over_blocks, kind)(valid_utf8_text())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[at] for row in rows] for at in range(len(schema))], schema=schema
    )


def iter_struct_lists(lists: pa.ListArray, *names: str) -> Iterator[list[tuple]]:
    """The named numbers of each row's structs, many times faster than ``to_pylist``. A null list is empty."""
    fields, first = [lists.flatten().field(name).to_numpy() for name in names], 0
    for last in np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist():
        yield (
            list(zip(*(field[first:last].tolist() for field in fields), strict=True))
            if first < last
            else []
        )
        first = last


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A column whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
