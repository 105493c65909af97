"""Re-parse formatted conversations to verify that no turn was dropped and the loss mask covers the right text."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.llm.chat import parse_chat_markup, unescape
from tallyworks.llm.texts import arrow_schema

DIGESTS_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, rewrites_history boolean"""

_ROWS_PER_BATCH = 4096


def _compute_digests(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    row = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        for role, text in parse_chat_markup(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            row["n_turns"] += 1
        for span in part["turns"]:
            if span["in_loss"]:
                loss_text = unescape(
                    part["text"][span["text_start"] : span["text_end"]]
                )
                loss_hash.update(loss_text.encode())
                row["loss_chars"] += len(loss_text)
        row["formatted_chars"] += len(part["text"])
        row["rewrites_history"] |= part["rewrites_history"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Return one `DIGESTS_SCHEMA` row per conversation formatted with `chat_markup`.

    ``turns_sha256`` hashes the role and text of every parsed turn, each followed by a newline, and ``loss_sha256``
    hashes the unescaped text under the loss mask. SHA-256 is sequential, so a conversation's parts are streamed in
    order through a single task rather than collected in memory.
    """
    schema = arrow_schema(DIGESTS_SCHEMA)

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _compute_digests(*conversation)
            for conversation in groupby(parts, key=lambda part: part["conv_id"])
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_batches, DIGESTS_SCHEMA)
    )
