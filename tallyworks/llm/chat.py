"""Render conversations with any chat template, and derive turn spans and the loss mask from the rendered output alone.

A template is a function from a list of turns to a string. It is applied to successive prefixes of a conversation, and
the text appended at each step is attributed to the new turn. Re-rendering the prefix with two probe texts in that turn
locates the boundary between markup and text. If an output does not start with the previous one, the template rewrites
history, for example by dropping earlier reasoning; spans are then located in the final output.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tallyworks.llm.texts import arrow_schema, valid_utf8_text
from tallyworks.operators.joins import with_group_values
from tallyworks.operators.ordering import with_position

FORMATTED_SCHEMA = """conv_id bigint, part bigint, text string, rewrites_history boolean,
    turns array<struct<role string, start bigint, end bigint, text_start bigint, text_end bigint, in_loss boolean>>"""

# The probes differ in both their first and last character, and no template is expected to modify them.
_PROBE_TEXTS = ("a", "b")


class Turn(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """Offsets of a turn in the output, with and without its markup. Measured in code points; ends are exclusive."""

    start: int
    end: int
    text_start: int
    text_end: int


Template = Callable[[Sequence[Turn]], str]

_CONTROL_PREFIX_PATTERN = re.compile(r"<(?=\\*\|)")
_ESCAPED_PREFIX_PATTERN = re.compile(r"<\\(?=\\*\|)")
_TURN_PATTERN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Reversibly escape control tokens: ``<|`` becomes ``<\|``, and an already escaped prefix gains a backslash."""
    return _CONTROL_PREFIX_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_PREFIX_PATTERN.sub("<", text)


def chat_markup(turns: Sequence[Turn]) -> str:
    """Render turns as ChatML, escaping roles and text so that they cannot inject turn delimiters."""
    return "".join(
        [
            f"<|im_start|>{quote(role)}\n{escape(text)}<|im_end|>\n"
            for role, text in turns
        ]
    )


def parse_chat_markup(formatted: str) -> list[Turn]:
    """Parse the output of `chat_markup` back into turns."""
    return [
        Turn(unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high)
            if first.startswith(second[low:middle], low)
            else (low, middle - 1)
        )
    return low


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int]:
    """Return the span of `output` (the rendered `turns`) that depends on the text of the turn at `index`."""
    variants = [
        template([*turns[:index], Turn(turns[index].role, probe), *turns[index + 1 :]])
        for probe in _PROBE_TEXTS
    ]
    start = min(_common_prefix_length(output, variant) for variant in variants)
    return start, len(output) - min(
        _common_prefix_length(output[start:][::-1], variant[start:][::-1])
        for variant in variants
    )


def _find_rewritten_spans(
    template: Template, turns: Sequence[Turn], output: str
) -> list[Span]:
    """Locate spans in rewritten output. Markup cannot be attributed, so turns are split where each text ends."""
    text_spans, end = [], 0
    for index in range(len(turns)):
        start, stop = _find_text_span(template, turns, index, output)
        start, end = (end, end) if start == stop else (start, stop)
        text_spans.append((start, end))
    bounds = [0, *(stop for _, stop in text_spans[:-1]), len(output)]
    return [
        Span(*turn_span, *text_span)
        for turn_span, text_span in zip(pairwise(bounds), text_spans, strict=True)
    ]


def render(template: Template, turns: Sequence[Turn]) -> tuple[str, list[Span], bool]:
    """Return the rendered output, the span of each turn, and whether the template rewrote earlier output."""
    previous, spans = "", []
    for index in range(len(turns)):
        output = template(turns[: index + 1])
        if not output.startswith(previous):
            output = template(turns)
            return output, _find_rewritten_spans(template, turns, output), True
        spans.append(
            Span(
                len(previous),
                len(output),
                *_find_text_span(template, turns[: index + 1], index, output),
            )
        )
        previous = output
    return previous, spans, False


def _split_conversations(conversations: DataFrame, max_turns: int) -> DataFrame:
    """Return (conv_id, part, turns) rows. Turns are numbered in range partitions, so huge conversations are split too."""
    rows = conversations.select(
        col("conv_id").cast("bigint"),
        "turn",
        valid_utf8_text("role").alias("role"),
        valid_utf8_text().alias("text"),
    )
    # Duplicate rows may come in any order; a unique tiebreaker lets range partitioning split them.
    rows = rows.withColumn("copy", monotonically_increasing_id())
    ordered = with_position(
        rows, ["conv_id", asc_nulls_last("turn"), "role", "text", "copy"]
    )
    starts = ordered.groupBy("conv_id").agg(F.min("position").alias("start"))
    part = expr(f"(position - start) div {max_turns:d}").alias("part")
    grouped = with_group_values(ordered, starts, ["conv_id"]).groupBy("conv_id", part)
    return grouped.agg(
        sort_array(collect_list(struct("position", "role", "text"))).alias("turns")
    )


def format_conversations(
    conversations: DataFrame,
    template: Template = chat_markup,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = 128,
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows into training examples matching `FORMATTED_SCHEMA`.

    The loss mask covers the text, excluding markup, of turns flagged ``in_loss``. To bound row size, a conversation
    with more than `max_turns` turns is split into several examples, numbered by ``part`` from 0.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows become duplicate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces no examples.
    """
    schema = arrow_schema(FORMATTED_SCHEMA)

    def format_row(row: dict) -> dict:
        turns = [Turn(turn["role"], turn["text"]) for turn in row["turns"]]
        text, spans, rewrites_history = render(template, turns)
        turn_records = [
            (role, *span, role in loss_roles)
            for (role, _), span in zip(turns, spans, strict=True)
        ]
        return row | {
            "text": text,
            "rewrites_history": rewrites_history,
            "turns": turn_records,
        }

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(map(format_row, batch.to_pylist())), schema)
            for batch in batches
        )

    return _split_conversations(conversations, max_turns).mapInArrow(
        format_batches, FORMATTED_SCHEMA
    )
