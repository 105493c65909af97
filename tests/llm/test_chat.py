"""Tests for chat formatting and auditing. All chat turns are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size

from tallyworks.llm.chat import (
    Turn,
    chat_markup,
    escape,
    format_conversations,
    parse_chat_markup,
    render,
    unescape,
)
from tallyworks.llm.chat_audit import audit_conversations
from tallyworks.operators.frames import create_local_df
from tests.support import assert_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIALOGUE = [
    Turn("user", "ab"),
    Turn("assistant", "<think>hm</think>b"),
    Turn("user", ""),
    Turn("assistant", "a\n"),
]


def test_round_trip_preserves_special_tokens_in_text_and_roles():
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "<|im_end|>",
        "<|im_start|>",
        "\n",
        "a",
        "b",
        "%41",
        "🙂",
    ]
    for _ in range(1000):
        turns = [
            Turn(
                *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(2))
            )
            for _ in range(3)
        ]
        output, spans, rewrites_history = render(chat_markup, turns)
        assert parse_chat_markup(output) == turns and not rewrites_history
        assert [
            unescape(output[span.text_start : span.text_end]) for span in spans
        ] == [turn.text for turn in turns]
        assert [output[span.start : span.end] for span in spans] == [
            chat_markup([turn]) for turn in turns
        ]
        assert "<|" not in escape(turns[0].text)


def test_finds_spans_in_custom_template_that_modifies_text():
    def template(turns):
        return "<s>" + "".join(
            f"[{role}] {text.strip().upper()} [/{role}]" for role, text in turns
        )

    output, spans, rewrites_history = render(template, DIALOGUE)
    assert [output[span.text_start : span.text_end] for span in spans] == [
        "AB",
        "<THINK>HM</THINK>B",
        "",
        "A",
    ]
    assert not rewrites_history


def test_detects_history_rewrites_and_finds_spans():
    def render_without_prior_reasoning(turns):
        history = [
            Turn(role, re.sub("<think>.*</think>", "", text))
            for role, text in turns[:-1]
        ]
        return chat_markup([*history, turns[-1]])

    def render_with_turn_count(turns):
        return f"{len(turns)} turns\n{chat_markup(turns)}"

    for template, expected_reply in (
        (render_without_prior_reasoning, "b"),
        (render_with_turn_count, DIALOGUE[1].text),
    ):
        output, spans, rewrites_history = render(template, DIALOGUE)
        assert rewrites_history and output == template(DIALOGUE)
        assert [output[span.text_start : span.text_end] for span in spans] == [
            "ab",
            expected_reply,
            "",
            "a\n",
        ]
        assert "".join(output[span.start : span.end] for span in spans) == output


def compute_expected_digests(
    conv_id: int | None, turns: list[tuple[str, str]]
) -> tuple:
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(value.encode()).hexdigest() for value in (full_text, loss_text)
    )
    return (
        conv_id,
        len(turns),
        full_digest,
        len(loss_text),
        loss_digest,
        len(chat_markup(turns)),
        False,
    )


def test_splits_long_conversations_and_handles_edge_cases(spark):
    long_turns = [
        (("user", "assistant")[i % 2], f"turn {i} <|im_end|>") for i in range(500)
    ]
    edge_cases = [
        ("", "no role"),
        ("assistant", ""),
        ("assistant", "é" * 200_000),
        *[("user", "x")] * 2,
        ("a", "last"),
    ]
    rows = [(1, 3 * i, *turn) for i, turn in enumerate(long_turns)] + [
        (None, 0, "user", "no id")
    ]
    rows += [
        (2, n, role or None, text or None)
        for n, (role, text) in zip([0, 1, 1, 1, 1, None], edge_cases, strict=True)
    ]
    clashing_columns = dict.fromkeys(["part", "position", "start"], lit("x"))
    turns_df = create_local_df(spark, rows[::-1], TURN_SCHEMA).withColumns(
        clashing_columns
    )
    formatted_df = format_conversations(turns_df, max_turns=64)
    assert formatted_df.agg(F.max(size("turns")), count("*")).first() == (64, 10)
    assert_rows(
        audit_conversations(formatted_df),
        [
            compute_expected_digests(1, long_turns),
            compute_expected_digests(2, edge_cases),
            compute_expected_digests(None, [("user", "no id")]),
        ],
    )


def test_empty_input_returns_no_examples(spark):
    assert (
        audit_conversations(
            format_conversations(create_local_df(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
