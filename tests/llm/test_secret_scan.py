"""Tests for secret scanning. All credentials are fake."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import queries
from tallyworks.llm.automaton import compile_anchored, compile_multi_pattern
from tallyworks.llm.secret_scan import (
    FORMAT_RULES,
    GENERIC_RULES,
    compile_rules,
    with_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, assert_columns_preserved, documents
from tests.support import assert_rows, source

RULES = GENERIC_RULES + FORMAT_RULES
FRAGMENTS = [
    *"token Secret PASSWD api_key apikey AKIA ghp_ xoxb- sk_live_ AIza eyJ .eyJ :// @ = = : . ' \" é 🙂 \n".split(
        " "
    ),
    *(
        " ",
        " ",
        "ABCDEFG123",
        "0123abcd",
        "deadbeef",
        "zZ9_-",
        "Authorization: Bearer ",
        "ſecret=",
        "toKen=",
    ),
    *("-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"),
]


def by_backtracking(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f"(?:{rule.lead})(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_automaton_spans_match_per_rule_regex_search():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(4000)]
    texts += [
        "ghp_" + "Ab1" * 12,
        "sk_live_" + "Xy" * 12,
        "AIza" + "q_" * 18,
        "eyJhb.eyJzd." + "S" * 30,
    ]
    texts += [
        "é" * 700 + "password = '" + "a1" * 5000,
        "token=secret = 'abcdefghijklmnop'",
        "0123abcd",
        "deadbeef",
    ]
    actual = compile_rules(RULES).spans(pa.array(texts)).to_pylist()
    assert [[tuple(span.values()) for span in spans] for spans in actual] == list(
        map(by_backtracking, texts)
    )
    assert {span["kind"] for spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


@pytest.mark.parametrize(
    "pattern",
    ["(ab|a)*b?c", "a{2,4}(b*c)+", "(a?b?){2,}c", "(?i:a)[^b]c{3}", "(a+|b)+.c"],
)
def test_compiled_patterns_agree_with_re_fullmatch(pattern):
    automaton = compile_anchored(pattern)
    rng = random.Random(2)
    for _ in range(3000):
        data = bytes(rng.choices(b"aAbcc", k=rng.randint(1, 7)))
        assert (automaton.longest_match(data, 0, len(data)) == len(data)) == bool(
            re.fullmatch(pattern.encode(), data)
        )


def test_automata_are_minimal():
    assert len(compile_anchored("(a|b)*abb").accepts) == 4 + 1
    assert len(compile_multi_pattern(["ab|cb|db"]).accepts) == 3


@pytest.mark.parametrize("pattern", [r"a\b", "a*", "a+?", r"(a)\1"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        compile_anchored(pattern)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (1, "🙂 token: abcdef0123456789 and AKIAABCDEFGHIJKLMN")]
    scanned = with_secrets(documents(spark, rows).withColumn("secrets", lit(0)))
    assert_columns_preserved(scanned)
    expected = [
        (doc_id, [start for _, start, _ in by_backtracking(text)])
        for doc_id, text in rows
    ]
    assert_rows(scanned.select("doc_id", "secrets.start"), expected)
    assert with_secrets(documents(spark, [])).collect() == []


def test_secret_findings_job_reports_all_spans(spark, typical):
    docs = source(typical, "documents")
    spans_per_doc = list(map(by_backtracking, docs.text))
    formatted_spans = [
        ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        for spans in spans_per_doc
    ]
    assign_counts = [
        sum(kind == "assign" for kind, _, _ in spans) for spans in spans_per_doc
    ]
    result = queries.secret_findings(spark, typical).select(
        "doc_id", "spans", "n_assign"
    )
    assert_rows(result, zip(docs.doc_id, formatted_spans, assign_counts, strict=True))
