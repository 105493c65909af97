"""Scan text for credentials using a single deterministic finite automaton (DFA) for all rules."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.llm.automaton import (
    TEXT_SEPARATOR,
    Automaton,
    compile_anchored,
    backward,
    compile_multi_pattern,
)
from tallyworks.llm.texts import list_array, map_text_blocks, struct_array
from tallyworks.llm.words import concat_utf8

# Larger blocks let the DFA process more lanes in each vectorized step.
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Rule:
    """Matches `lead` followed by `secret`. A match is reported if the secret has at least `min_length` characters."""

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})(?:{self.secret})"


GENERIC_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        12,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of widely used tokens and key files.
FORMAT_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 32),
    Rule("google", r"AIza[\w-]+", 39),
    Rule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", 40),
    Rule("bearer", r"[\w.~+/=-]+", 24, lead=r"(?i:authorization): *Bearer +"),
    Rule("url_password", r"[^\s/:@]+@", 5, lead=r"://[^\s/:@]+:"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)


@dataclass(frozen=True)
class _MatchResolver:
    """Resolves the positions where the combined DFA matched a rule into that rule's full match spans."""

    forward: Automaton
    backward: Automaton
    lead: Automaton | None
    min_length: int

    def matches(
        self, data: bytes, candidate_ends: list[int]
    ) -> Iterator[tuple[int, int]]:
        end = 0
        for start in self.backward.match_starts(data, candidate_ends):
            if start >= end:
                end = self.forward.longest_match(data, start, len(data))
                secret_start = (
                    self.lead.longest_match(data, start, end - 1)
                    if self.lead
                    else start
                )
                if (
                    len(data[secret_start:end].decode(errors="ignore"))
                    >= self.min_length
                ):
                    yield start, end


@dataclass(frozen=True)
class Scanner:
    kinds: pa.Array
    search: Automaton
    extents: list[_MatchResolver]

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return a list of (kind, start, end) spans for each text in a block."""
        data, bounds = concat_utf8(texts, TEXT_SEPARATOR)
        states = self.search.states_after(data)
        hit_positions = np.flatnonzero((self.search.accepts != 0).take(states))
        rule_masks = self.search.accepts[states[hit_positions]]
        matches = sorted(
            (start, rule_id, end)
            for rule_id, resolver in enumerate(self.extents)
            for start, end in resolver.matches(
                data, (hit_positions[rule_masks >> rule_id & 1 == 1] + 1).tolist()
            )
        )
        starts, rule_ids, ends = np.array(matches, np.int64).reshape(-1, 3).T
        text_starts = bounds[np.searchsorted(bounds, starts, "right") - 1]
        continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
        char_starts, char_ends, text_offsets = (
            pos - np.searchsorted(continuations, pos)
            for pos in (starts, ends, text_starts)
        )
        spans = struct_array(
            kind=self.kinds.take(rule_ids),
            start=char_starts - text_offsets,
            end=char_ends - text_offsets,
        )
        return list_array(spans, np.searchsorted(starts, bounds))


def compile_rules(rules: Sequence[Rule]) -> Scanner:
    def build_resolver(rule: Rule) -> _MatchResolver:
        lead = compile_anchored(rule.lead) if rule.lead else None
        return _MatchResolver(
            compile_anchored(rule.pattern),
            backward(rule.pattern),
            lead,
            rule.min_length,
        )

    kinds = pa.array([rule.kind for rule in rules], pa.string())
    return Scanner(
        kinds,
        compile_multi_pattern([rule.pattern for rule in rules]),
        list(map(build_resolver, rules)),
    )


def with_secrets(
    docs: DataFrame, rules: Sequence[Rule] = GENERIC_RULES + FORMAT_RULES
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) spans sorted by start and then by rule.

    Offsets are in code points and the end is exclusive. A single pass over the bytes checks all rules; per-rule DFAs
    run only around hits to find the match boundaries. Each rule's matches are leftmost-longest and non-overlapping,
    but matches from different rules may overlap. A match whose secret is too short is not reported, but still consumes
    its input. Requires no shuffle.

    Each row is scanned independently, including duplicates; null or empty text yields no secrets. Other columns of
    any type pass through unchanged, but an existing ``secrets`` column is overwritten.
    """
    scanner = compile_rules(rules)
    schema = "array<struct<kind string, start bigint, end bigint>>"
    return docs.withColumn(
        "secrets",
        map_text_blocks(
            lambda blocks: map(scanner.spans, blocks), schema, _BLOCK_BYTES
        ),
    )
