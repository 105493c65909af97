"""Compile byte-level regular expressions to minimal deterministic finite automata (DFAs).

Patterns must be ASCII and may use literals, character classes, groups, alternation, greedy quantifiers and the ``i``
flag. They are converted to Glushkov NFAs, determinised by subset construction and minimised by partition refinement.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from re import _compiler, _parser

import numpy as np

# Safe as a separator because this byte never occurs in valid UTF-8 and no pattern matches it.
TEXT_SEPARATOR = b"\xff"

_LANE_BYTES = 512
_SINGLE_BYTE_OPCODES = (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY)


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. `transitions` is (states, 256); bit ``r`` of `accepts` flags a match of pattern ``r``."""

    transitions: np.ndarray
    accepts: np.ndarray

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into vectorised lanes, each run speculatively from state 0. The start of each lane is then
        rescanned from the previous lane's actual final state until the two runs converge, which is usually immediate.
        """
        padded = data + TEXT_SEPARATOR * (-len(data) % _LANE_BYTES)
        lanes = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T
        )
        table = self.transitions.ravel() << 8
        states = np.empty(lanes.shape, np.int32)
        lane_states = np.zeros(lanes.shape[1], np.int32)
        for step, symbols in enumerate(lanes):
            states[step] = lane_states = table.take(lane_states + symbols)
        states = states.T.flatten()
        states_view = memoryview(states)
        table_view = memoryview(table)
        for pos in range(_LANE_BYTES, len(data), _LANE_BYTES):
            while (
                pos < len(data)
                and (state := table_view[states_view[pos - 1] + data[pos]])
                != states_view[pos]
            ):
                states_view[pos] = state
                pos += 1
        return states[: len(data)] >> 8

    def longest_match(self, data: bytes, start: int, stop: int) -> int:
        """Return the end offset (at most `stop`) of the longest match at `start`, or `start` if there is no match."""
        transitions = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        state = 0
        end = start
        dead_state = transitions[0, TEXT_SEPARATOR[0]]
        for pos in range(start, stop):
            state = transitions[state, data[pos]]
            if state == dead_state:
                break
            if accepts[state]:
                end = pos + 1
        return end

    def match_starts(self, data: bytes, ends: Sequence[int]) -> list[int]:
        """Return sorted start offsets of matches ending at `ends` (ascending). Requires a `backward` automaton."""
        transitions = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        starts, pos = [], len(data)
        for end in reversed(ends):
            if end <= pos:
                state = 0
                for pos in range(end - 1, -1, -1):
                    state = transitions[state, data[pos]]
                    if accepts[state]:
                        starts.append(pos)
                    if state == 0:
                        break
        return starts[::-1]


@dataclass
class _PositionNFA:
    """A Glushkov NFA with start state 0 and one state per byte-matching position in its patterns."""

    matches: list[list[bool]] = field(default_factory=lambda: [[False] * 256])
    follow: list[set[int]] = field(default_factory=lambda: [set()])

    def add(self, pattern: str) -> set[int]:
        """Add a pattern and return its accepting positions."""
        parsed = _parser.parse(pattern.encode("ascii"))
        last = self._sequence(parsed, {0}, parsed.state.flags)
        if 0 in last:
            raise ValueError(f"{pattern!r} matches the empty text.")
        return last

    def _sequence(self, nodes: Iterable[tuple], last: set[int], flags: int) -> set[int]:
        for opcode, args in nodes:
            if opcode in _SINGLE_BYTE_OPCODES:
                last = self._byte((opcode, args), last, flags)
            elif opcode is _parser.SUBPATTERN:
                _, add_flags, del_flags, body = args
                last = self._sequence(body, last, (flags | add_flags) & ~del_flags)
            elif opcode is _parser.BRANCH:
                last = set().union(
                    *(self._sequence(branch, last, flags) for branch in args[1])
                )
            elif opcode is _parser.MAX_REPEAT:
                last = self._repeat(*args, last, flags)
            else:
                raise ValueError(f"{opcode} is not supported in a rule.")
        return last

    def _byte(self, node: tuple, last: set[int], flags: int) -> set[int]:
        regex = _compiler.compile(_parser.SubPattern(_parser.State(), [node]), flags)
        self.matches.append(
            [
                byte not in TEXT_SEPARATOR and bool(regex.match(bytes([byte])))
                for byte in range(256)
            ]
        )
        self.follow.append(set())
        for position in last:
            self.follow[position].add(len(self.follow) - 1)
        return {len(self.follow) - 1}

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        body: Iterable[tuple],
        last: set[int],
        flags: int,
    ) -> set[int]:
        is_unbounded = max_count is _parser.MAXREPEAT
        exits = set() if min_count else set(last)
        entries = set()
        for count in range(1, (max(min_count, 1) if is_unbounded else max_count) + 1):
            predecessor, first_new_position = min(last), len(self.follow)
            last = self._sequence(body, last, flags)
            entries = {
                position
                for position in self.follow[predecessor]
                if position >= first_new_position
            }
            if count >= min_count:
                exits |= last
        if is_unbounded:
            for position in last:
                self.follow[position] |= entries
        return exits


def _determinise(
    nfa: _PositionNFA, accepting_sets: Sequence[set[int]], anywhere: bool
) -> Automaton:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes, then minimise it."""
    byte_classes, byte_to_class = np.unique(
        np.array(nfa.matches), axis=1, return_inverse=True
    )
    positions_by_class = [
        frozenset(np.flatnonzero(column).tolist()) for column in byte_classes.T
    ]
    restart = frozenset({0} if anywhere else ())
    subsets = [frozenset({0})]
    state_ids = {frozenset({0}): 0}
    rows = []
    for subset in subsets:
        reachable = frozenset().union(*(nfa.follow[position] for position in subset))
        targets = [
            reachable & class_positions | restart
            for class_positions in positions_by_class
        ]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        rows.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << bit for bit, last in enumerate(accepting_sets) if last & subset)
        for subset in subsets
    ]
    transitions, accepts = _minimise(np.array(rows), np.array(accepts, np.uint64))
    return Automaton(
        np.ascontiguousarray(transitions[:, byte_to_class.ravel()], np.int32), accepts
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's algorithm. Blocks are numbered in order of their first state."""
    block_ids = np.unique(accepts, return_inverse=True)[1]
    n_blocks = 0
    while True:
        signatures = np.column_stack([block_ids, block_ids[transitions]])
        _, representatives, refined_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        representatives, block_ids = np.unique(
            representatives[refined_ids.ravel()], return_inverse=True
        )
        if len(representatives) == n_blocks:
            return block_ids[transitions[representatives]], accepts[representatives]
        n_blocks = len(representatives)


def compile_anchored(pattern: str) -> Automaton:
    """Compile a DFA that accepts only full matches of the pattern."""
    nfa = _PositionNFA()
    return _determinise(nfa, [nfa.add(pattern)], anywhere=False)


def backward(pattern: str) -> Automaton:
    """Compile a reverse DFA that scans right to left and accepts at the start of each match."""
    nfa = _PositionNFA()
    reverse_follow = [nfa.add(pattern), *(set() for _ in nfa.follow[1:])]
    for position, successors in enumerate(nfa.follow[1:], start=1):
        for successor in successors:
            reverse_follow[successor].add(position)
    return _determinise(
        _PositionNFA(nfa.matches, reverse_follow), [nfa.follow[0]], anywhere=True
    )


def compile_multi_pattern(patterns: Sequence[str]) -> Automaton:
    """Compile an unanchored DFA for up to 64 patterns that accepts at least the shortest match from each start offset.

    Matches are not extended further, because unbounded suffixes would multiply the states of all other patterns.
    """
    if len(patterns) > 64:
        raise ValueError("One automaton holds at most 64 patterns.")
    nfa = _PositionNFA()
    accepting_sets = [nfa.add(pattern) for pattern in patterns]
    for position in set().union(*accepting_sets):
        nfa.follow[position] = set()
    return _determinise(nfa, accepting_sets, anywhere=True)
