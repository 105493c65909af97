"""Collinear chaining and alignment of the word matches between a target text and a source text."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyworks.llm.words import counts_to_bounds, concat_ranges

# Sentinel offset for an unreachable diagonal. It stays negative after one more edit.
_UNREACHABLE = -2


class Match(NamedTuple):
    """An ungapped match of `length` words at offsets `target` and `source`. Only interior words may differ."""

    target: int
    source: int
    length: int


class Alignment(NamedTuple):
    """Aligned target and source word ranges (end-exclusive) and the number of edits in the alignment."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class MatchRanges(NamedTuple):
    """One side of a batch of matches. Each spans `words` from `start` to `end` and may extend to `first` and `last`."""

    words: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    last: np.ndarray

    def surroundings(
        self, max_extension: int, width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield left (reversed), then right, `width`-word contexts with usable lengths capped at `max_extension`."""
        windows = sliding_window_view(np.pad(self.words, width), width)
        yield windows[self.start][:, ::-1], np.minimum(
            self.start - self.first, max_extension
        )
        yield windows[self.end + width], np.minimum(self.last - self.end, max_extension)


class PrefixMaxTree:
    """A Fenwick tree for prefix maximum queries that exclude the given index."""

    def __init__(self, size: int, min_value: tuple):
        self._nodes = [min_value] * (size + 1)

    def store(self, index: int, value: tuple) -> None:
        nodes, index = self._nodes, index + 1
        # Each node's range contains the previous one's, so stop at the first node that needs no update.
        while index < len(nodes) and nodes[index] < value:
            nodes[index] = value
            index += index & -index

    def largest_below(self, index: int) -> tuple:
        nodes, largest = self._nodes, self._nodes[0]
        while index:
            if nodes[index] > largest:
                largest = nodes[index]
            index &= index - 1
        return largest


def chain_scores(
    matches: Sequence[Match], seed_words: int, gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best score of a chain ending at each match, and each match's predecessor index (-1 if none).

    `matches` must be sorted by target. A match may follow another if it starts after the other's last seed in both
    texts. A chain scores its total match length minus `gap_cost` per word from that seed to that start, in each text.
    The penalty separates into one term per match, so the best predecessor is a prefix maximum over source positions.
    """
    last_seeds = [
        (target + length - seed_words, source + length - seed_words)
        for target, source, length in matches
    ]
    source_positions = sorted({source for _, source in last_seeds})
    if all(match.source <= source_positions[0] for match in matches):
        return [match.length for match in matches], [-1] * len(matches)
    pending = sorted(range(len(matches)), key=last_seeds.__getitem__, reverse=True)
    tree = PrefixMaxTree(len(source_positions), (float("-inf"), -1))
    scores = []
    predecessors = []
    for match in matches:
        while last_seeds[pending[-1]][0] < match.target:
            index = pending.pop()
            target, source = last_seeds[index]
            tree.store(
                bisect_left(source_positions, source),
                (scores[index] + gap_cost * (target + source), index),
            )
        prefix_max, predecessor = tree.largest_below(
            bisect_left(source_positions, match.source)
        )
        gain = prefix_max - gap_cost * (match.target + match.source)
        scores.append(match.length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
    return scores, predecessors


def chains(
    matches: Sequence[Match], seed_words: int, gap_cost: float
) -> Iterator[list[Match]]:
    """Partition the matches into disjoint chains, backtracking from the highest-scoring match first."""
    scores, predecessors = chain_scores(matches, seed_words, gap_cost)
    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Compute the Levenshtein distance using two bit vectors per dynamic programming column (Myers, 1999)."""
    word_masks: dict[int, int] = {}
    for pos, word in enumerate(left):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(left)) - 1
    v_plus, v_minus = full_mask, 0
    for word in right:
        match_mask = word_masks.get(word, 0) | v_minus
        diag_zero = ((match_mask & v_plus) + v_plus) ^ v_plus | match_mask
        h_plus = (v_minus | ~(diag_zero | v_plus)) << 1 | 1
        h_minus = (v_plus & diag_zero) << 1
        v_plus = (h_minus | ~(diag_zero | h_plus)) & full_mask
        v_minus = h_plus & diag_zero & full_mask
    return len(right) + v_plus.bit_count() - v_minus.bit_count()


def _bounded_edit_distance(left: list[int], right: list[int], max_gap: int) -> int:
    """Return the exact `edit_distance` if it is at most `max_gap`, otherwise some value greater than `max_gap`."""
    shorter, longer = (left, right) if len(left) < len(right) else (right, left)
    lower_bound = len(longer) - min(
        sum(map(set(shorter).__contains__, longer)), len(shorter)
    )
    return (
        lower_bound
        if lower_bound > max_gap or lower_bound == len(longer)
        else edit_distance(longer, shorter)
    )


@lru_cache(maxsize=256)
def _find_extensions(
    target: tuple[int, ...], source: tuple[int, ...], max_gap: int
) -> list[tuple[int, int, int]]:
    """Return the longest prefix alignments for increasing edit counts, as (target length, source length, edits).

    Tracks the furthest-reaching point on each diagonal (Ukkonen, 1985). Alignments end in matching words. The search
    stops after `max_gap` further edits without a better score. Cached because periodic text repeats the same inputs.
    """
    extensions = []
    wavefront = [0]
    edits = 0
    best_score = 0
    best_edits = 0
    target_length = len(target)
    length_diff = len(source) - len(target)
    while edits - best_edits <= max_gap:
        longest, next_wavefront = (0, 0), []
        prev_offset = candidate_offset = _UNREACHABLE
        for diagonal, offset in enumerate(wavefront, -edits):
            max_offset = (
                target_length
                if diagonal < length_diff
                else target_length + length_diff - diagonal
            )
            if not 0 <= offset <= max_offset:
                offset = _UNREACHABLE
            elif offset < max_offset and target[offset] == source[offset + diagonal]:
                while (
                    offset < max_offset and target[offset] == source[offset + diagonal]
                ):
                    offset += 1
                if offset >= longest[0]:
                    longest = offset, offset + diagonal
            next_wavefront.append(
                candidate_offset if candidate_offset > offset else offset + 1
            )
            candidate_offset = prev_offset if prev_offset > offset else offset + 1
            prev_offset = offset
        if longest[0] or not edits:
            extensions.append((*longest, edits))
        lookahead = slice(longest[0], longest[0] + max_gap + 1)
        if longest[0] == target_length or (
            not edits and set(target[lookahead]).isdisjoint(source[lookahead])
        ):
            break
        if longest[0] - 2 * edits > best_score:
            best_score = longest[0] - 2 * edits
            best_edits = edits
        wavefront = [*next_wavefront, candidate_offset, prev_offset]
        edits = edits + 1
    return extensions


@dataclass(frozen=True)
class Aligner:
    """Builds alignments with at least `min_words` target words and an identity of at least `min_identity`.

    An alignment has no gap of more than `max_gap` edits and extends up to `reach` words past either end of its chain.
    """

    min_words: int
    min_identity: float
    max_gap: int
    reach: int

    def align(
        self, chain: Sequence[Match], target: np.ndarray, source: np.ndarray
    ) -> Iterator[Alignment]:
        """Align a chain, split it at large gaps or where identity is too low, and extend each segment at both ends."""
        runs = list(self._equal_runs(chain, target, source))
        min_matches = int(self.min_words * self.min_identity)
        too_few_matches = sum(run.end - run.start for run in runs) < min_matches
        if (
            too_few_matches
            and sum(map(set(source.tolist()).__contains__, target.tolist()))
            < min_matches
        ):
            return
        gap_edits = [
            _bounded_edit_distance(
                target[a.end : b.start].tolist(),
                source[a.source_end : b.source_start].tolist(),
                self.max_gap,
            )
            for a, b in pairwise(runs)
        ]
        split_points = [
            i + 1 for i, edits in enumerate(gap_edits) if edits > self.max_gap
        ]
        segments = list(pairwise([0, *split_points, len(runs)])) if runs else []
        while segments:
            lo, hi = segments.pop()
            head = runs[lo]
            tail = runs[hi - 1]
            segment_edits = gap_edits[lo : hi - 1]
            merged = Alignment(
                head.start,
                tail.end,
                head.source_start,
                tail.source_end,
                sum(segment_edits),
            )
            if merged.identity >= self.min_identity:
                yield from self._extended(merged, target, source)
            else:
                split_point = (
                    max(
                        range(lo, hi - 1),
                        key=lambda i: (gap_edits[i], -abs(2 * i - lo - hi)),
                    )
                    + 1
                )
                segments += [(lo, split_point), (split_point, hi)]

    def align_verbatim(
        self, target: MatchRanges, source: MatchRanges
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an exact-match mask and left and right exact extension lengths for a batch of single-match chains.

        Where the mask is true, `align` would yield only that exact run, or nothing if it is shorter than `min_words`.
        """
        lengths = target.end - target.start
        offsets = np.arange(self.max_gap + 1)
        extensions = []
        is_equal = (
            target.words[concat_ranges(target.start, lengths)]
            == source.words[concat_ranges(source.start, lengths)]
        )
        is_exact = np.logical_and.reduceat(is_equal, counts_to_bounds(lengths)[:-1])
        contexts = (
            side.surroundings(self.reach, self.reach + len(offsets))
            for side in (target, source)
        )
        for (target_context, target_limit), (source_context, source_limit) in zip(
            *contexts, strict=True
        ):
            mismatches = target_context != source_context
            mismatches[:, -1] = True
            extensions.append(
                np.minimum(
                    mismatches.argmax(axis=1), np.minimum(target_limit, source_limit)
                )
            )
            lookahead = extensions[-1] + offsets[:, None]
            rows = np.arange(len(lengths))
            source_words = np.where(
                lookahead < source_limit, source_context[rows, lookahead], np.int64(-1)
            )
            for target_word in np.where(
                lookahead < target_limit, target_context[rows, lookahead], np.int64(-2)
            ):
                is_exact &= (source_words != target_word).all(axis=0)
        return is_exact, *extensions

    @staticmethod
    def _equal_runs(
        chain: Sequence[Match], target: np.ndarray, source: np.ndarray
    ) -> Iterator[Alignment]:
        end = source_end = 0
        for match in chain:
            overlap = max(end - match.target, source_end - match.source, 0)
            start = match.target + overlap
            source_start = match.source + overlap
            length = match.length - overlap
            end = start + length
            source_end = source_start + length
            mismatches = np.flatnonzero(
                target[start:end] != source[source_start:source_end]
            ).tolist()
            for left, right in pairwise([-1, *mismatches, length]):
                if right - left > 1:
                    yield Alignment(
                        start + left + 1,
                        start + right,
                        source_start + left + 1,
                        source_start + right,
                        0,
                    )

    def _extended(
        self, alignment: Alignment, target: np.ndarray, source: np.ndarray
    ) -> Iterator[Alignment]:
        """Yield the highest-scoring extension that satisfies `min_words` and `min_identity`, if any."""
        start, end, source_start, source_end, edits = alignment
        left_context = (
            words[:pos][::-1][: self.reach].tolist()
            for words, pos in ((target, start), (source, source_start))
        )
        right_context = (
            words[pos : pos + self.reach].tolist()
            for words, pos in ((target, end), (source, source_end))
        )
        extension_pairs = product(
            *(
                _find_extensions(*map(tuple, side), self.max_gap)
                for side in (left_context, right_context)
            )
        )
        best, best_score = None, (float("-inf"), 0)
        for (left, source_left, left_edits), (
            right,
            source_right,
            right_edits,
        ) in extension_pairs:
            length = left + end - start + right
            total_edits = edits + left_edits + right_edits
            if (
                length >= self.min_words
                and (score := (length - 2 * total_edits, -total_edits)) > best_score
            ):
                candidate = Alignment(
                    start - left,
                    end + right,
                    source_start - source_left,
                    source_end + source_right,
                    total_edits,
                )
                if candidate.identity >= self.min_identity:
                    best, best_score = candidate, score
        if best:
            yield best
