"""Exact SentencePiece encoding by backtracking, and decoding.

A row of pieces is what merging would make of their text exactly if every two neighbours are compatible: merged again
from their characters, they come out as the same two pieces. So the encoder takes the longest piece that is compatible
with the one before, and steps back when there is none. The encoding of each prefix is unique, so a position from
which it failed once can be struck off for good, and the work is linear in the length of the text.
"""

import re
from array import array
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyworks.llm.piece_model import PieceType, PieceModel
from tallyworks.llm.texts import (
    list_array,
    map_text_blocks,
    struct_array,
    temp_column_name,
)
from tallyworks.llm.words import counts_to_bounds

SPACE_MARK = "▁"

_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHE_CHARACTERS = 8_000_000
_NO_MERGE = float("-inf")
# A control id shows nothing but parts the bytes around it, so it passes for a byte that no character contains.
_CONTROL_BYTE = b"\xff"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class _BoundedCache(dict):
    """The results of a function by argument; it starts afresh when it holds too many or too long ones."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute, self._characters = compute, 0

    def __missing__(self, key: Hashable) -> object:
        self._characters += len(key)
        if len(self) >= _MAX_CACHE_ENTRIES or self._characters > _MAX_CACHE_CHARACTERS:
            self.clear()
            self._characters = len(key)
        value = self[key] = self._compute(key)
        return value


def _parse_byte_piece(piece: str) -> int:
    return int(piece.strip("<>"), 16)


def _build_pretokenizer_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Cuts a text only where no piece can reach across, so that its words can be encoded and remembered one by one.

    That is before spaces, and before punctuation: full stops, commas and whatever precedes punctuation in a piece.
    """
    neighbours = {
        pair for piece in pieces for pair in pairwise(piece.lstrip(SPACE_MARK))
    }
    if any(right == SPACE_MARK for _, right in neighbours):
        return re.compile(".+", re.DOTALL)
    marks = {".", ","}
    while more := {left for left, right in neighbours if right in marks} - marks:
        marks |= more
    punctuation = re.escape("".join(sorted(marks)))
    return re.compile(f"{SPACE_MARK}*[{punctuation}]*[^{SPACE_MARK}{punctuation}]*")


class Encoder:
    """Encodes blocks of texts within one task."""

    def __init__(self, model: PieceModel):
        self._prefix = SPACE_MARK if model.dummy_prefix else ""
        self._scores = {}
        self._packed_ids = {}
        self._packed_bytes = {}
        for number, (piece, score, kind) in enumerate(
            zip(model.pieces, model.scores, model.kinds, strict=True)
        ):
            if kind == PieceType.NORMAL:
                self._scores[piece], self._packed_ids[piece] = (
                    score,
                    array("i", [number]).tobytes(),
                )
            elif kind == PieceType.BYTE:
                self._packed_bytes[_parse_byte_piece(piece)] = array(
                    "i", [number]
                ).tobytes()
        self._matcher = ahocorasick.Automaton()
        for piece in self._scores:
            if len(piece) > 1:
                self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()
        self._split = _build_pretokenizer_pattern(self._scores).findall
        self._shorter = _BoundedCache(self._longest_proper_prefix)
        self._compatible = _BoundedCache(self._survives_merging)
        self._words = _BoundedCache(self._encode_word)

    def _longest_proper_prefix(self, piece: str) -> str:
        prefix = piece[:-1]
        return (
            prefix
            if len(prefix) <= 1 or prefix in self._scores
            else self._shorter[prefix]
        )

    def _survives_merging(self, neighbours: tuple[str, str]) -> bool:
        symbols = list("".join(neighbours))
        score_of = self._scores.get
        scores = [
            score_of(left + right, _NO_MERGE) for left, right in pairwise(symbols)
        ]
        while scores and (best := max(scores)) > _NO_MERGE:
            at = scores.index(best)
            symbols[at] += symbols.pop(at + 1)
            del scores[at]
            if at < len(scores):
                scores[at] = score_of(symbols[at] + symbols[at + 1], _NO_MERGE)
            if at:
                scores[at - 1] = score_of(symbols[at - 1] + symbols[at], _NO_MERGE)
        return symbols == list(filter(None, neighbours))

    def _encode_word(self, word: str) -> bytes:
        longest = [*word, ""]
        for last, (reach, piece) in self._matcher.iter(word):
            longest[last - reach] = piece
        compatible = self._compatible
        shorter = self._shorter
        size = len(word)
        failed = bytearray(size // 8 + 1)
        taken, at, piece = [""], 0, longest[0]
        while at < size:
            end = at + len(piece)
            if not piece:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(taken[-1])
                piece = shorter[taken.pop()]
            elif compatible[taken[-1], piece] and not failed[end >> 3] >> (end & 7) & 1:
                taken.append(piece)
                at, piece = end, longest[end]
            else:
                piece = shorter[piece]
        return b"".join(
            [
                self._packed_ids.get(piece) or self._as_bytes(piece)
                for piece in taken[1:]
            ]
        )

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(map(self._packed_bytes.get, character.encode()))

    def _encode_text(self, text: str) -> bytes:
        marked = self._prefix + text.replace(" ", SPACE_MARK) if text else ""
        return b"".join(map(self._words.__getitem__, self._split(marked)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [self._encode_text(text) for text in texts.to_pylist()]
        return list_array(
            np.frombuffer(b"".join(packed), np.int32),
            counts_to_bounds([len(ids) // 4 for ids in packed]),
        )

    def close(self) -> None:
        """Free the remembered words now; the worker process lives on to serve other tasks."""
        self._words.clear()
        self._compatible.clear()


class Decoder:
    """Decodes blocks of id lists within one task."""

    def __init__(self, model: PieceModel):
        def surface(piece: str, kind: int) -> bytes:
            if kind == PieceType.BYTE:
                return bytes([_parse_byte_piece(piece)]).replace(_CONTROL_BYTE, b"\xfe")
            if kind == PieceType.CONTROL:
                return _CONTROL_BYTE
            return (
                model.unknown_surface
                if kind == PieceType.UNKNOWN
                else piece.replace(SPACE_MARK, " ")
            ).encode()

        self._surfaces = pa.array(map(surface, model.pieces, model.kinds), pa.binary())
        self._unknown = model.kinds.index(PieceType.UNKNOWN)
        self._prefix_bytes = [
            int(model.dummy_prefix and piece.startswith(SPACE_MARK))
            for piece in model.pieces
        ]

    def decode(self, lists: pa.Array) -> pa.Array:
        ids = lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        bounds = counts_to_bounds(lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            list_array(self._surfaces.take(ids), bounds), b""
        ).to_pylist()
        return pa.array(
            map(self._as_text, joined, np.split(ids, bounds[1:])), pa.string()
        )

    def _as_text(self, data: bytes, ids: np.ndarray) -> str:
        visible = data.lstrip(_CONTROL_BYTE)
        visible = (
            visible and visible[self._prefix_bytes[ids[len(data) - len(visible)]] :]
        )
        try:
            return visible.decode()
        except UnicodeDecodeError:
            parts = [
                part.decode(errors="surrogateescape")
                for part in visible.split(_CONTROL_BYTE)
            ]
            return _INVALID_BYTE_PATTERN.sub("\ufffd", "".join(parts))


def with_token_ids(
    docs: DataFrame, model: PieceModel, decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, without begin or end ids, and with `decode` also ``decoded``, the text that they give back.

    Nothing is shuffled. Every row, repeated or not, gets its own result; a null or empty text has no ids. Other
    columns may hold anything and pass through, except that those named like the new ones are replaced.
    """

    def encode_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)
        for ids in map(encoder.encode, blocks):
            yield struct_array(
                ids=ids,
                decoded=(
                    decoder.decode(ids) if decode else pa.nulls(len(ids), pa.string())
                ),
            )
        encoder.close()

    both = temp_column_name()
    encoded = docs.withColumn(
        both, map_text_blocks(encode_blocks, "struct<ids array<int>, decoded string>")
    )
    added = {"token_ids": col(both)["ids"]} | (
        {"decoded": col(both)["decoded"]} if decode else {}
    )
    return encoded.withColumns(added).drop(both)


def with_decoded_text(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``decoded``, the text of each row's ``token_ids``.

    A null or empty list gives the empty text, control ids give nothing, an id that is null or not in the model counts
    as the unknown piece, and each byte that is not part of a valid character becomes U+FFFD.
    """

    def decode_blocks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Decoder(model).decode, columns)

    return encoded.withColumn(
        "decoded", arrow_udf(decode_blocks, "string")("token_ids")
    )
