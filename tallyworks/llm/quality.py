"""Score document quality by comparing character and common-word distributions with per-language references."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, desc, lit

from tallyworks.llm.texts import (
    map_text_blocks,
    struct_array,
    text_blocks,
    temp_column_name,
    valid_utf8_text,
)
from tallyworks.llm.words import (
    VERBATIM,
    Words,
    combine_hashes,
    count_words,
    bounds_to_row_indices,
    concat_ranges,
    shingles,
    split_words,
)
from tallyworks.operators.batches import BatchAggregator
from tallyworks.operators.ordering import top_k

# ASCII character classes. Two additional classes cover the remaining ASCII characters and all non-ASCII characters.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-?",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds and settings for building language references.

    A language needs at least `min_language_documents` documents and a `min_language_share` fraction of the corpus to
    get a reference, which bounds the number of references. Short texts have more sampling noise, so each distance
    threshold is relaxed by `chance_allowance` times the divergence expected by chance at that text length.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.25
    max_word_distance: float = 0.25
    chance_allowance: float = 1.0
    common_words: int = 24
    min_language_documents: int = 5
    min_language_share: float = 0.001


def jensen_shannon_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the distance in [0, 1] between histograms along the last axis, treating empty histograms as uniform."""

    def normalize(counts: np.ndarray) -> np.ndarray:
        return (counts + 1e-12) / (counts + 1e-12).sum(axis=-1, keepdims=True)

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(distribution * np.log2(distribution)).sum(axis=-1)

    p, q = normalize(p), normalize(q)
    return np.sqrt(np.clip(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0, 1))


def _byte_counts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )


def _character_histograms(byte_counts: np.ndarray) -> np.ndarray:
    class_counts = [
        byte_counts[:, list(chars.encode())].sum(axis=1) for chars in CHARACTER_CLASSES
    ]
    other_ascii = byte_counts[:, :0x80].sum(axis=1) - sum(class_counts)
    non_ascii = byte_counts[:, 0xC0:].sum(axis=1)
    return np.column_stack([*class_counts, other_ascii, non_ascii])


def _word_histograms(words: Words, vocab: pd.Index, n_bins: int) -> np.ndarray:
    """Return a word histogram for each text. Bin 0 counts out-of-vocabulary words."""
    flat_indices = (
        bounds_to_row_indices(words.bounds) * n_bins
        + vocab.get_indexer(words.hashes.view(np.int64))
        + 1
    )
    return np.bincount(flat_indices, minlength=len(words.counts) * n_bins).reshape(
        -1, n_bins
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, bounds = shingles(words, REPEAT_WINDOW)
    codes = pd.factorize(combine_hashes(hashes, bounds_to_row_indices(bounds)))[0]
    repeat_starts = concat_ranges(words.bounds[:-1], np.diff(bounds))[
        np.bincount(codes)[codes] > 1
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.bounds))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


@dataclass(frozen=True)
class LanguageReference:
    """Character and word histograms for a language. `language` is None for the group of rare or missing languages."""

    language: str | None
    common_words: pd.Index
    characters: np.ndarray
    words: np.ndarray


def _index_languages(
    docs: DataFrame, rules: QualityRules
) -> tuple[list[str | None], Column]:
    """Return the language groups eligible for a reference, and a column with each document's group index."""
    language = col("lang").cast("string")
    min_docs = max(
        rules.min_language_documents, rules.min_language_share * docs.count()
    )
    doc_counts = docs.groupBy(language.alias("language")).count().dropna()
    names = sorted(
        row.language for row in doc_counts.where(col("count") >= min_docs).collect()
    )
    return [None, *names], coalesce(
        array_position(lit(names).cast("array<string>"), language), lit(0)
    )


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Build language references from the ``text`` and ``lang`` columns of all rows, in two scans.

    Common words are the exact top-k words of each language. Histograms give equal weight to every document with at
    least `min_words` words, so a few very large, low-quality documents cannot skew the reference.
    """
    languages, group = _index_languages(docs, rules)
    top_words = top_k(
        count_words(docs, VERBATIM, group),
        rules.common_words,
        [desc("n"), "word"],
        ["group"],
    )
    rows = top_words.select("group", "word").collect()
    vocabs = [
        pd.Index(sorted(row.word for row in rows if row.group == idx), "int64")
        for idx in range(len(languages))
    ]
    word_bins = rules.common_words + 1

    def sum_normalized_histograms(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((len(languages), word_bins + len(CHARACTER_CLASSES) + 2))
        groups = batch["group"].to_numpy()
        for idx in np.unique(groups):
            for texts in text_blocks([batch["text"].filter(groups == idx)]):
                words = split_words(texts, VERBATIM)
                histograms = _word_histograms(
                    words, vocabs[idx], word_bins
                ), _character_histograms(_byte_counts(texts))
                eligible = [
                    counts[words.counts >= max(rules.min_words, 1)]
                    for counts in histograms
                ]
                sums[idx] += np.hstack(
                    [counts / counts.sum(axis=1, keepdims=True) for counts in eligible]
                ).sum(0)
        return sums

    totals = BatchAggregator(
        docs.select(group.alias("group"), valid_utf8_text().alias("text"))
    ).total(sum_normalized_histograms)
    return [
        LanguageReference(
            languages[idx], vocabs[idx], sums[word_bins:], sums[:word_bins]
        )
        for idx, sums in enumerate([] if totals is None else totals)
        if round(sums[:word_bins].sum()) >= max(rules.min_language_documents, 1)
    ]


def _find_nearest_reference(
    words: Words, char_counts: np.ndarray, references: list[LanguageReference]
) -> tuple[np.ndarray, ...]:
    """Return each text's nearest reference index (by summed distance), character distance and word distance."""
    distances = np.array(
        [
            [
                jensen_shannon_distance(char_counts, reference.characters),
                jensen_shannon_distance(
                    _word_histograms(
                        words, reference.common_words, len(reference.words)
                    ),
                    reference.words,
                ),
            ]
            for reference in references
        ]
    )
    nearest_idx = distances.sum(axis=1).argmin(axis=0)
    return nearest_idx, *distances[nearest_idx, :, np.arange(len(nearest_idx))].T


def _evaluate_quality(
    texts: pa.Array, references: list[LanguageReference], rules: QualityRules
) -> pa.Array:
    words = split_words(texts, VERBATIM)
    byte_counts = _byte_counts(texts)
    char_counts = _character_histograms(byte_counts)
    n_repeated = _count_repeated_words(words)
    base_failed = (words.counts < rules.min_words) | (
        100 * n_repeated > rules.max_repeated_percent * words.counts
    )

    def is_within_limit(
        distance: np.ndarray, limit: float, n_bins: int, sample_size: np.ndarray
    ) -> np.ndarray:
        expected_divergence = (n_bins - 1) / (
            8 * np.log(2) * np.maximum(sample_size, 1)
        )
        return distance**2 <= limit**2 + rules.chance_allowance * expected_divergence

    language = pa.nulls(len(texts), pa.string())
    keep_mask = ~base_failed
    char_distance = word_distance = pa.nulls(len(texts), pa.float64())
    if references:
        nearest_idx, char_distance, word_distance = _find_nearest_reference(
            words, char_counts, references
        )
        language = pa.array(
            [reference.language for reference in references], pa.string()
        ).take(nearest_idx)
        keep_mask &= is_within_limit(
            char_distance,
            rules.max_character_distance,
            char_counts.shape[1],
            char_counts.sum(axis=1),
        )
        keep_mask &= is_within_limit(
            word_distance,
            rules.max_word_distance,
            len(references[0].words),
            words.counts,
        )
    return struct_array(
        n_words=words.counts,
        word_chars=char_counts.sum(axis=1)
        - char_counts[:, CHARACTER_CLASSES.index(string.whitespace)],
        n_symbols=byte_counts[:, list(SYMBOLS.encode())].sum(axis=1),
        n_dup_lines=pa.array(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()),
            pa.int64(),
        ),
        n_repeat_words=n_repeated,
        base_failed=base_failed,
        kept=keep_mask,
        nearest_language=language,
        character_distance=char_distance,
        word_distance=word_distance,
    )


def with_quality(
    docs: DataFrame,
    references: list[LanguageReference] | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics and the ``kept`` flag. If `references` is omitted, they are built from `docs`.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words (split on ASCII whitespace), their code points, and
      `SYMBOLS` characters.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a repeated trigram.
    * ``base_failed``: the text is too short to evaluate or too repetitive, in which case ``kept`` is false.
    * ``nearest_language``, ``character_distance``, ``word_distance``: the nearest reference, regardless of ``lang``,
      and the Jensen-Shannon distances to it. Ties resolve to the first reference. If there are no references, these
      columns are null and ``kept`` depends only on ``base_failed``.

    Each row gets its own result, including duplicates; null or empty text has no words and fails. Other columns of
    any type pass through unchanged, but existing columns with the output names are overwritten.
    """
    references = (
        build_language_references(docs, rules) if references is None else references
    )

    def evaluate_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_evaluate_quality(texts, references, rules) for texts in blocks)

    fields = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
        base_failed boolean, kept boolean, nearest_language string, character_distance double, word_distance double"""
    temp_col = temp_column_name()
    scored = docs.withColumn(
        temp_col, map_text_blocks(evaluate_blocks, f"struct<{fields}>")
    )
    new_columns = {
        name: col(temp_col)[name] for name in scored.schema[temp_col].dataType.names
    }
    return scored.withColumns(new_columns).drop(temp_col)
