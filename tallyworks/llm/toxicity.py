"""Score texts for insults with a string-kernel support vector machine (SVM).

The SVM is trained on labelled sentences with multiple-instance learning (Andrews et al., 2002): all words of a clean
sentence must lie below the margin, and the witnesses (positive instances) in a toxic sentence above it. A text is
scored by its few highest-margin words, so insults are not diluted in long texts.

Tokenization ignores case, digits and punctuation, and merges spaced-out letters into one word. This handles
obfuscations such as ``i.d.i.o.t`` and ``i d i o t``; the kernel handles inserted letters.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from tallyworks.functions.hashing import shuffle_key
from tallyworks.llm.string_kernel import (
    ALPHABET_SIZE,
    SUBSEQUENCE_LENGTH,
    MAX_STRING_LENGTH,
    NystromMap,
    StringMachine,
    fit_svm,
)
from tallyworks.llm.texts import map_text_blocks, text_blocks, valid_utf8_text
from tallyworks.llm.words import (
    Words,
    counts_to_bounds,
    combine_hashes,
    min_hashes,
    bounds_to_row_indices,
    concat_ranges,
    shingles,
    split_words,
)
from tallyworks.storage import materialize

# Map a-z to symbols 1-26 and UTF-8 continuation bytes to the remaining symbols. All other bytes are dropped.
_BYTE_TO_SYMBOL = np.zeros(256, np.uint8)
_BYTE_TO_SYMBOL[ord("a") : ord("z") + 1] = range(1, 27)
_BYTE_TO_SYMBOL[0x80:0xC0] = 27 + np.arange(0x40) % (ALPHABET_SIZE - 27)

_SENTENCE_BREAK_PATTERN = re.compile(r"[.!?](?<=\S\S.)\s+|\n+")
_WORD_CACHE_SIZE = 1 << 21
_TOP_K_WORDS = 3

# Cue word selection: stem lengths, maximum votes per text, expected false positives, and the minimum lift in a cue's
# toxic rate, as a fraction of the distance from the prior to 1.
_STEM_LENGTHS = (4, 5, 6, 7)
_VOTES_PER_TEXT = 3
_FALSE_CUE_RATE = 0.1
_MIN_LIFT = 0.5

# Training: sample weights relative to a clean word, and hard negative mining settings.
_WITNESS_WEIGHT, _VIRTUAL_WEIGHT = 4.0, 0.5
_MINING_PASSES = 4
_NEGATIVES_PER_PASS = 700


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for training on a random sample of at most `max_rows` labelled rows and `max_bytes` of total text.

    `landmarks` is the size of the Nystrom basis, `decay` the kernel's decay factor per skipped letter, and `cost` the
    penalty for margin violations relative to L2 regularisation (the SVM's C parameter).
    """

    max_rows: int = 4_000
    max_bytes: int = 8 << 20
    landmarks: int = 384
    decay: float = 0.8
    cost: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over a text's top word margins. `line` holds the coefficients, with the intercept last."""

    machine: StringMachine
    line: np.ndarray


def _tokenize(texts: pa.Array) -> Words:
    """Split a block of texts into lowercase words, merging consecutive single characters into one word."""
    words = split_words(pc.utf8_lower(texts))
    is_single_char = np.append(words.ends - words.starts == 1, False)
    is_continuation = is_single_char & np.roll(is_single_char, 1)
    is_continuation[words.bounds] = False
    run_starts = np.flatnonzero(~is_continuation)
    merged = np.flatnonzero(is_continuation)
    hashes = words.hashes[run_starts[:-1]]
    run_ids = np.searchsorted(run_starts, merged) - 1
    np.add.at(
        hashes,
        run_ids,
        combine_hashes(words.hashes[merged], merged - run_starts[run_ids]),
    )
    starts = words.starts[run_starts[:-1]]
    ends = words.ends[run_starts[1:] - 1]
    return Words(
        words.data,
        words.text_bounds,
        starts,
        ends,
        hashes,
        np.searchsorted(run_starts, words.bounds),
    )


def _to_kernel_strings(
    words: Words, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words as kernel strings, with per-word bounds. Long words become overlapping windows."""
    sizes = words.ends[indices] - words.starts[indices]
    symbols = _BYTE_TO_SYMBOL.take(
        words.data.take(concat_ranges(words.starts[indices], sizes))
    )
    valid_indices = np.flatnonzero(symbols)
    word_bounds = np.searchsorted(valid_indices, counts_to_bounds(sizes))
    stride = MAX_STRING_LENGTH // 2
    counts = np.maximum(-(-(np.diff(word_bounds) - MAX_STRING_LENGTH) // stride), 0) + 1
    starts = np.repeat(word_bounds[:-1], counts) + stride * concat_ranges(0, counts)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.append(symbols[valid_indices], np.zeros(MAX_STRING_LENGTH, np.uint8)),
        MAX_STRING_LENGTH,
    )
    return windows[starts] * (
        np.arange(MAX_STRING_LENGTH)
        < (np.repeat(word_bounds[1:], counts) - starts)[:, None]
    ), counts_to_bounds(counts)


def _max_margins(margins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each group's maximum margin, floored at -1 because all words below that are equally clean."""
    maxima = np.full(len(bounds) - 1, -1.0)
    non_empty = np.diff(bounds) > 0
    maxima[non_empty] = np.maximum(
        np.maximum.reduceat(margins, bounds[:-1][non_empty]), -1
    )
    return maxima


def _text_margins(
    blocks: Iterator[pa.Array], svm: StringMachine
) -> Iterator[np.ndarray]:
    """Yield features per block: each text's top distinct word margins relative to the clean margin, and a constant 1.

    Words repeat, so their margins are stored in a fixed-size cache indexed by word hash.
    """
    cached_hashes = np.zeros(_WORD_CACHE_SIZE, np.uint64)
    cached_margins = np.zeros(_WORD_CACHE_SIZE)
    for words in map(_tokenize, blocks):
        codes, unique_hashes = pd.factorize(words.hashes)
        slots = (unique_hashes % _WORD_CACHE_SIZE).astype(np.int64)
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        margins = cached_margins[slots]
        misses = np.flatnonzero(cached_hashes[slots] != unique_hashes)
        strings, bounds = _to_kernel_strings(words, word_indices[misses])
        margins[misses] = _max_margins(svm.margins(strings), bounds)
        cached_hashes[slots[misses]], cached_margins[slots[misses]] = (
            unique_hashes[misses],
            margins[misses],
        )
        candidates = np.flatnonzero((margins > -1)[codes])
        remaining = margins[codes[candidates]].round(4)
        bounds = np.searchsorted(candidates, words.bounds)
        top_margins = []
        for _ in range(_TOP_K_WORDS):
            top_margins.append(_max_margins(remaining, bounds))
            remaining[remaining == top_margins[-1][bounds_to_row_indices(bounds)]] = -1
        yield 1 + np.column_stack([*top_margins, np.zeros(len(words.counts))])


class _Sentences:
    """Tokenized sentences: the distinct kernel `strings`, plus the string and sentence index of each occurrence."""

    def __init__(self, texts: list[str]):
        sentences_by_text = [_SENTENCE_BREAK_PATTERN.split(text) for text in texts]
        self.text_of = bounds_to_row_indices(
            counts_to_bounds(list(map(len, sentences_by_text)))
        )
        string_arrays, counts = [], []
        for words in map(
            _tokenize, text_blocks([pa.array(sentences_by_text).flatten()])
        ):
            strings, bounds = _to_kernel_strings(words, np.arange(len(words.hashes)))
            string_arrays.append(
                pa.Array.from_buffers(
                    pa.binary(MAX_STRING_LENGTH),
                    len(strings),
                    [None, pa.py_buffer(strings)],
                )
            )
            counts.append(np.diff(bounds[words.bounds]))
        encoded = pa.concat_arrays(string_arrays).dictionary_encode()
        self.strings = np.frombuffer(
            b"".join(encoded.dictionary.to_pylist()), np.uint8
        ).reshape(-1, MAX_STRING_LENGTH)
        self.string = encoded.indices.to_numpy()
        self.sentence = bounds_to_row_indices(counts_to_bounds(np.concatenate(counts)))


def _score_cues(sentences: _Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return the toxic rate of the texts containing each cue string, or 0 for strings that are not cues.

    A string is a cue if it or its stem occurs mainly in toxic texts, and significantly so after correcting for multiple
    comparisons. Each text contributes one vote per distinct form of a stem, up to `_VOTES_PER_TEXT`.
    """
    strings = sentences.strings
    prior = is_toxic.mean()
    text_ids, string_ids = np.divmod(
        pd.unique(sentences.text_of[sentences.sentence] << 32 | sentences.string),
        1 << 32,
    )
    prefixes = strings[:, :8].copy().view("<u8").ravel()
    stems = [
        pd.factorize(prefixes & (1 << 8 * length) - 1)[0] for length in _STEM_LENGTHS
    ]
    cue_scores, max_log_ratio = np.zeros((2, len(strings)))
    for group_ids in [np.arange(len(strings)), *stems]:
        pairs, form_counts = np.unique(
            group_ids[string_ids] << 32 | text_ids, return_counts=True
        )
        pair_groups, pair_texts = np.divmod(pairs, 1 << 32)
        votes = np.minimum(form_counts, _VOTES_PER_TEXT)
        toxic_votes, clean_votes = (
            np.bincount(pair_groups, votes * mask[pair_texts], len(strings))
            for mask in (is_toxic, ~is_toxic)
        )
        toxic_rate = np.clip(
            toxic_votes / np.maximum(toxic_votes + clean_votes, 1), 1e-9, 1 - 1e-9
        )
        log_ratio = toxic_votes * np.log(toxic_rate / prior) + clean_votes * np.log(
            (1 - toxic_rate) / (1 - prior)
        )
        threshold = np.log(
            (1 + np.count_nonzero(toxic_votes + clean_votes > 1)) / _FALSE_CUE_RATE
        )
        log_ratio *= (log_ratio > threshold) & (
            toxic_rate > prior + _MIN_LIFT * (1 - prior)
        )
        cue_scores = np.where(
            log_ratio[group_ids] > max_log_ratio, toxic_rate[group_ids], cue_scores
        )
        max_log_ratio = np.maximum(max_log_ratio, log_ratio[group_ids])
    return cue_scores * (strings[:, SUBSEQUENCE_LENGTH - 1] > 0)


def _label_sentences(
    sentences: _Sentences, is_toxic: np.ndarray, is_cue: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate text labels to sentences and return the witness and clean string ids, most frequent first.

    A sentence in a toxic text is toxic if it contains a cue, which is its witness. A sentence in a clean text is clean
    unless it contains a cue. All other sentences stay unlabelled.
    """
    in_toxic_text = is_toxic[sentences.text_of]
    cue_mask = is_cue[sentences.string]
    has_cue = (
        np.bincount(sentences.sentence[cue_mask], minlength=len(in_toxic_text)) > 0
    )
    masks = (
        cue_mask & in_toxic_text[sentences.sentence],
        (~in_toxic_text & ~has_cue)[sentences.sentence],
    )
    witness_ids, clean_ids = (
        pd.Series(sentences.string[mask]).value_counts().index.to_numpy()
        for mask in masks
    )
    return witness_ids, clean_ids


def _augment_with_insertions(
    strings: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return variants with one letter doubled or inserted at each interior position, and their source indices."""
    variants = [
        (np.insert(string, position, letter)[:MAX_STRING_LENGTH], source_index)
        for source_index, string in enumerate(strings)
        for position in range(1, np.count_nonzero(string))
        for letter in (string[position], rng.integers(1, 27))
    ]
    return tuple(map(np.array, zip(*variants, strict=True)))


def _fit_on_sentences(
    sentences: _Sentences, is_toxic: np.ndarray, config: ToxicityTrainingConfig
) -> StringMachine:
    """Fit the SVM with hard negative mining.

    Each pass adds the clean words with the largest margin violations and uses the hardest as landmarks. A witness is
    weighted into both classes by its cue score, so a word that also occurs in clean texts gets a smaller margin.
    """
    cue_scores = _score_cues(sentences, is_toxic)
    witness_ids, clean_ids = _label_sentences(sentences, is_toxic, cue_scores > 0)
    if not (len(witness_ids) and len(clean_ids)):
        return StringMachine.constant(-1.0)
    negatives = sentences.strings[clean_ids]
    basis = sentences.strings[witness_ids[: config.landmarks // 2]]
    augmented, source_indices = _augment_with_insertions(
        basis, np.random.default_rng(config.seed)
    )
    positives = np.vstack([sentences.strings[witness_ids], augmented])
    confidence = cue_scores[np.append(witness_ids, witness_ids[source_indices])]
    weights = np.repeat(
        [_WITNESS_WEIGHT, _VIRTUAL_WEIGHT], [len(witness_ids), len(augmented)]
    )
    active_indices, landmark_indices = np.arange(
        min(_NEGATIVES_PER_PASS, len(negatives))
    ), np.arange(0)
    landmarks_per_pass = (config.landmarks - len(basis)) // _MINING_PASSES

    def fit() -> StringMachine:
        groups = [positives, positives, negatives[active_indices]]
        labels = np.repeat([1.0, -1.0, -1.0], list(map(len, groups)))
        costs = np.concatenate(
            [
                weights * confidence,
                weights * (1 - confidence),
                np.ones(len(active_indices)),
            ]
        )
        feature_map = NystromMap(
            np.vstack([basis, negatives[landmark_indices]]), config.decay
        )
        return fit_svm(feature_map, np.vstack(groups), labels, config.cost * costs)

    for _ in range(_MINING_PASSES):
        hard_negatives = np.argsort(-fit().margins(negatives), kind="stable")[
            :_NEGATIVES_PER_PASS
        ]
        active_indices = np.union1d(active_indices, hard_negatives)
        landmark_indices = np.concatenate(
            [
                landmark_indices,
                hard_negatives[~np.isin(hard_negatives, landmark_indices)][
                    :landmarks_per_pass
                ],
            ]
        )
    return fit()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling: a logistic regression on labels smoothed according to class size.

    One insult should suffice unless the labels indicate otherwise, so the slopes after the top word's are penalised.
    A higher margin must never lower a text's toxicity, so features with a negative coefficient are dropped.
    """
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    coefs = np.zeros(features.shape[1])
    penalties = np.array([0, *[5] * (_TOP_K_WORDS - 1), 0])
    for _ in range(50):
        probabilities = _sigmoid(features @ coefs)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.diag(penalties + 0.01)
        coefs += np.linalg.solve(
            hessian, features.T @ (targets - probabilities) - penalties * coefs
        )
    if coefs[:-1].min() < 0:
        return _fit_platt_scaling(
            features * (np.arange(len(coefs)) != coefs[:-1].argmin()), is_toxic
        )
    return coefs


def _deduplication_mask(texts: pa.Array) -> np.ndarray:
    """Return a mask excluding near-duplicates of earlier texts, which would make all their words look like cues."""
    signatures = np.vstack(
        [
            min_hashes(*shingles(split_words(block), 5), 24)
            for block in text_blocks([texts])
        ]
    )
    return ~np.any(
        [pd.DataFrame(band).duplicated() for band in np.hsplit(signatures, 6)], axis=0
    )


def _collect_bounded_sample(
    labelled_df: DataFrame, config: ToxicityTrainingConfig
) -> pa.Table:
    valid_df = labelled_df.where(col("toxic").isNotNull())
    valid_df = valid_df.select(
        valid_utf8_text().alias("text"), col("toxic").cast("boolean").alias("toxic")
    )
    keyed_df = valid_df.withColumn("draw", shuffle_key(config.seed, "text", "toxic"))
    keyed_df = materialize(
        keyed_df.dropDuplicates(["draw"]).withColumn("size", octet_length("text"))
    )
    sampled_keys = []
    remaining_bytes = config.max_bytes
    for key, size in (
        keyed_df.select("draw", "size").orderBy("draw").take(config.max_rows)
    ):
        if size <= remaining_bytes:
            sampled_keys.append(key)
            remaining_bytes -= size
    return (
        keyed_df.where(f"draw in ({', '.join(map(str, sampled_keys)) or 'null'})")
        .toArrow()
        .sort_by("draw")
    )


def sample_labelled_texts(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> DataFrame:
    """Return (text, toxic) rows for up to `max_rows` random ids from `labels_df` (columns ``doc_id`` and ``toxic``).

    Labels with a null in either column are ignored, and an id with conflicting labels counts as toxic.
    """
    doc_labels_df = (
        labels_df.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_df = doc_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    sample_df = sample_df.orderBy(shuffle_key(config.seed, "doc_id")).limit(
        config.max_rows
    )
    return (
        docs_df.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .drop("doc_id")
    )


def train_toxicity(
    labelled_df: DataFrame, config: ToxicityTrainingConfig = ToxicityTrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of (text, toxic) rows. A text may be one sentence or a whole document.

    Unlabelled rows are ignored, and exact and near-duplicates are removed. If no cue words are found or only one class
    is present, the model predicts the smoothed toxic rate for every text, or 0.5 if the sample is empty.
    """
    sample = _collect_bounded_sample(labelled_df, config)
    svm = StringMachine.constant(-1.0)
    if not len(sample):
        return ToxicityModel(svm, np.zeros(_TOP_K_WORDS + 1))
    sample = sample.filter(_deduplication_mask(sample["text"].combine_chunks()))
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    if 0 < is_toxic.sum() < len(is_toxic):
        svm = _fit_on_sentences(_Sentences(texts.to_pylist()), is_toxic, config)
    margins = np.concatenate(list(_text_margins(text_blocks([texts]), svm)))
    return ToxicityModel(svm, _fit_platt_scaling(margins, is_toxic))


def _toxicity_score(model: ToxicityModel) -> Column:
    def score_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for margins in _text_margins(blocks, model.machine):
            yield pa.array(_sigmoid(margins @ model.line))

    return map_text_blocks(score_blocks, "double")


def with_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability (0 to 1) that the text is toxic. Requires no shuffle.

    Every row is scored, including duplicates; a null or empty text scores the same as any text without an insult.
    Other columns of any type pass through unchanged, except that an existing ``toxicity`` column is replaced.
    """
    return docs_df.withColumn("toxicity", _toxicity_score(model))


def drop_toxic(docs_df: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose toxicity is below `threshold`, with their columns unchanged."""
    return docs_df.where(_toxicity_score(model) < threshold)
