"""Train a neural language model on a full corpus and use it to score documents.

Text is tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per document. Words are identified
by 64-bit hashes. The network predicts the end token, a shortlist of the most frequent words, and one OTHER token for
all remaining words. The probability of OTHER is split among those words in proportion to their add-one smoothed corpus
counts, with one pseudo-count for unseen words, so the model is a distribution over the full vocabulary at any size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    size,
)

from tallyworks.llm.log_bilinear import CONTEXT_TOKENS, LogBilinear, NormalisedScorer
from tallyworks.llm.texts import (
    list_array,
    map_text_blocks,
    struct_array,
    text_blocks,
    valid_utf8_text,
)
from tallyworks.llm.words import (
    LOWER_CASE,
    Words,
    count_words,
    bounds_to_row_indices,
    concat_ranges,
    split_words,
)
from tallyworks.operators.batches import BatchAggregator
from tallyworks.storage import materialize

END, OTHER, FIRST_WORD = 0, 1, 2


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words sent to every task, sorted by descending count. The network models the first `shortlist`."""

    words: pd.Index
    counts: np.ndarray
    shortlist: int

    def ranks(self, words: Words) -> np.ndarray:
        """Return the vocabulary index of each word, or -1 if it is out of vocabulary."""
        return self.words.get_indexer(words.hashes.view(np.int64))

    def examples(
        self, words: Words, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the network's (contexts, targets) arrays for all tokens, including end tokens."""
        token_ids = np.where(
            (ranks >= 0) & (ranks < self.shortlist), ranks + FIRST_WORD, OTHER
        )
        targets = np.insert(token_ids, words.bounds[1:], END)
        positions = concat_ranges(0, words.counts + 1)
        start_id = self.shortlist + FIRST_WORD
        lagged = [
            np.where(positions >= lag, np.roll(targets, lag), start_id)
            for lag in range(CONTEXT_TOKENS, 0, -1)
        ]
        return np.column_stack(lagged), targets


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `rare_counts` is a materialized table (word, n) of all training words not in `vocabulary`."""

    network: LogBilinear
    vocabulary: Vocabulary
    rare_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int


def _train_epoch(
    texts: DataFrame, vocabulary: Vocabulary, network: LogBilinear, seed: int
) -> LogBilinear:
    """Train a copy of the network on each batch and average the parameters, weighted by token count."""

    def train_batch(batch: pa.RecordBatch) -> np.ndarray:
        blocks = map(split_words, text_blocks([batch["text"]]))
        trained, n_tokens = network.trained_on(
            (vocabulary.examples(words, vocabulary.ranks(words)) for words in blocks),
            seed,
        )
        return np.append(trained.weights, 1.0) * n_tokens

    total = BatchAggregator(texts).total(train_batch)
    return (
        network
        if total is None
        else replace(network, weights=(total[:-1] / total[-1]).astype(np.float32))
    )


def train_language_model(
    docs: DataFrame,
    shortlist: int = 1024,
    dimensions: int = 16,
    epochs: int = 1,
    task_words: int = 2_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Compute word counts for `docs` and train the network on all tokens for `epochs` passes.

    Counts stay in a distributed table. Only words with a relative frequency above 1 / `task_words` are collected and
    sent to the tasks. There are at most `task_words` of them, and no remaining word is frequent enough to skew a join.

    Duplicate rows are counted each time, and null or empty text yields only an end token. For empty input, the end
    token and an unseen word are equally likely. Counts are independent of partitioning, but the network's weights vary
    slightly with it.
    """
    counts = materialize(count_words(docs, LOWER_CASE, lit(0)).drop("group"))
    n_words, n_distinct_words = counts.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    n_texts = docs.count()
    is_frequent = col("n") > n_words // task_words
    frequent = (
        counts.where(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    shortlist = min(shortlist, len(frequent))
    vocabulary = Vocabulary(
        pd.Index(frequent["word"].to_numpy()), frequent["n"].to_numpy(), shortlist
    )
    shortlist_counts = vocabulary.counts[:shortlist] + 1
    smoothed_counts = np.concatenate(
        [
            [n_texts + 1, n_words + n_distinct_words + 1 - shortlist_counts.sum()],
            shortlist_counts,
        ]
    )
    network = LogBilinear.untrained(
        smoothed_counts / smoothed_counts.sum(), dimensions, seed
    )
    for epoch in range(epochs):
        network = _train_epoch(
            docs.select(valid_utf8_text().alias("text")),
            vocabulary,
            network,
            seed + epoch,
        )
    n_distinct = n_distinct_words + (n_texts > 0)
    return LanguageModel(
        network,
        vocabulary,
        counts.where(~is_frequent),
        n_texts,
        n_words + n_texts,
        n_distinct,
    )


def _compute_partial_scores(
    docs: DataFrame, network: LogBilinear, vocabulary: Vocabulary
) -> DataFrame:
    """Compute each row's task-local score terms and list the out-of-vocabulary words that need a count lookup."""

    def score_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = NormalisedScorer(network)
        log_counts = np.append(np.log10(vocabulary.counts + 1), 0.0)
        for words in map(split_words, blocks):
            ranks = vocabulary.ranks(words)
            row_indices = bounds_to_row_indices(words.bounds)
            n_rows = len(words.counts)
            contexts, targets = vocabulary.examples(words, ranks)
            row_offsets = words.bounds[:-1] + np.arange(n_rows)
            oov_indices = np.flatnonzero(ranks < 0)
            log_probs = np.add.reduceat(
                scorer.log_probabilities(contexts, targets), row_offsets, dtype=float
            )
            word_log_counts = log_counts[ranks]
            yield struct_array(
                n_words=words.counts,
                n_other=np.add.reduceat(targets == OTHER, row_offsets, dtype=np.int64),
                network=log_probs / math.log(10),
                logs=np.bincount(row_indices, word_log_counts, n_rows).astype(float),
                other_logs=np.bincount(
                    row_indices,
                    word_log_counts * (ranks >= vocabulary.shortlist),
                    n_rows,
                ).astype(float),
                lacking=list_array(
                    words.hashes.view(np.int64)[oov_indices],
                    np.searchsorted(oov_indices, words.bounds),
                ),
            )

    fields = "n_words bigint, n_other bigint, network double, logs double, other_logs double, lacking array<bigint>"
    sums = docs.select(
        "doc_id", map_text_blocks(score_blocks, f"struct<{fields}>").alias("sums")
    ).select("doc_id", "sums.*")
    return materialize(
        sums.withColumns(
            {"row": monotonically_increasing_id(), "n_lacking": size("lacking")}
        )
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, unigram_score, score, perplexity) for each row of `docs`.

    ``score`` is the log10 probability of the text under the model, ``unigram_score`` is its log10 probability under an
    add-one smoothed unigram model, and ``n_known`` is the number of its tokens seen in training.

    Null or empty text yields only an end token. Rows with null or duplicate ids are scored independently. Other
    columns are ignored.
    """
    partial_scores = _compute_partial_scores(docs, model.network, model.vocabulary)
    rare_words = partial_scores.select("row", explode("lacking").alias("word")).join(
        model.rare_counts, "word"
    )
    rare_stats = rare_words.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("n") + 1)).alias("rare_logs")
    )
    sums = (
        partial_scores.drop("lacking")
        .join(rare_stats, "row", "left")
        .fillna(0, ["n_rare", "rare_logs"])
    )

    smoothed_total = model.n_tokens + model.n_distinct + 1
    smoothed_other_count = (
        model.network.unigram[OTHER] / model.network.unigram[END] * (model.n_texts + 1)
    )
    n_tokens = col("n_words") + 1
    n_known = col("n_words") - col("n_lacking") + col("n_rare") + int(model.n_texts > 0)
    unigram_score = (
        col("logs")
        + col("rare_logs")
        + math.log10(model.n_texts + 1)
        - n_tokens * math.log10(smoothed_total)
    )
    score = (
        col("network")
        + col("other_logs")
        + col("rare_logs")
        - col("n_other") * math.log10(smoothed_other_count)
    )
    return sums.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        unigram_score.alias("unigram_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
