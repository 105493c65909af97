import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tallyworks.llm import queries, sql
from tallyworks.llm.language_model import score_documents, train_language_model
from tallyworks.llm.log_bilinear import LogBilinear, NormalisedScorer
from tests.llm.corpus import EDGE_CASE_ROWS, RARE_WORDS, ascii_words, documents, text
from tests.support import assert_matches_sql, assert_rows


def make_random_model() -> LogBilinear:
    model = LogBilinear.untrained(np.arange(1, 8) / 28, dimensions=3, seed=0)
    return replace(
        model, weights=np.random.default_rng(1).normal(0, 0.5, len(model.weights))
    )


def test_probabilities_sum_to_one_for_each_context():
    contexts = np.repeat([[7, 7], [7, 2], [3, 5]], 7, axis=0)
    probabilities = np.exp(
        NormalisedScorer(make_random_model()).log_probabilities(
            contexts, np.tile(np.arange(7), 3)
        )
    )
    assert probabilities.reshape(3, 7).sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_gradient_matches_finite_differences():
    model = make_random_model()
    rng = np.random.default_rng(2)
    contexts = rng.integers(8, size=(6, 2))
    targets = rng.integers(7, size=6)
    noise = rng.integers(7, size=(2, 4))

    def log_likelihood(weights: np.ndarray) -> float:
        input_embeddings, projection, output_embeddings, biases = model.tables(weights)
        odds = (
            np.exp(
                input_embeddings[contexts].reshape(6, -1)
                @ projection
                @ output_embeddings.T
                + biases
            )
            / 4
        )
        data_probs = odds / (1 + odds)
        return sum(
            np.log(data_probs[n, targets[n]])
            + np.log1p(-data_probs[n, noise[n // 3]]).sum()
            for n in range(6)
        )

    steps = 1e-6 * np.eye(len(model.weights))
    numerical_gradient = [
        (log_likelihood(model.weights + step) - log_likelihood(model.weights - step))
        / 2e-6
        for step in steps
    ]
    assert model.gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_counts_are_exact_with_broadcast_or_joined_vocabulary(spark):
    train_rows = [*((i, text(i, 200)) for i in range(20)), *EDGE_CASE_ROWS]
    rows = [*train_rows, (50, text(50, 30_000) + " UNSEEN The")]
    counts = Counter(
        token for _, value in train_rows for token in [*ascii_words(value), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    scores = []
    for doc_id, value in rows:
        freqs = [counts[token] for token in [*ascii_words(value), None]]
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((n + 1) / smoothed_total) for n in freqs),
            )
        )
    for task_words in (100, 1_000_000):
        model = train_language_model(
            documents(spark, train_rows), shortlist=5, task_words=task_words
        )
        assert len(model.vocabulary.words) <= task_words
        scored_df = score_documents(documents(spark, rows), model)
        assert_rows(
            scored_df.select("doc_id", "n_tokens", "n_known", "unigram_score"), expected
        )
        scores.append(sorted(scored_df.toPandas().score))
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_untrained_model_matches_unigram_scores(spark):
    docs_df = documents(spark, [(i, text(i, 100)) for i in range(9)])
    scored_pdf = score_documents(
        docs_df,
        train_language_model(docs_df.where("doc_id > 1"), shortlist=8, epochs=0),
    ).toPandas()
    assert list(scored_pdf.score) == pytest.approx(
        list(scored_pdf.unigram_score), rel=1e-5
    )


def test_model_learns_word_order(spark):
    words = RARE_WORDS[:30] * 100
    model = train_language_model(
        documents(spark, [(i, " ".join(words)) for i in range(40)]).coalesce(2)
    )
    test_rows = [
        (0, " ".join(words[:300])),
        (1, " ".join(random.Random(1).sample(words[:300], 300))),
    ]
    ordered_perplexity, shuffled_perplexity = (
        score_documents(documents(spark, test_rows), model)
        .orderBy("doc_id")
        .toPandas()
        .perplexity
    )
    assert ordered_perplexity < 3 and shuffled_perplexity > 30


def test_handles_empty_inputs(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).collect() == []
    (row,) = score_documents(documents(spark, [(1, "two words")]), model).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.perplexity == pytest.approx(2)


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_documents(
    spark, typical
):
    scored_df = queries.language_model_scores(spark, typical)
    assert_matches_sql(
        scored_df.drop("score", "perplexity"), sql.UNIGRAM_SCORES_SQL, typical
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    assert held_out_pdf.score.sum() > held_out_pdf.base_score.sum()
