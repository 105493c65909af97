import math

import numpy as np
import pytest

from tallyworks.plans.reviews import (
    alternatives,
    classifier,
    corpus,
    critics,
    similarity,
    sql,
    tuning,
)
from tallyworks.storage import materialize
from tests.support import (
    NO_BROADCAST_CONFIG,
    compute_roc_auc,
    assert_matches_sql,
    assert_rows,
    configured,
    job_name,
    get_physical_plan,
    read_report,
    source,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (classifier.review_freshness_classifier, sql.FRESHNESS_PREDICTIONS),
        (classifier.review_indicative_words, sql.INDICATIVE_WORDS),
        (classifier.review_worst_mistakes, sql.WORST_MISTAKES),
        (tuning.review_alpha_search, sql.ALPHA_LIKELIHOODS),
        (tuning.review_ngram_sweep, sql.PHRASE_ACCURACIES),
        (corpus.review_term_matrix, sql.TERM_MATRIX),
        (corpus.review_document_frequency_cdf, sql.DOCUMENT_FREQUENCY_CDF),
        (corpus.review_chi_square_terms, sql.CHI_SQUARE_TERMS),
        (similarity.review_search, sql.SEARCH_HITS),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, rough, job, statement):
    assert_matches_sql(job(spark, rough), statement, rough)


def test_jobs_match_sql_without_vocabulary_broadcast(spark, rough):
    with configured(spark, NO_BROADCAST_CONFIG):
        assert_matches_sql(
            classifier.review_freshness_classifier(spark, rough),
            sql.FRESHNESS_PREDICTIONS,
            rough,
        )
        assert_matches_sql(
            corpus.review_term_matrix(spark, rough), sql.TERM_MATRIX, rough
        )


def test_vocabulary_search_includes_alpha_search_results(spark, rough):
    grid = tuning.review_vocabulary_search(spark, rough)
    alpha_scores = grid.where("min_df = 3").select("alpha", "score")
    assert_matches_sql(
        alpha_scores, f"SELECT alpha, score FROM ({sql.ALPHA_LIKELIHOODS})", rough
    )
    assert grid.where("best").collect() == grid.orderBy(grid.score.desc()).take(1)


def test_refit_from_fold_counts_matches_full_corpus_fit(spark, rough):
    reviews = corpus.load_reviews(spark, rough)
    term_counts = corpus.materialize_term_counts(reviews)
    refitted = tuning.FoldCounts.count(reviews, term_counts, min_df=3).refit(alpha=5.0)
    expected = classifier.fit_classifier(reviews, term_counts, min_df=3, alpha=5.0)
    assert (refitted.documents, refitted.totals) == (
        expected.documents,
        expected.totals,
    )
    assert sorted(refitted.terms.collect()) == sorted(expected.terms.collect())


def test_critic_rates_and_histogram_match_reference(spark, typical, output):
    assert_matches_sql(
        critics.critic_fresh_rates(spark, typical, output), sql.CRITIC_RATES, typical
    )
    counts = read_report(output, "rate_histogram").sort_values("bin")["rows"]
    assert (
        counts.tolist()
        == np.histogram(read_report(output, "rates").fresh_rate, 10)[0].tolist()
    )


def test_normality_statistic_on_shapiro_wilk_1965_weights(spark, tables):
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    ratings = [
        (f"critic {weight}", "fresh" if n < weight else None)
        for weight in weights
        for n in range(250)
    ]
    reviews = [
        {"review_id": n, "rtid": 1, "quote": "", "critic": critic, "fresh": label}
        for n, (critic, label) in enumerate(ratings)
    ]
    result = critics.critic_rate_normality(spark, tables(movie_reviews=reviews))
    assert_rows(
        result.select("critics", "k_squared", "p_value"),
        [(11, 13.034263121, math.exp(-13.034263121 / 2))],
    )


def test_classifier_trained_from_csv_scores_new_sentence(spark, tmp_path, output):
    lines = [
        "id,critic,fresh,quote,rtid",
        '1,A,fresh,"Hop, ""on""\npop",1',
        "2,B,rotten,Hop off off,1",
        "7,A,,pop,2",
    ]
    csv_path = tmp_path / "reviews.csv"
    csv_path.write_text("\n".join(lines))
    predictions = classifier.review_freshness_classifier(
        spark, "unused", output, ["OFF, new"], str(csv_path)
    )
    assert_rows(
        predictions.where("split = 'test'"), [(7, "test", False, math.log(2), True)]
    )
    assert read_report(output, "sentence_scores").p_fresh.tolist() == pytest.approx(
        [0.25]
    )
    assert read_report(output, "corpus_size").to_numpy().tolist() == [[3, 2, 2]]
    assert read_report(output, "class_priors").prior.tolist() == [0.5, 0.5]
    assert read_report(output, "term_probabilities").set_index("term").p_given_false[
        "off"
    ] == pytest.approx(3 / 7)


@pytest.mark.parametrize("data", ["rough", "typical"])
def test_nearest_neighbours_approximate_exact_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    term_weights = corpus.review_term_matrix(spark, data_dir).toPandas()
    vectors = term_weights.pivot(
        index="review_id", columns="term", values="unit_weight"
    ).fillna(0)
    cosines = vectors.to_numpy() @ vectors.to_numpy().T
    np.fill_diagonal(cosines, 0)
    max_cosines = cosines.max(axis=1)
    neighbours = (
        similarity.review_nearest_neighbour(spark, data_dir)
        .toPandas()
        .sort_values("review_id")
    )
    assert neighbours.review_id.tolist() == vectors.index.tolist()
    assert (neighbours.neighbour_id.notna() == (max_cosines > 0)).all()
    matched = neighbours.dropna()
    actual_cosines = neighbours.cosine.fillna(0).to_numpy()
    assert np.allclose(
        matched.cosine,
        cosines[max_cosines > 0, vectors.index.get_indexer(matched.neighbour_id)],
    )
    assert (actual_cosines >= max_cosines - 0.05)[max_cosines >= 0.5].mean() >= 0.9
    assert actual_cosines.sum() >= 0.7 * max_cosines.sum()


def test_model_variants_exceed_min_auc_on_held_out_reviews(spark, typical, output):
    scores = alternatives.review_model_variants(spark, typical, output).toPandas()
    held_out = (
        source(typical, "movie_reviews")
        .dropna(subset="quote")
        .query("review_id % 4 == 0")
    )
    for model, min_auc in (("forest", 0.6), ("tfidf_bayes", 0.78)):
        model_scores = scores[scores.model == model]
        assert sorted(model_scores.review_id) == sorted(held_out.review_id)
        assert (
            compute_roc_auc(model_scores.is_fresh, model_scores.score) > min_auc
        ), model
    assert len(read_report(output, "metrics").accuracy) == 4


@pytest.fixture
def two_vocabularies(tables) -> str:
    """Synthetic reviews with separate fresh and rotten vocabularies, plus one review with no tokens."""
    rng = np.random.default_rng(3)
    reviews = [{"review_id": -1, "rtid": 1, "quote": "!"}]
    for review_id, label in enumerate(rng.choice(["fresh", "rotten"], 600).tolist()):
        quote = " ".join(f"{label}{word_id}" for word_id in rng.integers(15, size=12))
        reviews.append(
            {"review_id": review_id, "rtid": 1, "fresh": label, "quote": f"The {quote}"}
        )
    return tables(
        movie_reviews=reviews,
        lexicon=[{"word": "the", "idx": 0, "is_stop": True, "vector": []}],
    )


def test_topics_separate_two_vocabularies(spark, two_vocabularies, output):
    scored = alternatives.review_topics(
        spark, two_vocabularies, output, topics=2
    ).toPandas()
    assert len(scored) == 601
    assert scored.query("split == 'test'").eval("prediction == is_fresh").mean() > 0.95
    assert sorted(
        {term[:5] for term in terms}.pop()
        for terms in read_report(output, "topics").terms
    ) == ["fresh", "rotte"]


def test_word_embeddings_separate_two_vocabularies(spark, two_vocabularies, output):
    scored = alternatives.review_word_embeddings(
        spark, two_vocabularies, output, epochs=10
    ).toPandas()
    assert len(scored) == 601
    assert scored.query("split == 'test'").eval("prediction == is_fresh").mean() > 0.95
    assert len(read_report(output, "word_vectors")) == 31


def test_models_retain_all_rare_terms_in_large_vocabulary(spark, tables, output):
    quotes = [
        " ".join(f"term{10 * n + offset}" for offset in range(10)) for n in range(400)
    ]
    reviews = [
        {"review_id": 4 * n + 1, "fresh": "fresh" * (n % 2), "quote": quote}
        for n, quote in enumerate(quotes)
    ]
    data_dir = tables(movie_reviews=reviews, lexicon=[])
    tokenised = spark.createDataFrame(
        [(quote.split(),) for quote in quotes], "terms array<string>"
    )
    assert {
        row.features.values.sum()
        for row in alternatives.with_term_counts(tokenised, 512).collect()
    } == {10}
    mixtures = (
        alternatives.review_topics(spark, data_dir, topics=2, passes=2)
        .toPandas()
        .mixture
    )
    assert all(abs(mixture[0] - mixture[1]) > 1e-6 for mixture in mixtures)
    alternatives.review_word_embeddings(spark, data_dir, output, epochs=1)
    assert len(read_report(output, "word_vectors")) == 4000


def test_term_in_every_review_triggers_skew_join(spark, tables):
    for part in range(8):
        review_ids = range(5000 * part, 5000 * part + 5000)
        data_dir = tables(
            movie_reviews=[
                {"review_id": n, "rtid": 1, "quote": f"film a{n} b{n}"}
                for n in review_ids
            ]
        )
    skew_config = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with configured(spark, NO_BROADCAST_CONFIG | skew_config):
        term_counts = corpus.materialize_term_counts(
            corpus.load_reviews(spark, data_dir)
        )
        matrix = corpus.tfidf_matrix(
            term_counts, materialize(corpus.vocabulary(term_counts)), 40_000
        )
        total = matrix.selectExpr("round(sum(unit_weight * unit_weight))")
        assert total.collect() == [(40_000,)]
    assert "skew=true" in get_physical_plan(total)
