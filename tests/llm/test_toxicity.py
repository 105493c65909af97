"""Tests for toxicity classification. The insults are synthetic test data."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import queries
from tallyworks.llm.string_kernel import MAX_STRING_LENGTH, NystromMap, fit_svm
from tallyworks.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    sample_labelled_texts,
    train_toxicity,
    with_toxicity,
)
from tallyworks.operators.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, assert_columns_preserved, documents, text
from tests.support import compute_roc_auc, assert_rows, source

INSULTS = ["blockhead", "nitwit", "dimwit", "numbskull"]
LABELLED_SCHEMA = "text string, toxic int"


def generate_random_strings(count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    symbols = rng.integers(1, 5, (count, MAX_STRING_LENGTH)) * (
        np.arange(MAX_STRING_LENGTH)
        < rng.integers(3, MAX_STRING_LENGTH + 1, (count, 1))
    )
    return symbols.astype(np.uint8)


def reference_kernel(x: np.ndarray, y: np.ndarray) -> float:
    def inner_product(left: np.ndarray, right: np.ndarray) -> float:
        features = Counter(), Counter()
        for weights, string in zip(features, (left, right), strict=True):
            for indices in combinations(range(np.count_nonzero(string)), 3):
                weights[tuple(string[list(indices)])] += 0.7 ** (
                    indices[-1] - indices[0] + 1
                )
        return sum(weight * features[1][key] for key, weight in features[0].items())

    return inner_product(x, y) / (inner_product(x, x) * inner_product(y, y)) ** 0.5


def test_kernel_and_nystrom_map_match_gap_weighted_reference():
    landmarks = generate_random_strings(6)
    samples = generate_random_strings(15)
    feature_map = NystromMap(landmarks, decay=0.7)
    expected = np.array(
        [
            [reference_kernel(sample, landmark) for landmark in landmarks]
            for sample in samples
        ]
    )
    assert feature_map.kernel(samples) == pytest.approx(expected, abs=1e-5)
    assert feature_map.coordinates(samples) @ feature_map.coordinates(
        landmarks
    ).T == pytest.approx(expected, abs=1e-4)


def test_svm_achieves_unit_margin_on_separable_strings():
    strings = generate_random_strings(20)
    labels = np.resize([1.0, -1.0], 20)
    svm = fit_svm(NystromMap(strings, decay=0.7), strings, labels, np.full(20, 1e5))
    assert (svm.margins(strings) * labels).min() == pytest.approx(1, abs=0.01)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"{text(i, 4)} {INSULTS[i % 4]} {text(-i, 3)}.", 1) for i in range(60)]
    rows += [(f"{text(i, 9)}.", 0) for i in range(100, 500)] + [
        (None, 0),
        ("nitwit", None),
        ("", 0),
    ]
    # Many near-duplicates of a toxic document must not cause its benign words to be learned as toxic.
    rows += [(f"{text(7, 150)} nitwit {i}", 1) for i in range(200)]
    return train_toxicity(create_local_df(spark, rows, LABELLED_SCHEMA))


def test_detects_obfuscated_insults_and_insults_in_long_documents(spark, model):
    obfuscated = [
        "a NITWIT!",
        "the b.l.o.c.k.h.e.a.d",
        "so d i m w i t is",
        "numbsskull",
        "blocxkhead",
        "ni7twit",
    ]
    rows = [
        *enumerate([*obfuscated, f"{text(1, 20_000)} dimwit {text(2, 20_000)}"]),
        (50, text(7, 30_000)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows).withColumn("toxicity", lit("x"))
    scored = with_toxicity(docs, model)
    assert_columns_preserved(scored)
    expected = [(doc_id, doc_id in range(7), True) for doc_id, _ in rows]
    assert_rows(
        scored.selectExpr("doc_id", "toxicity >= 0.7", "toxicity between 0 and 1"),
        expected,
    )
    assert_rows(
        drop_toxic(docs, model, 0.7).select("doc_id", "toxicity"),
        [(row[0], "x") for row in rows[7:]],
    )
    assert with_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows, chance",
    [([], 0.5), ([("a b", 0), ("c d", 0)], 0.25), ([(None, 0), ("?", 1)], 0.5)],
)
def test_degenerate_training_data_yields_constant_score(spark, rows, chance):
    scored = with_toxicity(
        documents(spark, [(1, "nitwit")]),
        train_toxicity(create_local_df(spark, rows, LABELLED_SCHEMA)),
    )
    assert scored.first().toxicity == pytest.approx(chance, abs=1e-3)


def test_labelled_sample_respects_max_rows_and_ignores_invalid_labels(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(30)])
    labels = create_local_df(
        spark,
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (99, 1)],
        "doc_id bigint, toxic int",
    )
    assert_rows(sample_labelled_texts(docs, labels), [("text 1", 1), ("text 3", 0)])
    assert (
        sample_labelled_texts(docs, labels, ToxicityTrainingConfig(max_rows=1)).count()
        == 1
    )


def test_toxicity_job_is_accurate_on_held_out_labels(spark, typical):
    scored = (
        queries.toxicity_scores(spark, typical)
        .where("held_out")
        .toPandas()
        .merge(source(typical, "labels"))
    )
    assert compute_roc_auc(scored.toxic == 1, scored.score) > 0.88
    assert (scored.predicted == scored.toxic).mean() > 0.94
