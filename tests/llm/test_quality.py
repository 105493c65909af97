from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tallyworks.llm import queries
from tallyworks.llm.quality import jensen_shannon_distance, with_quality
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    ascii_words,
    assert_columns_preserved,
    documents,
    generate_words,
    text,
)
from tests.support import assert_rows, source

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def measures(doc_id: int | None, value: str | None) -> tuple:
    words = ascii_words(value, lower=False)
    lines = [line for line in (value or "").split("\n") if ascii_words(line)]
    trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    word_chars, n_symbols = len(b"".join(words).decode()), sum(
        map((value or "").count, "#*$%&|<>")
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_jensen_shannon_distance_matches_known_values():
    actual = jensen_shannon_distance(
        np.array([[5, 0], [0, 3], [1, 1]]), np.array([2, 0])
    )
    assert actual == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5], abs=1e-5)


def test_computes_metrics_for_edge_cases_without_reference_distribution(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a b c a b c\n\n \n \nx <#>\nx <#>\nx <#> \nA B C"),
        (2, "a a a a"),
        (3, text(3, 40_000)),
    ]
    scored = with_quality(
        documents(spark, rows).withColumns({"lang": lit(None), "kept": lit("x")})
    )
    assert_columns_preserved(scored)
    expected = [(*measures(*row), row[0] == 3, None) for row in rows]
    assert_rows(scored.select(*METRIC_COLUMNS, "kept", "word_distance"), expected)
    assert (
        with_quality(documents(spark, []).withColumn("lang", lit("en"))).collect() == []
    )


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_tag(spark):
    def generate_foreign_text(seed: int, num_words: int) -> str:
        return " ".join(word[::-1] + "é" for word in generate_words(seed, num_words))

    # Deliberately corrupted samples: all uppercase, symbol-heavy, digits only, and no common words.
    low_quality = [
        text(1, 200).upper(),
        "### ".join(generate_words(2, 200)),
        " ".join(map(str, range(200))),
    ]
    low_quality.append(
        " ".join(word for word in generate_words(3, 300) if word not in COMMON_WORDS)
    )
    rows = [
        (i, (generate_foreign_text if i % 2 else text)(i, 50 + 7 * i))
        for i in range(80)
    ]
    rows += [
        (100, generate_foreign_text(100, 120)),
        (None, text(101, 120)),
        *enumerate(low_quality, start=200),
    ]
    docs = documents(spark, rows).withColumn(
        "lang", expr("decode(doc_id % 2, 0, 'en', 1, 'fr')")
    )
    scored = with_quality(docs).toPandas()
    assert set(scored.doc_id[~scored.kept]) == {200, 201, 202, 203}
    assert list(scored.nearest_language[scored.doc_id == 100]) == ["fr"]


def test_quality_job_matches_reference_metrics_and_agrees_with_labels(spark, typical):
    scored = queries.quality_verdicts(spark, typical)
    docs = source(typical, "documents")
    assert_rows(scored.select(*METRIC_COLUMNS), map(measures, docs.doc_id, docs.text))
    labelled = scored.where("n_words >= 50").toPandas().merge(source(typical, "labels"))
    assert (labelled.kept == (labelled.quality == 1)).mean() > 0.95
