"""Tests for the corpus pipeline. The insults are synthetic test data."""

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, RARE_WORDS, documents, text
from tests.support import assert_rows

FOOTER = "\nAll rights reserved."


def test_each_stage_removes_only_targeted_content(spark, tables):
    clean = {i: text(i, 80) for i in range(100)}
    toxic = {i: f"{text(i, 40)} nitwit {text(-i - 1000, 40)}" for i in range(100, 120)}
    benchmark_text = "\n".join(text(-seed, 12) for seed in (2001, 2002, 2003))
    body = f"{text(3001, 50)}\n{text(3002, 50)}"
    overlapping = {200: clean[5], 201: f"{clean[6]} more"}
    overlapping |= {
        i: f"{text(i, 60)} {benchmark_text} {text(-i - 1000, 9)}"
        for i in range(300, 312)
    }
    overlapping |= {i: f"{body}\n{RARE_WORDS[i]}" for i in range(400, 412)}
    rows = [
        *(
            (doc_id, doc_text + FOOTER)
            for doc_id, doc_text in (clean | toxic | overlapping).items()
        ),
        *EDGE_CASE_ROWS,
    ]
    data_dir = tables(
        documents=[
            {
                "doc_id": doc_id,
                "text": doc_text,
                "n_chars": doc_text and len(doc_text) or 0,
            }
            for doc_id, doc_text in rows
        ],
        labels=[
            {"doc_id": doc_id, "toxic": int(doc_id in toxic)} for doc_id in range(115)
        ]
        + [{}],
        benchmark=[{"item_id": 1, "text": benchmark_text}, {}],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").selectExpr(
        "*", "1 as n_dropped_lines", "2 as key"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs.append(docs)
    assert [df.count() for df in stage_outputs] == [136, 136, 119, 107, 107]
    expected_texts = clean | {0: clean[0] + FOOTER, 400: overlapping[400]}
    expected = [
        (doc_id, doc_text, len(doc_text)) for doc_id, doc_text in expected_texts.items()
    ]
    assert_rows(
        stage_outputs[3].filter("doc_id < 9000").select("doc_id", "text", "n_chars"),
        expected,
    )
    # Only the document containing the tokenizer's whitespace marker fails to round-trip.
    assert_rows(stage_outputs[4].filter("not lossless").select("doc_id"), [(9005,)])


def test_keeps_recurring_lines_only_in_near_duplicates_of_their_first_document(spark):
    body = text(1000, 150)
    passage = text(1001, 130)
    banner = text(1002, 400)
    note = text(1003, 12)
    unique_texts = {i: text(i, 80) for i in range(60)}
    input_texts = {i: unique_texts[i] + FOOTER for i in range(30)}
    input_texts |= {i: f"{unique_texts[i]}\n{passage}" for i in range(30, 45)}
    # These pages are near-duplicates only because of the banner, which first appears in an unrelated document.
    unique_texts |= {i: text(i, 10) for i in range(46, 60)}
    input_texts |= {45: f"{text(45, 900)}\n{banner}"} | {
        i: f"{banner}\n{unique_texts[i]}\n{note}" for i in range(46, 60)
    }
    near_duplicates = {i: f"{body}\n{RARE_WORDS[i]}" for i in range(60, 90)}
    input_texts |= {
        doc_id: doc_text + FOOTER for doc_id, doc_text in near_duplicates.items()
    }
    docs = documents(spark, input_texts.items()).selectExpr(
        "*", "length(text) as n_chars"
    )
    cleaned = corpus_pipeline.remove_boilerplate(spark, docs, "").select(
        "doc_id", "text"
    )
    expected_texts = (
        unique_texts
        | {doc_id: input_texts[doc_id] for doc_id in (0, 30, 45)}
        | {46: f"{unique_texts[46]}\n{note}"}
    )
    assert_rows(cleaned, (expected_texts | near_duplicates).items())
    assert_rows(
        corpus_pipeline.remove_near_duplicates(spark, cleaned, ""),
        (expected_texts | {60: near_duplicates[60]}).items(),
    )


def test_empty_input_returns_no_rows(spark, tables):
    assert (
        corpus_pipeline.run(
            spark, tables(documents=[], labels=[], benchmark=[])
        ).collect()
        == []
    )
