import re
import string

import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import queries
from tallyworks.llm.decontamination import (
    ContainmentSearchConfig,
    drop_contaminated,
    with_contamination,
)
from tallyworks.operators.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_words,
    assert_columns_preserved,
    documents,
    generate_words,
    build_shingles,
    text,
)
from tests.support import assert_rows, source

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["doc_id", "contaminated", "leaked_items", "containment"]


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def extract_shingles(value: str | None) -> set:
        return build_shingles(
            ascii_words(re.sub(f"[{re.escape(string.punctuation)}]", " ", value or ""))
        )

    item_shingles, results = [
        (item_id, shingles)
        for item_id, value in items
        if (shingles := extract_shingles(value)) != {()}
    ], []
    for doc_id, value in rows:
        doc_shingles = extract_shingles(value)
        leaks = [
            (item_id, score)
            for item_id, shingles in item_shingles
            if (score := len(shingles & doc_shingles) / len(shingles)) >= 0.8
        ]
        leaked_ids = sorted({item_id for item_id, _ in leaks} - {None})
        results.append(
            (
                doc_id,
                bool(leaks),
                leaked_ids,
                max((score for _, score in leaks), default=0.0),
            )
        )
    return results


@pytest.mark.parametrize(
    "search", [ContainmentSearchConfig(), ContainmentSearchConfig(block_bytes=3000)]
)
def test_detects_items_of_varying_length_in_long_documents(spark, search):
    items = [
        (size, text(size, size)) for size in (3, 5, 6, 8, 13, 21, 40, 70, 200, 600)
    ]
    items += [(13, text(13, 13)), (None, text(1, 30)), (1, None), (2, "?!")]
    item_words = generate_words(70, 70)
    edited_words = generate_words(200, 200)
    edited_words[50] = edited_words[120] = "changed"
    rows = [
        (i, f"{text(1000 + i, 3000)} ({(item_text or '').upper()}), so")
        for i, (_, item_text) in enumerate(items)
    ]
    rows += [
        (50, " ".join([*item_words[:35], text(2, 30_000), *item_words[35:]])),
        (51, " ".join(edited_words)),
        (52, text(3, 3)),
    ]
    rows += [
        (53, " ".join(item_words[:50])),
        (54, text(21, 21)),
        (54, text(21, 21)),
        (None, text(8, 8)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows).withColumn("containment", lit("x"))
    expected = brute_force_contamination(rows, items)
    result_df = with_contamination(
        docs_df, create_local_df(spark, items, ITEM_SCHEMA), search
    )
    assert_columns_preserved(result_df)
    assert_rows(result_df.select(*RESULT_COLUMNS), expected)
    assert sum(row[1] for row in expected) == 17


def test_drops_rows_by_text_and_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, text(1, 40)), (1, text(2, 40)), (None, None)])
    items_df = create_local_df(spark, [(7, text(1, 20))], ITEM_SCHEMA)
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), [(1, text(2, 40)), (None, None)])
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 3
    assert with_contamination(docs_df.limit(0), items_df).collect() == []


def test_benchmark_leaks_query_matches_brute_force(spark, typical):
    rows, items = (
        source(typical, name).values[:, :2].tolist()
        for name in ("documents", "benchmark")
    )
    assert_rows(
        queries.benchmark_leaks(spark, typical).select(*RESULT_COLUMNS),
        brute_force_contamination(rows, items),
    )
