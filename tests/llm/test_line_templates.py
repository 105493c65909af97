import math
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from tallyworks.llm import queries
from tallyworks.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    RARE_WORDS,
    assert_columns_preserved,
    documents,
    text,
)
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_rows,
    configured,
    get_physical_plan,
    source,
)

TREE = TemplateTreeConfig(min_documents=4)


def make_page(page_num: int) -> tuple[str, str]:
    """Return a page with boilerplate and its expected text after cleaning."""
    body = [
        f"the of {text(page_num, 8)}",
        "",
        f"{page_num} {page_num + 1} {page_num + 2}",
        text(100 + page_num, 30),
    ]
    header = [
        f"Page {page_num} of 12",
        f"Posted by {RARE_WORDS[page_num]} in the news section today",
    ]
    copyright_line = (
        "All  rights\treserved." if page_num % 2 else "All rights reserved."
    )
    footer = [f"Posted by our own staff on day {page_num}", copyright_line]
    return "\n".join([*header, *body, *footer]), "\n".join(body)


def test_masks_variable_fields_and_finds_multiple_templates_per_leaf(spark):
    docs = documents(spark, [(i, make_page(i)[0]) for i in range(12)])
    templates = [
        "Page <*> of <*>",
        "Posted by <*> in the news section today",
        "Posted by our own staff on day <*>",
    ]
    assert_rows(
        find_recurring_templates(docs, TREE),
        [(template, 12) for template in [*templates, "All rights reserved."]],
    )


def test_drops_only_recurring_lines(spark):
    duplicates = [(20 + i, "only in\nexact copies") for i in range(9)]
    unchanged = [*EDGE_CASE_ROWS, *duplicates, (40, "again here\n" * 9)]
    large_text = "\n".join(["All rights reserved.", "but this stays"] * 20_000)
    pages = [*((i, i) for i in range(12)), (3, 3), (None, 13)]
    docs = documents(
        spark,
        [
            *((doc_id, make_page(page_num)[0]) for doc_id, page_num in pages),
            *unchanged,
            (41, large_text),
        ],
    )
    cleaned = drop_recurring_lines(docs.withColumn("n_dropped_lines", lit("x")), TREE)
    assert_columns_preserved(cleaned)
    expected = [
        *((doc_id, make_page(page_num)[1], 4) for doc_id, page_num in pages),
        *((*row, 0) for row in unchanged),
    ]
    expected.append((41, "\n".join(["but this stays"] * 20_000), 20_000))
    assert_rows(cleaned.select("doc_id", "text", "n_dropped_lines"), expected)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(cleaned))


def test_keep_first_preserves_first_document_with_broadcast_disabled(spark):
    docs = documents(spark, [(i or None, make_page(i)[0]) for i in range(6)])
    with configured(spark, NO_BROADCAST_CONFIG):
        cleaned = drop_recurring_lines(docs, TREE, keep_first=True).select(
            "doc_id", "text"
        )
        assert_rows(cleaned, [(i or None, make_page(i)[i != 1]) for i in range(6)])


def test_line_shared_by_two_documents_is_dropped_only_if_long(spark):
    long_line, short_line = text(50, 6), text(51, 5)
    docs = documents(
        spark, [(i, f"{long_line}\n{text(i, 20)}\n{short_line}") for i in range(2)]
    )
    expected = [(i, f"{text(i, 20)}\n{short_line}") for i in range(2)]
    assert_rows(drop_recurring_lines(docs).select("doc_id", "text"), expected)
    assert_rows(find_recurring_templates(docs), [(long_line, 2)])


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_line_dedup_job_matches_brute_force(spark, typical):
    def get_token_keys(line: str) -> tuple:
        tokens = [
            "<*>" if re.search("[0-9]", token) else token for token in line.split()
        ]
        tokens = tokens if any(map(str.isalpha, "".join(tokens))) else line.split()
        return tuple(
            (len(tokens), *tokens[:2], pos, token) for pos, token in enumerate(tokens)
        )

    def extract_template(line: str) -> tuple | None:
        counts = sorted((support[key] for key in get_token_keys(line)), reverse=True)
        line_support = counts[math.ceil(7 * len(counts) / 10) - 1] if counts else 0
        return (
            tuple(
                key
                for key in get_token_keys(line)
                if support[key] > max(line_support / 2, 9)
            )
            if line_support >= 10
            else None
        )

    docs = source(typical, "documents")
    texts_by_template = defaultdict(set)
    support = Counter(
        key
        for doc in set(docs.text)
        for keys in set(map(get_token_keys, doc.split("\n")))
        for key in keys
    )
    for doc in docs.text:
        for template in filter(None, map(extract_template, doc.split("\n"))):
            texts_by_template[template].add(doc)
    line_doc_freq = Counter(
        line
        for doc in set(docs.text)
        for line in {tuple(line.split()) for line in doc.split("\n")}
    )

    def should_keep(line: str) -> bool:
        return len(texts_by_template[extract_template(line)]) < 10 and (
            len(line.split()) < 6 or line_doc_freq[tuple(line.split())] < 2
        )

    expected_texts = [
        "\n".join(filter(should_keep, doc.split("\n"))) for doc in docs.text
    ]
    assert expected_texts != list(docs.text)
    assert_rows(
        queries.line_dedup(spark, typical).drop("n_dropped_lines"),
        zip(docs.doc_id, expected_texts, strict=True),
    )
