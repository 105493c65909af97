import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import queries
from tallyworks.llm.chosen_path import ChosenPathConfig
from tallyworks.llm.exact_links import find_exact_links
from tallyworks.llm.jaccard_join import drop_near_duplicates, with_duplicate_class
from tallyworks.operators.frames import create_local_df
from tallyworks.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_words,
    assert_columns_preserved,
    documents,
    generate_words,
    build_shingles,
    text,
)
from tests.support import NO_BROADCAST_CONFIG, assert_rows, configured, source

RESULT_COLUMNS = ["doc_id", "class_id", "n_links", "class_size"]


def edited(seed: int, num_words: int, edit_seed: int, num_edits: int) -> str:
    words = generate_words(seed, num_words)
    for i in random.Random(edit_seed).sample(range(num_words), num_edits):
        words[i] = f"edit{edit_seed}"
    return " ".join(words)


def brute_force_jaccard_join(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [build_shingles(ascii_words(value)) for _, value in rows]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    classes = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            link_counts.update((a, b))
            for i in (merged := classes[a] | classes[b]):
                classes[i] = merged
    class_ids = [
        min({rows[i][0] for i in members} - {None}, default=None) for members in classes
    ]
    return [
        (doc_id, class_ids[i], link_counts[i], len(classes[i]))
        for i, (doc_id, _) in enumerate(rows)
    ]


def test_dense_cluster_chain_and_edge_cases_match_brute_force(spark):
    rows = [(i, edited(1, 150, i, i % 5)) for i in range(90)]
    rows += [
        (100 + step, " ".join(generate_words(2, 400)[15 * step : 15 * step + 200]))
        for step in range(10)
    ]
    rows += [(200 + i, f"{text(3, 90)} {text(i + 10, 30)}") for i in range(60)]
    rows += [
        (300, text(4, 20_000)),
        (None, edited(4, 20_000, 1, 50).upper()),
        (301, text(1, 150)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows).withColumn("class_id", lit("x"))
    result_df = with_duplicate_class(docs_df, join=ChosenPathConfig(bucket_limit=8))
    assert_columns_preserved(result_df)
    assert_rows(result_df.select(*RESULT_COLUMNS), brute_force_jaccard_join(rows))


def test_pairs_at_similarity_threshold_meet_target_recall(spark):
    rows = [
        (3 * seed + i, text(seed, num_words))
        for seed in range(400)
        for i, num_words in enumerate((104, 84, 67))
    ]
    result_pdf = with_duplicate_class(documents(spark, rows)).toPandas()
    assert result_pdf.n_links[result_pdf.doc_id % 3 == 0].mean() >= 0.99
    assert result_pdf.n_links[result_pdf.doc_id % 3 == 2].max() == 0


def test_runs_needed_increases_with_tree_depth_and_target_recall():
    assert (
        ChosenPathConfig().runs_needed(4)
        < ChosenPathConfig().runs_needed(20)
        < ChosenPathConfig(recall=0.9999).runs_needed(20)
    )
    assert ChosenPathConfig(threshold=1).runs_needed(20) == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


def test_link_counts_are_exact_for_multi_block_group(spark):
    rng = random.Random(1)
    shingle_sets = [
        {*rng.sample(range(100), 100 - node % 16), *range(-1, -1 - node % 7, -1)}
        for node in range(120)
    ]
    rows = [
        (node, 0, 1 + node % 3, len(shingles), sorted(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    nodes_df = materialize(
        create_local_df(
            spark,
            rows,
            "node long, group long, copies long, size int, shingles array<long>",
        )
    )
    expected = Counter()
    for a, b in combinations(range(120), 2):
        if 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            expected.update({a: 1 + b % 3, b: 1 + a % 3})
    assert_rows(
        find_exact_links(nodes_df, 0.8, block_shingles=15_000)
        .groupBy("node")
        .sum("links"),
        expected.items(),
    )


def test_keeps_one_row_per_class_with_broadcast_disabled(spark):
    rows = [
        (5, text(1, 200)),
        (5, text(1, 200)),
        (7, edited(1, 200, 1, 1)),
        (None, text(1, 200)),
        (8, text(2, 200)),
    ]
    docs_df = documents(
        spark,
        [
            *rows,
            (8, text(3, 50)),
            (None, "no id"),
            (None, "no id"),
            (9, ""),
            (10, None),
        ],
    )
    with configured(spark, NO_BROADCAST_CONFIG):
        deduped_df = drop_near_duplicates(docs_df)
        assert deduped_df.columns == docs_df.columns
        assert_rows(
            deduped_df.select("doc_id", "text"),
            [rows[0], rows[4], (8, text(3, 50)), (None, "no id"), (9, "")],
        )


def test_empty_input_returns_no_rows(spark):
    assert with_duplicate_class(documents(spark, [])).collect() == []


def test_near_duplicate_classes_query_matches_brute_force(spark, typical):
    rows = source(typical, "documents")[["doc_id", "text"]].values.tolist()
    assert_rows(
        queries.near_duplicate_classes(spark, typical).select(*RESULT_COLUMNS),
        brute_force_jaccard_join(rows),
    )
