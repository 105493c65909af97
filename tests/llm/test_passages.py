import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import queries
from tallyworks.llm.chaining import (
    Aligner,
    Match,
    MatchRanges,
    chain_scores,
    edit_distance,
)
from tallyworks.llm.passages import (
    PassageSearchConfig,
    drop_repeated_passages,
    find_repeated_passages,
)
from tallyworks.llm.screening import SourceIndex, shared_bigram_upper_bound
from tallyworks.llm.seeds import (
    find_additional_postings,
    find_shared_seeds,
    unpack_entries,
)
from tallyworks.llm.words import SHORT_HASH_DTYPE
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_words,
    assert_columns_preserved,
    documents,
    generate_words,
    text,
)
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_rows,
    configured,
    source,
    collect_task_metrics,
)


def reference_edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left):
        prev_row, row = row, [i + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def own(prefix: str, num_words: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(num_words)]


def find_duplicate_word_positions(
    words_by_doc: dict[int, list],
) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a 50-gram that also occurs in a document with a lower ID."""
    first_seen, duplicates = {}, set()
    for doc_id, tokens in sorted(words_by_doc.items()):
        for start in range(len(tokens) - 49):
            if (
                first_seen.setdefault(hash(tuple(tokens[start : start + 50])), doc_id)
                < doc_id
            ):
                duplicates.update((doc_id, pos) for pos in range(start, start + 50))
    return duplicates


def get_covered_word_positions(passages: list) -> set[tuple[int, int]]:
    return {(row.doc_id, pos) for row in passages for pos in range(row.start, row.end)}


def test_bit_vector_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(500):
        left, right = (rng.choices(range(3), k=rng.randrange(12)) for _ in range(2))
        assert edit_distance(left, right) == reference_edit_distance(left, right)


def test_tree_based_chaining_matches_quadratic_recurrence():
    rng = random.Random(2)
    matches = sorted(
        Match(rng.randrange(300), rng.randrange(300), rng.randint(6, 30))
        for _ in range(200)
    )
    expected = []
    for target_pos, source_pos, length in matches:
        gaps = [
            (target_pos - m.target - m.length + 6, source_pos - m.source - m.length + 6)
            for m in matches
        ]
        gains = [
            score - 0.2 * sum(gap)
            for score, gap in zip(expected, gaps, strict=False)
            if min(gap) > 0
        ]
        expected.append(length + max([0, *gains]))
    assert chain_scores(matches, seed_words=6, gap_cost=0.2)[0] == pytest.approx(
        expected
    )


def test_finds_boundaries_of_exact_edited_and_reordered_passages(spark):
    passage = generate_words(1, 200)
    edited = [
        *passage[:30],
        "swapped",
        *passage[31:70],
        "two",
        "more",
        *passage[70:120],
        *passage[123:],
    ]
    texts = [
        [*own("a", 10), *passage, *own("b", 10)],
        [*own("c", 5), *map(str.upper, passage[100:150])],
        [*own("d", 20), *edited, *own("e", 20)],
        [*passage[120:], *own("f", 3), *passage[:70]],
        [*passage[:80], *own("g", 40), *passage[120:]],
        [*own("h", 30), *passage[:49], *own("i", 30)],
    ]
    actual = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).drop("version")
    exact_matches = [
        (1, 5, 55, 110),
        (3, 0, 80, 130),
        (3, 83, 153, 10),
        (4, 0, 80, 10),
        (4, 120, 200, 130),
    ]
    expected = [
        (doc_id, 0, start, end, source_start, source_start + end - start, 1.0)
        for doc_id, start, end, source_start in exact_matches
    ]
    assert_rows(actual, [*expected, (2, 0, 20, 219, 10, 210, 1 - 6 / 200)])


def test_finds_heavily_edited_passages_down_to_min_identity(spark):
    texts, expected = [], []
    for i, step in enumerate([5, 6, 8, 10] * 5):
        passage, edit_positions = own(f"p{i}x", 60), range(2, 58, step)
        texts += [
            passage,
            [
                "changed" if pos in edit_positions else word
                for pos, word in enumerate(passage)
            ],
        ]
        expected.append((2 * i + 1, 2 * i, 0, 60, 0, 60, 1 - len(edit_positions) / 60))
    assert_rows(
        find_repeated_passages(documents(spark, enumerate(map(" ".join, texts)))).drop(
            "version"
        ),
        expected,
    )


def test_keeps_passage_only_in_first_document_with_broadcast_disabled(spark):
    shared = text(1, 60)
    periodic = "tick tock " * 3000
    rows = [(i, f" Start{i}\n{shared}\n\nénd{i}\n") for i in range(150)]
    expected = [
        (*rows[0], 0),
        *((i, f" Start{i}\nénd{i}\n", 60) for i in [*range(1, 150), 7]),
    ]
    unchanged = [
        *EDGE_CASE_ROWS,
        (7, text(2, 80)),
        (None, shared),
        (200, periodic),
        (202, text(3, 30_000)),
    ]
    docs = documents(
        spark, [*rows, rows[7], *unchanged, (201, periodic), (203, text(3, 30_000))]
    )
    with configured(spark, NO_BROADCAST_CONFIG):
        cleaned = drop_repeated_passages(docs.withColumn("passages", lit(0)))
        assert_columns_preserved(cleaned)
        expected += [
            *((*row, 0) for row in unchanged),
            (201, "", 6000),
            (203, "", 30_000),
        ]
        assert_rows(cleaned.select("doc_id", "text", "removed_words"), expected)


def test_finds_passage_when_earlier_fragments_contain_all_its_seeds(spark):
    passage = generate_words(4, 120)
    fragments = [
        [*own(f"f{pos}x", 20), *passage[pos : pos + 25], *own(f"g{pos}x", 20)]
        for pos in range(0, 100, 5)
    ]
    texts = [
        *fragments,
        [*own("a", 7), *passage],
        [*passage, *own("b", 9)],
        [*own("c", 3), *passage[31:81]],
    ]
    actual = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).drop("version")
    assert_rows(actual, [(21, 20, 0, 120, 7, 127, 1.0), (22, 20, 3, 53, 38, 88, 1.0)])


def test_finds_edited_passage_when_many_earlier_fragments_contain_all_its_seeds(spark):
    passage = generate_words(4, 120)
    starts = enumerate([*range(0, 100, 5)] * 17)
    fragments = [
        [*own(f"f{i}x", 10), *passage[pos : pos + 25], *own(f"g{i}x", 10)]
        for i, pos in starts
    ]
    edited = [
        "changed" if pos in (40, 80) else word for pos, word in enumerate(passage)
    ]
    texts = [*fragments, [*own("a", 7), *passage], [*edited, *own("b", 9)]]
    actual = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).drop("version")
    assert_rows(actual, [(341, 340, 0, 120, 7, 127, 1 - 2 / 120)])


def test_covers_all_exact_duplicates_in_mixed_fragments_and_periodic_text(spark):
    rng = random.Random(5)
    base_texts = [
        generate_words(5, 150),
        generate_words(6, 150),
        *(own("beat", period) * (150 // period) for period in (1, 2, 3, 7, 13)),
    ]

    def sample_fragment() -> list[str]:
        start = rng.randrange(90)
        return rng.choice(base_texts)[
            start : start + rng.choice([8, 20, 30, 49, 50, 51, 60])
        ]

    words_by_doc = {
        doc_id: [word for _ in range(rng.randint(1, 5)) for word in sample_fragment()]
        for doc_id in range(300)
    }
    with configured(spark, NO_BROADCAST_CONFIG):
        passages = find_repeated_passages(
            documents(
                spark,
                zip(words_by_doc, map(" ".join, words_by_doc.values()), strict=True),
            )
        ).collect()
    assert (
        get_covered_word_positions(passages)
        >= find_duplicate_word_positions(words_by_doc)
        > set()
    )
    for row in passages:
        target_words = words_by_doc[row.doc_id][row.start : row.end]
        source_words = words_by_doc[row.source_id][row.source_start : row.source_end]
        assert (
            row.source_id < row.doc_id
            and len(target_words) >= 50
            and (row.identity < 1 or target_words == source_words)
        )


def test_shuffle_bytes_per_word_are_bounded(spark):
    words_expr = "transform(sequence(1, 2000), at -> hex(xxhash64(id, at)))"
    docs = spark.range(200).selectExpr(
        "id as doc_id", f"array_join({words_expr}, ' ') as text"
    )
    assert (
        0
        < collect_task_metrics(spark, lambda: find_repeated_passages(docs).collect())[
            "shuffled"
        ]
        < 16 * 200 * 2000
    )


def test_common_passage_below_min_words_does_not_inflate_shuffle(spark):
    notice = own("notice", 45)
    texts = [[*own(f"a{i}x", 500), *notice, *own(f"b{i}x", 500)] for i in range(200)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    passages = []
    with configured(spark, NO_BROADCAST_CONFIG):
        metrics = collect_task_metrics(
            spark, lambda: passages.extend(find_repeated_passages(docs).collect())
        )
    assert not passages
    assert metrics["shuffled"] < 40 * sum(map(len, texts))


def test_spurious_matches_do_not_shuffle_full_context_words(spark):
    rng = random.Random(8)
    sources = [own(f"s{i}x", 2000) for i in range(100)]

    def make_quotation(quote_id: int) -> list[str]:
        start = rng.randrange(1990)
        return [*rng.choice(sources)[start : start + 10], *own(f"q{quote_id}x", 20)]

    texts = [
        *sources,
        *(
            [word for j in range(60) for word in make_quotation(60 * i + j)]
            for i in range(100)
        ),
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    passages = []
    with configured(spark, NO_BROADCAST_CONFIG):
        metrics = collect_task_metrics(
            spark, lambda: passages.extend(find_repeated_passages(docs).collect())
        )
    assert not passages
    assert metrics["shuffled"] < 18 * sum(map(len, texts))


def test_batch_alignment_agrees_with_per_match_alignment():
    rng = random.Random(9)
    aligner = Aligner(50, 0.8, 10, 64)
    outcomes = set()
    words = np.repeat(
        rng.choices(range(3), k=60), rng.choices([1, 5, 30, 90], k=60)
    ).astype(SHORT_HASH_DTYPE)
    starts = np.array([rng.choices(range(len(words) - 4), k=2000) for _ in range(2)])
    ranges = [
        MatchRanges(
            words,
            np.maximum(pos - 64, 0),
            pos,
            pos + 4,
            np.minimum(pos + 68, len(words)),
        )
        for pos in starts
    ]
    for target_pos, source_pos, resolved, left_ext, right_ext in zip(
        *starts, *aligner.align_verbatim(*ranges), strict=True
    ):
        alignments = list(
            aligner.align([Match(target_pos, source_pos, 4)], words, words)
        )
        expected = (
            target_pos - left_ext,
            target_pos + 4 + right_ext,
            source_pos - left_ext,
            source_pos + 4 + right_ext,
            0,
        )
        assert not resolved or alignments == (
            [expected] if left_ext + 4 + right_ext >= 50 else []
        )
        outcomes.add((resolved, bool(alignments)))
    assert len(outcomes) == 4


def test_reports_passages_once_for_both_frequent_and_rare_sources(spark, monkeypatch):
    monkeypatch.setattr("tallyworks.llm.passages._CHAINS_PER_SOURCE", 3)
    texts = [" ".join(own(prefix, 60)) for prefix in "aaaaaabb"]
    tables_before = spark.catalog.listTables()
    actual = find_repeated_passages(documents(spark, enumerate(texts))).select(
        "doc_id", "source_id", "start", "end"
    )
    assert_rows(
        actual, [*((doc_id, 0, 0, 60) for doc_id in range(1, 6)), (7, 6, 0, 60)]
    )
    assert spark.catalog.listTables() == tables_before


def test_screening_prunes_pairs_without_false_negatives():
    rng = random.Random(7)
    config = PassageSearchConfig()
    outcomes = set()
    aligner = Aligner(
        config.min_words, config.min_identity, config.max_gap, config.reach
    )
    for _ in range(500):
        original = rng.choices(range(rng.choice([3, 30, 3000])), k=rng.randint(50, 66))
        edited = list(original)
        for pos in sorted(rng.sample(range(4, 50), rng.randint(6, 24)), reverse=True):
            edited[pos : pos + 1] = rng.choice(
                [[], [5000 + pos], [5000 + pos, original[pos]]]
            )
        target_words, source_words = (
            np.array(words, SHORT_HASH_DTYPE) for words in (original, edited)
        )
        has_alignment = any(aligner.align([Match(0, 0, 4)], target_words, source_words))
        (bigram_bound,) = shared_bigram_upper_bound(
            pa.array([target_words.tobytes()]), pa.array([source_words.tobytes()])
        )
        candidates = SourceIndex([source_words.tobytes()]).possible(
            target_words.tobytes(), np.ones(1, bool), 50, 0.8
        )
        outcomes.add(
            (
                has_alignment,
                bigram_bound >= config.min_shared_runs(2) and len(candidates) == 1,
            )
        )
    assert outcomes - {(False, True)} == {(True, True), (False, False)}


def test_distinct_texts_with_same_id_are_cleaned_independently(spark):
    first, second = text(1, 60), text(2, 70)
    rows = [
        (1, first),
        (1, second),
        (2, f"one {first}"),
        (2, f"two {second}"),
        (2, f"two {second}"),
    ]
    cleaned = drop_repeated_passages(documents(spark, rows)).select("doc_id", "text")
    assert_rows(cleaned, [*rows[:2], (2, "one "), (2, "two "), (2, "two ")])


def test_rejects_min_words_too_small_to_guarantee_a_seed():
    with pytest.raises(ValueError, match="may hold no seed"):
        PassageSearchConfig(min_words=16)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []


def test_passage_dedup_job_covers_exact_duplicates_without_overstating_identity(
    spark, typical
):
    docs = source(typical, "documents")
    words_by_doc = dict(zip(docs.doc_id, map(ascii_words, docs.text), strict=True))
    passages = (
        queries.passage_dedup(spark, typical)
        .selectExpr("doc_id", "inline(passages)")
        .collect()
    )
    assert (
        get_covered_word_positions(passages)
        >= find_duplicate_word_positions(words_by_doc)
        > set()
    )
    for row in sorted(passages, key=lambda row: row.end - row.start)[:60]:
        target_words = words_by_doc[row.doc_id][row.start : row.end]
        source_words = words_by_doc[row.source_id][row.source_start : row.source_end]
        assert (
            0.8
            <= row.identity
            <= 1
            - reference_edit_distance(target_words, source_words)
            / max(len(target_words), len(source_words))
        )


def test_shared_seeds_are_compact_and_only_requested_postings_are_returned(spark):
    words = np.arange(203, dtype=SHORT_HASH_DTYPE).tobytes()
    docs = spark.createDataFrame(
        [(doc_id, 0, words) for doc_id in (1, 2, 3)],
        "doc_id bigint, version int, words binary",
    )
    shared_seeds = find_shared_seeds(docs, 4, 40, 50)
    last_doc = shared_seeds.filter("doc_id = 3").first()
    assert len(last_doc.old) < 5 * 200
    fields, _ = unpack_entries(pa.array([last_doc.old]))
    assert np.transpose(fields).tolist() == [[pos, 1, pos, 3] for pos in range(200)]
    requested_seeds = spark.createDataFrame(
        [(1, 7), (1, 199), (-5, 8)], "first_id bigint, first_place bigint"
    )
    assert_rows(
        find_additional_postings(shared_seeds, requested_seeds),
        [(1, pos, doc_id, pos) for pos in (7, 199) for doc_id in (2, 3)],
    )
