"""Link documents with similar word shingles and cluster them into near-duplicate classes.

Texts are first deduplicated exactly. The Chosen Path join then builds candidate groups from the distinct texts, and
exact similarity is verified on the full shingle sets in each group. False negatives are possible, false positives not.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from tallyworks.llm.chosen_path import (
    ChosenPathConfig,
    find_candidate_edges,
    compute_sketches,
)
from tallyworks.llm.exact_links import find_exact_links
from tallyworks.llm.texts import (
    list_array,
    map_text_blocks,
    text_key,
    temp_column_name,
    join_results,
)
from tallyworks.llm.words import counts_to_bounds, shingles, split_words
from tallyworks.operators.components import with_component
from tallyworks.operators.joins import prepare_lookup
from tallyworks.storage import materialize

_EDGES_PER_TASK = 1_000_000


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the rows of `nodes` that appear in `edges`, with their connected ``component``."""
    edges = materialize(edges.toDF("a", "b"))
    linked_nodes = nodes.join(
        edges.select(explode(array("a", "b")).alias("node")).distinct(),
        "node",
        "left_semi",
    )
    # Larger partitions let each task contract more edges locally.
    return with_component(
        linked_nodes, "node", edges.coalesce(edges.count() // _EDGES_PER_TASK + 1)
    )


def _sketch_distinct_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize one (key, sketch, copies, first_id, node) row per distinct text."""

    def sketch_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute_sketches(*shingles(split_words(texts), shingle_words))
            for texts in blocks
        )

    rows = docs.select(
        "doc_id",
        text_key().alias("key"),
        map_text_blocks(sketch_blocks, "binary").alias("sketch"),
    )
    texts = rows.groupBy("key", "sketch").agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Re-read the candidate texts and materialize one shingle set for each."""

    def shingle_blocks(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in blocks:
            hashes, bounds = shingles(split_words(texts), shingle_words)
            sets = [pd.unique(hashes[start:end]) for start, end in pairwise(bounds)]
            yield list_array(
                np.concatenate(sets).view(np.int64),
                counts_to_bounds(list(map(len, sets))),
            )

    lookup = prepare_lookup(
        candidates.select("key", "node", "copies", col("component").alias("group"))
    )
    texts = (
        docs.select(text_key().alias("key"), "text")
        .join(lookup, "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    sets = texts.withColumn(
        "shingles", map_text_blocks(shingle_blocks, "array<bigint>")
    ).drop("text")
    return materialize(sets.withColumn("size", size("shingles")))


def _cluster_duplicate_texts(
    docs: DataFrame, shingle_words: int, join: ChosenPathConfig
) -> DataFrame:
    """Return (key, class_id, class_size, n_links, leads) rows for texts with an exact or near duplicate.

    ``leads`` marks the single representative text of each class; ``class_id`` is the id of one of that text's rows.
    """
    texts = _sketch_distinct_texts(docs, shingle_words)
    sketches = texts.select("node", "sketch")
    texts = texts.drop("sketch")
    candidates = _with_components(texts, find_candidate_edges(sketches, join))
    links = find_exact_links(
        _build_shingle_sets(docs, candidates, shingle_words), join.threshold
    )
    exact_duplicate_links = texts.where(col("copies") > 1).select(
        "node", col("copies") - 1, "node"
    )
    links = materialize(links.union(exact_duplicate_links))
    linked_texts = texts.join(
        links.groupBy("node").agg(F.sum("links").alias("n_links")), "node"
    )
    members = materialize(_with_components(linked_texts, links.select("to", "node")))
    representative = F.min(struct(col("first_id").isNull(), "first_id", "key")).alias(
        "first"
    )
    classes = prepare_lookup(
        members.groupBy("component").agg(
            representative, F.sum("copies").alias("class_size")
        )
    )
    is_representative = (col("key") == col("first.key")).alias("leads")
    joined = members.join(classes, "component")
    return joined.select(
        "key",
        col("first.first_id").alias("class_id"),
        "class_size",
        "n_links",
        is_representative,
    )


def with_duplicate_class(
    docs: DataFrame, shingle_words: int = 5, join: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``n_links``.

    Two rows are linked if the Jaccard similarity of their `shingle_words`-word shingle sets meets the join threshold.
    Words are split on ASCII whitespace and ASCII case is ignored. ``n_links`` counts the other rows linked to a row,
    including exact duplicates. A class is a connected component of the links, identified by its lowest ``doc_id``.

    A text shorter than a shingle is linked only to texts with the same words, so all null, empty and blank texts form
    one class. Repeated rows count as exact duplicates, and rows with a null id are treated like any other; a class
    with only null ids has a null ``class_id``. Other columns pass through regardless of type, except that those with
    the same names as the new columns are overwritten.
    """
    joined, result_col = join_results(
        docs, _cluster_duplicate_texts(docs, shingle_words, join), text_key()
    )
    defaults = {"class_id": col("doc_id"), "class_size": lit(1), "n_links": lit(0)}
    return joined.withColumns(
        {
            name: coalesce(col(result_col)[name], default)
            for name, default in defaults.items()
        }
    ).drop(result_col)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, join: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep one row with the lowest id from each `with_duplicate_class` class, leaving the columns unchanged."""
    joined, result_col = join_results(
        docs, _cluster_duplicate_texts(docs, shingle_words, join), text_key()
    )
    representatives = joined.where(
        col(result_col)["leads"] & col("doc_id").eqNullSafe(col(result_col)["class_id"])
    )
    key_col = temp_column_name()
    deduplicated = (
        representatives.withColumn(key_col, text_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return joined.where(col(result_col).isNull()).union(deduplicated).drop(result_col)
