"""Connected components of a graph given as an edge list with integer node IDs."""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, min_by

from tallyworks.functions.hashing import shuffle_key
from tallyworks.operators.joins import prepare_lookup
from tallyworks.storage import materialize

# Number of Arrow batches of edges that a task processes at once.
_BATCHES_IN_MEMORY = 200


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce edges to stars with the same connectivity, linking each ``b`` to the ``a`` with the smallest key."""
    while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
        endpoints, keys = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        ).reshape(2, -1)
        _, first_indices, edges = np.unique(
            keys, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        parent = np.arange(len(first_indices))
        edges = edges.reshape(2, -1)
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            edges = parent[edges]
        yield pa.record_batch({"a": nodes[parent], "b": nodes}).filter(
            nodes[parent] != nodes
        )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, an arbitrary ID that two nodes share if and only if `edges` connect them.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass draws a new random order,
    maps every node to the first among itself and its neighbours, and relabels the edges accordingly.
    The graph shrinks geometrically regardless of topology, so even a long chain takes few passes.
    The edges of high-degree nodes are only aggregated or joined, never collected. Before each pass,
    every task reduces its local edges to stars, which that pass then contracts completely.
    """
    edges = edges.toDF("a", "b").filter("a != b")
    mappings = []
    for seed in count():
        keyed = edges.select(
            "a",
            "b",
            *(
                shuffle_key(seed, endpoint).alias(f"key_{endpoint}")
                for endpoint in "ab"
            ),
        )
        stars = materialize(keyed.mapInArrow(_to_star_edges, "a bigint, b bigint"))
        if stars.isEmpty():
            break
        endpoints = stars.select(explode(array("a", "b")).alias("node"), "a")
        mapping = prepare_lookup(
            endpoints.groupBy("node").agg(
                min_by("a", shuffle_key(seed, "a")).alias("leader")
            )
        )
        edges = (
            _relabel_nodes(_relabel_nodes(stars, "a", mapping), "b", mapping)
            .filter("a != b")
            .distinct()
        )
        mappings.append(mapping)
    labelled = nodes.withColumn("component", col(node_col))
    if mappings:
        # Compose the mappings in reverse order to keep each join as small as that pass's graph.
        final_mapping = mappings.pop()
        for mapping in reversed(mappings):
            final_mapping = prepare_lookup(
                _relabel_nodes(mapping, "leader", final_mapping)
            )
        labelled = _relabel_nodes(labelled, "component", final_mapping)
    return labelled
