"""Exact DBSCAN for sets of items, without enumerating all neighbour pairs.

Two sets differ in at most `radius` items if and only if they reduce to a common subset by dropping at
most `radius` items in total. Each set therefore emits its subsets with the number of items dropped, and
every neighbourhood query becomes an aggregation by subset:

* A point is core if one of its subsets has enough weight within the radius. Otherwise each of its
  subsets contributes fewer than `min_points` neighbours, which are enumerated and counted.
* Core neighbours that share a subset are all neighbours of its hub, the core set that dropped the
  fewest items to produce it. Linking them to the hub preserves connectivity.

A set has C(size, radius) subsets, so large sets are reduced first. If the items are hashed into `radius` + 1
blocks, any two neighbours match exactly on at least one. Large sets that match on a block form a candidate
group, called a frame. Singleton frames are dropped, and each remaining set is replaced by its symmetric
difference from the frame's majority items, which preserves distances within the frame. This repeats until
all sets are small.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyworks.functions.numeric import sum_or_zero
from tallyworks.operators.components import with_component
from tallyworks.operators.frames import union_all
from tallyworks.operators.joins import prepare_lookup, broadcast_if_small
from tallyworks.storage import materialize, ensure_parallelism

# Sets above this size are grouped into frames for the neighbour search.
SMALL_SET_SIZE = 16

# A subset is identified by a 128-bit key: the XOR of its frame hash and its item hashes.
_SUBSET_KEYS = ["bits_0", "bits_1"]


def _subset_key_bits(item: Column, word: int) -> Column:
    """Return an item's contribution to one 64-bit word of the subset key, or 0 for a null item."""
    return when(item.isNotNull(), xxhash64(lit(word), item)).otherwise(0)


def _refine_frames(large_sets: DataFrame, radius: int, level: int) -> DataFrame:
    def assign_block(item: Column) -> Column:
        return pmod(xxhash64(lit(level), item), radius + 1)

    block_items = F.filter("items", lambda item: assign_block(item) == col("block"))
    exploded = large_sets.withColumn("block", explode(sequence(lit(0), lit(radius))))
    framed = exploded.withColumn("frame", xxhash64("frame", "block", block_items)).drop(
        "block"
    )
    frame_sizes = prepare_lookup(
        framed.groupBy("frame").agg(F.count("*").alias("members")).filter("members > 1")
    )
    framed = framed.join(frame_sizes, "frame")
    frame_items = framed.select("frame", "members", explode("items").alias("item"))
    majority = (
        frame_items.groupBy(*frame_items.columns).count().filter("2 * count > members")
    )
    majority = prepare_lookup(
        majority.groupBy("frame").agg(collect_list("item").alias("usual"))
    )
    majority_items = coalesce("usual", array())
    symmetric_diff = sort_array(
        concat(
            array_except("items", majority_items), array_except(majority_items, "items")
        )
    )
    return materialize(
        framed.join(majority, "frame", "left")
        .withColumn("items", symmetric_diff)
        .select(*large_sets.columns)
    )


def _reduce_to_small_sets(
    points: DataFrame, radius: int, small_set_size: int
) -> DataFrame:
    """Return (id, weight, items, frame) with at most `small_set_size` + `radius` items; neighbours share a frame."""
    sets = points.select("id", "weight", "items", expr("0L as frame"))
    small_sets = []
    for level in count():
        small_sets.append(sets.filter(F.size("items") <= small_set_size + radius))
        if sets.filter(F.size("items") > small_set_size + radius).isEmpty():
            return ensure_parallelism(materialize(union_all(small_sets)))
        sets = _refine_frames(
            sets.filter(F.size("items") > small_set_size), radius, level
        )


def _generate_subsets(sets: DataFrame, max_dropped: int) -> DataFrame:
    """Generate one row per set and subset, where ``dropped`` counts the removed items, from 0 to `max_dropped`."""

    def hash_set(word: int) -> Column:
        return aggregate(
            "items",
            _subset_key_bits(col("frame"), ~word),
            lambda acc, item: acc.bitwiseXOR(_subset_key_bits(item, word)),
        )

    keys = inline(
        array(
            struct(
                *(hash_set(word).alias(name) for word, name in enumerate(_SUBSET_KEYS))
            )
        )
    )
    subsets = sets.select("id", "weight", "items", keys).withColumns(
        {"dropped": lit(0), "cut": lit(-1)}
    )
    size = F.size("items")
    item = get("items", "cut")
    # Drop items from left to right so each subset is generated once; an index past the end drops nothing.
    drop_indices = sequence(least(col("cut") + 1, size), size)
    updated_keys = {
        name: col(name).bitwiseXOR(_subset_key_bits(item, word))
        for word, name in enumerate(_SUBSET_KEYS)
    }
    for _ in range(max_dropped):
        subsets = subsets.withColumn("cut", explode(drop_indices))
        subsets = subsets.withColumns(
            {**updated_keys, "dropped": col("dropped") + item.isNotNull().cast("int")}
        )
    return subsets.select("id", "weight", *_SUBSET_KEYS, "dropped")


def _candidate_subsets(points: DataFrame, radius: int) -> DataFrame:
    """Return the subsets a point may share with a neighbour. One of each pair drops at most `radius` // 2 items."""
    anchors = (
        _generate_subsets(points, radius // 2)
        .groupBy(*_SUBSET_KEYS)
        .agg(F.min("dropped").alias("least"))
    )
    candidates = _generate_subsets(points, radius).join(
        prepare_lookup(anchors), _SUBSET_KEYS
    )
    return materialize(
        candidates.filter(col("dropped") + col("least") <= radius).drop("least")
    )


def _find_core_points(subsets: DataFrame, radius: int, min_points: int) -> DataFrame:
    dropped = col("dropped")
    cumulative_weights = [
        sum_or_zero(when(dropped <= limit, col("weight")))
        for limit in range(radius + 1)
    ]
    # The smallest number of dropped items at which a subset's cumulative weight reaches min_points.
    dense_threshold = sum(
        (weight < min_points).cast("int") for weight in cumulative_weights
    )
    with_threshold = subsets.join(
        prepare_lookup(
            subsets.groupBy(*_SUBSET_KEYS).agg(dense_threshold.alias("crowded_from"))
        ),
        _SUBSET_KEYS,
    )
    known_core = prepare_lookup(
        with_threshold.filter(dropped + col("crowded_from") <= radius)
        .select("id")
        .distinct()
    )
    sparse_subsets = with_threshold.filter(dropped < col("crowded_from")).select(
        *_SUBSET_KEYS,
        col("id").alias("neighbour"),
        "weight",
        (radius - dropped).alias("reach"),
    )
    pairs = (
        subsets.drop("weight")
        .join(known_core, "id", "left_anti")
        .join(sparse_subsets, _SUBSET_KEYS)
        .filter(dropped <= col("reach"))
    )
    support = (
        pairs.select("id", "neighbour", "weight")
        .distinct()
        .groupBy("id")
        .agg(F.sum("weight").alias("support"))
    )
    return materialize(
        support.filter(col("support") >= min_points).select("id").union(known_core)
    )


def dbscan_sets(
    points: DataFrame,
    radius: int,
    min_points: int,
    small_set_size: int = SMALL_SET_SIZE,
) -> DataFrame:
    """Add ``role`` ('core', 'border' or 'noise') and ``cluster_name`` to a DataFrame of distinct sets.

    `points` contains the sorted ``items``, the occurrence count as ``weight``, and a unique ``point`` name.
    A cluster is named after its smallest core point; a border point is assigned the smallest cluster
    name among its core neighbours.
    """
    indexed = materialize(points.withColumn("id", monotonically_increasing_id()))
    subsets = _candidate_subsets(
        _reduce_to_small_sets(indexed, radius, small_set_size), radius
    )
    dropped = col("dropped")
    core_ids = broadcast_if_small(_find_core_points(subsets, radius, min_points))

    core_subsets = subsets.join(core_ids, "id", "left_semi")
    min_id_by_dropped = [
        F.min(when(dropped == num_dropped, col("id")))
        for num_dropped in range(radius // 2 + 1)
    ]
    hubs = (
        core_subsets.filter(dropped <= radius // 2)
        .groupBy(*_SUBSET_KEYS)
        .agg(
            coalesce(*min_id_by_dropped).alias("hub"),
            (radius - F.min(dropped)).alias("reach"),
        )
    )
    edges = (
        core_subsets.join(prepare_lookup(hubs), _SUBSET_KEYS)
        .filter(dropped <= col("reach"))
        .select("id", "hub")
    )
    components = with_component(
        indexed.join(core_ids, "id", "left_semi").select("id", "point"), "id", edges
    )
    cluster_names = prepare_lookup(
        components.groupBy("component").agg(F.min("point").alias("own_cluster"))
    )
    core_clusters = prepare_lookup(
        components.join(cluster_names, "component").select("id", "own_cluster")
    )

    non_core_subsets = subsets.join(core_ids, "id", "left_anti")
    candidate_clusters = (
        subsets.join(
            prepare_lookup(non_core_subsets.select(*_SUBSET_KEYS).distinct()),
            _SUBSET_KEYS,
            "left_semi",
        )
        .join(core_clusters, "id")
        .groupBy(*_SUBSET_KEYS, (radius - dropped).alias("reach"))
        .agg(F.min("own_cluster").alias("name"))
    )
    reachable = non_core_subsets.join(
        prepare_lookup(candidate_clusters), _SUBSET_KEYS
    ).filter(dropped <= col("reach"))
    border_clusters = reachable.groupBy("id").agg(F.min("name").alias("near_cluster"))
    role = when(col("own_cluster").isNotNull(), "core").when(
        col("near_cluster").isNotNull(), "border"
    )
    return (
        indexed.join(core_clusters, "id", "left")
        .join(border_clusters, "id", "left")
        .select(
            *points.columns,
            role.otherwise("noise").alias("role"),
            coalesce("own_cluster", "near_cluster").alias("cluster_name"),
        )
    )
