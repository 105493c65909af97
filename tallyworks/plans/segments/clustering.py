"""Customer segmentation with k-means, Ward hierarchical clustering, spectral clustering and DBSCAN."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, lit, posexplode

from tallyworks.functions.numeric import constant
from tallyworks.models.density import dbscan_sets
from tallyworks.models.kmeans import (
    RESTARTS,
    TOLERANCE,
    assign_clusters,
    fit_kmeans,
    build_ward_hierarchy,
)
from tallyworks.models.projections import principal_scores, spectral_embedding
from tallyworks.models.silhouette import mean_silhouettes
from tallyworks.operators.frames import melt, create_local_df
from tallyworks.operators.joins import prepare_lookup, broadcast_if_small
from tallyworks.operators.ordering import with_position
from tallyworks.operators.summaries import frequencies
from tallyworks.parallel import run_concurrently
from tallyworks.plans import command
from tallyworks.plans.segments.customers import OfferMatrix, baskets, load_responses
from tallyworks.plans.segments.evaluation import profile_segments
from tallyworks.storage import JobOutputs, materialize, ensure_parallelism

SEGMENTS = 6

# Ward linkage starts from this many k-means micro-clusters instead of individual customers.
HIERARCHY_LEAVES = 64
HIERARCHY_RESTARTS = 3

# DBSCAN defaults: the maximum Hamming distance between neighbours, and the minimum neighbourhood size of a core point.
MAX_DIFFERENCE = 4
MIN_CUSTOMERS = 5
NOISE = -1


def _empty_customers_df(spark: SparkSession, extra_schema: str) -> DataFrame:
    return create_local_df(
        spark, [], f"customer_name string, offers int, {extra_schema}"
    )


def kmeans_segment(
    points: DataFrame,
    width: int,
    k: int,
    restarts: int = RESTARTS,
    tolerance: float = TOLERANCE,
) -> Column:
    """Fit k-means and return an expression that maps ``vector`` to its cluster ID."""
    return assign_clusters(
        list(fit_kmeans(points, width, [k], restarts, tolerance).values())
    )[0]


def spectral_segment(points: DataFrame, width: int, k: int) -> Column:
    """Fit k-means on the spectral embedding and return an expression that maps ``vector`` to its cluster ID."""
    embedding = spectral_embedding(points, width, k)
    return assign_clusters(
        list(fit_kmeans(points.withColumn("vector", embedding), k, [k]).values()),
        embedding,
    )[0]


def nested_segments(
    points: DataFrame,
    width: int,
    k: int,
    leaf_count: int = HIERARCHY_LEAVES,
    restarts: int = HIERARCHY_RESTARTS,
    tolerance: float = TOLERANCE,
) -> dict[int, Column]:
    """Fit a Ward hierarchy and return expressions that map ``vector`` to its cluster ID at levels 2 to `k`."""
    (leaves,) = fit_kmeans(
        points, width, [max(leaf_count, k)], restarts, tolerance
    ).values()
    levels = build_ward_hierarchy(leaves)
    leaf_id = assign_clusters([leaves])[0]
    return {
        level: constant(levels[min(level, len(levels))], "array<int>")[leaf_id]
        for level in range(2, k + 1)
    }


def _assign_dbscan_roles(
    customers: DataFrame, max_difference: int, min_customers: int
) -> DataFrame:
    """Return each distinct ``items`` basket with its ``role``, ``cluster_name`` and customer count (``weight``)."""
    points = customers.groupBy("items").agg(
        F.min("customer_name").alias("point"), count("*").alias("weight")
    )
    return dbscan_sets(points, max_difference, min_customers).drop("point")


def _score_segmentations(
    points: DataFrame, segmentations: list[Column], width: int
) -> DataFrame:
    labelled = points.select(
        "*", posexplode(array(*segmentations)).alias("labelling", "cluster")
    )
    return mean_silhouettes(materialize(labelled), width)


@command
def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = SEGMENTS,
    offers_csv: str | None = None,
    responses_csv: str | None = None,
    restarts: int = RESTARTS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Segment customers with k-means and project them onto the first two principal components.

    Writes the nonzero entries of the customer-offer matrix and the segment assignments, sizes and profiles.
    """
    outputs = JobOutputs(spark, output, "customer_segments")
    responses = load_responses(spark, data_dir, offers_csv, responses_csv)
    matrix = OfferMatrix.of(responses)
    if not matrix.width:
        return _empty_customers_df(spark, "cluster_id int, x double, y double")
    points = matrix.points()
    customers = matrix.customers()
    fit_tasks = [
        lambda: principal_scores(points, matrix.width, 2),
        lambda: kmeans_segment(points, matrix.width, segments, restarts, tolerance),
    ]
    pca_scores, segment = run_concurrently(spark, fit_tasks)
    columns = {"cluster_id": segment, "x": pca_scores[0], "y": pca_scores[1]}
    assignments = outputs.save(
        "segments", customers.withColumns(columns).drop("vector")
    )
    outputs.save_all(
        matrix=responses.selectExpr(
            "customer_name", "offer_id", "1 as responded"
        ).distinct(),
        sizes=frequencies(assignments, "cluster_id"),
        profiles=profile_segments(
            responses, assignments.withColumnRenamed("cluster_id", "segment")
        ),
    )
    return assignments


@command
def segments_hierarchical(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = SEGMENTS,
    leaves: int = HIERARCHY_LEAVES,
    restarts: int = HIERARCHY_RESTARTS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each customer's segment at every hierarchy level and write the finest level's silhouette score."""
    matrix = OfferMatrix.of(load_responses(spark, data_dir))
    if not matrix.width:
        return _empty_customers_df(
            spark, ", ".join(f"level_{level} int" for level in range(2, segments + 1))
        )
    points = matrix.points()
    levels = nested_segments(
        points, matrix.width, segments, leaves, restarts, tolerance
    )
    metrics = _score_segmentations(points, [levels[segments]], matrix.width).drop(
        "labelling"
    )
    JobOutputs(spark, output, "segments_hierarchical").save("silhouette", metrics)
    return (
        matrix.customers()
        .withColumns({f"level_{k}": segment for k, segment in levels.items()})
        .drop("vector")
    )


@command
def segments_spectral(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Segment customers with spectral clustering on cosine similarity and write the silhouette score."""
    matrix = OfferMatrix.of(load_responses(spark, data_dir))
    if not matrix.width:
        return _empty_customers_df(spark, "cluster_id int")
    points = matrix.points()
    segment = spectral_segment(points, matrix.width, segments)
    metrics = _score_segmentations(points, [segment], matrix.width).drop("labelling")
    JobOutputs(spark, output, "segments_spectral").save("silhouette", metrics)
    return matrix.customers().withColumn("cluster_id", segment).drop("vector")


@command
def segment_method_comparison(
    spark: SparkSession, data_dir: str, segments: int = SEGMENTS
) -> DataFrame:
    """Compare k-means, hierarchical and spectral clustering by segment sizes and mean silhouette score."""
    matrix = OfferMatrix.of(load_responses(spark, data_dir))
    if not matrix.width:
        schema = "method string, clusters bigint, smallest bigint, largest bigint, silhouette double"
        return create_local_df(spark, [], schema)
    points = matrix.points()
    methods = {
        "kmeans": lambda: kmeans_segment(points, matrix.width, segments),
        "hierarchical": lambda: nested_segments(points, matrix.width, segments)[
            segments
        ],
        "spectral": lambda: spectral_segment(points, matrix.width, segments),
    }
    metrics = _score_segmentations(
        points, run_concurrently(spark, methods.values()), matrix.width
    )
    return metrics.select(
        lit(list(methods))[col("labelling")].alias("method"), *metrics.columns[1:]
    )


@command
def segments_density(
    spark: SparkSession,
    data_dir: str,
    max_difference: int = MAX_DIFFERENCE,
    min_customers: int = MIN_CUSTOMERS,
) -> DataFrame:
    """Segment customers with exact DBSCAN, where neighbours differ in at most `max_difference` offers.

    Each cluster is named after its first core customer. Noise points have no cluster.
    """
    customers = materialize(baskets(load_responses(spark, data_dir)))
    roles = prepare_lookup(
        _assign_dbscan_roles(customers, max_difference, min_customers).drop("weight")
    )
    return customers.join(roles, "items").drop("items")


@command
def segment_method_maps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Project the spectral, hierarchical and DBSCAN segments onto the same two principal components.

    Writes the projection and each method's mean silhouette score, flagging the best. DBSCAN noise counts as cluster -1.
    """
    outputs = JobOutputs(spark, output, "segment_method_maps")
    matrix = OfferMatrix.of(load_responses(spark, data_dir))
    if not matrix.width:
        schema = "method string, customer_name string, cluster_id int, x double, y double, silhouette double"
        return create_local_df(spark, [], schema)

    def fit_dbscan() -> DataFrame:
        customers = matrix.baskets.withColumnRenamed("vector", "items")
        roles = materialize(
            _assign_dbscan_roles(customers, MAX_DIFFERENCE, MIN_CUSTOMERS)
        )
        cluster_ids = with_position(
            roles.select("cluster_name").dropna().distinct(),
            ["cluster_name"],
            "density",
        )
        labelled = roles.join(
            broadcast_if_small(cluster_ids), "cluster_name", "left"
        ).fillna(NOISE, "density")
        return ensure_parallelism(
            materialize(
                labelled.selectExpr("items as vector", "weight", "int(density)")
            )
        )

    points = matrix.points()
    fit_tasks = [
        fit_dbscan,
        lambda: spectral_segment(points, matrix.width, segments),
        lambda: nested_segments(points, matrix.width, segments)[segments],
        lambda: principal_scores(points, matrix.width, 2),
    ]
    dbscan_points, spectral, hierarchical, pca_scores = run_concurrently(
        spark, fit_tasks
    )
    methods = {
        "spectral": spectral,
        "hierarchical": hierarchical,
        "density": col("density"),
    }
    projected = materialize(
        dbscan_points.withColumns({**methods, "x": pca_scores[0], "y": pca_scores[1]})
    )
    metrics = (
        _score_segmentations(
            ensure_parallelism(projected), list(map(col, methods)), matrix.width
        )
        .orderBy("labelling")
        .collect()
    )
    scores = {
        method: row.silhouette for method, row in zip(methods, metrics, strict=True)
    }
    best_method = max(
        (method for method, score in scores.items() if score is not None),
        key=scores.get,
        default=None,
    )
    summary = [
        (method, score, method == best_method) for method, score in scores.items()
    ]
    summary = outputs.save(
        "silhouettes",
        create_local_df(
            spark, summary, "method string, silhouette double, best boolean"
        ),
    )
    projected_customers = matrix.baskets.join(broadcast_if_small(projected), "vector")
    assignments = melt(
        projected_customers,
        ["customer_name", "x", "y"],
        list(methods),
        "method",
        "cluster_id",
        "int",
    )
    assignments = assignments.join(broadcast(summary), "method")
    return outputs.save(
        "map",
        assignments.select(
            "method", "customer_name", "cluster_id", "x", "y", "silhouette"
        ),
    )
