import numpy as np
import pandas as pd
import pytest

from tallyworks.plans.segments import clustering, evaluation, selection, sql
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    assert_rows,
    configured,
    job_name,
    read_report,
    source,
)


def read_responses(data_dir: str) -> pd.DataFrame:
    return source(data_dir, "offer_responses").dropna(
        subset=["customer_name", "offer_id"]
    )


def build_response_matrix(data_dir: str) -> pd.DataFrame:
    responses = read_responses(data_dir)
    return (
        pd.crosstab(responses.customer_name, responses.offer_id)
        .clip(upper=1)
        .astype(float)
    )


def align_by_customer(df, matrix: pd.DataFrame) -> pd.DataFrame:
    pdf = df.toPandas().set_index("customer_name")
    assert sorted(pdf.index) == sorted(matrix.index)
    return pdf.loc[matrix.index]


def compute_hamming_distances(matrix: pd.DataFrame) -> np.ndarray:
    indicators = matrix.to_numpy()
    return indicators @ (1 - indicators).T + (1 - indicators) @ indicators.T


def compute_pca_projection(matrix: pd.DataFrame) -> np.ndarray:
    centred = (matrix - matrix.mean()).to_numpy()
    axes = np.array(
        [
            axis * np.sign(axis[np.abs(axis).argmax()])
            for axis in np.linalg.svd(centred, False)[2][:2]
        ]
    )
    return centred @ axes.T


def within_ss(matrix: pd.DataFrame, labels) -> float:
    return float(
        ((matrix - matrix.groupby(np.asarray(labels)).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def compute_best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares across ten converged k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centres, labels = points[rng.integers(len(points), size=1)], None
        while True:
            sq_dists = (
                (points**2).sum(axis=1)[:, None]
                + (centres**2).sum(axis=1)
                - 2 * points @ centres.T
            ).clip(0)
            if len(centres) < k:
                centres = np.vstack(
                    [
                        centres,
                        rng.choice(
                            points, p=sq_dists.min(axis=1) / sq_dists.min(axis=1).sum()
                        ),
                    ]
                )
            elif np.array_equal(labels, labels := sq_dists.argmin(axis=1)):
                break
            else:
                centres = np.array(
                    [
                        points[labels == label].mean(axis=0)
                        for label in np.unique(labels)
                    ]
                )
        inertias.append(sq_dists.min(axis=1).sum())
    return min(inertias)


def silhouettes(matrix: pd.DataFrame, labels) -> np.ndarray:
    membership = pd.get_dummies(np.asarray(labels)).to_numpy()
    sums = np.sqrt(compute_hamming_distances(matrix)) @ membership
    sizes = membership.sum(axis=0)
    peer_counts = membership @ sizes - 1
    intra = sums[membership] / np.maximum(peer_counts, 1)
    inter = np.where(membership, np.inf, sums / sizes).min(axis=1)
    return np.where(peer_counts > 0, (inter - intra) / np.maximum(intra, inter), 0)


def reference_dbscan(matrix: pd.DataFrame, radius: int, min_points: int) -> list[tuple]:
    adjacency = compute_hamming_distances(matrix) <= radius
    names = [*matrix.index, None]
    is_core = adjacency.sum(axis=1) >= min_points
    noise_label = len(matrix)
    labels, prev_labels = np.arange(len(matrix)), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency & is_core, labels, noise_label).min(axis=1),
            labels,
        )
    roles = np.select(
        [is_core, labels < noise_label], ["core", "border"], "noise"
    ).tolist()
    return list(
        zip(matrix.index, roles, [names[index] for index in labels], strict=True)
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (evaluation.segment_profiles, sql.SEGMENT_PROFILES),
        (evaluation.segment_agreement, sql.LABELLING_AGREEMENT),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, rough, job, statement):
    assert_matches_sql(job(spark, rough), statement, rough)


def test_segments_have_low_inertia_and_match_pca_projection(spark, typical, output):
    matrix = build_response_matrix(typical)
    segments = align_by_customer(
        clustering.customer_segments(spark, typical, output), matrix
    )
    assert set(segments.cluster_id) == set(range(6))
    assert within_ss(matrix, segments.cluster_id) <= 1.1 * compute_best_kmeans_inertia(
        matrix.to_numpy(), 6
    )
    assert np.allclose(segments[["x", "y"]], compute_pca_projection(matrix))
    saved_matrix = read_report(output, "matrix").pivot(
        index="customer_name", columns="offer_id", values="responded"
    )
    assert np.array_equal(saved_matrix.fillna(0).loc[matrix.index], matrix)
    assert (
        dict(read_report(output, "sizes").to_numpy())
        == segments.cluster_id.value_counts().to_dict()
    )


def test_csv_inputs_with_few_distinct_patterns_yield_fewer_than_k_segments(
    spark, tmp_path, output
):
    offers = tmp_path / "offers.csv"
    responses = tmp_path / "responses.csv"
    offers.write_text(
        "header\n1,May,Malbec,6,10,Chile,true\n2,May,Merlot,6,10,Peru,false\n"
    )
    responses.write_text("name,offer\nAnn,1\nBo,1\nBo,1\nCy,2\n,2\n")
    segments = clustering.customer_segments(
        spark, "unused", output, 6, str(offers), str(responses)
    )
    x_offset = np.sqrt(2) / 3
    expected = [
        ("Ann", 1, x_offset, 0.0),
        ("Bo", 1, x_offset, 0.0),
        ("Cy", 1, -2 * x_offset, 0.0),
    ]
    assert_rows(segments.drop("cluster_id"), expected)
    assert sorted(read_report(output, "sizes")["rows"]) == [1, 2]
    assert set(
        read_report(output, "profiles").query("attribute == 'origin'").category
    ) == {"Chile", "Peru"}


def test_sweep_metrics_match_saved_assignments(spark, typical, output):
    matrix = build_response_matrix(typical)
    sweep = (
        selection.segment_count_sweep(spark, typical, output)
        .toPandas()
        .sort_values("k")
    )
    assignments = read_report(output, "assignments").pivot(
        index="customer_name", columns="k", values="cluster_id"
    )
    assert sweep.k.tolist() == list(range(2, 11))
    assert sweep.within_ss.is_monotonic_decreasing
    assert sweep[sweep.best].silhouette.tolist() == [sweep.silhouette.max()]
    for row in sweep.itertuples():
        labels = assignments[row.k].loc[matrix.index]
        assert row.within_ss == pytest.approx(within_ss(matrix, labels))
        assert row.within_ss <= 1.1 * compute_best_kmeans_inertia(
            matrix.to_numpy(), row.k
        )
        assert (row.smallest, row.largest) == (
            labels.value_counts().min(),
            labels.value_counts().max(),
        )
        assert row.silhouette == pytest.approx(
            silhouettes(matrix, labels).mean(), abs=0.005
        )


def test_gap_statistic_matches_reference_kmeans(spark, typical):
    points = build_response_matrix(typical).to_numpy()
    gaps = (
        selection.segment_gap_statistic(spark, typical)
        .toPandas()
        .set_index("k")
        .sort_index()
    )
    uniform = np.random.default_rng(0).random(points.shape)
    for k in (2, 10):
        assert gaps.log_ss[k] == pytest.approx(
            np.log(compute_best_kmeans_inertia(points, k)), abs=0.1
        )
        assert gaps.gap[k] + gaps.log_ss[k] == pytest.approx(
            np.log(compute_best_kmeans_inertia(uniform, k)), abs=0.1
        )
    meets_criterion = ~(gaps.gap < (gaps.gap - gaps.spread).shift(-1))
    assert gaps.index[gaps.chosen].tolist() == [meets_criterion.idxmax()]


def test_silhouettes_match_brute_force(spark, rough):
    matrix = build_response_matrix(rough)
    responses = read_responses(rough).fillna({"varietal": "(missing)"})
    labels = responses.groupby("customer_name").varietal.agg(
        lambda values: values.mode().min()
    )
    expected = (
        pd.Series(silhouettes(matrix, labels))
        .groupby(labels.to_numpy())
        .agg(["size", "mean"])
    )
    assert_rows(evaluation.segment_silhouette(spark, rough), expected.itertuples())


def test_variance_spectrum_matches_covariance_eigenvalues(spark, rough):
    variances = np.linalg.eigvalsh(build_response_matrix(rough).cov())[::-1]
    ratios = variances / variances.sum()
    expected = zip(
        range(1, len(ratios) + 1), variances, ratios, ratios.cumsum(), strict=True
    )
    assert_rows(selection.offer_variance_spectrum(spark, rough), expected)


def test_density_segments_match_reference_dbscan(spark, typical):
    assert_rows(
        clustering.segments_density(spark, typical),
        reference_dbscan(build_response_matrix(typical), 4, 5),
    )


@pytest.mark.parametrize(
    ("radius", "settings"),
    [(4, {}), (3, NO_BROADCAST_CONFIG)],
    ids=["broadcast", "shuffled"],
)
def test_density_segments_handle_chains_border_points_and_many_offers(
    spark, tables, radius, settings
):
    rng, responses = np.random.default_rng(5), []
    for walk in range(12):
        basket = set(rng.choice(150, 6).tolist())
        for step in range(14):
            basket ^= {
                (
                    rng.choice(sorted(basket)).item()
                    if len(basket) > 6
                    else rng.integers(150).item()
                )
            }
            for copy in range(rng.choice([0, 0, 1, 1, 2])):
                responses += [
                    {"customer_name": f"{step}-{walk}-{copy}", "offer_id": offer}
                    for offer in basket
                ]
    data_dir = tables(offer_responses=responses)
    expected = reference_dbscan(build_response_matrix(data_dir), radius, 5)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    with configured(spark, settings):
        assert_rows(clustering.segments_density(spark, data_dir, radius), expected)


def test_each_hierarchy_level_splits_one_segment(spark, typical, output):
    matrix = build_response_matrix(typical)
    levels = align_by_customer(
        clustering.segments_hierarchical(spark, typical, output), matrix
    )
    for k in range(3, 7):
        assert set(levels[f"level_{k}"]) == set(range(k))
        assert len(levels[[f"level_{k - 1}", f"level_{k}"]].drop_duplicates()) == k
    assert within_ss(matrix, levels.level_6) <= 1.25 * compute_best_kmeans_inertia(
        matrix.to_numpy(), 6
    )
    expected = silhouettes(matrix, levels.level_6).mean()
    assert read_report(output, "silhouette").silhouette[0] == pytest.approx(
        expected, abs=0.005
    )


def test_all_methods_recover_ground_truth_segments(spark, tables):
    rng = np.random.default_rng(2)
    data_dir = tables(
        offer_responses=[
            {"customer_name": f"{group}-{member}", "offer_id": 6 * group + offer}
            for group in range(6)
            for member in range(20 + group)
            for offer in rng.choice(6, 5, replace=False).tolist()
        ]
    )
    matrix = build_response_matrix(data_dir)
    labels = align_by_customer(
        clustering.segments_spectral(spark, data_dir), matrix
    ).cluster_id
    true_labels = matrix.index.str[0]
    assert len(set(zip(true_labels, labels, strict=True))) == labels.nunique() == 6
    metrics = 6, 20, 25, silhouettes(matrix, true_labels).mean()
    expected = [(method, *metrics) for method in ("kmeans", "hierarchical", "spectral")]
    assert_rows(clustering.segment_method_comparison(spark, data_dir), expected)


def test_clustering_and_pca_handle_5000_offers_and_200_item_baskets(
    spark, tables, output
):
    rng = np.random.default_rng(7)
    baskets = [set(range(start, start + 50)) for start in range(0, 5000, 50)]
    for size, variants in ((200, 30), (200, 3), (60, 12), (19, 25), (3, 8)):
        offers = rng.choice(5000, size + 8, replace=False).tolist()
        baskets += [
            set(offers[:size]) ^ set(rng.choice(offers[1:], step % 6).tolist())
            for step in range(variants)
        ]
    responses = [
        {"customer_name": f"{n:03}", "offer_id": offer}
        for n, basket in enumerate(baskets)
        for offer in basket
    ]
    data_dir = tables(offer_responses=responses)
    matrix = build_response_matrix(data_dir)
    expected = reference_dbscan(matrix, 4, 5)
    assert matrix.shape[1] == 5000 and {role for _, role, _ in expected[100:130]} == {
        "core",
        "border",
        "noise",
    }
    assert_rows(clustering.segments_density(spark, data_dir), expected)

    projections = clustering.segment_method_maps(spark, data_dir, output)
    for method in ("spectral", "hierarchical", "density"):
        projection = align_by_customer(
            projections.where(projections.method == method), matrix
        )
        assert np.allclose(
            projection[["x", "y"]], compute_pca_projection(matrix), atol=1e-6
        )
        assert np.allclose(
            projection.silhouette, silhouettes(matrix, projection.cluster_id).mean()
        )
    assert list(projection.cluster_id == -1) == [
        role == "noise" for _, role, _ in expected
    ]
    assert read_report(output, "silhouettes").sort_values(
        "silhouette"
    ).best.tolist() == [False, False, True]
