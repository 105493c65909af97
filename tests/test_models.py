import numpy as np
import pandas as pd
import pytest

from tallyworks.models import distributions
from tallyworks.models.bootstrap import bootstrap
from tallyworks.models.silhouette import cluster_silhouettes
from tallyworks.storage import materialize
from tests.support import compute_roc_auc, assert_rows, collect_rows


def compute_auc(scored_df) -> float:
    pdf = scored_df.select("label", "score").toPandas()
    return compute_roc_auc(pdf.label, pdf.score)


@pytest.mark.parametrize(
    ("probability", "df", "tabulated"),
    [
        (0.975, 1, 12.706204736),
        (0.975, 10, 2.228138852),
        (0.995, 100, 2.625890521),
        (0.975, 10_000, 1.960201240),
    ],
)
def test_student_t_quantiles_match_tabulated_values(probability, df, tabulated):
    assert distributions.student_t_quantile(probability, df) == pytest.approx(
        tabulated, abs=2e-9
    )


@pytest.mark.parametrize("t", [0.3, 2.0, 6.5])
def test_student_t_sf_is_continuous_at_method_threshold(t):
    assert distributions.student_t_sf(t, 2000) == pytest.approx(
        distributions.student_t_sf(t, 2000 - 1e-6), 1e-8, 0
    )


@pytest.mark.parametrize("different", [1_000, 100_000])
def test_bootstrap_handles_low_and_high_cardinality(spark, different):
    values = np.append(
        np.random.default_rng(2).lognormal(size=different), np.ones(different // 2)
    )
    df = spark.createDataFrame(pd.DataFrame({"group": 0, "value": values}))
    replicates = bootstrap(df, [values.mean().item()], 4_000, seed=1).toPandas()
    assert replicates["shift"].std() == pytest.approx(
        values.std() / len(values) ** 0.5, rel=0.04
    )
    assert replicates["std"].mean() == pytest.approx(values.std(), rel=0.01)
    assert_rows(
        bootstrap(df.repartition(5), [1.0], 20, seed=1),
        collect_rows(bootstrap(df, [1.0], 20, seed=1)),
    )


def test_sampled_silhouettes_approximate_exact_scores(spark):
    rng = np.random.default_rng(4)
    points = rng.exponential(size=(3000, 5))
    labels = np.arange(3000) % 2
    points[:, 0] += 2 * labels
    rows = [
        (0, int(label), 1, vector)
        for label, vector in zip(labels, points.tolist(), strict=True)
    ]
    df = spark.createDataFrame(
        rows, "labelling int, cluster int, weight int, vector array<double>"
    )
    for actual in cluster_silhouettes(
        df, 5, error=0.025, clusters_per_pass=1
    ).collect():
        in_cluster = labels == actual.cluster
        distances = np.linalg.norm(points[in_cluster, None] - points, axis=2)
        intra = distances[:, in_cluster].sum(axis=1) / 1499
        inter = distances[:, ~in_cluster].mean(axis=1)
        assert actual.silhouette == pytest.approx(
            ((inter - intra) / np.maximum(intra, inter)).mean(), abs=0.01
        )
