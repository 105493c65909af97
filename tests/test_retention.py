import json

import pyarrow.parquet as pq
import pytest

from tallyworks.plans.retention import classifiers, cohort, sql
from tests.support import (
    compute_roc_auc,
    assert_matches_sql,
    assert_rows,
    job_name,
    read_report,
    collect_rows,
    source,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (cohort.retention_feature_table, sql.RIDER_FEATURES),
        (cohort.retention_breakdown, sql.RETAINED_SHARES),
        (cohort.retention_histograms, sql.CLASS_HISTOGRAMS),
        (cohort.retention_roc_metrics, sql.THRESHOLD_METRICS),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, rough, job, statement):
    assert_matches_sql(job(spark, rough), statement, rough)


def test_features_from_json_use_thirty_day_activity_window(spark, tmp_path, output):
    last_trips = ["2023-07-01", "2023-06-01", "2023-05-31", "soon"]
    riders = [
        {"rider_id": n, "city": "Old Town", "last_trip_date": day}
        for n, day in enumerate(last_trips)
    ]
    (tmp_path / "riders.json").write_text(json.dumps(riders, indent=1))
    features_df = cohort.retention_feature_table(
        spark, "unused", output, str(tmp_path / "riders.json")
    )
    assert_rows(
        features_df.select("rider_id", "active"), enumerate([True, True, False, False])
    )
    assert (
        read_report(output, "features")[["city_Old_Town", "phone_iPhone"]] == 1
    ).all(axis=None)
    assert read_report(output, "retained_share").positive_share.tolist() == [0.5]


def test_preview_is_deterministic_sample_of_feature_rows(spark, typical):
    sample = set(collect_rows(cohort.retention_preview(spark, typical).drop("rank")))
    assert len(sample) == 20
    assert sample < set(collect_rows(cohort.retention_feature_table(spark, typical)))
    assert sample < set(
        collect_rows(cohort.retention_preview(spark, typical, rows=21).drop("rank"))
    )
    assert sample != set(
        collect_rows(cohort.retention_preview(spark, typical, seed=1).drop("rank"))
    )


def test_both_models_exceed_minimum_auc_on_holdout_set(spark, typical, output):
    scores = classifiers.retention_models(spark, typical, output).toPandas()
    reported_auc = read_report(output, "roc_area").set_index("model").auc
    for model, min_auc, threshold in (
        ("random_forest", 0.68, 0.5),
        ("support_vector", 0.62, 0.0),
    ):
        model_scores = scores[scores.model == model]
        assert sorted(model_scores.rider_id) == sorted(
            source(typical, "riders").query("rider_id % 4 == 0").rider_id
        )
        assert (model_scores.prediction == (model_scores.score > threshold)).all()
        assert (
            min_auc
            < compute_roc_auc(model_scores.active, model_scores.score)
            == pytest.approx(reported_auc[model])
        )


def test_grid_search_selects_and_refits_single_best_forest(spark, typical, output):
    grid = classifiers.retention_forest_search(spark, typical, output).toPandas()
    assert (
        len(grid.drop_duplicates(["split_features", "max_depth", "trees"]))
        == len(grid)
        == 36
    )
    assert set(grid.n) == {len(source(typical, "riders").query("rider_id % 4 != 0"))}
    assert grid.mean_auc.between(0.68, 0.88).all()
    assert grid[grid.best].mean_auc.tolist() == [grid.mean_auc.max()]
    assert read_report(output, "roc_points").area_step.sum() > 0.68
    assert "city" in set(read_report(output, "top_features").feature)


def test_feature_importance_is_high_for_city_and_zero_for_constant_column(
    spark, typical, tables
):
    riders = [
        rider | {"avg_surge": 1.0}
        for rider in pq.read_table(f"{typical}/riders.parquet").to_pylist()
    ]
    ranking = (
        classifiers.retention_factor_ranking(spark, tables(riders=riders))
        .toPandas()
        .set_index("feature")
    )
    assert sorted(ranking["rank"]) == list(range(1, 11))
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking["rank"]["city"] <= 4
    assert ranking.importance["avg_surge"] == 0
