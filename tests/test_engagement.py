import json
from datetime import date, datetime

import numpy as np
import pytest
from tallyworks.plans.adoption import features, forest, labels
from tallyworks.plans.adoption import sql as adoption_sql
from tallyworks.plans.logins import demand, quality
from tallyworks.plans.logins import sql as login_sql
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    assert_rows,
    configured,
    job_name,
    read_report,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (features.adoption_feature_table, adoption_sql.USER_FEATURES),
        (labels.adopted_users_rolling, adoption_sql.ROLLING_ADOPTION),
        (labels.adopted_users_by_week, adoption_sql.WEEKLY_ADOPTION),
        (labels.adoption_stream, adoption_sql.ADOPTED_USERS),
        (demand.login_demand_series, login_sql.DEMAND_SERIES),
        (demand.login_cycle_means, login_sql.CYCLE_MEANS),
        (demand.login_weekday_hour_heat, login_sql.WEEKDAY_HOUR_COUNTS),
        (demand.login_counts_stream, login_sql.QUARTER_HOUR_COUNTS),
        (quality.login_quality_report, login_sql.QUALITY_ISSUES),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, rough, job, statement):
    assert_matches_sql(job(spark, rough), statement, rough)


def test_features_match_sql_with_broadcast_disabled(spark, rough):
    with configured(spark, NO_BROADCAST_CONFIG):
        assert_matches_sql(
            features.adoption_feature_table(spark, rough),
            adoption_sql.USER_FEATURES,
            rough,
        )


def test_adoption_requires_three_login_days_in_seven_day_window(spark, rough):
    labelled_df = labels.adopted_users_rolling(spark, rough).where("user_id < 0")
    assert_rows(
        labelled_df, [(-1, 3, 3, True, date(2023, 1, 7)), (-2, 3, 2, False, None)]
    )


def test_builds_features_from_latin_1_csv(spark, tmp_path, output):
    accounts_path = tmp_path / "accounts.csv"
    logins_path = tmp_path / "logins.csv"
    # Synthetic account record.
    accounts_path.write_text(
        'header\n1,2023-01-01 08:00:00,"Zoë ""Z"", Jr",z@example.org,SIGNUP,,1,,5,1\n',
        "latin-1",
    )
    logins_path.write_text(
        "header\n" + "".join(f"1,2023-01-0{day} 09:00:00,1\n" for day in (2, 3, 4)),
        "latin-1",
    )
    assert (
        features.read_accounts_csv(spark, str(accounts_path)).first().name
        == 'Zoë "Z", Jr'
    )
    features_df = features.adoption_feature_table(
        spark, "unused", output, str(accounts_path), str(logins_path)
    )
    assert_rows(
        features_df.select("adopted", "inviter_adopted", "source_signup", "hour_9"),
        [(True, True, 1, 3)],
    )
    assert read_report(output, "class_balance").positive_share.tolist() == [1.0]


@pytest.mark.parametrize("as_records", [False, True])
def test_demand_series_from_json_zero_fills_empty_bins(spark, tmp_path, as_records):
    times = ["1970-01-01 00:01:00", "1970-01-01 00:46:00"]
    document = (
        [{"login_time": time} for time in times]
        if as_records
        else {"login_time": times}
    )
    (tmp_path / "logins.json").write_text(json.dumps(document))
    series = demand.login_demand_series(
        spark, "unused", times_json=str(tmp_path / "logins.json")
    )
    quarter_hours = [
        ("15min", datetime(1970, 1, 1, 0, 15 * index), count)
        for index, count in enumerate([1, 0, 0, 1])
    ]
    rollups = [
        ("hour", datetime(1970, 1, 1), 2),
        ("day", datetime(1970, 1, 1), 2),
        ("week", datetime(1970, 1, 4), 2),
    ]
    assert_rows(series, quarter_hours + rollups)


def test_weekday_means_include_days_without_logins(spark, tables, output):
    monday_logins = [
        {"user_id": 1, "time_stamp": datetime(2023, 5, day)} for day in (1, 1, 15)
    ]
    demand.login_weekday_hour_heat(spark, tables(user_logins=monday_logins), output)
    means = read_report(output, "weekday_means").set_index("weekday").mean_logins
    assert (len(means), means["monday"], means["friday"]) == (7, 1.0, 0.0)


def test_forest_learns_from_rarest_category_of_high_cardinality_feature(
    spark, tables, output
):
    org_ids = [
        org_id for org_id in range(100) for _ in range(16 if org_id == 99 else 20)
    ]
    users = [
        {"object_id": user_id, "org_id": org_id}
        for user_id, org_id in enumerate(org_ids)
    ]
    # All users log in on a Monday, Tuesday and Wednesday in May; only the last organisation's do so within one week.
    logins = [
        {"user_id": user_id, "time_stamp": datetime(2023, 5, day)}
        for user_id, org_id in enumerate(org_ids)
        for day in ((1, 2, 3) if org_id == 99 else (1, 9, 17))
    ]
    data_dir = tables(app_users=users, user_logins=logins)
    scores = forest.adoption_forest_folds(
        spark, data_dir, output, folds=2, trees=5, split_features=100
    ).toPandas()
    assert scores.adopted.sum() == 16 and (scores.prediction == scores.adopted).all()
    assert (
        read_report(output, "top_features").query("rank == 1").feature.item()
        == "org_id"
    )
