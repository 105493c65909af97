"""Tests for the two nested JSON sources: price responses and project documents."""

import json

import pytest

from tallyworks.plans.prices import history
from tallyworks.plans.prices import sql as price_sql
from tallyworks.plans.projects import documents
from tallyworks.plans.projects import sql as project_sql
from tallyworks.sources.keyed_table import KeyedTable
from tests.odd_rows import make_price_response
from tests.support import assert_matches_sql, assert_rows, job_name


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (history.price_history_load, price_sql.PRICE_HISTORY),
        (history.price_year_report, price_sql.YEARLY_STATS),
        (history.daily_bars, price_sql.DAILY_BARS),
        (documents.project_rankings, project_sql.RANKINGS),
        (documents.project_theme_names, project_sql.THEME_NAMES),
        (documents.project_sector_rows, project_sql.SECTOR_ROWS),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, rough, job, statement):
    assert_matches_sql(job(spark, rough), statement, rough)


def test_late_arriving_stale_response_does_not_overwrite_correction(
    spark, rough, tables, output
):
    correction_dir = tables(
        price_payloads=[make_price_response(10**9, "odd", ["2017-01-02", 1.25])]
    )
    history.price_history_load(spark, correction_dir, output)
    history.price_history_load(spark, rough, output)
    prices = history.price_history_load(spark, rough, output).filter("ticker = 'odd'")
    assert_rows(
        prices.select("open", "close", "payload_id"),
        [(1.25, None, 10**9), (None, 2.0, -5)],
    )
    quarantined = KeyedTable(spark, f"{output}/quarantine", ["payload_id"]).read()
    assert_rows(
        quarantined.filter("payload_id < 0").select("payload_id"), [(-1,), (-2,), (-3,)]
    )


def test_rankings_from_json_array_fill_blank_theme_names(spark, tmp_path):
    projects = [
        {
            "doc_no": 1,
            "countryshortname": "B",
            "mjtheme_namecode": [{"code": "8", "name": ""}, {"code": "9"}],
        },
        {
            "doc_no": 2,
            "countryshortname": "A",
            "mjtheme_namecode": [{"code": "8", "name": "Health"}],
            "extra": {},
        },
    ]
    (tmp_path / "projects.json").write_text(json.dumps(projects, indent=1))
    rankings = documents.project_rankings(
        spark, "unused", projects_json=str(tmp_path / "projects.json")
    )
    assert_rows(
        rankings,
        [("country", 1, "A", 1), ("country", 2, "B", 1), ("theme", 1, "Health", 2)],
    )
