from datetime import datetime

import pandas as pd

from tallyworks.plans.club.reports import club_reports
from tests.support import read_report

DAY = datetime(2012, 9, 14, 23, 59)
NEXT_DAY = datetime(2012, 9, 15)

# Synthetic club data.
TABLES = {
    "facilities": pd.DataFrame(
        [
            (1, "Tennis Court", 10, 20, 200.0),
            (2, "Table tennis", 0, 5, 100.0),
            (3, "Sauna", 40, 80, 200.0),
        ],
        columns=["facid", "name", "membercost", "guestcost", "monthlymaintenance"],
    ),
    "members": pd.DataFrame(
        [
            (0, "GUEST", None, DAY),
            (1, "Ann", "Lee", NEXT_DAY),
            (2, "Bo", "Kim", NEXT_DAY),
        ],
        columns=["memid", "firstname", "surname", "joined_at"],
    ),
    "bookings": pd.DataFrame(
        [
            (1, 0, DAY, 2),
            (1, 1, DAY, 3),
            (1, 1, DAY, 5),
            (2, 2, DAY, 9),
            (3, 2, NEXT_DAY, 25),
        ],
        columns=["facid", "memid", "starttime", "slots"],
    ),
}


def test_writes_all_five_reports(spark, tmp_path, output):
    for name, pdf in TABLES.items():
        pdf.to_parquet(tmp_path / f"{name}.parquet", coerce_timestamps="us")
    club_reports(spark, str(tmp_path), output, "2012-09-14")

    def read_report_rows(name: str, *columns: str) -> list[list]:
        return read_report(output, name)[list(columns)].to_numpy().tolist()

    assert read_report_rows(
        "facility_fees",
        "charges_members",
        "low_fee",
        "rating",
        "requested",
        "free_facilities",
    ) == [
        [True, True, "expensive", True, 1],
        [False, False, "cheap", False, 1],
        [True, False, "expensive", False, 1],
    ]
    assert read_report_rows("newest_members", "member_name") == [
        ["Ann Lee"],
        ["Bo Kim"],
    ]
    assert read_report_rows("facility_users", "member_name", "facility") == [
        ["Ann Lee", "Tennis Court"],
        ["Bo Kim", "Table tennis"],
        ["GUEST", "Tennis Court"],
    ]
    assert read_report_rows("costly_bookings", "member_name", "cost") == [
        ["Ann Lee", 50],
        ["GUEST", 40],
    ]
    assert read_report_rows("low_revenue", "facid", "bookings", "revenue") == [
        [2, 1, 0],
        [1, 3, 120],
    ]
