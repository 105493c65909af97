"""Independent DuckDB reference queries used to test the adoption jobs."""

from tallyworks.functions.calendar import WEEKDAYS
from tallyworks.plans.adoption.features import SOURCE_COLUMNS

ROLLING_ADOPTION = """
SELECT user_id, count(*) AS active_days, max(week_days) AS best_week_days, max(week_days) >= 3 AS adopted,
       min(day) FILTER (week_days >= 3) AS adopted_on
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY day RANGE INTERVAL 6 DAY PRECEDING) AS week_days
    FROM (SELECT DISTINCT user_id, time_stamp::DATE AS day FROM user_logins WHERE time_stamp IS NOT NULL)
) GROUP BY user_id
"""

ADOPTED_USERS = f"SELECT user_id, adopted_on FROM ({ROLLING_ADOPTION}) WHERE adopted"

WEEKLY_ADOPTION = """
SELECT user_id, count(*) AS active_weeks, count(*) FILTER (logins > 2) AS busy_weeks, busy_weeks > 0 AS adopted,
       arg_min(week, began) FILTER (logins > 2) AS first_busy_week
FROM (
    SELECT user_id, strftime(time_stamp, '%U-%Y') AS week, count(*) AS logins, min(time_stamp) AS began
    FROM user_logins WHERE time_stamp IS NOT NULL GROUP BY ALL
) GROUP BY user_id
"""

_SOURCE_FLAGS_SQL = ", ".join(
    f"if(creation_source = '{value}', 1, 0) AS {name}"
    for name, value in SOURCE_COLUMNS.items()
)
_MONTH_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (month(time_stamp) = {m}) AS month_{m}" for m in range(1, 13)
)
_WEEKDAY_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (lower(dayname(time_stamp)) = '{d}') AS {d}" for d in WEEKDAYS
)
_HOUR_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (hour(time_stamp) = {h}) AS hour_{h}" for h in range(24)
)

USER_FEATURES = rf"""
WITH adopters AS (SELECT user_id FROM ({ADOPTED_USERS})),
everyone AS (
    FROM (SELECT object_id AS user_id, * FROM app_users)
    FULL JOIN (FROM user_logins WHERE time_stamp IS NOT NULL) USING (user_id)
),
counted AS (
    SELECT user_id, user_id IN (FROM adopters) AS adopted,
           coalesce(invited_by_user_id IN (FROM adopters), false) AS inviter_adopted, org_id,
           coalesce(opted_in_to_mailing_list, 0) AS opted_in_to_mailing_list,
           coalesce(enabled_for_marketing_drip, 0) AS enabled_for_marketing_drip,
           {_SOURCE_FLAGS_SQL}, {_MONTH_COUNTS_SQL}, {_WEEKDAY_COUNTS_SQL}, {_HOUR_COUNTS_SQL}, count(time_stamp) AS logins
    FROM everyone GROUP BY ALL
)
SELECT * EXCLUDE (logins), logins // 12 AS month_average, greatest(*COLUMNS('month_\d')) AS month_max,
       logins // 7 AS day_average, greatest(*COLUMNS('day$')) AS day_max,
       logins // 24 AS hour_average, greatest(*COLUMNS('hour_\d')) AS hour_max
FROM counted
"""
