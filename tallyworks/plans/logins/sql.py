"""Independent DuckDB reference queries used to test the login jobs."""

DEMAND_SERIES = """
WITH grains(grain, step) AS (
    VALUES ('15min', INTERVAL 15 MINUTE), ('hour', INTERVAL 1 HOUR), ('day', INTERVAL 1 DAY),
           ('week', INTERVAL 7 DAY)
),
counts AS (
    SELECT grain, step, count(*) AS logins,
           time_bucket(step, time_stamp) + if(grain = 'week', INTERVAL 6 DAY, INTERVAL 0 DAY) AS bin_label
    FROM user_logins, grains WHERE time_stamp IS NOT NULL GROUP BY ALL
),
bins AS (
    SELECT grain, unnest(generate_series(min(bin_label), max(bin_label), step)) AS bin_label
    FROM counts GROUP BY grain, step
)
SELECT grain, bin_label, coalesce(logins, 0) AS logins FROM bins LEFT JOIN counts USING (grain, bin_label)
"""

CYCLE_MEANS = f"""
SELECT cycle, slot, count(*) AS intervals, avg(logins) AS mean_logins, max(logins) AS peak_logins
FROM (
    SELECT logins, unnest(['hour', 'weekday']) AS cycle, unnest([hour(bin_label), isodow(bin_label) - 1]) AS slot
    FROM ({DEMAND_SERIES}) WHERE grain = '15min'
) GROUP BY ALL
"""

WEEKDAY_HOUR_COUNTS = """
SELECT hour_of_day, count(*) FILTER (d = 1) AS monday, count(*) FILTER (d = 2) AS tuesday,
       count(*) FILTER (d = 3) AS wednesday, count(*) FILTER (d = 4) AS thursday,
       count(*) FILTER (d = 5) AS friday, count(*) FILTER (d = 6) AS saturday,
       count(*) FILTER (d = 7) AS sunday, count(d) / 7 AS hour_mean
FROM range(24) hours(hour_of_day)
LEFT JOIN (SELECT hour(time_stamp) AS hour_of_day, isodow(time_stamp) AS d FROM user_logins) USING (hour_of_day)
GROUP BY hour_of_day
"""

QUARTER_HOUR_COUNTS = """
SELECT time_bucket(INTERVAL 15 MINUTE, time_stamp) AS bin_start, count(*) AS logins
FROM user_logins WHERE time_stamp IS NOT NULL GROUP BY ALL
"""

QUALITY_ISSUES = """
WITH flags AS (
    SELECT time_stamp IS NULL AS null_time, object_id IS NULL AS unknown_user,
           time_stamp < creation_time AS before_signup,
           NOT null_time AND row_number() OVER (PARTITION BY user_id, time_stamp) > 1 AS repeated_login,
           NOT null_time AND row_number() OVER (PARTITION BY time_stamp) > 1 AS shared_time,
           NOT null_time AND row_number() OVER (PARTITION BY user_id, time_stamp::DATE) > 1 AS same_day
    FROM user_logins LEFT JOIN app_users ON user_id = object_id
)
SELECT issue, row_count, row_count / nullif((SELECT count(*) FROM user_logins), 0) AS share
FROM (SELECT count(nullif(COLUMNS(*), false)) FROM flags) UNPIVOT (row_count FOR issue IN (COLUMNS(*)))
"""
