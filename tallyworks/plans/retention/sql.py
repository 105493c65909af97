"""Independent DuckDB reference queries used to test the retention jobs."""

_LABELLED_CTE = """
labelled AS (SELECT *, coalesce(max(last_trip_date) OVER () - last_trip_date <= 30, false) AS active FROM riders)"""


def _impute_mean_sql(column: str) -> str:
    return f"if(isfinite({column}), {column}, (SELECT avg({column}) FROM riders WHERE isfinite({column}))) AS {column}"


RIDER_FEATURES = f"""
WITH {_LABELLED_CTE}
SELECT rider_id, active, city, coalesce(phone, 'iPhone') AS phone, trips_in_first_30_days, avg_dist,
       {_impute_mean_sql("avg_rating_by_driver")}, {_impute_mean_sql("avg_rating_of_driver")},
       avg_surge, surge_pct, weekday_pct, black_car_user
FROM labelled
"""

RETAINED_SHARES = f"""
WITH {_LABELLED_CTE}
SELECT attribute, coalesce(value, '(missing)') AS category, count(*) AS riders,
       count(*) FILTER (kept) AS active, avg(kept::INT) AS active_share
FROM (
    SELECT active AS kept, unnest(['city', 'phone', 'black_car_user', 'all']) AS attribute,
           unnest([city, coalesce(phone, 'iPhone'), black_car_user::VARCHAR, 'all']) AS value
    FROM labelled
) GROUP BY ALL
"""

CLASS_HISTOGRAMS = f"""
WITH {_LABELLED_CTE},
cells AS (
    SELECT feature, active, x FROM labelled UNPIVOT (x FOR feature IN (
        avg_rating_of_driver, avg_rating_by_driver, avg_surge, surge_pct, trips_in_first_30_days, weekday_pct))
    WHERE isfinite(x)
),
ranges AS (
    SELECT feature, active, count(*) AS n, if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS lo,
           max(x) + pad AS hi
    FROM cells GROUP BY feature, active
)
SELECT feature, active, bin, lo + bin * (hi - lo) / 5 AS bin_low, lo + (bin + 1) * (hi - lo) / 5 AS bin_high,
       count(*) FILTER (least(floor(5 * (x - lo) / (hi - lo) + 1e-9), 4) = bin) AS riders,
       riders / n / ((hi - lo) / 5) AS density
FROM cells JOIN ranges USING (feature, active), range(5) bins(bin) GROUP BY feature, active, bin, lo, hi, n
"""

THRESHOLD_METRICS = f"""
WITH {_LABELLED_CTE},
scored AS (SELECT active, trips_in_first_30_days AS score FROM labelled WHERE score IS NOT NULL)
SELECT threshold, count(*) FILTER (active AND score >= threshold) AS tp,
       count(*) FILTER (NOT active AND score >= threshold) AS fp,
       count(*) FILTER (NOT active AND score < threshold) AS tn,
       count(*) FILTER (active AND score < threshold) AS fn,
       tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS false_positive_rate,
       tp / nullif(tp + fp, 0) AS precision, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1,
       (tp + tn) / count(*) AS accuracy,
       (SELECT avg((sign(a.score::BIGINT - b.score) + 1) / 2) FROM scored a, scored b WHERE a.active AND NOT b.active)
           AS auc
FROM scored, (SELECT DISTINCT score AS threshold FROM scored) GROUP BY threshold
"""
