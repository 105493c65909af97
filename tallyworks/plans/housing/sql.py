"""Independent DuckDB reference queries used to test the descriptive housing jobs."""

_CELLS_CTE = """
all_cells AS (
    FROM (SELECT tract_id, COLUMNS(* EXCLUDE tract_id)::DOUBLE FROM housing_tracts)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE tract_id)))
),
cells AS (FROM all_cells WHERE isfinite(value)),
complete AS (FROM cells QUALIFY count(*) OVER (PARTITION BY tract_id) = 14),
measures AS (SELECT column_name AS measure FROM (DESCRIBE housing_tracts) WHERE measure <> 'tract_id')"""

_LINEAR_FIT_SQL = """
count(x) AS n, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared"""

MEASURE_SUMMARY = f"""
WITH {_CELLS_CTE}
SELECT measure, count(value) AS n, (SELECT count(*) FROM housing_tracts) - n AS missing, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM measures LEFT JOIN cells USING (measure) GROUP BY measure
"""

CORRELATIONS = f"""
WITH {_CELLS_CTE}
SELECT measure_a, measure_b, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (FROM measures a(measure_a), measures b(measure_b))
LEFT JOIN (FROM complete a(tract_id, measure_a, x) JOIN complete b(tract_id, measure_b, y) USING (tract_id))
USING (measure_a, measure_b) GROUP BY ALL
"""

CAPPED_AND_RANKED = f"""
WITH {_CELLS_CTE}
SELECT tract_id, measure, value AS original,
       least(greatest(value, quantile_cont(value, 0.01) OVER same), quantile_cont(value, 0.99) OVER same) AS capped,
       percent_rank() OVER (same ORDER BY value) AS percentile_rank, ln(if(value > 0, value, NULL)) AS log_value
FROM cells WHERE measure IN ('crim', 'tax', 'price') WINDOW same AS (PARTITION BY measure)
"""

SIMPLE_FITS = f"""
WITH {_CELLS_CTE},
pairs AS (SELECT measure, value AS x, price AS y FROM cells JOIN housing_tracts USING (tract_id) WHERE isfinite(y))
SELECT measure AS predictor, {_LINEAR_FIT_SQL}, sum(x * y) / nullif(sum(x * x), 0) AS origin_slope
FROM measures LEFT JOIN pairs USING (measure) WHERE measure <> 'price' GROUP BY measure
"""

FITS_WITH_AND_WITHOUT_OUTLIERS = f"""
WITH {_CELLS_CTE},
boxed AS (
    SELECT *, quantile_cont(value, 0.25) OVER same AS q1, quantile_cont(value, 0.75) OVER same AS q3
    FROM complete WINDOW same AS (PARTITION BY measure)
),
judged AS (
    SELECT tract_id, ptratio AS x, price AS y,
           bool_or(greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-9) AS far
    FROM boxed JOIN housing_tracts USING (tract_id) GROUP BY ALL
)
SELECT 'all' AS stage, {_LINEAR_FIT_SQL} FROM judged UNION ALL SELECT 'kept', {_LINEAR_FIT_SQL} FROM judged WHERE NOT far
"""
