"""Independent DuckDB reference queries used to test the census jobs."""

from tallyworks.plans.census.records import (
    ANSWER_TYPES,
    CATEGORICAL_FEATURES,
    TEXT_ANSWERS,
)
from tallyworks.plans.census.story import STORY_ATTRIBUTES

_RECORDS_CTE = """
records AS (SELECT *, income IS NOT DISTINCT FROM ' 50000+.' AS label FROM census_records),
adults AS (FROM records WHERE education IS DISTINCT FROM ' Children')"""


def _unpivot_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT record_id, src_file, label, '{name}' AS attribute, {name}::VARCHAR AS value FROM {table}"
        for name in columns
    )


COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT src_file, '{name}' AS attribute, count(*) AS records, count(*) - count({name}) AS nulls,
               count(*) FILTER ({name}::VARCHAR = ' ?') AS unknowns, count(DISTINCT {name}) AS distinct_values
        FROM census_records GROUP BY src_file"""
    for name in ANSWER_TYPES
)

DOMAIN_VIOLATIONS = f"""
WITH {_RECORDS_CTE}, answers AS (SELECT *, trim(value, ' ') AS found FROM ({_unpivot_sql("records", TEXT_ANSWERS)}))
SELECT record_id, attribute, src_file, found,
       CASE WHEN coalesce(found, '') = '' THEN 'missing' WHEN found = '?' THEN 'unknown' ELSE 'unlisted' END
           AS reason
FROM answers ANTI JOIN (FROM answers WHERE src_file = 'train' AND found NOT IN ('', '?'))
USING (attribute, found)
"""

DUPLICATE_GROUPS = f"""
WITH {_RECORDS_CTE}
SELECT min(record_id) AS first_record_id, src_file, count(*) AS records, count(*) FILTER (label) AS positives,
       count(DISTINCT label) = 2 AS conflicting
FROM records
GROUP BY src_file, {", ".join(name for name in ANSWER_TYPES if name not in ("instanceweight", "income"))}
HAVING count(*) > 1
"""

LEADING_CATEGORIES = f"""
WITH {_RECORDS_CTE}
SELECT attribute, value AS category,
       row_number() OVER (PARTITION BY attribute ORDER BY count(*) FILTER (label) DESC, value) AS rank,
       count(*) FILTER (label) AS positives, count(*) FILTER (NOT label) AS negatives,
       positives / count(*) AS positive_share
FROM ({_unpivot_sql("adults", list(STORY_ATTRIBUTES))}) WHERE src_file = 'train' AND value IS NOT NULL
GROUP BY attribute, value HAVING positives > 0 QUALIFY rank <= 10
"""

WEIGHTED_AGE_PROFILE = f"""
WITH {_RECORDS_CTE}
SELECT age, count(*) FILTER (label) AS positives, count(*) FILTER (NOT label) AS negatives,
       sum(weight) AS population, sum(if(label, weight, 0)) AS positive_population,
       positive_population / nullif(population, 0) AS weighted_share
FROM (SELECT *, if(isfinite(instanceweight) AND instanceweight > 0, instanceweight, 0) AS weight FROM records)
WHERE age IS NOT NULL GROUP BY age
"""

NET_GAIN_BOXES = f"""
WITH {_RECORDS_CTE},
gains AS (
    SELECT label, capttaingain::BIGINT + stockdivdend - capitalloss AS gain FROM adults
    WHERE src_file = 'train' AND gain > if(label, 10000, 1000)
),
boxes AS (
    SELECT label, count(*) AS n, quantile_cont(gain, 0.25) AS q1, quantile_cont(gain, 0.5) AS median,
           quantile_cont(gain, 0.75) AS q3
    FROM gains GROUP BY label
)
SELECT label, n, q1, median, q3, min(gain) FILTER (NOT far) AS whisker_low,
       max(gain) FILTER (NOT far) AS whisker_high, count(*) FILTER (far) AS outliers
FROM (SELECT *, greatest(q1 - gain, gain - q3) > 1.5 * (q3 - q1) AS far FROM gains JOIN boxes USING (label))
GROUP BY ALL
"""

INDICATOR_ENCODING = f"""
WITH {_RECORDS_CTE},
named AS (SELECT *, attribute || '__' || value AS name FROM ({_unpivot_sql("adults", CATEGORICAL_FEATURES)})),
features AS (
    SELECT name, row_number() OVER (ORDER BY name) - 1 AS number FROM named WHERE name IS NOT NULL GROUP BY name
)
SELECT record_id, src_file, label, (SELECT count(*) FROM features) AS width,
       coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS active
FROM named LEFT JOIN features USING (name) GROUP BY record_id, src_file, label
"""

GAUSSIAN_LOG_ODDS = f"""
WITH {_RECORDS_CTE},
cells AS (
    SELECT record_id, src_file, label, unnest([1, 2, 3, 4]) AS feature,
           unnest([age, wageperhour, numberofemployee, weeksworked]) AS x
    FROM adults WHERE age::BIGINT + wageperhour + numberofemployee + weeksworked IS NOT NULL
),
training AS (FROM cells WHERE src_file = 'train'),
smoothing AS (SELECT nullif(1e-9 * max(v), 0) FROM (SELECT var_pop(x) AS v FROM training GROUP BY feature)),
normals AS (
    SELECT label AS side, feature, count(*) AS n, avg(x) AS mean, var_pop(x) + (FROM smoothing) AS variance
    FROM training GROUP BY label, feature
),
terms AS (
    SELECT record_id, label, side, ln(n) / 4 - ln(variance) / 2 - (x - mean) ** 2 / (2 * variance) AS term
    FROM cells LEFT JOIN normals USING (feature) WHERE src_file = 'test'
)
SELECT record_id, label, sum(term) FILTER (side) - sum(term) FILTER (NOT side) AS log_odds,
       log_odds > 0 AS prediction
FROM terms GROUP BY record_id, label
"""
