"""Independent DuckDB SQL reference implementations of the segment reports, used in tests."""


def _most_frequent_sql(attribute: str, alias: str) -> str:
    return f"""
    SELECT customer_name, coalesce({attribute}, '(missing)') AS {alias} FROM responses GROUP BY customer_name, {alias}
    QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY count(*) DESC, {alias}) = 1"""


_LABELS_CTE = f"""
responses AS (FROM offer_responses WHERE customer_name IS NOT NULL AND offer_id IS NOT NULL),
labelled AS (
    FROM ({_most_frequent_sql("varietal", "segment")}) JOIN ({_most_frequent_sql("origin", "class")}) USING (customer_name)
)"""

SEGMENT_PROFILES = f"""
WITH {_LABELS_CTE},
cells AS (
    SELECT segment, customer_name, unnest(['campaign', 'varietal', 'origin', 'min_qty', 'past_peak']) AS attribute,
           unnest([campaign, varietal, origin, min_qty::VARCHAR, past_peak::VARCHAR]) AS value
    FROM responses JOIN labelled USING (customer_name)
)
SELECT segment, attribute, coalesce(value, '(missing)') AS category, count(*) AS responses,
       count(DISTINCT customer_name) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY segment, attribute) AS share,
       share * sum(count(*)) OVER (PARTITION BY attribute) / sum(count(*)) OVER (PARTITION BY attribute, category)
           AS lift
FROM cells GROUP BY segment, attribute, category
"""

LABELLING_AGREEMENT = f"""
WITH {_LABELS_CTE},
sized AS (
    SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY segment) AS a,
           count(*) OVER (PARTITION BY class) AS b, count(*) OVER (PARTITION BY segment, class) AS ab
    FROM labelled
),
sums AS (
    SELECT count(*) AS customers, count(DISTINCT segment) AS segments, count(DISTINCT class) AS classes,
           sum(ab - 1) AS in_both, sum(a - 1) AS in_a, sum(b - 1) AS in_b,
           in_a * in_b / nullif(sum(n - 1), 0) AS chance,
           avg(ln(ab * n / (a * b))) AS mutual_information, avg(ln(n / a) + ln(n / b)) AS entropies
    FROM sized HAVING count(*) > 0
)
SELECT customers, segments, classes, (in_both - chance) / nullif((in_a + in_b) / 2 - chance, 0) AS adjusted_rand,
       mutual_information, 2 * mutual_information / nullif(entropies, 0) AS v_measure,
       in_both / nullif(sqrt(in_a * in_b), 0) AS fowlkes_mallows
FROM sums
"""
