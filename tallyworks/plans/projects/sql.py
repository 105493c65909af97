"""Independent DuckDB reference queries used to test the project jobs."""

THEME_NAMES = """
WITH entries AS (
    SELECT doc_no, generate_subscripts(mjtheme_namecode, 1) - 1 AS position, unnest(mjtheme_namecode) AS theme
    FROM aid_projects
),
names AS (
    SELECT theme.code AS code, last(theme.name ORDER BY doc_no, position) AS name
    FROM entries WHERE theme.name <> '' GROUP BY ALL
)
SELECT doc_no, position, theme.code AS code, name, coalesce(theme.name, '') = '' AND name IS NOT NULL AS filled
FROM entries LEFT JOIN names ON theme.code = names.code
"""

RANKINGS = f"""
SELECT ranking, row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, name) AS rank, name,
       count(*) AS mentions
FROM (
    SELECT 'country' AS ranking, countryshortname AS name FROM aid_projects
    UNION ALL SELECT 'theme', name FROM ({THEME_NAMES})
)
WHERE name IS NOT NULL GROUP BY ranking, name QUALIFY rank <= 10
"""

SECTOR_ROWS = """
SELECT doc_no, generate_subscripts(majorsector_percent, 1) - 1 AS position,
       unnest(majorsector_percent).name AS sector, unnest(majorsector_percent).percent AS percent,
       project_name, countryshortname, lendprojectcost, project_abstract.cdata AS abstract
FROM aid_projects
"""
