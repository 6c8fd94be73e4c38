"""Reference SQL (DuckDB dialect) stating what the offense reports return."""

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST({t} AS DOUBLE) END"


def _pos(names: list[str]) -> str:
    parts = [f"coalesce(list_position(h, {n}), 0)" for n in names]
    if len(parts) == 1:
        return parts[0]
    a, b = parts
    return f"CASE WHEN {a} = 0 OR ({b} > 0 AND {b} < {a}) THEN {b} ELSE {a} END"


_CELLS_CTE = f"""
grid AS (SELECT file_name, row_index, cells FROM sheet_rows WHERE sheet_index = 0),
layout AS (
  SELECT file_name, h,
         {_pos(["'Offense Category'"])} AS p_cat,
         {_pos(["'Incidents1'"])} AS p_inc,
         {_pos(["'Offenses'"])} AS p_off,
         {_pos(["'Victims2'"])} AS p_vic,
         {_pos(["'Known Offenders3'", "'Known' || chr(10) || 'Offenders3'"])} AS p_kno
  FROM (SELECT file_name, cells AS h FROM grid WHERE row_index = 3)
),
offense_cells AS (
  SELECT g.file_name, g.row_index,
         CASE WHEN p_cat > 0 THEN g.cells[p_cat] END AS offense_category,
         CASE WHEN p_inc > 0 THEN g.cells[p_inc] END AS raw_incidents,
         CASE WHEN p_off > 0 THEN g.cells[p_off] END AS raw_offenses,
         CASE WHEN p_vic > 0 THEN g.cells[p_vic] END AS raw_victims,
         CASE WHEN p_kno > 0 THEN g.cells[p_kno] END AS raw_known_offenders
  FROM grid g JOIN layout l ON l.file_name = g.file_name
  WHERE g.row_index > 3
    AND list_bool_or(list_transform(range(1, greatest(len(l.h), len(g.cells)) + 1),
          lambda i: l.h[i] IS NOT NULL AND {_trim('l.h[i]')} <> '' AND g.cells[i] IS NOT NULL))
),
offense_clean AS (
  SELECT file_name, row_index, offense_category,
         {_num('raw_incidents')} AS incidents,
         {_num('raw_offenses')} AS offenses,
         {_num('raw_victims')} AS victims,
         {_num('raw_known_offenders')} AS known_offenders,
         coalesce(lower(regexp_replace(offense_category, '{_WS}', '', 'g')) = 'total', false) AS is_total
  FROM offense_cells
),
detail AS (
  SELECT file_name, row_index, offense_category, incidents, offenses, victims, known_offenders
  FROM offense_clean WHERE NOT is_total
)"""

_TITLE_CTE = f"""
titles AS (
  SELECT file_name,
         {_trim("string_split(cells[1], ',')[-2]")} AS area,
         TRY_CAST({_trim("string_split(cells[1], ',')[-1]")} AS INTEGER) AS year
  FROM sheet_rows WHERE sheet_index = 0 AND row_index = 0
)"""

_POP_CTE = f"""
pop_names AS (
  SELECT {_trim('NAME')} AS area, count(*) AS n FROM population_estimates GROUP BY 1
),
pop AS (
  SELECT {_trim('NAME')} AS area, y.year,
         CASE y.year WHEN 2020 THEN POPESTIMATE2020 WHEN 2021 THEN POPESTIMATE2021
                     WHEN 2022 THEN POPESTIMATE2022 WHEN 2023 THEN POPESTIMATE2023
                     WHEN 2024 THEN POPESTIMATE2024 END AS population
  FROM population_estimates, (VALUES (2020), (2021), (2022), (2023), (2024)) y(year)
  WHERE {_trim('NAME')} IN (SELECT area FROM pop_names WHERE n = 1)
)"""

_RATES_BY_AREA_CTE = _CELLS_CTE + "," + _TITLE_CTE + "," + _POP_CTE + """,
per_file AS (
  SELECT file_name, sum(incidents) AS incidents, sum(offenses) AS offenses, sum(victims) AS victims
  FROM detail GROUP BY file_name
),
per_area AS (
  SELECT t.area, t.year, sum(p.incidents) AS incidents, sum(p.offenses) AS offenses, sum(p.victims) AS victims
  FROM titles t LEFT JOIN per_file p ON p.file_name = t.file_name
  GROUP BY t.area, t.year
),
rates_by_area AS (
  SELECT a.area, a.year, CAST(pop.population AS BIGINT) AS population, a.incidents, a.offenses, a.victims,
         a.incidents / nullif(pop.population, 0) * 100000 AS incidents_per_100k,
         a.offenses / nullif(pop.population, 0) * 100000 AS offenses_per_100k,
         a.victims / nullif(pop.population, 0) * 100000 AS victims_per_100k
  FROM per_area a LEFT JOIN pop ON pop.area IS NOT DISTINCT FROM a.area AND pop.year IS NOT DISTINCT FROM a.year
)"""

OFFENSE_CLEAN = "WITH" + _CELLS_CTE + "\nSELECT * FROM offense_clean"

OFFENSE_UNPARSED_CELLS = "WITH" + _CELLS_CTE + f""",
long AS (
  SELECT file_name, row_index, 'incidents' AS metric, raw_incidents AS raw_value FROM offense_cells
  UNION ALL SELECT file_name, row_index, 'offenses', raw_offenses FROM offense_cells
  UNION ALL SELECT file_name, row_index, 'victims', raw_victims FROM offense_cells
  UNION ALL SELECT file_name, row_index, 'known_offenders', raw_known_offenders FROM offense_cells
)
SELECT * FROM long
WHERE raw_value IS NOT NULL AND {_trim('raw_value')} <> '' AND ({_num('raw_value')}) IS NULL
"""

WORKBOOK_HEADER_AUDIT = "WITH" + _CELLS_CTE + """,
files AS (SELECT DISTINCT file_name FROM grid),
exp AS (SELECT * FROM (VALUES ('offense_category'), ('incidents'), ('offenses'), ('victims'), ('known_offenders')) e(expected))
SELECT f.file_name, e.expected
FROM files f CROSS JOIN exp e LEFT JOIN layout l ON l.file_name = f.file_name
WHERE coalesce(CASE e.expected WHEN 'offense_category' THEN l.p_cat WHEN 'incidents' THEN l.p_inc
                               WHEN 'offenses' THEN l.p_off WHEN 'victims' THEN l.p_vic
                               ELSE l.p_kno END, 0) = 0
"""

OFFENSE_SHARES = "WITH" + _CELLS_CTE + """
SELECT *,
       incidents / nullif(sum(incidents) OVER (PARTITION BY file_name), 0) AS incident_share,
       offenses / nullif(sum(offenses) OVER (PARTITION BY file_name), 0) AS offense_share,
       victims / nullif(sum(victims) OVER (PARTITION BY file_name), 0) AS victim_share
FROM detail
"""

OFFENSE_LONG = "WITH" + _CELLS_CTE + """
SELECT file_name, row_index, offense_category, 'incidents' AS metric, incidents AS value FROM detail
UNION ALL SELECT file_name, row_index, offense_category, 'offenses', offenses FROM detail
UNION ALL SELECT file_name, row_index, offense_category, 'victims', victims FROM detail
UNION ALL SELECT file_name, row_index, offense_category, 'known_offenders', known_offenders FROM detail
"""

OFFENSE_LEADERBOARD = "WITH" + _CELLS_CTE + """
SELECT file_name, CAST(position AS INTEGER) AS position, row_index, offense_category, incidents FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name
                               ORDER BY incidents DESC NULLS LAST, offense_category ASC NULLS LAST, row_index) AS position
  FROM detail
) WHERE position <= 15
"""

OFFENSE_TOTAL_CHECK = "WITH" + _CELLS_CTE + """,
firsttotal AS (
  SELECT file_name, min(row_index) AS r FROM offense_clean WHERE is_total GROUP BY file_name
),
tot AS (
  SELECT c.* FROM offense_clean c JOIN firsttotal f ON f.file_name = c.file_name AND f.r = c.row_index
),
sums AS (
  SELECT file_name, sum(CASE WHEN NOT is_total THEN incidents END) AS s_inc,
         sum(CASE WHEN NOT is_total THEN offenses END) AS s_off,
         sum(CASE WHEN NOT is_total THEN victims END) AS s_vic,
         sum(CASE WHEN NOT is_total THEN known_offenders END) AS s_kno
  FROM offense_clean GROUP BY file_name
),
j AS (SELECT s.*, t.incidents, t.offenses, t.victims, t.known_offenders FROM sums s LEFT JOIN tot t ON t.file_name = s.file_name)
SELECT file_name, 'incidents' AS metric, incidents AS total_value, s_inc AS detail_sum, incidents - s_inc AS difference FROM j
UNION ALL SELECT file_name, 'offenses', offenses, s_off, offenses - s_off FROM j
UNION ALL SELECT file_name, 'victims', victims, s_vic, victims - s_vic FROM j
UNION ALL SELECT file_name, 'known_offenders', known_offenders, s_kno, known_offenders - s_kno FROM j
"""

POPULATION_LATEST_ESTIMATE = f"""
SELECT 'POPESTIMATE2024' AS estimate_column, CAST(max(POPESTIMATE2024) AS DOUBLE) AS population
FROM population_estimates WHERE {_trim('NAME')} = 'United States'
HAVING count(*) = 1
"""

OFFENSE_RATES_NATIONAL = "WITH" + _CELLS_CTE + f""",
p AS ({POPULATION_LATEST_ESTIMATE})
SELECT d.*, d.incidents / p.population * 100000 AS incidents_per_100k,
       d.offenses / p.population * 100000 AS offenses_per_100k,
       d.victims / p.population * 100000 AS victims_per_100k
FROM detail d, p
"""

OFFENSE_RATES_BY_AREA = "WITH" + _RATES_BY_AREA_CTE + "\nSELECT * FROM rates_by_area"

AREA_RATE_LEADERBOARD = "WITH" + _RATES_BY_AREA_CTE + """
SELECT year, area, CAST(rank() OVER (PARTITION BY year ORDER BY incidents_per_100k DESC) AS INTEGER) AS rank,
       incidents_per_100k
FROM rates_by_area WHERE incidents_per_100k IS NOT NULL
"""

_AREA_OFFENSES_CTE = f"""
k AS (
  SELECT d.file_name, {_trim(f"regexp_replace(d.offense_category, '{_WS}+', ' ', 'g')")} AS offense_category, d.incidents
  FROM detail d WHERE d.offense_category IS NOT NULL
),
cur AS (
  SELECT t.area, t.year, k.offense_category, sum(k.incidents) AS incidents
  FROM k JOIN titles t ON t.file_name = k.file_name GROUP BY 1, 2, 3
)"""

_TOP_AREAS = """
SELECT year, offense_category, CAST(position AS INTEGER) AS position, area, incidents, {measure} FROM (
  SELECT *, row_number() OVER (PARTITION BY year, offense_category ORDER BY {measure} DESC, area) AS position
  FROM (SELECT c.*, {value} AS {measure} FROM cur c JOIN rates_by_area r
        ON r.area IS NOT DISTINCT FROM c.area AND r.year IS NOT DISTINCT FROM c.year)
  WHERE {measure} IS NOT NULL
) WHERE position <= {k}
"""

OFFENSE_RATE_LEADERBOARD = "WITH" + _RATES_BY_AREA_CTE + "," + _AREA_OFFENSES_CTE + _TOP_AREAS.format(
    measure="incidents_per_100k", value="c.incidents / nullif(r.population, 0) * 100000", k=15
)

OFFENSE_SHARE_LEADERBOARD = "WITH" + _RATES_BY_AREA_CTE + "," + _AREA_OFFENSES_CTE + _TOP_AREAS.format(
    measure="incident_share", value="c.incidents / nullif(r.incidents, 0)", k=10
)

OFFENSE_YEAR_OVER_YEAR = "WITH" + _CELLS_CTE + "," + _TITLE_CTE + "," + _AREA_OFFENSES_CTE + """
SELECT c.area, c.year, c.offense_category, c.incidents, p.incidents AS prev_incidents,
       c.incidents - p.incidents AS change, (c.incidents - p.incidents) / nullif(p.incidents, 0) AS pct_change
FROM cur c LEFT JOIN cur p
  ON p.area IS NOT DISTINCT FROM c.area AND p.year + 1 IS NOT DISTINCT FROM c.year AND p.offense_category = c.offense_category
"""

OFFENSE_CATEGORY_TREND = "WITH" + _CELLS_CTE + "," + _TITLE_CTE + "," + _AREA_OFFENSES_CTE + """,
t AS (SELECT year, offense_category, sum(incidents) AS incidents FROM cur GROUP BY 1, 2)
SELECT t.year, t.offense_category, t.incidents, p.incidents AS prev_incidents,
       t.incidents - p.incidents AS change, (t.incidents - p.incidents) / nullif(p.incidents, 0) AS pct_change
FROM t LEFT JOIN t p ON p.year + 1 = t.year AND p.offense_category = t.offense_category
"""
