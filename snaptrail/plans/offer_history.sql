WITH
-- @snapshots
, divided AS (
  SELECT DISTINCT f.snapshot_date, f.programme_code, coalesce(lp.division, 'Sin clasificar') AS division, f.degree_level, f.institution_code, f.tuition
  FROM firsts f LEFT JOIN lookup_pairs lp ON f.field_detailed IS NOT DISTINCT FROM lp.detailed_field
), every AS (
  SELECT *, false AS all_divisions FROM divided
  UNION ALL
  SELECT snapshot_date, programme_code, NULL, degree_level, institution_code, tuition, true FROM firsts
)
SELECT snapshot_date, division, degree_level, all_divisions, grouping(degree_level) = 1 AS all_levels, count(*) AS programmes,
  count(DISTINCT institution_code) AS institutions, median(CAST(tuition AS DOUBLE)) AS median_tuition
FROM every
GROUP BY GROUPING SETS ((snapshot_date, all_divisions, division, degree_level), (snapshot_date, all_divisions, division))
