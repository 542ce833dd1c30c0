WITH
-- @ledgers
, added AS (SELECT * FROM entries WHERE kind = 'added'),
vals AS (
  SELECT 'degree_level' AS facet, degree_level AS value FROM added
  UNION ALL SELECT 'sector', sector FROM added
  UNION ALL SELECT 'division', division FROM added
  UNION ALL SELECT 'modality', modality FROM added
  UNION ALL SELECT 'department', department FROM added
  UNION ALL SELECT 'run_date', coalesce(strftime(run_day, '%Y-%m-%d'), '') FROM added
),
distinct_vals AS (SELECT DISTINCT facet, value FROM vals WHERE value IS NOT NULL)
SELECT facet, value, row_number() OVER (
  PARTITION BY facet
  ORDER BY CASE WHEN facet = 'run_date' THEN NULL ELSE value END ASC, CASE WHEN facet = 'run_date' THEN value END DESC
) AS position
FROM distinct_vals
