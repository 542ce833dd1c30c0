WITH
-- @snapshots
, moves AS (
  SELECT p.run_date, c.degree_level, CAST(c.tuition AS DOUBLE) AS new, CAST(o.tuition AS DOUBLE) AS old
  FROM pairs p JOIN firsts c ON c.snapshot_date = p.run_date
  JOIN firsts o ON o.snapshot_date = p.previous_date AND o.programme_code = c.programme_code
  WHERE c.tuition IS NOT NULL AND o.tuition > 0
)
SELECT run_date, degree_level, count(*) AS compared, count(*) FILTER (WHERE new > old) AS raised,
  count(*) FILTER (WHERE new < old) AS lowered, median((new - old) / old * 100) FILTER (WHERE new <> old) AS median_change_pct
FROM moves GROUP BY ALL
