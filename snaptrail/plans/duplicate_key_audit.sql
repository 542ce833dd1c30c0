WITH
-- @snapshots
, shared AS (SELECT programme_code FROM cur INTERSECT SELECT programme_code FROM prev),
counts AS (
  SELECT 'current' AS side, programme_code, count(*) AS n FROM cur WHERE programme_code IN (SELECT * FROM shared) GROUP BY 2
  UNION ALL
  SELECT 'previous', programme_code, count(*) FROM prev WHERE programme_code IN (SELECT * FROM shared) GROUP BY 2
)
SELECT s.side, coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE n > 1) AS duplicate_codes
FROM (VALUES ('current'), ('previous')) s(side) LEFT JOIN counts c ON c.side = s.side
GROUP BY s.side
