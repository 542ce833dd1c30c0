WITH
-- @snapshots
SELECT (SELECT count(*) FROM cur) AS current_rows, (SELECT count(*) FROM prev) AS previous_rows, 12000 AS max_rows,
  (SELECT count(*) FROM cur) <= 12000 AND (SELECT count(*) FROM prev) <= 12000 AS accepted
