WITH
-- @snapshots
, sizes AS (SELECT snapshot_date, count(*) AS n FROM snaps GROUP BY snapshot_date)
SELECT pr.run_date, pr.previous_date, coalesce(c.n, 0) AS current_rows, coalesce(p.n, 0) AS previous_rows,
  (SELECT count(*) FROM changes_all x WHERE x.run_date = pr.run_date AND x.kind = 'added') AS added,
  (SELECT count(*) FROM changes_all x WHERE x.run_date = pr.run_date AND x.kind = 'removed') AS removed,
  (SELECT count(*) FROM changes_all x WHERE x.run_date = pr.run_date AND x.kind = 'modified') AS modified
FROM pairs pr LEFT JOIN sizes c ON c.snapshot_date = pr.run_date LEFT JOIN sizes p ON p.snapshot_date = pr.previous_date
