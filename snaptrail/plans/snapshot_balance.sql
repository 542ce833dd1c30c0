WITH
-- @snapshots
, codes AS (SELECT DISTINCT snapshot_date, programme_code FROM snaps)
SELECT pr.run_date,
  (SELECT count(*) FROM codes p WHERE p.snapshot_date = pr.previous_date) AS previous_codes,
  (SELECT count(*) FROM codes c WHERE c.snapshot_date = pr.run_date AND c.programme_code NOT IN (SELECT programme_code FROM codes p WHERE p.snapshot_date = pr.previous_date)) AS added_codes,
  (SELECT count(*) FROM codes p WHERE p.snapshot_date = pr.previous_date AND p.programme_code NOT IN (SELECT programme_code FROM codes c WHERE c.snapshot_date = pr.run_date)) AS removed_codes,
  (SELECT count(*) FROM codes c WHERE c.snapshot_date = pr.run_date) AS current_codes
FROM pairs pr
