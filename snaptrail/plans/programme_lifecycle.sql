WITH
-- @snapshots
, codes AS (SELECT DISTINCT snapshot_date, programme_code FROM snaps),
seen AS (SELECT programme_code, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS snapshots FROM codes GROUP BY 1),
kinds AS (SELECT programme_code,
   count(DISTINCT run_date) FILTER (WHERE kind = 'added') AS times_added,
   count(DISTINCT run_date) FILTER (WHERE kind = 'removed') AS times_removed,
   count(DISTINCT run_date) FILTER (WHERE kind = 'modified') AS times_modified
 FROM changes_all GROUP BY 1)
SELECT s.programme_code, s.first_seen, s.last_seen, s.snapshots,
  coalesce(k.times_added, 0) AS times_added, coalesce(k.times_removed, 0) AS times_removed, coalesce(k.times_modified, 0) AS times_modified
FROM seen s LEFT JOIN kinds k USING (programme_code)
