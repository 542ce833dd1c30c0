WITH
-- @snapshots
SELECT run_date, division, kind, count(*) AS changes, count(DISTINCT programme_code) AS programmes
FROM enriched_all GROUP BY run_date, division, kind
