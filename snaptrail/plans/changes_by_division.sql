WITH
-- @snapshots
SELECT division, kind, count(*) AS changes, count(DISTINCT programme_code) AS programmes
FROM enriched GROUP BY division, kind
