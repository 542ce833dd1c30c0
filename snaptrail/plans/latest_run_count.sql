WITH
-- @ledgers
, all_runs AS (
  SELECT kind, run_day FROM entries UNION ALL SELECT 'modified', run_day FROM mods
), per_kind AS (
  SELECT kind, max(run_day) AS last_run_date, count(*) AS n_all FROM all_runs GROUP BY kind
)
SELECT k.kind, p.last_run_date,
  CASE WHEN p.kind IS NULL THEN 0
       WHEN p.last_run_date IS NULL THEN p.n_all
       ELSE (SELECT count(*) FROM all_runs b WHERE b.kind = k.kind AND b.run_day = p.last_run_date) END AS rows
FROM (VALUES ('added'), ('removed'), ('modified')) k(kind) LEFT JOIN per_kind p ON p.kind = k.kind
