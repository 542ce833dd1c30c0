WITH
-- @snapshots
,
-- @ledgers
, led AS (
  SELECT kind, run_day AS run_date, programme_code FROM entries
  UNION ALL SELECT 'modified', run_day, programme_code FROM mods
),
lc AS (SELECT kind, run_date, count(*) AS ledger_rows, count(DISTINCT programme_code) AS ledger_programmes FROM led GROUP BY kind, run_date),
cc AS (SELECT kind, run_date, count(*) AS change_rows, count(DISTINCT programme_code) AS change_programmes FROM enriched_all GROUP BY kind, run_date)
SELECT coalesce(lc.kind, cc.kind) AS kind, coalesce(lc.run_date, cc.run_date) AS run_date,
  coalesce(ledger_rows, 0) AS ledger_rows, coalesce(change_rows, 0) AS change_rows,
  coalesce(ledger_programmes, 0) AS ledger_programmes, coalesce(change_programmes, 0) AS change_programmes,
  coalesce(ledger_programmes, 0) = coalesce(change_programmes, 0) AS matches
FROM lc FULL OUTER JOIN cc ON lc.kind = cc.kind AND lc.run_date IS NOT DISTINCT FROM cc.run_date
