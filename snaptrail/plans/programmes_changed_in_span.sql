WITH
-- @snapshots
,
-- @ledgers
, recorded AS (
  SELECT kind, programme_code, run_day AS run_date, division, 0 AS source, ledger_row, NULL AS file_path, NULL AS row_no, NULL AS lookup_row FROM entries
  UNION ALL
  SELECT 'modified', programme_code, run_day, division, 0, ledger_row, NULL, NULL, NULL FROM mods
  UNION ALL
  SELECT kind, programme_code, run_date, division, 1, NULL, file_path, row_no, lookup_row FROM enriched_all
),
last_rows AS (
  SELECT kind, programme_code, date_trunc('quarter', run_date) AS quarter, coalesce(division, 'Sin clasificar') AS division,
    row_number() OVER (PARTITION BY kind, programme_code, run_date
      ORDER BY source DESC, ledger_row DESC, file_path DESC, row_no DESC, lookup_row DESC NULLS LAST) AS from_last
  FROM recorded WHERE run_date IS NOT NULL
),
quarters AS (SELECT DISTINCT quarter FROM last_rows)
SELECT r.kind, r.division, CAST(a.quarter AS DATE) AS first_quarter, CAST(b.quarter AS DATE) AS last_quarter,
  count(DISTINCT r.programme_code) AS programmes_estimate
FROM quarters a JOIN quarters b ON a.quarter <= b.quarter
JOIN last_rows r ON r.quarter BETWEEN a.quarter AND b.quarter
WHERE r.from_last = 1 GROUP BY ALL
