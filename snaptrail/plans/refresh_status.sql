WITH
-- @snapshots
SELECT 'entries' AS ledger, ledger_row, programme_code, status AS stored_status,
  CASE WHEN programme_code IN (SELECT programme_code FROM cur) THEN 'Activo' ELSE 'Inactivo' END AS status
FROM ledger_entries
UNION ALL
SELECT 'changes', ledger_row, programme_code, status,
  CASE WHEN programme_code IN (SELECT programme_code FROM cur) THEN 'Activo' ELSE 'Inactivo' END
FROM ledger_changes
