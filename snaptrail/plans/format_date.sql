WITH
-- @ledgers
SELECT ledger_row, coalesce(strftime(run_day, '%Y-%m-%d'), '') AS iso, strftime(run_day, '%d/%m/%Y') AS stamp, strftime(run_day, '%d-%m-%y') AS name_date FROM entries
