WITH
-- @ledgers
SELECT ledger_row, run_day AS run_date, programme_code, row_number() OVER (ORDER BY run_day DESC NULLS LAST, programme_code, ledger_row) AS position FROM entries WHERE kind = 'added'
