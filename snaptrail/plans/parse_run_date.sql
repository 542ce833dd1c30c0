WITH
-- @ledgers
SELECT ledger_row, run_date AS run_date_text, run_day AS run_date FROM entries
