WITH
-- @ledgers
SELECT ledger_row, programme_code, description FROM first_fields WHERE field = 'tuition'
