WITH
-- @ledgers
SELECT ledger_row, field FROM first_fields
