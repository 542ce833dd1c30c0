SELECT * FROM ledger_entries WHERE kind = 'removed'
