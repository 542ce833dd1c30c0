SELECT * FROM ledger_entries UNION ALL BY NAME SELECT * FROM ledger_changes
