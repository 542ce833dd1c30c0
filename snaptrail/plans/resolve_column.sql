SELECT ledger_row, 'municipality_prev' AS resolved_name, municipality_prev AS value FROM ledger_changes
