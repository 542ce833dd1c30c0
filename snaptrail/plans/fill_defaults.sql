SELECT ledger_row, kind, coalesce(division, 'Sin clasificar') AS division FROM ledger_entries
