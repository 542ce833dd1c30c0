SELECT ledger_row, credits_prev::DOUBLE AS old, credits::DOUBLE AS new, coalesce(substr(programme_name, 1, 40), '') AS label FROM ledger_changes WHERE credits_prev IS NOT NULL AND credits IS NOT NULL AND credits_prev > 0 AND credits > 0
