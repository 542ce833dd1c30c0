SELECT max(greatest(credits_prev, credits))::DOUBLE AS extent FROM ledger_changes WHERE credits_prev IS NOT NULL AND credits IS NOT NULL AND credits_prev > 0 AND credits > 0
