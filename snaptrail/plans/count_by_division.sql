SELECT division, count(*) AS rows FROM ledger_entries WHERE kind = 'added' AND division IS NOT NULL GROUP BY division
