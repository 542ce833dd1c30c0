SELECT division, count(*) FILTER (WHERE kind = 'added') AS added, count(*) FILTER (WHERE kind = 'removed') AS removed FROM ledger_entries WHERE division IS NOT NULL AND kind IN ('added', 'removed') GROUP BY division
