SELECT coalesce(sector, 'N/A') AS sector, count(*) AS rows, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS percent FROM ledger_entries WHERE kind = 'added' GROUP BY 1
