SELECT coalesce(division, 'Sin clasificar') AS division, count(DISTINCT programme_code) AS programmes FROM ledger_changes GROUP BY 1
