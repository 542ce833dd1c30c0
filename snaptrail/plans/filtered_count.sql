SELECT count(*) FILTER (WHERE degree_level = 'Maestría' AND sector = 'Privado') AS shown, count(*) AS total FROM ledger_entries WHERE kind = 'added'
