SELECT kind, programme_code, run_date, ledger_row, division, status FROM (SELECT *, row_number() OVER (PARTITION BY kind, programme_code, run_date ORDER BY ledger_row DESC) AS rn FROM ledger_entries) WHERE rn = 1
