SELECT ledger_row, programme_code, degree_level, sector FROM ledger_entries WHERE kind = 'added' AND degree_level = 'Maestría' AND sector = 'Privado'
